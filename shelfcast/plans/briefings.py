"""Nested records for dashboards and external advisors. They contain only aggregates, never PII."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import collect_sorted_list, total
from shelfcast.functions.dates import Period
from shelfcast.operators.privacy import assert_no_pii
from shelfcast.plans.calendar import upcoming_event_list
from shelfcast.plans.demand import Demand, get_sales_history
from shelfcast.plans.forecasts import MAX_HORIZON
from shelfcast.plans.reports import (
    RECENT_DAYS,
    build_executive_snapshot,
    count_products_by_category,
)
from shelfcast.plans.star import StarSchema
from shelfcast.plans.stock import StockPolicy

_CATEGORY_SORT_ORDER = ["category IS NULL", "category"]


def _sum_dormant_value() -> Column:
    return total("if(dormant, stock_value, 0)", "decimal(20,0)").alias("dormant_value")


def _collect_rows(signals: DataFrame) -> Column:
    return collect_sorted_list(F.struct(*signals.columns), _CATEGORY_SORT_ORDER)


def summarize_signals(
    signals: DataFrame,
    calendar: DataFrame,
    today: date,
    policy: StockPolicy = StockPolicy(),
) -> DataFrame:
    """Return one record with the value of dormant stock, the categories with falling sales and upcoming events."""
    totals = signals.agg(
        F.lit(today).alias("today"),
        F.lit(policy.lead_time).alias("lead_time_days"),
        _sum_dormant_value(),
        collect_sorted_list(
            F.col("category"), _CATEGORY_SORT_ORDER, where="dormant"
        ).alias("dormant_categories"),
        collect_sorted_list(
            F.col("category"), _CATEGORY_SORT_ORDER, where="sales_drop"
        ).alias("falling_categories"),
    )
    return totals.withColumn("upcoming_events", upcoming_event_list(calendar, today))


def build_forecast_snapshot(
    star: StarSchema,
    demand: Demand,
    forecast: DataFrame,
    horizon: int = MAX_HORIZON,
    history_days: int = 30,
) -> DataFrame:
    """Return each category's recent sales, its forecast and the events within the forecast horizon."""
    history_stats = (
        get_sales_history(demand, history_days)
        .groupBy("category")
        .agg(F.sum("units").alias("units"), F.count("*").alias("n_days"))
    )
    forecast_stats = forecast.groupBy("category").agg(
        F.sum("prediction").alias("total"),
        F.avg("prediction").alias("mean"),
        F.max("prediction").alias("peak"),
    )
    daily_mean = "coalesce(CAST(units AS decimal(20,0)) / n_days, 0)"
    return (
        count_products_by_category(star)
        .join(history_stats, "category", "left")
        .join(forecast_stats, "category", "left")
        .select(
            "category",
            F.lit(demand.today).alias("today"),
            F.zeroifnull("units").alias("history_units"),
            F.expr(f"CAST({daily_mean} AS decimal(20,2)) AS history_daily_mean"),
            F.zeroifnull("total").alias("forecast_units"),
            F.zeroifnull("mean").alias("forecast_daily_mean"),
            F.zeroifnull("peak").alias("forecast_peak"),
            upcoming_event_list(star.dim_calendar_event(), demand.today, horizon).alias(
                "upcoming_events"
            ),
        )
    )


def data_overview(star: StarSchema, signals: DataFrame, today: date) -> DataFrame:
    """Return one record summarizing the business: recent metrics and rankings, stock signals and upcoming events."""
    stock_summary = signals.agg(
        F.struct(_collect_rows(signals).alias("signals"), _sum_dormant_value())
    ).scalar()
    overview = (
        build_executive_snapshot(star, Period.around(today, before=RECENT_DAYS))
        .withColumn("stock", stock_summary)
        .selectExpr(
            "end_date AS today", "* EXCEPT (start_date, end_date, stock)", "stock.*"
        )
        .withColumn(
            "upcoming_events", upcoming_event_list(star.dim_calendar_event(), today)
        )
    )
    return assert_no_pii(overview)


def build_advisor_payload(signals: DataFrame, today: date) -> DataFrame:
    """Serialize any table with one row per category as a single JSON document. Does not send the payload."""
    document = assert_no_pii(signals).agg(
        F.lit(today).alias("today"), _collect_rows(signals).alias("categories")
    )
    return document.select(
        "today",
        F.size("categories").alias("n_categories"),
        F.to_json(F.struct("today", "categories"), {"ignoreNullFields": "false"}).alias(
            "payload"
        ),
    )
