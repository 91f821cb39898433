"""Sales reports over the star schema."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import (
    MARGIN_TOTAL_TYPE,
    sum_money,
    collect_sorted_list,
    total,
)
from shelfcast.functions.dates import Period, date_from_key, date_sequence
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.ordering import with_rank
from shelfcast.plans.calendar import events_in_period
from shelfcast.plans.star import StarSchema

FALLBACK_REPORT_DATE = date(2026, 6, 12)
RECENT_DAYS = 90
NO_EVENT_LABEL = "Baseline"


def get_report_date(last_sale_day: date | None) -> date:
    """Return the day after the last sale as the report date, so that reports stay populated when loads pause."""
    return last_sale_day + timedelta(1) if last_sale_day else FALLBACK_REPORT_DATE


def data_today(star: StarSchema) -> date:
    return get_report_date(star.last_sale_day())


def count_products_by_category(star: StarSchema) -> DataFrame:
    """Count the products in each category, omitting empty categories."""
    categorized_products = star.dim_product().filter("category IS NOT NULL")
    return categorized_products.groupBy("category").agg(
        F.count("*").alias("n_products")
    )


def daily_revenue(star: StarSchema) -> DataFrame:
    return star.daily_totals().selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "weekofyear(date) AS week",
        "CAST(revenue AS decimal(20,2)) AS total_revenue",
        "discount AS total_discount",
        "shipping AS total_shipping",
        f"CAST(margin AS {MARGIN_TOTAL_TYPE}) AS total_margin",
        "n_orders AS order_count",
        "units AS units_sold",
    )


def aggregate_monthly_sales(star: StarSchema, period: Period) -> DataFrame:
    """Return each month's first and last sale dates, sales, orders and revenue, plus sales and revenue in `period`."""
    month = F.expr(
        "format_string('%04d-%02d', date_key div 10000, date_key div 100 % 100) AS month"
    )
    order_totals = (
        star.fact_sales(shipping=False)
        .groupBy("date_key", "order_id")
        .agg(F.expr("count(*) AS n_sales"), F.expr("sum(revenue) AS revenue"))
    )
    monthly_totals = order_totals.groupBy(month).agg(
        F.min(date_from_key("date_key")).alias("first_day"),
        F.max(date_from_key("date_key")).alias("last_day"),
        total("n_sales").alias("n_sales"),
        F.count("*").alias("n_orders"),
        sum_money("revenue").alias("revenue"),
    )
    period_by_month = star.fact_sales(period, shipping=False).groupBy(month)
    period_totals = period_by_month.agg(
        F.count("*").alias("range_sales"), sum_money("revenue").alias("range_revenue")
    )
    return monthly_totals.join(period_totals, "month", "left").fillna(0)


def _daily_totals_with_event(star: StarSchema) -> DataFrame:
    calendar = star.dim_calendar_event()
    labels = calendar.selectExpr(
        "calendar_event_id AS narrowest_event_id", "event_name", "event_type"
    )
    events = events_in_period(calendar, star.period).join(labels, "narrowest_event_id")
    return star.daily_totals().join(events, "date", "left")


def sales_by_calendar_event(star: StarSchema) -> DataFrame:
    """Aggregate sales by event and year. Each day is attributed only to the event with the narrowest window."""
    # Repeating decimals lose precision in the sum. Round off that error first so half-cent ties stay exact.
    unit_revenue = "round(try_divide(CAST(sum(unit_revenue_sum) AS decimal(31,13)), sum(unit_revenue_count)), 11)"
    return (
        _daily_totals_with_event(star)
        .filter("narrowest_event_id IS NOT NULL")
        .groupBy("event_name", "event_type", F.year("date").alias("year"))
        .agg(
            sum_money("revenue").alias("total_revenue"),
            total("discount", "double").alias("total_discount"),
            total("margin", MARGIN_TOTAL_TYPE).alias("total_margin"),
            total("n_orders").alias("order_count"),
            total("units").alias("units_sold"),
            F.expr(f"CAST({unit_revenue} AS decimal(20,2)) AS avg_unit_revenue"),
        )
    )


def _rank_by_revenue(df: DataFrame) -> DataFrame:
    ranked = with_rank(df, "revenue", "revenue_rank")
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int"))


def revenue_by_event(star: StarSchema) -> DataFrame:
    """Aggregate and rank revenue by event name, grouping days without an event under `NO_EVENT_LABEL`."""
    event = F.coalesce("event_name", F.lit(NO_EVENT_LABEL)).alias("event")
    totals = (
        _daily_totals_with_event(star)
        .groupBy(event)
        .agg(sum_money("revenue").alias("revenue"))
    )
    return _rank_by_revenue(totals)


def aggregate_product_totals(star: StarSchema) -> DataFrame:
    """Aggregate revenue, units and orders per sold product. Products with identical attributes count as one.

    Sales are grouped by a 16-byte hash of the attributes. The text columns are joined back after aggregation.
    """
    attribute_columns = ["sku", "product_name", "category", "seasonality_tag"]
    products = star.dim_product().withColumn(
        "product_group", F.unhex(F.md5(F.to_json(F.struct(*attribute_columns))))
    )
    totals = (
        star.group_order_sales(products)
        .groupBy("product_group")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            total("units").alias("units_sold"),
            F.count("*").alias("order_count"),
        )
    )
    return (
        products.select("product_group", *attribute_columns)
        .distinct()
        .join(totals, "product_group")
        .drop("product_group")
    )


def top_products(star: StarSchema) -> DataFrame:
    """Rank all sold products by revenue."""
    return with_rank(aggregate_product_totals(star), "total_revenue", "revenue_rank")


def top_categories(star: StarSchema, period: Period) -> DataFrame:
    aggregates = sum_money("revenue").alias("revenue"), total("quantity").alias("units")
    return _rank_by_revenue(star.sales(period).groupBy("category").agg(*aggregates))


def top_channels(star: StarSchema, period: Period) -> DataFrame:
    totals = (
        star.order_sales(period)
        .groupBy("channel")
        .agg(sum_money("revenue").alias("revenue"))
    )
    return _rank_by_revenue(totals)


def period_kpis(daily_totals: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Compute revenue, orders, units and average order value per named period from a star schema's daily totals."""
    periods_df = create_literal_df(
        daily_totals.sparkSession,
        [(name, period.first, period.last) for name, period in periods.items()],
        "period string, start_date date, end_date date",
    )
    date_spine = periods_df.withColumn(
        "date", F.explode_outer(date_sequence(F.col("start_date"), F.col("end_date")))
    )
    return (
        date_spine.join(daily_totals, "date", "left")
        .groupBy("period", "start_date", "end_date")
        .agg(
            sum_money("revenue").alias("revenue"),
            total("n_orders").alias("n_orders"),
            total("units").alias("units"),
        )
        .withColumn("aov", F.expr("coalesce(try_divide(double(revenue), n_orders), 0)"))
    )


def build_executive_snapshot(star: StarSchema, period: Period) -> DataFrame:
    """Return a single row with a period's KPIs and its categories and channels ranked by revenue.

    Grouping sets aggregate the sales by category and by order in a single pass.
    """
    subtotals = (
        star.sales(period)
        .groupingSets(
            [["category"], ["channel", "order_id"]], "category", "channel", "order_id"
        )
        .agg(
            F.expr("grouping(category) = 1 AS by_channel"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(quantity) AS units"),
        )
        .groupBy("by_channel", "category", "channel")
        .agg(
            sum_money("revenue").alias("revenue"),
            total("units").alias("units"),
            F.expr("count(*) AS n"),
        )
    )

    def collect_ranked(dimension: str, metrics: list[str], condition: str) -> Column:
        return collect_sorted_list(
            F.struct(dimension, *metrics),
            ["-revenue", f"{dimension} IS NULL", dimension],
            condition,
        )

    return subtotals.agg(
        sum_money("if(by_channel, revenue, 0)").alias("exact_revenue"),
        total("if(by_channel, n, 0)").alias("n_orders"),
        total("if(by_channel, units, 0)").alias("units"),
        collect_ranked("category", ["revenue", "units"], "NOT by_channel").alias(
            "top_categories"
        ),
        collect_ranked("channel", ["revenue"], "by_channel").alias("top_channels"),
    ).select(
        F.lit(period.first).alias("start_date"),
        F.lit(period.last).alias("end_date"),
        F.expr("CAST(exact_revenue AS decimal(20,0)) AS revenue"),
        "n_orders",
        "units",
        F.expr(
            "CAST(coalesce(try_divide(exact_revenue, n_orders), 0) AS decimal(20,1)) AS aov"
        ),
        "top_categories",
        "top_channels",
    )
