"""Daily demand aggregation and feature engineering for the forecasting models."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import mean, total
from shelfcast.functions.dates import Period
from shelfcast.operators.frames import repartition_by_keys
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.privacy import assert_no_pii
from shelfcast.operators.series import (
    fill_gaps,
    with_lags_and_rolling_means,
    select_latest_days,
)
from shelfcast.plans.calendar import (
    CALENDAR_FEATURES,
    build_calendar_features,
    events_in_period,
)
from shelfcast.plans.reports import get_report_date
from shelfcast.plans.star import StarSchema
from shelfcast.sources.scratch import materialize_with_metrics

LAGS = (7, 14, 30)
ROLLING_WINDOWS = (7, 30)
HISTORY_DAYS = max(*LAGS, *ROLLING_WINDOWS)
HISTORY_FEATURES = (
    *(f"lag_{n}" for n in LAGS),
    *(f"rolling_{n}d" for n in ROLLING_WINDOWS),
)
NUMERIC_FEATURES = (*HISTORY_FEATURES, *CALENDAR_FEATURES)
FEATURES = ("category_code", *NUMERIC_FEATURES)

HOLDOUT_DAYS = 30
SALES_DROP_PCT = -15
DEFAULT_SEASON = "ordinary"
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def aggregate_daily_units(
    star: StarSchema, key: str, period: Period | None = None
) -> DataFrame:
    """Sum units sold by date and `key` ("category" or "product_id"). Days without sales have no row."""
    return star.sales(period).groupBy("date", key).agg(F.sum("quantity").alias("units"))


@dataclass(frozen=True)
class Demand:
    """Daily units for each value of `key`, materialized so that sales are scanned only once.

    `daily` is partitioned by the key, so downstream per-series operations need no further shuffle.
    `period` spans the first to the last sale across all series, and is empty if there are no sales.
    """

    daily: DataFrame
    key: str
    period: Period

    @classmethod
    def by(
        cls, key: str, star: StarSchema, date_range: Period | None = None
    ) -> "Demand":
        metric_exprs = {
            "first": F.min("date"),
            "last": F.max("date"),
            "n_series": F.approx_count_distinct(key),
        }
        daily, metrics = materialize_with_metrics(
            aggregate_daily_units(star, key, date_range), **metric_exprs
        )
        today = get_report_date(metrics["last"])
        period = Period(metrics["first"] or today, today - timedelta(1))
        return cls(
            repartition_by_keys(
                daily.filter(F.col(key).isNotNull()), [key], metrics["n_series"]
            ),
            key,
            period,
        )

    @property
    def today(self) -> date:
        return self.period.day_after

    @property
    def holdout(self) -> Period:
        return Period.ending(self.period.last, HOLDOUT_DAYS)

    def latest(self, days: int) -> "Demand":
        """Truncate to the last `days` days. Series that started earlier now start on the first of those days."""
        start_date = max(self.period.first, Period.ending(self.period.last, days).first)
        clamped_date = F.greatest("date", F.lit(start_date)).alias("date")
        units = F.sum(
            F.when(F.col("date") >= start_date, F.col("units")).otherwise(0)
        ).alias("units")
        return Demand(
            self.daily.groupBy(clamped_date, self.key).agg(units),
            self.key,
            Period(start_date, self.period.last),
        )

    def panel(self, from_own_first_sale: bool = False) -> DataFrame:
        """Return gap-filled series with `HISTORY_FEATURES`. By default, all start on the period's first day."""
        start_date = None if from_own_first_sale else self.period.first
        filled = fill_gaps(self.daily, [self.key], self.period.last, start_date)
        return with_lags_and_rolling_means(filled, [self.key], LAGS, ROLLING_WINDOWS)


def build_category_codes(demand: Demand) -> DataFrame:
    """Assign a zero-based code to each category with sales, in code point order."""
    numbered = with_row_number(
        demand.daily.select("category").distinct(), [], ["category"]
    )
    return numbered.selectExpr("category", "int(position - 1) AS category_code")


def build_numeric_features(demand: Demand, calendar: DataFrame) -> DataFrame:
    """Join the demand panel to `CALENDAR_FEATURES`, which are broadcast as they have only one row per day."""
    return demand.panel().join(
        F.broadcast(build_calendar_features(calendar, demand.period)), "date"
    )


def feature_frame(
    demand: Demand, calendar: DataFrame, category_codes: DataFrame | None = None
) -> DataFrame:
    """Build the training table: category, date, units and `FEATURES`.

    To score with a saved model, pass its `category_codes`. Unseen categories get a null code.
    """
    category_codes = (
        build_category_codes(demand)
        if category_codes is None
        else category_codes.select("category", "category_code")
    )
    features = build_numeric_features(demand, calendar).join(
        category_codes, "category", "left"
    )
    return assert_no_pii(features).selectExpr("category", "date", "units", *FEATURES)


def summarize_training_data(demand: Demand) -> DataFrame:
    """Summarize the size of the training table and its train/validation split without building the table."""
    has_sales = demand.period.days > 0
    split_date = demand.holdout.first - timedelta(1)
    holdout_days = demand.period.within(demand.holdout).days
    dates = {
        "first_date": demand.period.first,
        "last_date": demand.period.last,
        "split_date": split_date,
    }
    totals = demand.daily.withColumn("held_out", F.col("date") > split_date).agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        total("if(held_out, 0, units)").alias("train_units"),
        total("if(held_out, units, 0)").alias("validation_units"),
    )
    n_categories = F.size("categories").cast("long")
    return totals.select(
        *(
            F.lit(day if has_sales else None).cast("date").alias(name)
            for name, day in dates.items()
        ),
        "categories",
        (n_categories * demand.period.days).alias("n_observations"),
        (n_categories * (demand.period.days - holdout_days)).alias("n_train_rows"),
        (n_categories * holdout_days).alias("n_validation_rows"),
        "train_units",
        "validation_units",
    )


def get_sales_history(demand: Demand, days: int = 90) -> DataFrame:
    """Return the latest `days` days with sales for each series."""
    return select_latest_days(demand.daily, [demand.key], days).select(
        demand.key, "date", "units", "recency"
    )


def compute_demand_trend(demand: Demand, days: int = 14) -> DataFrame:
    """Compare each series' latest `days` days with sales against up to `days` preceding ones.

    The trend is null unless at least two earlier days exist. A shorter baseline period is not scaled up.
    """
    period_totals = (
        get_sales_history(demand, 2 * days)
        .groupBy(demand.key)
        .agg(
            F.expr("int(count(*)) AS n_days"),
            total(f"if(recency <= {days}, units, 0)").alias("recent_units"),
            total(f"if(recency > {days}, units, 0)").alias("previous_units"),
        )
    )
    pct_change_expr = (
        "CAST(100 * (recent_units - previous_units) AS decimal(20,0)) / previous_units"
    )
    trend_expr = f"if(n_days >= {days + 2} AND previous_units > 0, CAST({pct_change_expr} AS decimal(20,1)), NULL)"
    return period_totals.withColumn("trend_pct", F.expr(trend_expr)).withColumn(
        "sales_drop", F.expr(f"coalesce(trend_pct <= {SALES_DROP_PCT}, false)")
    )


def compute_seasonality(demand: Demand, calendar: DataFrame) -> DataFrame:
    """Compute each series' mean and peak units by season, and by weekday for non-event days.

    Each series spans its own first to last sale. A day's season is the type of its highest-priority calendar
    event. `uplift` is the ratio of a mean to the series' mean over all non-event ("ordinary") days.
    """
    event_types = calendar.selectExpr(
        "calendar_event_id AS priority_event_id", "event_type AS season"
    )
    # Small enough to broadcast: at most one row per day of the period.
    seasons = F.broadcast(
        events_in_period(calendar, demand.period).join(event_types, "priority_event_id")
    )
    daily_units = fill_gaps(demand.daily, [demand.key]).join(seasons, "date", "left")
    weekday_expr = f"if(season IS NULL, array{WEEKDAYS}[weekday(date)], NULL)"
    unpivot_expr = f"stack(2, 'season', nvl(season, '{DEFAULT_SEASON}'), 'weekday', {weekday_expr}) AS (factor, level)"
    baseline_mean_expr = f"max(if(level = '{DEFAULT_SEASON}', mean_units, NULL)) OVER (PARTITION BY {demand.key})"
    return (
        daily_units.selectExpr(demand.key, "units", unpivot_expr)
        .filter("level IS NOT NULL")
        .groupBy(demand.key, "factor", "level")
        .agg(
            F.expr("count(*) AS n_days"),
            mean("units").alias("mean_units"),
            F.expr("double(max(units)) AS peak_units"),
        )
        .withColumn("uplift", F.expr(f"try_divide(mean_units, {baseline_mean_expr})"))
    )
