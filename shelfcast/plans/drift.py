"""Drift and error monitoring that compares the current window with the preceding reference window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.functions.dates import Period, date_sequence
from shelfcast.functions.statistics import exact_kolmogorov_p_value, kolmogorov_p_value
from shelfcast.operators.distributions import js_distance, ks_distance, value_counts
from shelfcast.operators.frames import (
    create_literal_df,
    repartition_by_keys,
    to_long,
    union_all,
)
from shelfcast.plans.demand import HISTORY_DAYS, HISTORY_FEATURES, Demand
from shelfcast.sources.scratch import materialize

CURRENT_DAYS = 30
REFERENCE_DAYS = 90
MONITORED_DAYS = CURRENT_DAYS + REFERENCE_DAYS

# Drift requires both statistical significance and a large mean shift. Calendar features are
# seasonal by design, so only the lag and rolling features count towards the drift score.
SIGNIFICANCE_LEVEL = 0.05
MIN_MEAN_SHIFT = 0.30
MONITORED_FEATURES = HISTORY_FEATURES
TARGET = "units"
# A categorical column is flagged as drifted at or above this Jensen-Shannon distance.
MIN_JS_DISTANCE = 0.1

_MEAN_SHIFT_EXPR = "abs(current_mean - reference_mean) / (abs(reference_mean) + 1e-9)"
_DRIFTED_EXPR = f"coalesce({_MEAN_SHIFT_EXPR} >= {MIN_MEAN_SHIFT} AND p_value < {SIGNIFICANCE_LEVEL}, false)"


@dataclass(frozen=True)
class Thresholds:
    """Drift score and MAPE thresholds at or above which a model should be retrained."""

    drift: float = 0.5
    mape: float = 0.30

    def drift_reached(self) -> Column:
        return F.coalesce(F.col("drift_score") >= self.drift, F.lit(False))

    def mape_reached(self) -> Column:
        return F.coalesce(F.col("mape") >= self.mape, F.lit(False))

    def breached(self) -> Column:
        return self.drift_reached() | self.mape_reached()


def filter_to_drift_windows(df: DataFrame, end_date: date) -> DataFrame:
    """Filter to the reference and current windows up to `end_date`, and add an `is_current` flag."""
    monitored = df.filter(Period.ending(end_date, MONITORED_DAYS).has_day("date"))
    return monitored.withColumn(
        "is_current", Period.ending(end_date, CURRENT_DAYS).has_day("date")
    )


def select_monitored_demand(demand: Demand) -> Demand:
    """Truncate demand to the two drift windows plus the lookback their features need."""
    return demand.latest(MONITORED_DAYS + HISTORY_DAYS)


def _compute_ks_distances(
    windowed: DataFrame, keys: Sequence[str], columns: Sequence[str], small_groups: bool
) -> DataFrame:
    group_keys = [*keys, "column_name"]
    samples = to_long(windowed, [*keys, "is_current"], columns, "double").filter(
        "value IS NOT NULL"
    )
    return ks_distance(value_counts(samples, group_keys), group_keys, small_groups)


def _run_drift_tests(
    windowed: DataFrame, keys: Sequence[str], columns: Sequence[str], small_groups: bool
) -> DataFrame:
    test_results = _compute_ks_distances(
        windowed, keys, columns, small_groups
    ).withColumn(
        "p_value",
        kolmogorov_p_value(F.col("ks_d"), F.col("n_reference"), F.col("n_current")),
    )
    return test_results.withColumn("drifted", F.expr(_DRIFTED_EXPR))


def column_drift(windowed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test numeric columns of `filter_to_drift_windows` output for drift, pooling all series. One row per column."""
    column_metadata = create_literal_df(
        windowed.sparkSession,
        [(name, name in MONITORED_FEATURES) for name in columns],
        "column_name string, monitored boolean",
    )
    test_results = _run_drift_tests(windowed, [], columns, small_groups=False)
    return column_metadata.join(test_results, "column_name", "left").fillna(
        {"n_reference": 0, "n_current": 0, "drifted": False}
    )


def build_full_drift_report(
    windowed: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Report `method`, `distance` and `drifted` for each given column of `filter_to_drift_windows` output."""
    numeric_drift = column_drift(windowed, numeric).selectExpr(
        "column_name",
        "'ks' AS method",
        "n_reference",
        "n_current",
        "reference_mean",
        "current_mean",
        "ks_d AS distance",
        "p_value",
        "drifted",
    )
    js_distances = compute_distribution_distances(windowed, [], categorical)
    return union_all(
        [
            numeric_drift,
            js_distances.selectExpr(
                "*", f"coalesce(distance >= {MIN_JS_DISTANCE}, false) AS drifted"
            ),
        ]
    )


def compute_drift_scores(
    test_results: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-column test results into the share of drifted monitored features and a target drift flag."""
    is_drifted_feature = F.col("drifted") & F.col("column_name").isin(
        *MONITORED_FEATURES
    )
    return test_results.groupBy(*keys).agg(
        F.max("n_current").alias("n_current"),
        F.max("n_reference").alias("n_reference"),
        F.count_if(is_drifted_feature).cast("int").alias("n_drifted"),
        (F.count_if(is_drifted_feature) / len(MONITORED_FEATURES)).alias("drift_score"),
        F.expr(
            f"double(count_if(drifted AND column_name = '{TARGET}')) AS target_drift"
        ),
    )


def score_drift_per_series(
    demand: Demand, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute a drift score per series. Each has at most 120 values, and the whole test needs only one shuffle."""
    windowed = filter_to_drift_windows(
        select_monitored_demand(demand).panel(from_own_first_sale=True),
        demand.period.last,
    )
    test_results = _run_drift_tests(
        windowed, [demand.key], [TARGET, *MONITORED_FEATURES], small_groups=True
    )
    return compute_drift_scores(test_results, [demand.key]).withColumn(
        "breached", thresholds.drift_reached()
    )


def run_exact_tests_per_series(demand: Demand) -> DataFrame:
    """Run KS tests on each series' target and monitored features, using exact p-values for the small samples.

    A p-value depends only on the sample sizes and `gap` (the KS statistic scaled to an integer), so it is computed
    once per distinct combination. The window lengths allow fewer than 130,000 combinations for any number of series.
    """
    windowed = filter_to_drift_windows(
        select_monitored_demand(demand).panel(from_own_first_sale=True),
        demand.period.last,
    )
    distances = _compute_ks_distances(
        windowed, [demand.key], [TARGET, *MONITORED_FEATURES], small_groups=True
    )
    ks_stats = materialize(
        distances.withColumn(
            "gap", F.expr("bigint(round(ks_d * n_current * n_reference))")
        )
    )
    join_keys = ["gap", "n_current", "n_reference"]
    distinct_keys = repartition_by_keys(
        ks_stats.select(join_keys).distinct(), join_keys, REFERENCE_DAYS
    )
    p_values = F.broadcast(
        distinct_keys.withColumn(
            "p_value", exact_kolmogorov_p_value(*map(F.col, join_keys))
        )
    )
    return ks_stats.join(p_values, join_keys, "left").selectExpr(
        demand.key,
        "column_name",
        "n_current",
        "n_reference",
        "try_divide(gap, n_current * n_reference) AS ks_d",
        "p_value",
        f"if({_MEAN_SHIFT_EXPR} < 1e-9, 0, {_MEAN_SHIFT_EXPR}) AS mean_shift",
        f"{_DRIFTED_EXPR} AS drifted",
    )


def window_errors(windowed: DataFrame, prediction_col: str) -> DataFrame:
    """Compute error metrics for a prediction column in each non-empty window."""
    return windowed.groupBy(
        F.expr("if(is_current, 'current', 'reference') AS window_name")
    ).agg(
        F.count("*").alias("n_rows"),
        accuracy.mean_error(TARGET, prediction_col).alias("mean_error"),
        accuracy.mae(TARGET, prediction_col).alias("mae"),
        accuracy.mape(TARGET, prediction_col).alias("mape"),
        accuracy.rmse(TARGET, prediction_col).alias("rmse"),
        accuracy.r_squared(TARGET, prediction_col).alias("r2"),
    )


def replay_drift_checks(
    panel: DataFrame,
    period: Period,
    prediction_col: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Replay the daily drift check for each day of the period on which both windows are complete.

    Each row contributes to up to 120 daily checks. To limit shuffle volume, it is shuffled once per
    month that those checks span, and only then exploded to one row per check date.
    """
    first_check_date = period.first + timedelta(MONITORED_DAYS - 1)
    check_ranges = panel.withColumns(
        {
            "first_use": F.greatest("date", F.lit(first_check_date)),
            "last_use": F.least(
                F.date_add("date", MONITORED_DAYS - 1), F.lit(period.last)
            ),
        }
    ).filter("first_use <= last_use")
    months = F.expr(
        "explode(sequence(trunc(first_use, 'month'), last_use, INTERVAL 1 MONTH))"
    )
    check_dates_in_month = date_sequence(
        F.greatest("first_use", "month"), F.least("last_use", F.last_day("month"))
    )
    windowed = (
        repartition_by_keys(
            check_ranges.withColumn("month", months), ["month"], period.days // 30
        )
        .withColumn("as_of", F.explode(check_dates_in_month))
        .withColumn("is_current", F.datediff("as_of", "date") < CURRENT_DAYS)
    )
    group_keys = ["month", "as_of"]
    test_results = _run_drift_tests(
        windowed, group_keys, [TARGET, *MONITORED_FEATURES], small_groups=True
    )
    errors = (
        windowed.filter("is_current")
        .groupBy(*group_keys)
        .agg(
            accuracy.mape(TARGET, prediction_col).alias("mape"),
            accuracy.rmse(TARGET, prediction_col).alias("rmse"),
        )
    )
    metrics = compute_drift_scores(test_results, group_keys).join(errors, group_keys)
    return metrics.select(
        "as_of",
        "n_drifted",
        "drift_score",
        "target_drift",
        "mape",
        "rmse",
        thresholds.breached().alias("breached"),
    )


def compute_distribution_distances(
    windowed: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute the distance (0 to 1) between each column's reference and current distributions.

    Numeric columns use the Kolmogorov-Smirnov distance and categorical columns the Jensen-Shannon
    distance. Both are exact, and are derived from value counts computed in a single pass.
    """
    numeric_structs = {
        name: F.expr(f"struct(double({name}), string(NULL))") for name in numeric
    }
    categorical_structs = {
        name: F.expr(f"struct(double(NULL), string({name}))") for name in categorical
    }
    samples = to_long(
        windowed.withColumns({**numeric_structs, **categorical_structs}),
        ["is_current"],
        [*numeric, *categorical],
        "struct<number: double, label: string>",
    ).selectExpr("column_name", "is_current", "value.label", "value.number AS value")
    counts = materialize(value_counts(samples, ["column_name", "label"]))

    ks_distances = ks_distance(counts.filter("value IS NOT NULL"), ["column_name"])
    js_distances = js_distance(
        counts.filter(F.col("column_name").isin(*categorical)), ["column_name"]
    )
    distances = ks_distances.unionByName(js_distances, allowMissingColumns=True)
    methods = create_literal_df(
        windowed.sparkSession,
        [*((name, "ks") for name in numeric), *((name, "js") for name in categorical)],
        "column_name string, method string",
    )
    return methods.join(distances, "column_name", "left").selectExpr(
        "column_name",
        "method",
        "coalesce(n_reference, 0) AS n_reference",
        "coalesce(n_current, 0) AS n_current",
        "coalesce(ks_d, js_d) AS distance",
    )
