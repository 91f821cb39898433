"""A baseline forecast that needs no training, and evaluation metrics for any forecast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.operators.series import (
    forecast_recursively,
    fill_gaps,
    collect_histories,
)
from shelfcast.plans.demand import HISTORY_DAYS, HOLDOUT_DAYS, Demand
from shelfcast.sources.scratch import materialize_with_metrics

MAX_HORIZON = 30
DAYS_PER_WEEK = 7
INTERVAL_Z_SCORE = 1.96
FALLBACK_RMSE = 1.0
PROMOTION_TOLERANCE = 1.05


def clamp_horizon(horizon: int) -> int:
    return min(max(horizon, 1), MAX_HORIZON)


def weekly_rule(values: Column, known: Column) -> Column:
    """Predict the next value from the first `known` elements of the `values` array.

    The prediction is the average of the 7-day lag and the trailing 7-day mean, floored at 0. For a
    series shorter than a week, the lag counts as 0 and the mean covers only the available days.
    """
    last_week = [
        F.coalesce(F.get(values, known - days_ago), F.lit(0.0))
        for days_ago in range(DAYS_PER_WEEK, 0, -1)
    ]
    week_mean = sum(last_week) / F.greatest(
        F.least(known, F.lit(DAYS_PER_WEEK)), F.lit(1)
    )
    return F.greatest(last_week[0] * 0.5 + week_mean * 0.5, F.lit(0.0))


def explode_predictions(series: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Explode each series' `predictions` array into one row per forecast step, dated from `start`."""
    # The arrays are never empty, but a non-outer explode would evaluate them a second time to check.
    exploded = series.select(
        *keep_cols,
        "start",
        F.posexplode_outer("predictions").alias("ahead", "prediction"),
    )
    return exploded.selectExpr(
        *keep_cols,
        "ahead + 1 AS step",
        "date_add(start, ahead) AS forecast_date",
        "prediction",
    )


def _seasonal_naive_forecast(
    series: DataFrame, keep_cols: list[str], horizon: int
) -> DataFrame:
    predictions = forecast_recursively(
        F.col("history"), clamp_horizon(horizon), weekly_rule
    )
    return explode_predictions(series.withColumn("predictions", predictions), keep_cols)


def baseline_forecast(demand: Demand, horizon: int = MAX_HORIZON) -> DataFrame:
    """Forecast each series recursively with `weekly_rule`, starting from `demand.today`."""
    series = collect_histories(demand.daily, [demand.key], DAYS_PER_WEEK, demand.today)
    return _seasonal_naive_forecast(series, [demand.key], horizon)


def with_prediction_intervals(forecast: DataFrame) -> DataFrame:
    """Add prediction intervals from `rmse`. They use one-step-ahead errors and do not widen with the horizon."""
    return forecast.selectExpr(
        "* EXCEPT (rmse)",
        f"greatest(prediction - {INTERVAL_Z_SCORE}D * rmse, 0) AS lower_bound",
        f"prediction + {INTERVAL_Z_SCORE}D * rmse AS upper_bound",
        "rmse",
    )


def baseline_forecast_with_intervals(
    demand: Demand, horizon: int = MAX_HORIZON
) -> DataFrame:
    """Return the baseline forecast with intervals from each series' one-step-ahead RMSE over the last 30 days.

    A series with too little history falls back to the RMSE pooled across all series.
    """
    key = demand.key
    series = collect_histories(
        demand.daily, [key], HOLDOUT_DAYS + DAYS_PER_WEEK, demand.today
    )
    squared_errors = F.transform(
        F.slice("history", DAYS_PER_WEEK + 1, HOLDOUT_DAYS),
        lambda actual, index: F.pow(
            actual - weekly_rule(F.col("history"), index + DAYS_PER_WEEK), 2.0
        ),
    )
    series = series.withColumns(
        {
            "error_sum": F.aggregate(
                squared_errors, F.lit(0.0), lambda acc, error: acc + error
            ),
            "error_count": F.expr(f"greatest(size(history) - {DAYS_PER_WEEK}, 0)"),
        }
    )
    series, pooled_metrics = materialize_with_metrics(
        series, rmse=F.expr("sqrt(try_divide(sum(error_sum), sum(error_count)))")
    )
    series_rmse = F.expr("sqrt(try_divide(error_sum, error_count))")
    rmse = F.coalesce(series_rmse, F.lit(pooled_metrics["rmse"]), F.lit(FALLBACK_RMSE))
    return with_prediction_intervals(
        _seasonal_naive_forecast(
            series.withColumn("rmse", rmse), [key, "rmse"], horizon
        )
    )


def backtest(demand: Demand, horizon: int = MAX_HORIZON) -> DataFrame:
    """Backtest `weekly_rule` by forecast step, using the first of each month with enough data as an origin."""
    key, horizon = demand.key, clamp_horizon(horizon)
    series_window = Window.partitionBy(key).orderBy("date")
    origins = (
        fill_gaps(demand.daily, [key], demand.period.last, demand.period.first)
        .select(
            key,
            F.col("date").alias("start"),
            F.collect_list("units")
            .over(series_window.rowsBetween(-DAYS_PER_WEEK, -1))
            .alias("history"),
            F.collect_list("units")
            .over(series_window.rowsBetween(0, horizon - 1))
            .alias("outcome"),
        )
        .filter(
            f"day(start) = 1 AND size(history) = {DAYS_PER_WEEK} AND size(outcome) = {horizon}"
        )
    )
    return (
        _seasonal_naive_forecast(origins, [key, "outcome"], horizon)
        .withColumn("units", F.expr("double(element_at(outcome, step))"))
        .groupBy(key, "step")
        .agg(
            F.count("*").alias("n_origins"),
            F.sum("units").alias("actual_units"),
            F.sum("prediction").alias("predicted_units"),
            accuracy.mae("units", "prediction").alias("mae"),
            accuracy.rmse("units", "prediction").alias("rmse"),
        )
    )


def build_holdout_panel(demand: Demand) -> DataFrame:
    """Build the panel for the holdout period, using only the history its lag features need."""
    return (
        demand.latest(HOLDOUT_DAYS + HISTORY_DAYS)
        .panel()
        .filter(demand.holdout.has_day("date"))
    )


def compute_error_metrics(scored: DataFrame, prediction_col: str) -> DataFrame:
    """Compute a prediction column's error metrics per category and overall, plus the `lag_7` baseline RMSE."""
    return (
        scored.rollup("category")
        .agg(
            F.expr("if(grouping(category) = 1, 'global', 'category') AS scope"),
            F.expr("count(*) AS n_rows"),
            F.expr("bigint(sum(units)) AS actual_units"),
            accuracy.rmse("units", "lag_7").alias("baseline_rmse"),
            accuracy.mape("units", prediction_col).alias("mape"),
            accuracy.smape("units", prediction_col).alias("smape"),
            accuracy.rmse("units", prediction_col).alias("rmse"),
        )
        .selectExpr("scope", "* EXCEPT (scope)")
    )


def earns_promotion(
    new_mape: Column, current_mape: Column, tolerance: float = PROMOTION_TOLERANCE
) -> Column:
    """Check that the candidate's MAPE is non-null and at most `tolerance` times the current MAPE, if there is one."""
    return new_mape.isNotNull() & (
        current_mape.isNull() | (new_mape <= current_mape * tolerance + 1e-9)
    )


def decide_promotions(
    scored: DataFrame,
    current: str,
    candidate: str,
    tolerance: float = PROMOTION_TOLERANCE,
) -> DataFrame:
    """Decide promotion per category by comparing the holdout MAPE of the `candidate` and `current` columns."""
    errors = scored.groupBy("category").agg(
        accuracy.mape("units", current).alias("current_mape"),
        accuracy.mape("units", candidate).alias("new_mape"),
    )
    decisions = errors.withColumn(
        "promoted", earns_promotion(F.col("new_mape"), F.col("current_mape"), tolerance)
    )
    return decisions.withColumn(
        "reason", F.expr("if(promoted, 'promoted', 'no-promotion')")
    )
