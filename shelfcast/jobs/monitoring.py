"""Daily drift and accuracy monitoring for the current demand model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.functions.dates import utc_now
from shelfcast.ml.registry import ModelRegistry, SavedModel
from shelfcast.plans import drift
from shelfcast.plans.demand import NUMERIC_FEATURES, Demand, feature_frame
from shelfcast.plans.drift import TARGET, Thresholds
from shelfcast.plans.operations import retrain_action
from shelfcast.plans.star import StarSchema
from shelfcast.session import map_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table


class MonitoringLogs:
    """Log tables written by the monitoring checks. Every row includes the check timestamp and model version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.column_drift = Table(spark, f"{folder}/column_drift")
        self.window_errors = Table(spark, f"{folder}/window_errors")
        self.metrics = Table(spark, f"{folder}/model_metrics")
        self.retrain_requests = Table(spark, f"{folder}/retrain_requests")

    def newest_check(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return the latest row of the metrics log with its recommended `action`."""
        latest_check = self.metrics.read().orderBy(F.desc("measured_at")).limit(1)
        return latest_check.withColumn("action", retrain_action(thresholds))


def _score_drift_windows(star: StarSchema, model: SavedModel) -> DataFrame:
    recent_demand = drift.select_monitored_demand(Demand.by("category", star))
    features_df = feature_frame(
        recent_demand, star.dim_calendar_event(), model.categories.read()
    )
    return materialize(
        model.score(
            drift.filter_to_drift_windows(features_df, recent_demand.period.last)
        )
    )


def _run_drift_tests(scored_df: DataFrame) -> DataFrame:
    return materialize(
        drift.build_full_drift_report(
            scored_df, [*NUMERIC_FEATURES, TARGET, "prediction"], ["category_code"]
        )
    )


def _audit_columns(model: SavedModel) -> dict[str, Column]:
    return {"measured_at": F.lit(utc_now()), "model_version": F.lit(model.version)}


def report_column_drift(
    star: StarSchema, model_dir: str, monitoring_dir: str
) -> DataFrame:
    """Test all 17 features, the target and the current model's prediction for drift, and log the report."""
    model = ModelRegistry(star.spark, model_dir).current()
    drift_report = _run_drift_tests(_score_drift_windows(star, model))
    MonitoringLogs(star.spark, monitoring_dir).column_drift.append(
        drift_report.withColumns(_audit_columns(model))
    )
    return drift_report


def monitor_model(
    star: StarSchema,
    model_dir: str,
    monitoring_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Log drift and error metrics for recent demand, and request retraining if a threshold is breached.

    Returns the logged metrics row with its action.
    """
    model = ModelRegistry(star.spark, model_dir).current()
    logs = MonitoringLogs(star.spark, monitoring_dir)
    scored_df = _score_drift_windows(star, model)

    drift_report = _run_drift_tests(scored_df)
    current_errors = scored_df.filter("is_current").agg(
        F.struct(
            accuracy.rmse(TARGET, "lag_7").alias("baseline_rmse"),
            F.round(accuracy.mape(TARGET, "prediction"), 4).alias("mape"),
            F.round(accuracy.rmse(TARGET, "prediction"), 4).alias("rmse"),
        )
    )
    metrics_df = (
        drift.compute_drift_scores(drift_report)
        .withColumn("errors", current_errors.scalar())
        .selectExpr("* EXCEPT (errors)", "errors.*")
        .withColumn("breached", thresholds.breached())
    )
    entries_by_table = {
        logs.column_drift: drift_report,
        logs.window_errors: drift.window_errors(scored_df, "prediction"),
        logs.metrics: metrics_df,
    }
    audit_columns = _audit_columns(model)
    map_concurrently(
        star.spark,
        lambda table: table.append(entries_by_table[table].withColumns(audit_columns)),
        entries_by_table,
    )

    latest_check = logs.newest_check(thresholds)
    retrain_request = latest_check.filter("action = 'trigger_retrain'")
    logs.retrain_requests.append(
        retrain_request.select("measured_at", "model_version", "drift_score", "mape")
    )
    return latest_check
