"""Training and inference queries for the demand model.

Queries that need a model load the current one from `model_dir` and train one only if none exists. New sales never
replace it; only training, promotion or rollback does. By default, each combination of source directory and settings
has its own model directory under the cluster's shared directory.
"""

from collections import defaultdict
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import forecasting, monitoring, training
from shelfcast.jobs.lifecycle import simulate_lifecycle
from shelfcast.jobs.warehouse import open_star
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.explaining import explain_model
from shelfcast.ml.registry import ModelRegistry
from shelfcast.sources.files import qualify_path
from shelfcast.sources.scratch import shared_folder, new_scratch_path

# Serialize writes to each model directory, since queries may run from multiple threads.
_training_locks = defaultdict(Lock)


def _default_model_dir(spark: SparkSession, source_dir: str, settings: Boosting) -> str:
    config_hash = sha256(
        repr((qualify_path(spark, str(source_dir)), settings)).encode()
    ).hexdigest()[:16]
    return f"{shared_folder(spark)}/shelfcast-models/{config_hash}"


def _ensure_current_model(
    spark: SparkSession, source_dir: str, settings: Boosting, model_dir: str | None
) -> str:
    """Return the model directory, training a model first if it has no current one."""
    model_dir = str(model_dir or _default_model_dir(spark, source_dir, settings))
    with _training_locks[model_dir]:
        if not ModelRegistry(spark, model_dir).has_current():
            training.train_demand_model(
                open_star(spark, source_dir), model_dir, settings
            )
    return model_dir


def train_demand_model(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a new demand model, and report its holdout errors per category and overall."""
    model_dir = str(model_dir or _default_model_dir(spark, source_dir, settings))
    with _training_locks[model_dir]:
        return training.train_demand_model(
            open_star(spark, source_dir), model_dir, settings
        ).metrics.read()


def retrain_and_promote(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Train a candidate model if the warehouse is healthy, and evaluate it against the last logged promotion.

    If `model_dir` is given, compare the candidate with that directory's current model instead.
    """
    star = open_star(spark, source_dir)
    model_dir = model_dir or new_scratch_path(spark, "models")
    decision_df = training.retrain_and_promote(
        star, star.shop["ops_log"], model_dir, settings=settings
    )
    return decision_df.select(
        "upstream_status",
        "n_sales",
        "current_mape",
        "new_mape",
        "decision",
        "model_version",
    )


def model_lifecycle(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return predictions for the last 30 days with an older model, after gated retraining and after a rollback."""
    return simulate_lifecycle(
        open_star(spark, source_dir),
        model_dir or new_scratch_path(spark, "models"),
        settings,
    )


def model_card(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the current model's card: its version, training window, features, categories and holdout errors."""
    return (
        ModelRegistry(
            spark, _ensure_current_model(spark, source_dir, settings, model_dir)
        )
        .current()
        .publish_card()
    )


def score_demand_history(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return one-step-ahead predictions for every historical day and category, using observed lag values."""
    model_dir = _ensure_current_model(spark, source_dir, settings, model_dir)
    scored_df = forecasting.score_history(open_star(spark, source_dir), model_dir)
    return scored_df.select("category", "date", "units", "lag_7", "prediction")


def forecast_demand(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast demand for the 30 days after each category's last sale, with error bands."""
    model_dir = _ensure_current_model(spark, source_dir, settings, model_dir)
    return forecasting.forecast_demand(open_star(spark, source_dir), model_dir)


def restock_plan(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return days of cover, a restock signal and a reorder quantity per category, based on the demand forecast."""
    return forecasting.plan_restock(
        open_star(spark, source_dir),
        _ensure_current_model(spark, source_dir, settings, model_dir),
    )


def monitor_model(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Run the daily model check: measure drift and error on recent demand, and report whether to retrain."""
    model_dir = _ensure_current_model(spark, source_dir, settings, model_dir)
    metrics_df = monitoring.monitor_model(
        open_star(spark, source_dir), model_dir, new_scratch_path(spark, "monitoring")
    )
    return metrics_df.drop("measured_at", "model_version")


def column_drift_report(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Report drift in all 17 features, the target and the prediction, comparing the last 30 days with the prior 90."""
    model_dir = _ensure_current_model(spark, source_dir, settings, model_dir)
    return monitoring.report_column_drift(
        open_star(spark, source_dir), model_dir, new_scratch_path(spark, "monitoring")
    )


def explain_demand_model(
    spark: SparkSession,
    source_dir: str,
    settings: Boosting = Boosting(),
    model_dir: str | None = None,
) -> DataFrame:
    """Attribute each prediction on the training data to the model's 17 features."""
    return explain_model(
        ModelRegistry(
            spark, _ensure_current_model(spark, source_dir, settings, model_dir)
        ).current()
    )
