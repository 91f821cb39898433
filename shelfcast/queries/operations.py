"""Health reports for pipeline runs and the production model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.run_log import merge_run_reports, run_table
from shelfcast.plans import operations
from shelfcast.plans.star import SourceStar
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.shop import Shop

CHECKED_AT = datetime(2026, 3, 16, tzinfo=UTC)
SERIES_START = datetime(2025, 1, 1, tzinfo=UTC)
SERIES_END = datetime(2026, 1, 1, tzinfo=UTC)


def _read_ops_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return Shop(spark, source_dir)["ops_log"]


def run_log_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the run reports into a run table in two batches, older half first, and return the table's rows."""
    reports_df = operations.run_reports(_read_ops_log(spark, source_dir))
    (median_micros,) = reports_df.selectExpr(
        "coalesce(percentile_approx(unix_micros(logged_at), 0.5), 0)"
    ).first()
    is_older_half = F.col("logged_at") <= F.timestamp_micros(F.lit(median_micros))
    table = run_table(spark, new_scratch_path(spark, "runs"))
    for batch_df in (
        reports_df.filter(is_older_half),
        reports_df.filter(~is_older_half),
    ):
        merge_run_reports(table, batch_df)
    return table.read()


def new_orders_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each run, count the orders created since the previous successful run started."""
    shop = Shop(spark, source_dir)
    return operations.new_orders_per_run(shop["ops_log"], shop["shop_orders"])


def run_health(
    spark: SparkSession, source_dir: str, now: datetime = CHECKED_AT
) -> DataFrame:
    """Return the latest run's status, the recent success rate and warehouse freshness."""
    return operations.run_health(_read_ops_log(spark, source_dir), now)


def training_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether the warehouse is ready for training, and the baseline error a new model must match."""
    star = SourceStar.open(spark, source_dir)
    return operations.evaluate_training_gate(star.shop["ops_log"], star.sales())


def model_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the production model's latest drift and error, alert levels, recommended action and last promotion."""
    return operations.model_health(_read_ops_log(spark, source_dir))


def recent_retrains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 50 most recent retraining decisions."""
    return operations.get_recent_retrains(_read_ops_log(spark, source_dir))


def metric_series(
    spark: SparkSession,
    source_dir: str,
    start: datetime = SERIES_START,
    end: datetime = SERIES_END,
) -> DataFrame:
    """Return time series of model error, drift and rows processed per run."""
    return operations.metric_series(_read_ops_log(spark, source_dir), start, end)
