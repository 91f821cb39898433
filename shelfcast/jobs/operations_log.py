"""Convert this library's own job logs to the operations log schema.

This lets the health reports and the retraining gate run on them just as they do on an imported log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.jobs.monitoring import MonitoringLogs
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.ml.registry import ModelRegistry
from shelfcast.operators.frames import create_literal_df, union_all
from shelfcast.sources.schemas import OPS_LOG_SCHEMA


def build_operations_log(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Union the warehouse runs, model monitoring metrics and retraining decisions into one log."""
    spark = warehouse.spark
    sources_by_kind = {
        "run": (warehouse.runs, ["run_at AS logged_at"]),
        "metric": (
            MonitoringLogs(spark, warehouse.monitoring_dir).metrics,
            ["measured_at AS logged_at"],
        ),
        "retrain": (
            ModelRegistry(spark, model_dir).retrain_log,
            ["decided_at AS logged_at", "decision = 'promoted' AS promoted"],
        ),
    }
    source_dfs = [
        table.read().selectExpr("*", f"'{kind}' AS kind", *derived_exprs)
        for kind, (table, derived_exprs) in sources_by_kind.items()
        if table.exists()
    ]
    log_df = union_all(
        [create_literal_df(spark, [], OPS_LOG_SCHEMA.toDDL()), *source_dfs]
    )
    return log_df.withColumn(
        "log_id", F.xxhash64("kind", "logged_at", "run_id")
    ).select(OPS_LOG_SCHEMA.names)
