"""Checkpoint intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.session import map_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return spark.sparkContext.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/shelfcast-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to avoid recomputing a result that is read more than once."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize one or more named DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(dfs, map_concurrently(spark, materialize, dfs.values()), strict=True)
    )


def materialize_with_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the aggregate metrics in `figures` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    )
    return materialized_df, observation.get
