"""Daily export of the warehouse to the data lake."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import utc_now
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators.frames import create_literal_df
from shelfcast.session import map_concurrently
from shelfcast.sources.files import (
    PARQUET_CODEC,
    CommitLog,
    OwnedFolder,
    exists,
    move,
    list_subfolders,
)

_INCOMING = "_incoming"
_REPLACED = "_replaced"
_SWITCHES = "_switches"


def export_to_lake(warehouse: Warehouse, lake_dir: str) -> DataFrame:
    """Write every table and view to `<layer>/<model>.parquet`, replacing its previous export.

    All models are first written to a staging directory and read back, so a failure during staging leaves the
    previous export intact. The commit takes multiple renames and is logged before the first. If it is interrupted,
    `commit_pending_export` or the next export completes it. The previous export is archived.

    Returns one row per model, with its row count and columns.
    """
    spark = warehouse.spark
    commit_pending_export(spark, lake_dir)
    staging_dir = OwnedFolder(
        spark, f"{lake_dir}/{_INCOMING}", f"{utc_now():%Y%m%dT%H%M%S}"
    )

    def export_model(entry: tuple[str, str]) -> tuple:
        layer, name = entry
        path = f"{layer}/{name}.parquet"
        warehouse.model(layer, name).write.parquet(
            f"{staging_dir.path}/{path}", compression=PARQUET_CODEC
        )
        exported_df = spark.read.parquet(f"{staging_dir.path}/{path}")
        return layer, name, path, exported_df.count(), sorted(exported_df.columns)

    try:
        exports = map_concurrently(spark, export_model, reversed(warehouse.contents()))
    except Exception:
        staging_dir.discard()
        raise
    pending_commit = {
        "export": staging_dir.name,
        "paths": [path for _, _, path, _, _ in exports],
    }
    CommitLog(spark, f"{lake_dir}/{_SWITCHES}").record(pending_commit)
    commit_pending_export(spark, lake_dir)
    staging_dir.discard()
    return create_literal_df(
        spark,
        exports,
        "layer string, model string, path string, row_count bigint, column_names array<string>",
    )


def commit_pending_export(spark: SparkSession, lake_dir: str) -> list[str]:
    """Move the pending export's remaining staged models into place and return their paths.

    Progress is inferred from each model's location, so this is safe to interrupt and retry at any point.
    """
    commit_log = CommitLog(spark, f"{lake_dir}/{_SWITCHES}")
    pending_commit = commit_log.latest()
    if not pending_commit:
        return []
    staging_dir, archive_dir = (
        f"{lake_dir}/{subdir}/{pending_commit['export']}"
        for subdir in (_INCOMING, _REPLACED)
    )
    pending_paths = [
        path
        for path in pending_commit["paths"]
        if exists(spark, f"{staging_dir}/{path}")
    ]
    for path in pending_paths:
        if exists(spark, f"{lake_dir}/{path}"):
            move(spark, f"{lake_dir}/{path}", f"{archive_dir}/{path}")
        move(spark, f"{staging_dir}/{path}", f"{lake_dir}/{path}")
    commit_log.record({})
    return pending_paths


def list_stale_exports(spark: SparkSession, lake_dir: str) -> list[str]:
    """List the directories of replaced and aborted exports. They are safe to delete when no export is running."""
    pending_export = (CommitLog(spark, f"{lake_dir}/{_SWITCHES}").latest() or {}).get(
        "export"
    )
    parent_dirs = (f"{lake_dir}/{name}" for name in (_INCOMING, _REPLACED))
    return [
        f"{parent}/{name}"
        for parent in parent_dirs
        for name in list_subfolders(spark, parent)
        if name != pending_export
    ]
