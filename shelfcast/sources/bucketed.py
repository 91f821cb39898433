"""Spark bucketed tables for state that batches look up by key.

Small key sets use bucket pruning. Larger ones are repartitioned to match the buckets, so the table itself is not
shuffled. Either way, shuffle volume depends on the batch size and not on the stored history.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.packed_text import apply_on_packed
from shelfcast.sources.files import (
    PARQUET_CODEC,
    CommitLog,
    qualify_path,
    list_subfolders,
)

ROWS_PER_BUCKET = 8_000_000
MIN_BUCKETS, MAX_BUCKETS = 16, 65_536
# Each append adds a file to every bucket it touches. Compact after a day of appends at ten-minute intervals.
MAX_APPENDS = 144
# Spark prunes buckets only for literal keys in the plan. This limits how many keys are collected to the driver.
MAX_LISTED_KEYS = 10_000
_LAYOUT = "_layout"
_BUCKET = "_bucket"


class BucketedTable:
    """An appendable, single-writer table with the schema `columns`, bucketed and sorted by its first column.

    Keys must not be heavily skewed. A write is committed together with its `progress`, and only once it is complete.
    `merge` is applied to reduce the rows whenever the files are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = str(path)
        self._columns, self._merge = columns, merge
        self._names = StructType.fromDDL(columns).names
        self.key = self._names[0]
        self._layouts = CommitLog(spark, f"{path}/{_LAYOUT}")

    def exists(self) -> bool:
        return self._layouts.latest() is not None

    def progress(self) -> dict | None:
        return (self._layouts.latest() or {}).get("progress")

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, or an empty DataFrame if nothing has been written."""
        layout = self._layouts.latest()
        if layout is None:
            return create_literal_df(self.spark, [], self._columns)
        with self._in_catalog(layout) as table_name:
            return (
                self.spark.table(table_name)
                .filter(F.col("write_id").isin(layout["writes"]))
                .drop("write_id")
            )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the same-named column of `keys_df`, which may be evaluated twice."""
        layout = self._layouts.latest()
        if layout is None:
            return self.read()
        # At four keys per bucket, pruning skips almost no buckets.
        max_literal_keys = min(4 * layout["buckets"], MAX_LISTED_KEYS)
        collected_keys = [
            key for (key,) in keys_df.select(self.key).take(max_literal_keys + 1)
        ]
        if len(collected_keys) <= max_literal_keys:
            return self.read().filter(F.col(self.key).isin(collected_keys))
        partitioned_keys_df = (
            keys_df.select(self.key).distinct().repartition(layout["buckets"], self.key)
        )
        return self.read().join(
            partitioned_keys_df.hint("shuffle_hash"), self.key, "left_semi"
        )

    def replace(self, df: DataFrame, n_rows: int, progress: dict | None = None) -> None:
        """Overwrite the table. The estimated row count `n_rows` determines the number of buckets."""
        n_buckets = min(max(n_rows // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
        self._write(
            df,
            {"folder": f"data-{uuid4().hex}", "buckets": n_buckets, "writes": []},
            n_rows,
            progress,
        )

    def append(self, df: DataFrame, n_rows: int, progress: dict | None = None) -> None:
        """Append about `n_rows` rows. Existing rows are rewritten only when compaction or rebucketing is needed."""
        layout = self._layouts.latest()
        if layout is None:
            return self.replace(df, n_rows, progress)
        n_rows += layout["n_rows"]
        needs_rebucketing = 2 * layout["buckets"] <= min(
            n_rows // ROWS_PER_BUCKET, MAX_BUCKETS
        )
        if needs_rebucketing or len(layout["writes"]) > MAX_APPENDS:
            return self.replace(
                self._merge(self.read().union(df.select(self._names))), n_rows, progress
            )
        self._write(df, layout, n_rows, progress)

    def record(self, progress: dict | None) -> None:
        """Commit new progress metadata without changing the data."""
        self._layouts.record(self._layouts.latest() | {"progress": progress})

    def _write(
        self, df: DataFrame, layout: dict, n_rows: int, progress: dict | None
    ) -> None:
        write_id = uuid4().hex
        # Compute the bucket ID from the key in its stored form, before packing, so each task still writes one file.
        with_bucket_df = df.select(
            *self._names,
            F.pmod(F.hash(self.key), F.lit(layout["buckets"])).alias(_BUCKET),
        )
        partitioned_df = apply_on_packed(
            with_bucket_df,
            lambda packed_df: packed_df.repartitionById(layout["buckets"], _BUCKET),
        ).drop(_BUCKET)
        with self._in_catalog(layout) as table_name:
            partitioned_df.withColumn("write_id", F.lit(write_id)).write.insertInto(
                table_name
            )
        self._layouts.record(
            layout
            | {
                "writes": [*layout["writes"], write_id],
                "n_rows": n_rows,
                "progress": progress,
            }
        )

    @contextmanager
    def _in_catalog(self, layout: dict) -> Iterator[str]:
        """Temporarily register an external table: Spark bucketing needs a catalog entry, but not a metastore."""
        table_name = f"shelfcast_{uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self._columns}, write_id string) USING parquet
            OPTIONS (compression '{PARQUET_CODEC}')
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {layout["buckets"]} BUCKETS LOCATION :folder""",
            args={
                "folder": qualify_path(self.spark, f"{self.path}/{layout['folder']}")
            },
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def find_stale_bucket_dirs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the superseded data directories of all bucketed tables at or below `folder`."""
    subdirs = list_subfolders(spark, folder)
    if _LAYOUT not in subdirs:
        for subdir in subdirs:
            yield from find_stale_bucket_dirs(spark, f"{folder}/{subdir}")
        return
    active_dirs = _LAYOUT, (CommitLog(spark, f"{folder}/{_LAYOUT}").latest() or {}).get(
        "folder"
    )
    yield from (f"{folder}/{subdir}" for subdir in subdirs if subdir not in active_dirs)
