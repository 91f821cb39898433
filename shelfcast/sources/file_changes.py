"""Detect changes to source tables since a job's last run, using only file listings.

A watermark summarizes a set of files with three values: the file count, a checksum of their paths, sizes and
modification times, and the latest modification time. If the files up to that time still match the watermark, the
table has only been appended to, and the later files contain exactly its new rows. Any other change is treated as a
rewrite: a deleted file, an overwritten file, or a new file with an old timestamp. Late-arriving files and clock skew
therefore cause reprocessing, but no data loss.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import union_all
from shelfcast.operators.merging import select_matching_rows
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.shop import Shop

_INITIAL_WATERMARK = -1


class FileWatermark(NamedTuple):
    n_files: int
    checksum: int
    newest: int


class SourceChange(NamedTuple):
    """A table's new `rows`, or all its rows if it was `rewritten`. Commit `mark` with the output derived from them."""

    rows: DataFrame
    rewritten: bool
    mark: FileWatermark


def detect_source_changes(
    shop: Shop, watermarks: Mapping[str, Sequence[int] | None]
) -> dict[str, SourceChange]:
    """Return the change for each given table whose files no longer match its watermark.

    A table without a watermark is treated as rewritten. No files are opened, and only one row per table is
    collected to the driver.
    """
    if not watermarks:
        return {}
    previous = {
        table: FileWatermark(*watermark)
        for table, watermark in watermarks.items()
        if watermark
    }
    cutoffs = {
        table: previous[table].newest if table in previous else _INITIAL_WATERMARK
        for table in watermarks
    }
    changes = {}
    for table, at_cutoff, current in union_all(
        _summarize_files(shop, table, cutoffs[table]) for table in watermarks
    ).collect():
        watermark, rewritten = FileWatermark(*current), FileWatermark(
            *at_cutoff
        ) != previous.get(table)
        if watermark != previous.get(table):
            # Spark pushes file metadata filters down to the file listing, so pruned files are never opened.
            modified_at = F.unix_millis("_metadata.file_modification_time")
            df = shop[table].filter(modified_at <= watermark.newest)
            changes[table] = SourceChange(
                df if rewritten else df.filter(modified_at > cutoffs[table]),
                rewritten,
                watermark,
            )
    return changes


def _summarize_files(shop: Shop, table: str, cutoff: int) -> DataFrame:
    """Return one row with the table name, the watermark of its files up to `cutoff`, and that of all its files."""
    files = shop.spark.read.load(
        shop.path(table), "binaryFile", recursiveFileLookup=True
    )
    modified_at = F.unix_millis("modificationTime")

    def build_watermark(condition: Column) -> Column:
        return F.struct(
            F.count_if(condition),
            F.zeroifnull(
                F.bit_xor(F.when(condition, F.xxhash64("path", "length", modified_at)))
            ),
            F.coalesce(
                F.max(F.when(condition, modified_at)), F.lit(_INITIAL_WATERMARK)
            ),
        )

    return files.select(
        F.lit(table),
        build_watermark(modified_at <= cutoff),
        build_watermark(F.lit(True)),
    ).toDF("table", "earlier", "now")


class BucketedReplica:
    """A replica of selected source table columns, bucketed by the first one and synced from the table's files.

    A table that is not backed by its own Parquet files cannot be synced, so lookups fall back to a full scan.
    """

    def __init__(self, shop: Shop, table: str, columns: Sequence[str], folder: str):
        self._shop = shop
        self._table = table
        self._columns = list(columns)
        schema_ddl = ", ".join(map(" ".join, shop[table].select(self._columns).dtypes))
        self.buckets = BucketedTable(shop.spark, folder, schema_ddl)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the table's current rows whose key appears in the same-named column of `keys`."""
        if not self._shop.has_own_files(self._table):
            join_key = [self.buckets.key]
            return select_matching_rows(
                self._shop[self._table].select(self._columns),
                keys.select(join_key).distinct(),
                join_key,
            )
        watermark = (self.buckets.progress() or {}).get("files")
        for change in detect_source_changes(
            self._shop, {self._table: watermark}
        ).values():
            write = self.buckets.replace if change.rewritten else self.buckets.append
            write(change.rows, change.rows.count(), {"files": change.mark})
        return self.buckets.lookup(keys)
