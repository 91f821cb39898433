"""Append-only tables partitioned by month, with a shared secondary index for lookups by id.

Ids are random, so partitioning by time alone cannot prune id lookups. The index is a narrow bucketed table that
maps each id's hash to the date keys of its rows. An id missing from the index is new and requires no table scan.
For other ids, reads are pruned to the month partitions and row groups that contain their dates.

Index entries are written before their rows. An interrupted job, like a hash collision, can therefore only cause
false positives in the index, and the tables remain the source of truth.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_key, to_utc_date
from shelfcast.operators.frames import union_all
from shelfcast.operators.merging import (
    prefilter_unless_broadcastable,
    select_matching_rows,
    select_new_rows,
)
from shelfcast.session import run_concurrently, map_concurrently
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.scratch import materialize, materialize_with_metrics
from shelfcast.sources.table import Table

INDEX_DATE_COLUMN = "filed_on"
# Sentinel date key for rows with a null timestamp.
UNKNOWN_DATE_KEY = 19700101
_COMPLETE_STATE = {"complete": True}


def filed_on(timestamp_column: str) -> Column:
    """Derive the YYYYMMDD date key column, required by every indexed table, from a timestamp."""
    return F.coalesce(
        date_key(to_utc_date(timestamp_column)), F.lit(UNKNOWN_DATE_KEY)
    ).alias(INDEX_DATE_COLUMN)


def read_days(table: Table, date_keys: Collection[int]) -> DataFrame:
    """Read the rows for the given YYYYMMDD date keys from a table partitioned by month."""
    df = table.read({day // 100 for day in date_keys})
    return (
        df.filter(f"{table.date_key} IN ({', '.join(map(str, date_keys))})")
        if date_keys
        else df
    )


class IndexedTables:
    """Tables that share a folder and an index.

    `ids` maps each table to its indexed columns, the first of which is its primary key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ids: Mapping[str, Sequence[str]]
    ):
        self.spark = spark
        self.tables = {
            name: Table(spark, f"{folder}/{name}", columns[:1], INDEX_DATE_COLUMN)
            for name, columns in ids.items()
        }
        self.index = BucketedTable(
            spark,
            f"{folder}/index",
            f"id_hash long, table_name string, {INDEX_DATE_COLUMN} int",
            lambda df: df.distinct(),
        )
        self._ids = ids

    def seed(
        self, dfs: Mapping[str, DataFrame], count_rows: Callable[[str], int]
    ) -> None:
        """Run the initial load and build the index, unless already done. `count_rows` is used to size the index."""
        if self.index.progress() == _COMPLETE_STATE:
            return
        writes = [
            partial(self.tables[name].replace, dfs[name])
            for name in dfs
            if not self.tables[name].exists()
        ]
        run_concurrently(self.spark, *writes)
        # Index the stored data to avoid recomputing `dfs` and to include anything written by an earlier run.
        stored_dfs = {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }
        n_entries = sum(
            map_concurrently(
                self.spark, lambda name: count_rows(name) * len(self._ids[name]), dfs
            )
        )
        self.index.replace(self._entries(stored_dfs), n_entries)
        self.index.record(_COMPLETE_STATE)

    def insert_new(self, dfs: Mapping[str, DataFrame]) -> None:
        """Insert into each table the rows with a new primary key. Keys must be unique within each DataFrame."""
        if self.index.progress() != _COMPLETE_STATE:
            raise FileNotFoundError(
                f"The index at {self.index.path} is not complete; seed the tables first"
            )
        entries, metrics = materialize_with_metrics(
            self._entries(dfs), n_entries=F.count("*")
        )
        existing_entries = self.index.lookup(entries)
        n_entries = metrics.get("n_entries", 0)
        date_keys, _ = run_concurrently(
            self.spark,
            partial(_collect_date_keys, existing_entries),
            partial(self.index.append, entries, n_entries, _COMPLETE_STATE),
        )

        def append_new_rows(name: str) -> None:
            table = self.tables[name]
            may_have_duplicates = name in date_keys and table.exists()
            table.append(
                select_new_rows(dfs[name], read_days(table, date_keys[name]), table.key)
                if may_have_duplicates
                else dfs[name]
            )

        map_concurrently(self.spark, append_new_rows, dfs)

    def near(self, ids: DataFrame) -> dict[str, DataFrame]:
        """Return candidate rows for the single-column DataFrame `ids` from each table that indexes that column.

        The result includes every match and may include false positives. No stored rows have been shuffled yet,
        so the caller can still filter or count them in the scan stage.
        """
        (column,) = ids.columns
        date_keys = _collect_date_keys(
            self.index.lookup(ids.select(F.xxhash64(column).alias("id_hash")))
        )
        return {
            name: prefilter_unless_broadcastable(
                read_days(self.tables[name], date_keys.get(name, ())), ids, [column]
            )
            for name, indexed_columns in self._ids.items()
            if column in indexed_columns
        }

    def fetch(self, ids: DataFrame) -> dict[str, DataFrame]:
        """Return the rows matching `ids` by table. Like `near`, but without false positives."""
        ids = materialize(ids.distinct())
        return {
            name: select_matching_rows(df, ids, ids.columns).select(df.columns)
            for name, df in self.near(ids).items()
        }

    def _entries(self, dfs: Mapping[str, DataFrame]) -> DataFrame:
        def build_column_entries(name: str, column: str) -> DataFrame:
            entries = dfs[name].select(
                F.xxhash64(column).alias("id_hash"),
                F.lit(name).alias("table_name"),
                INDEX_DATE_COLUMN,
            )
            # Duplicate entries are harmless, so deduplication is only worth a shuffle for non-unique columns.
            return entries if column in self.tables[name].key else entries.distinct()

        return union_all(
            build_column_entries(name, column)
            for name in dfs
            for column in self._ids[name]
        )


def _collect_date_keys(entries: DataFrame) -> dict[str, list[int]]:
    """Collect the distinct date keys per table. The result size is bounded by the number of dates, not of ids."""
    return dict(
        entries.groupBy("table_name").agg(F.collect_set(INDEX_DATE_COLUMN)).collect()
    )
