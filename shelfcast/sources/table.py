"""Parquet tables with atomic commits, so interrupted or failed writes cannot corrupt them.

Plain Parquet supports neither atomic overwrite nor MERGE. Each write therefore goes to a new folder, and a
commit log entry then lists the folders that make up the table. Concurrent writers are not supported.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import month_from_key
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.merging import (
    last_per_key,
    select_new_rows,
    anti_join_null_safe,
)
from shelfcast.operators.packed_text import apply_on_packed
from shelfcast.sources.files import PARQUET_CODEC, CommitLog, list_subfolders

# Number of small writes that triggers compaction: one day's worth at two writes every ten minutes.
MAX_FOLDERS = 288
MONTH = "year_month"
_JOURNAL = "_journal"
_REVISION = "_revision"
_ROLES = ("folders", "revisions")


class Table:
    """A Parquet table backed by a commit log.

    `key` is the primary key used by `insert_new` and `upsert`. If `date_key` names a YYYYMMDD column, which
    must be immutable for each row, the table is partitioned by month. Each partition, identified as YYYYMM,
    can then be read, overwritten and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        date_key: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.date_key = date_key
        self._journal = CommitLog(spark, f"{path}/{_JOURNAL}")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given months. Later writes do not affect the returned DataFrame."""
        return self.read_with_month(months).drop(MONTH)

    def read_with_month(self, months: Collection[int] | None = None) -> DataFrame:
        state = self._state()
        if months is not None:
            state = self._keeping(state, lambda month: month in months)
        base_df = self._scan(
            state["folders"], StructType.fromJson(state["schema"]), months
        )
        if not state["revisions"]:
            return base_df
        revisions_df = self._scan(
            state["revisions"],
            StructType.fromJson(state["schema"]).add(_REVISION, "long"),
            months,
        )
        latest_df = (
            last_per_key(revisions_df, state["key"], [_REVISION])
            if state["upserts"] > 1
            else revisions_df
        )
        return anti_join_null_safe(base_df, revisions_df, state["key"]).unionByName(
            latest_df.drop(_REVISION), allowMissingColumns=True
        )

    def replace(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the table. `progress` tracks the input processed and is committed atomically with the data."""
        state = {
            "schema": df.schema.jsonValue(),
            "folders": self._write(df),
            "settled": 1,
        }
        self._journal.record(
            {**state, "revisions": [], "upserts": 0, "progress": progress}
        )

    def replace_months(self, df: DataFrame, months: Collection[int]) -> None:
        """Atomically overwrite the given month partitions with their rows in `df`. No others are read or written."""
        state = self._keeping(self._state_for(df), lambda month: month not in months)
        state["folders"] += self._write(
            df.filter(month_from_key(self.date_key).isin(list(months)))
        )
        self._journal.record(state)

    def progress(self) -> dict | None:
        return (self._journal.latest() or {}).get("progress")

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            return self.replace(df)
        state = self._state_for(df)
        self._commit({**state, "folders": state["folders"] + self._write(df)})

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. Keys must be unique within `df`."""
        self.append(select_new_rows(df, self.read(), self.key) if self.exists() else df)

    def upsert(self, df: DataFrame, progress: dict | None = None) -> None:
        """Insert or update rows by key. Keys must be unique within `df`.

        Uses merge-on-read: only the incoming rows are written, and `read` filters out the rows they supersede.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} needs a key to take upserts")
        if not self.exists():
            return self.replace(df, progress)
        state = self._state_for(df)
        state["revisions"] += self._write(
            df.withColumn(_REVISION, F.lit(state["upserts"]).cast("long"))
        )
        self._commit(
            {
                **state,
                "key": self.key,
                "upserts": state["upserts"] + 1,
                "progress": progress,
            }
        )

    def compact(self) -> None:
        """Rewrite the whole table, dropping superseded rows."""
        self.replace(self.read(), self.progress())

    def stale_folders(self) -> list[str]:
        """List folders left by superseded or failed writes. They can be deleted while no job is using the table."""
        state = self._journal.latest() or dict.fromkeys(_ROLES, ())
        in_use = {_JOURNAL, *state["folders"], *state["revisions"]}
        partition_roots = {
            folder.partition("/")[0]
            for folder in in_use
            if _parse_partition_month(folder)
        }
        partitions = (
            f"{root}/{partition}"
            for root in partition_roots
            for partition in list_subfolders(self.spark, f"{self.path}/{root}")
        )
        stale = (
            {*list_subfolders(self.spark, self.path), *partitions}
            - in_use
            - partition_roots
        )
        return [f"{self.path}/{folder}" for folder in sorted(stale)]

    def _state(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return {"upserts": len(state["revisions"]), **state}

    def _state_for(self, df: DataFrame) -> dict:
        state = self._state()
        stored_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(state["schema"])
        }
        if dict(df.dtypes) != stored_types:
            raise ValueError(
                f"The table at {self.path} holds {stored_types}, not {dict(df.dtypes)}"
            )
        return self._keeping(state, lambda _: True) if self.date_key else state

    def _keeping(self, state: dict, month_filter: Callable[[int], bool]) -> dict:
        """Return a copy of `state` with only the partition folders whose month passes `month_filter`."""
        if not self.date_key or not all(map(_parse_partition_month, state["folders"])):
            raise ValueError(
                f"The table at {self.path} is not stored by month; replace it whole"
            )
        return state | {
            role: [
                folder
                for folder in state[role]
                if month_filter(_parse_partition_month(folder))
            ]
            for role in _ROLES
        }

    def _commit(self, state: dict) -> None:
        """Commit an incremental write, then compact as little data as possible to limit the folder count."""
        self._journal.record(state)
        if self.date_key:
            folder_counts = Counter(
                map(_parse_partition_month, state["folders"] + state["revisions"])
            )
            if months_to_compact := [
                month for month, count in folder_counts.items() if count > MAX_FOLDERS
            ]:
                self.replace_months(self.read(months_to_compact), months_to_compact)
            return
        compacted = state["folders"][: state["settled"]]
        uncompacted = state["folders"][state["settled"] :]
        if len(uncompacted) + len(state["revisions"]) < MAX_FOLDERS:
            return
        if state["revisions"]:
            self.compact()
        else:
            compacted += self._write(
                self._scan(uncompacted, StructType.fromJson(state["schema"]))
            )
            self._journal.record(
                {**state, "folders": compacted, "settled": len(compacted)}
            )

    def _write(self, df: DataFrame) -> list[str]:
        if not self.date_key:
            folder = f"data-{uuid4().hex}"
            df.write.parquet(f"{self.path}/{folder}", compression=PARQUET_CODEC)
            return [folder]
        # Use a Hive-style partition name so that Spark can read the partitions of several writes in one scan.
        folder = f"write=w{uuid4().hex}"
        # Rebalancing splits large partitions and coalesces small ones. Sorting lets date filters skip row groups.
        partitioned_df = apply_on_packed(
            df.withColumn(MONTH, month_from_key(self.date_key)),
            lambda packed_df: packed_df.hint("rebalance", MONTH).sortWithinPartitions(
                MONTH, self.date_key
            ),
        )
        partitioned_df.write.parquet(
            f"{self.path}/{folder}", partitionBy=MONTH, compression=PARQUET_CODEC
        )
        return [
            f"{folder}/{partition}"
            for partition in list_subfolders(self.spark, f"{self.path}/{folder}")
        ]

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        months: Collection[int] | None = None,
    ) -> DataFrame:
        if not folders:
            return create_literal_df(
                self.spark,
                [],
                schema.toNullable().toDDL() + f", {MONTH} int" * bool(self.date_key),
            )
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not _parse_partition_month(folders[0]):
            return reader.parquet(*paths)
        df = reader.option("basePath", self.path).parquet(*paths)
        return (
            df.filter(F.col(MONTH).isin(list(months))) if months else df
        ).selectExpr(*schema.names, MONTH)


def _parse_partition_month(folder: str) -> int | None:
    month = folder.partition(f"/{MONTH}=")[2]
    return int(month) if month else None


def find_tables(spark: SparkSession, folder: str) -> Iterator[Table]:
    """Recursively yield every table at or below `folder`."""
    children = list_subfolders(spark, folder)
    if _JOURNAL in children:
        yield Table(spark, folder)
        return
    for child in children:
        yield from find_tables(spark, f"{folder}/{child}")
