"""Partitioning and materialization helpers that keep any single task from holding a whole table or group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize, new_scratch_path

TILE_COLUMNS = ["low_block", "high_block"]
_REPEAT_CHUNK_SIZE = 100_000


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write `df` as Parquet to the shared scratch directory and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics when it
    decides whether to broadcast.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_uncompressed(df: DataFrame) -> DataFrame:
    """Call `stored` without compression, which could make a large table of ids look small enough to broadcast."""
    return stored(df, "keys", compression="none")


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files, which Spark would otherwise keep until garbage collection."""
    result = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return result


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column | str
) -> DataFrame:
    """Add one column per keyword argument, holding the sum of that amount over all preceding rows in `order_by`.

    Rows are range-partitioned, and each partition is offset by the total of the partitions before it.
    `df` is scanned twice, once to sample the range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in amounts
        )
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        (
            F.col(f"_carried.{name}") + F.zeroifnull(F.sum(amount).over(preceding_rows))
        ).alias(name)
        for name, amount in amounts.items()
    )
    # Safe to broadcast: there is only one row per shuffle partition.
    partition_offsets = F.broadcast(
        partition_totals.select("_slice", preceding_totals.alias("_carried"))
    )
    return partitioned.join(partition_offsets, "_slice").select(
        *df.columns, *prefix_sums
    )


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, adding a 0-based `index_col`. Exploding in two steps keeps the arrays small."""
    chunk_starts = F.when(
        count > 0, F.sequence(F.lit(0), count - 1, F.lit(_REPEAT_CHUNK_SIZE))
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + _REPEAT_CHUNK_SIZE, count) - 1
    )
    return (
        df.withColumn("_first", F.explode(chunk_starts))
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )


def replicate_to_tiles(
    members: DataFrame, block: Column, partners: Column
) -> DataFrame:
    """Replicate each group member to the tiles that pair its `block` with each of the first `partners` blocks.

    A tile, keyed by `TILE_COLUMNS`, is one task's share of the pairwise comparisons within a group.
    """
    replicated = members.withColumn("block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    tile_keys = {
        "low_block": F.least("block", "_other"),
        "high_block": F.greatest("block", "_other"),
    }
    return replicated.withColumns(tile_keys).drop("_other")


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's two blocks and a boolean mask that selects each pair of distinct `id`s once."""
    block_ids = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    left = tile.filter(block_ids == low_block)
    right = tile.filter(block_ids == high_block)
    compare = np.less if low_block == high_block else np.not_equal
    return left, right, compare.outer(left["id"].to_numpy(), right["id"].to_numpy())
