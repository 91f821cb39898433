"""Foreign key checks that avoid shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.merging import is_broadcastable
from shelfcast.operators.packed_text import apply_on_packed
from shelfcast.sources.scratch import materialize_with_metrics

# Caps the broadcast size. With more missing or duplicate parent keys than this, a regular join is used.
MAX_BROADCAST_KEYS = 1_000_000


def with_parent_count(
    df: DataFrame, parents: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Add the number of rows in `parents` that match each row's key. Null keys get a count of 0.

    Nearly every key has exactly one parent. Unless `parents` is small enough to broadcast, the keys with zero or
    multiple parents are computed eagerly by aggregating only the key columns, and only those are joined to `df`.
    """
    parent_keys = parents.select(key, F.lit(1).alias(count_column))

    def sum_by_key(keys_df: DataFrame) -> DataFrame:
        return keys_df.groupBy(key).agg(
            F.sum(count_column).cast("int").alias(count_column)
        )

    if is_broadcastable(parents.select(key)):
        return df.join(F.broadcast(sum_by_key(parent_keys)), key, "left").fillna(
            0, count_column
        )
    all_keys = parent_keys.union(df.select(key, F.lit(0))).dropna()
    invalid_keys = apply_on_packed(
        all_keys, lambda packed: sum_by_key(packed).filter(F.col(count_column) != 1)
    )
    invalid_keys, metrics = materialize_with_metrics(invalid_keys, n_keys=F.count("*"))
    if metrics.get("n_keys", 0) <= MAX_BROADCAST_KEYS:
        invalid_keys = F.broadcast(invalid_keys)
    default_count = F.isnotnull(key).cast("int")
    return df.join(invalid_keys, key, "left").withColumn(
        count_column, F.coalesce(count_column, default_count)
    )
