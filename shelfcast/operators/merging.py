"""Operators for deduplicating by key and for matching or upserting a batch against a target table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this size (Spark's file-based estimate), joining a table directly is cheaper than prefiltering it.
SMALL_TABLE_BYTES = 64 * 1024**2

# The Bloom filter has at most 2^22 rows of two longs, regardless of batch size. Its false positive
# rate is 0.02% for a batch of 5 million keys and 1% for 20 million.
_FILTER_INDEX_BITS = 22
_BITS_PER_KEY = 4


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Use an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    value_columns = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("chosen")
    )
    return deduplicated_df.selectExpr(
        *(name if name in key else f"chosen.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the `order_by` columns."""
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to the `order_by` columns."""
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(df)
        <= df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )


def _apply_bloom_filter(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Return the rows that match ("left_semi") or do not match ("left_anti") a Bloom filter of the batch's keys."""
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _FILTER_INDEX_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter_df = batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return target_df.join(
        F.broadcast(bloom_filter_df),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def prefilter_by_keys(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows whose key is in the batch, as input to an exact join.

    A large table is pruned with a Bloom filter of the batch's keys, so it is fully scanned but very
    little of it is shuffled.
    """
    return (
        target_df
        if _estimate_size_bytes(target_df) <= SMALL_TABLE_BYTES
        else _apply_bloom_filter(target_df, batch, key, "left_semi")
    )


def prefilter_unless_broadcastable(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like `prefilter_by_keys`, for joins run on every batch: only a broadcastable table can skip the filter."""
    if is_broadcastable(target_df):
        return prefilter_by_keys(target_df, batch, key)
    return _apply_bloom_filter(target_df, batch, key, "left_semi")


def select_matching_rows(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch. Batch keys should be unique.

    Deduplicating here would put an aggregate under the join and prevent Spark's skew join optimization.
    """
    return prefilter_by_keys(target_df, batch, key).join(
        batch.select(*key), list(key), "left_semi"
    )


def select_new_rows(
    batch: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet in the target."""
    return batch.join(
        prefilter_unless_broadcastable(target_df.select(*key), batch, key),
        list(key),
        "left_anti",
    )


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key is not in `right_df`, using null-safe equality.

    The keys are broadcast if `right_df` is small. Otherwise, only the rows that match a Bloom filter of
    those keys are shuffled.
    """
    keys_df = right_df.select(*key).alias("theirs")
    join_condition = [F.expr(f"mine.{name} <=> theirs.{name}") for name in key]
    if _estimate_size_bytes(right_df) <= SMALL_TABLE_BYTES:
        return left_df.alias("mine").join(
            F.broadcast(keys_df), join_condition, "left_anti"
        )
    unmatched_df, candidates_df = (
        _apply_bloom_filter(left_df, right_df, key, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.unionByName(
        candidates_df.alias("mine").join(keys_df, join_condition, "left_anti")
    )


def apply_updates(
    batch: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    updatable_columns: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert. For keys already in the target, only `updatable_columns` take the batch's values.

    A null in the batch overwrites an updatable column. Other columns keep their existing values, even if null.
    """
    immutable_columns = [
        name for name in batch.columns if name not in (*key, *updatable_columns)
    ]
    existing_df = prefilter_by_keys(target_df, batch, key).select(
        *key, F.struct(*immutable_columns).alias("before")
    )
    return batch.join(existing_df, list(key), "left").selectExpr(
        *(
            (
                f"if(before IS NULL, {name}, before.{name}) AS {name}"
                if name in immutable_columns
                else name
            )
            for name in batch.columns
        )
    )
