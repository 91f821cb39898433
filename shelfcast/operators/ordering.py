"""Running totals, row numbers and ranks over groups of any size.

A window function sorts each group in a single task. These operators count the rows first and, if there
are too many for one task, range-partition them into consecutive slices. Each slice is accumulated
independently and then offset by the total of the preceding slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_SLICE = 200_000


def _materialize_and_count_slices(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return materialized_df, math.ceil(metrics["n_rows"] / ROWS_PER_SLICE)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add running sums and group totals within each group of `keys`.

    `sums` and `totals` map output columns to source columns, which must not contain nulls. Running sums
    include the current row, so `order_by` must have no ties within a group. Set `small_groups` to skip
    the row count when group sizes are known to be bounded.
    """
    totals = totals or {}
    if not small_groups:
        df, n_slices = _materialize_and_count_slices(df)
        if n_slices > 1:
            return _accumulate_in_slices(df, n_slices, keys, order_by, sums, totals)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(source).over(running_window).alias(name)
            for name, source in sums.items()
        ),
        *(
            F.sum(source).over(total_window).alias(name)
            for name, source in totals.items()
        ),
    )


def _accumulate_in_slices(
    df: DataFrame,
    n_slices: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to give both consumers the same partitioning.
    slice_key = F.struct(*keys, F.spark_partition_id().alias("_number"))
    sliced_df = materialize(
        df.repartitionByRange(n_slices, *keys, *order_by).withColumn(
            "_slice", slice_key
        )
    )

    slice_totals_df = sliced_df.groupBy("_slice").agg(
        *(F.sum(source).alias(name) for name, source in {**sums, **totals}.items())
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._number"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = slice_totals_df.select(
        "_slice",
        F.struct(
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in sums
            )
        ).alias("_carried"),
        *(F.sum(name).over(total_window).alias(name) for name in totals),
    )

    partial_sums_df = with_running_totals(
        sliced_df, ["_slice"], order_by, sums, small_groups=True
    )
    return partial_sums_df.join(offsets_df, "_slice").select(
        *df.columns,
        *((F.col(name) + F.col(f"_carried.{name}")).alias(name) for name in sums),
        *totals,
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(
        df.withColumn("_one", F.lit(1)), keys, order_by, {name: "_one"}
    ).drop("_one")


def with_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Rank all rows by descending `value`, which must not be null. Ties share a rank."""
    df, n_slices = _materialize_and_count_slices(df)
    if n_slices <= 1:
        return df.withColumn(
            name, F.rank().over(Window.orderBy(F.desc(value))).cast("long")
        )
    value_counts_df = df.groupBy(value).agg(F.count("*").alias("tied"))
    cumulative_df = with_running_totals(
        value_counts_df, [], [F.desc(value)], {"at_or_above": "tied"}
    )
    ranked_df = df.join(
        cumulative_df.selectExpr(value, f"at_or_above - tied + 1 AS {name}"), value
    )
    return ranked_df.select(*df.columns, name)
