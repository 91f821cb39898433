"""Exact distances between the distributions of a reference sample and a current sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_running_totals


def value_counts(samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate (`keys`, value, is_current) rows into (`keys`, value, in_reference, in_current) counts.

    Both distances need only these counts, so a frequent value costs no more than a rare one.
    """
    return samples_df.groupBy(*keys, "value").agg(
        F.expr("count_if(NOT is_current) AS in_reference"),
        F.expr("count_if(is_current) AS in_current"),
    )


def ks_distance(
    counts_df: DataFrame, keys: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov distance `ks_d` per group, with both samples' sizes and means.

    `counts_df` comes from `value_counts` and must have no null values. `ks_d` is null if either sample is empty.
    """
    cumulative_df = with_running_totals(
        counts_df,
        keys,
        ["value"],
        sums={"reference_so_far": "in_reference", "current_so_far": "in_current"},
        totals={"reference_size": "in_reference", "current_size": "in_current"},
        small_groups=small_groups,
    )
    cdf_diff = "abs(try_divide(reference_so_far, reference_size) - try_divide(current_so_far, current_size))"
    return cumulative_df.groupBy(*keys).agg(
        F.expr("sum(in_reference) AS n_reference"),
        F.expr("sum(in_current) AS n_current"),
        F.expr(
            "try_divide(sum(value * in_reference), sum(in_reference)) AS reference_mean"
        ),
        F.expr("try_divide(sum(value * in_current), sum(in_current)) AS current_mean"),
        F.expr(f"max({cdf_diff}) AS ks_d"),
    )


def js_distance(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the base-2 Jensen-Shannon distance `js_d` per group, from 0 to 1, with both samples' sizes.

    `counts_df` comes from `value_counts`, must have no null keys, and is read twice. `js_d` is null if
    either sample is empty.
    """
    sizes_df = counts_df.groupBy(*keys).agg(
        F.expr("sum(in_reference) AS n_reference"),
        F.expr("sum(in_current) AS n_current"),
    )
    probabilities_df = counts_df.join(sizes_df, list(keys)).selectExpr(
        "*",
        "try_divide(in_reference, n_reference) AS p",
        "try_divide(in_current, n_current) AS q",
    )
    divergence = "(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2"
    return (
        probabilities_df.groupBy(*keys, "n_reference", "n_current")
        .agg(F.expr(f"sum({divergence}) AS divergence"))
        .selectExpr(
            "* EXCEPT (divergence)",
            "if(divergence IS NULL, NULL, sqrt(least(greatest(divergence, 0), 1))) AS js_d",
        )
    )
