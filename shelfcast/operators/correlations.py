"""Pairwise Pearson correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Correlations up to this magnitude are treated as floating-point noise and reported as zero.
NOISE_TOLERANCE = 1e-8


def compute_correlations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return (scope, `key`, column_a, column_b, n_rows, correlation) per key, and overall with scope 'global'.

    The columns must not contain nulls. The correlation is null if either column is constant. The input is scanned
    once and partially aggregated into running moments before the shuffle, which is numerically stable for large means.
    """
    pairs = [
        f"'{a}', '{b}', double({a}), double({b})"
        for a, b in combinations(sorted(columns), 2)
    ]
    pairs_df = df.selectExpr(
        key, f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, column_b, a, b)"
    )
    pair_columns = ["column_a", "column_b"]
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    stats_df = pairs_df.groupingSets(
        [[key, *pair_columns], pair_columns], key, *pair_columns
    ).agg(
        F.expr(f"if(grouping({key}) = 0, '{key}', 'global') AS scope"),
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"if({has_variance}, covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL) AS r"
        ),
    )
    clamped_expr = f"CASE WHEN abs(r) <= {NOISE_TOLERANCE} THEN 0 WHEN abs(r) > 1 THEN sign(r) ELSE r END AS correlation"
    return stats_df.selectExpr("scope", key, *pair_columns, "n_rows", clamped_expr)
