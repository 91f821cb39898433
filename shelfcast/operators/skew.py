"""Salted join for data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000
# Caps the broadcast size. A key outside the top 10,000 holds under 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


def join_with_group_size(
    details: DataFrame, headers: DataFrame, key: str, detail_id: str, size_column: str
) -> DataFrame:
    """Join detail rows to their header, adding the number of detail rows that share the key.

    Hot keys are identified first with an aggregation. Their detail rows are salted by a hash of
    `detail_id`, and their header is replicated for each salt value. All other keys have few enough
    rows to count with a window function, which reuses the join's shuffle.
    """
    hot_keys = F.broadcast(
        details.groupBy(key)
        .agg(F.count("*").alias("hot_size"))
        .filter(F.col("hot_size") > ROWS_PER_SALT)
        .orderBy(F.desc("hot_size"), key)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = f"coalesce(ceil(hot_size / {ROWS_PER_SALT}), 1)"
    salted_details = (
        details.join(hot_keys, key, "left")
        .withColumn("salt", F.expr(f"pmod(xxhash64({detail_id}), {n_salts})"))
        .withColumn(
            size_column,
            F.expr(f"coalesce(hot_size, count(*) OVER (PARTITION BY {key}, salt))"),
        )
    )
    salted_headers = headers.join(hot_keys, key, "left").withColumn(
        "salt", F.expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return (
        salted_details.drop("hot_size")
        .join(salted_headers.drop("hot_size"), [key, "salt"])
        .drop("salt")
    )
