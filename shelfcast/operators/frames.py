"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.dates import Period


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or log entries. Using Arrow keeps Python workers out of the plan."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_date_range_df(spark: SparkSession, period: Period) -> DataFrame:
    """Create a DataFrame with a `date` column and one row per day in the period."""
    offsets_df = spark.range(period.days, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("date")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    data_type: str,
) -> DataFrame:
    """Unpivot to long format: one row (`id_columns`, column_name, value) per input row and value column.

    Unlike `unpivot`, this preserves the partitioning, so grouping by an ID column needs no extra shuffle.
    """
    pairs = ", ".join(
        f"'{name}', CAST(`{name}` AS {data_type})" for name in value_columns
    )
    return df.selectExpr(
        *id_columns, f"stack({len(value_columns)}, {pairs}) AS (column_name, value)"
    )


def count_rows_by_table(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return one row (`label`, row_count) per table, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(label), F.expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_groups: int) -> DataFrame:
    """Repartition by `keys` into `n_groups` partitions, capped at the session's shuffle partition count.

    Use before a step that multiplies rows, where Spark would otherwise coalesce the small input partitions.
    """
    n_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_groups
    )
    return df.repartition(max(n_partitions, 1), *keys)
