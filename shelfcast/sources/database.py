"""Copy the source tables from the shop's database over JDBC."""

from collections.abc import Mapping
from itertools import pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import map_concurrently
from shelfcast.sources.schemas import SOURCE_TABLES, id_column
from shelfcast.sources.shop import Shop, conform_to_schema


def uuid_range_predicates(column: str, n_ranges: int) -> list[str]:
    """Return SQL predicates that split a UUID column into equal ranges. Every value matches exactly one."""
    bounds = [f"'{UUID(int=2**128 * i // n_ranges)}'" for i in range(1, n_ranges)]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    n_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a source table in `n_partitions` id ranges and cast it to its declared schema.

    shop_orders is named `orders` in the database. Set the database schema in the URL or the connection `properties`.
    """
    predicates = uuid_range_predicates(id_column(table), n_partitions)
    df = spark.read.jdbc(
        url,
        table.removeprefix("shop_"),
        predicates=predicates,
        properties=dict(properties or {}),
    )
    return conform_to_schema(df, table)


def copy_database(
    spark: SparkSession,
    url: str,
    folder: str,
    n_partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> Shop:
    """Copy the ten source tables into a new source folder. The copies do not form a consistent snapshot."""

    def copy_table(table: str) -> None:
        read_table(spark, url, table, n_partitions, properties).write.parquet(
            f"{folder}/{table}.parquet"
        )

    map_concurrently(spark, copy_table, SOURCE_TABLES)
    return Shop(spark, folder)
