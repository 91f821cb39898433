"""Read the raw order feed from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.operators.merging import select_new_rows
from shelfcast.sources.schemas import ORDER_FEED_SCHEMA, STRING
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table

_SCHEMA_WITH_RAW_LINE = StructType(
    [*ORDER_FEED_SCHEMA, StructField("raw_line", STRING)]
)


def read_order_files(spark: SparkSession, path: str, quarantine: Table) -> DataFrame:
    """Read records with the order feed schema. Corrupt records are appended to `quarantine` unless already there."""
    raw_df = spark.read.option("timeZone", "UTC").json(
        path,
        _SCHEMA_WITH_RAW_LINE,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_line",
    )
    # Spark parses only the columns a query uses. Parse them all once so each record is consistently valid or corrupt.
    parsed_df = materialize(raw_df.withColumn("file", F.col("_metadata.file_path")))
    corrupt_df = parsed_df.filter("raw_line IS NOT NULL").select("file", "raw_line")
    quarantine.append(
        select_new_rows(corrupt_df, quarantine.read(), corrupt_df.columns)
        if quarantine.exists()
        else corrupt_df
    )
    return parsed_df.filter("raw_line IS NULL").drop("file", "raw_line")
