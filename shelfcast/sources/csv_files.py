"""CSV reading that splits files across tasks wherever their content allows.

Spark can split a file across tasks only if every line is a record. If a quoted field may contain a line break,
tasks cannot find record boundaries, and the file must be read whole in multiLine mode. A parallel scan therefore
checks every line for unmatched quotes first, and only the files that contain them are read in multiLine mode.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    # Use a sentinel that never occurs in the data, so unquoted empty fields are null but quoted ones stay empty.
    "nullValue": "\0null\0",
}
# Matches a quoted field that opens and closes on one line, with embedded quotes escaped by doubling.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


def _file_path_column() -> Column:
    return F.col("_metadata.file_path")


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_OPTIONS, multiLine=True).csv(path).columns


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return files that may contain multiline records. To be safe, a stray quote in an unquoted field also counts."""
    unmatched_quote_count = F.regexp_count(
        F.regexp_replace("value", _QUOTED_FIELD_PATTERN, ""), F.lit('"')
    )
    lines = spark.read.text(path).filter(
        F.col("value").contains('"') & (unmatched_quote_count > 0)
    )
    return [
        file_path
        for (file_path,) in lines.select(_file_path_column()).distinct().collect()
    ]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline_files: Collection[str]
) -> DataFrame:
    """Read a CSV file or directory with headers. `multiline_files` comes from `find_multiline_files`."""

    def read(whole: bool) -> DataFrame:
        return spark.read.options(**_OPTIONS, multiLine=whole).csv(path, schema)

    if not multiline_files:
        return read(whole=False)
    # A filter on the path alone is pushed down to the file listing, so each file is opened by only one reader.
    is_multiline = _file_path_column().isin(list(multiline_files))
    return (
        read(whole=False)
        .filter(~is_multiline)
        .union(read(whole=True).filter(is_multiline))
    )
