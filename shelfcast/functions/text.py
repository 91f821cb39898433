"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 hash of a natural key, so fact tables can derive the key without a dimension lookup."""
    return F.md5(natural_key)


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules. Plain `lower` depends on the executor's JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
