"""A column-name check that prevents PII from reaching models and external services."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Columns that identify a person directly or indirectly.
PII_COLUMNS = frozenset(
    {
        "address",
        "city",
        "customer_email",
        "customer_id",
        "customer_key",
        "customer_name",
        "email",
        "first_name",
        "ip_address",
        "last_name",
        "name",
        "order_id",
        "order_item_id",
        "phone",
        "tracking_number",
    }
)


class PersonalDataError(ValueError):
    def __init__(self, columns: list[str]):
        super().__init__(f"Personal data is not allowed here: {', '.join(columns)}")
        self.columns = columns


def _iter_field_paths(
    data_type: DataType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield (*parent_path, field.name)
            yield from _iter_field_paths(field.dataType, (*parent_path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, parent_path)
    elif isinstance(data_type, MapType):
        yield from _iter_field_paths(data_type.keyType, parent_path)
        yield from _iter_field_paths(data_type.valueType, parent_path)


def assert_no_pii(df: DataFrame, denylist: Collection[str] = PII_COLUMNS) -> DataFrame:
    """Return `df` unchanged, or raise if a column or nested field name is in `denylist` (case-insensitive)."""
    pii_fields = sorted(
        ".".join(path)
        for path in _iter_field_paths(df.schema)
        if path[-1].lower() in denylist
    )
    if pii_fields:
        raise PersonalDataError(pii_fields)
    return df
