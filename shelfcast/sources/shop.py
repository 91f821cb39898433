"""Read the shop's tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.functions.dates import utc_now
from shelfcast.sources.csv_files import read_csv_header, find_multiline_files, read_csv
from shelfcast.sources.schemas import (
    COLUMN_DEFAULTS,
    TIMESTAMP,
    SCHEMAS,
    SOURCE_TABLES,
    STRING,
)

_JSON_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


class Shop:
    """A catalog of the tables in one folder, each stored as a file or folder named `<table>.<format>`.

    `shop["products"]` reads a table. Columns missing from its files get their default values, while nulls in
    existing columns are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.file_format = file_format
        self._replacements = dict(overrides or {})
        self._opened_at = f"TIMESTAMP_LTZ '{utc_now().isoformat()}'"
        self._columns: dict[str, list[str]] = {}
        self._whole_files: dict[str, list[str]] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._replacements:
            return self._replacements[table]
        schema = SCHEMAS[table]
        if self.file_format in ("json", "csv"):
            file_columns = self.columns_in_files(table)
            fields = [
                schema[name] if name in schema.names else StructField(name, STRING)
                for name in file_columns
            ]
            return conform_to_schema(self._load(table, StructType(fields)), table)
        # Columnar readers use this metadata to fill in missing columns per file, with no upfront schema inspection.
        defaults = {
            field.name: _default_expr(table, field, self._opened_at) for field in schema
        }
        field_metadata = {
            name: {"EXISTS_DEFAULT": default}
            for name, default in defaults.items()
            if default
        }
        fields = [
            StructField(
                field.name, field.dataType, metadata=field_metadata.get(field.name)
            )
            for field in schema
        ]
        df = self._load(table, StructType(fields))
        return conform_to_schema(df, table) if field_metadata else df

    def columns_in_files(self, table: str) -> list[str]:
        """Return the columns present in a table's files. For JSON, these are the declared columns found in any record.

        Empty text files have no column names, so all declared columns without a constant default are assumed present.
        """
        if table not in self._columns:
            declared_columns = SCHEMAS[table].names
            if self.file_format == "json":
                keys = self.spark.read.text(self.path(table)).selectExpr(
                    "explode(json_object_keys(value)) AS key"
                )
                file_columns = [
                    row.key
                    for row in keys.filter(F.col("key").isin(declared_columns))
                    .distinct()
                    .collect()
                ]
            elif self.file_format == "csv":
                file_columns = read_csv_header(self.spark, self.path(table))
            else:
                file_columns = self.spark.read.load(
                    self.path(table), self.file_format, mergeSchema=True
                ).columns
            self._columns[table] = file_columns or [
                name for name in declared_columns if name not in COLUMN_DEFAULTS
            ]
        return self._columns[table]

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format}"

    def has_own_files(self, table: str) -> bool:
        """Return whether a table is read directly from Parquet files under its `path`."""
        return self.file_format == "parquet" and table not in self._replacements

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables overridden, for example by a JDBC read."""
        conformed = {
            table: conform_to_schema(df, table) for table, df in tables.items()
        }
        return Shop(
            self.spark,
            self.folder,
            self.file_format,
            {**self._replacements, **conformed},
        )

    def source_tables(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in SOURCE_TABLES}

    def _load(self, table: str, schema: StructType) -> DataFrame:
        path = self.path(table)
        if self.file_format == "csv":
            if table not in self._whole_files:
                self._whole_files[table] = find_multiline_files(self.spark, path)
            return read_csv(self.spark, path, schema, self._whole_files[table])
        options = _JSON_OPTIONS if self.file_format == "json" else {}
        return self.spark.read.load(path, self.file_format, schema, **options)


def has_default(table: str, column: str) -> bool:
    return _default_expr(table, SCHEMAS[table][column]) is not None


def _default_expr(
    table: str, field: StructField, now_expr: str = "current_timestamp()"
) -> str | None:
    return (
        now_expr
        if field.dataType == TIMESTAMP and table in SOURCE_TABLES
        else COLUMN_DEFAULTS.get(field.name)
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `df` to match a table's declared schema.

    Missing columns get their default values. Missing timestamp columns in source tables default to the read time.
    """
    input_columns = set(df.columns)
    select_exprs = []
    for field in SCHEMAS[table]:
        expr = (
            field.name
            if field.name in input_columns
            else _default_expr(table, field) or "NULL"
        )
        select_exprs.append(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
        )
    return df.selectExpr(*select_exprs)
