"""Import the source tables from Parquet, JSON Lines or CSV exports."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.frames import union_all
from shelfcast.operators.packed_text import pack_strings
from shelfcast.session import map_concurrently
from shelfcast.sources.files import PARQUET_CODEC, exists
from shelfcast.sources.schemas import OPTIONAL_COLUMNS, SOURCE_TABLES, id_column
from shelfcast.sources.shop import Shop, has_default

EXPORT_FORMATS = ("parquet", "json", "csv")


class MissingColumnsError(ValueError):
    def __init__(self, path: str, columns: Sequence[str]):
        super().__init__(
            f"{path} lacks required columns that have no default: {', '.join(columns)}"
        )


class ImportResult(NamedTuple):
    """The imported tables and, per table, the columns that were filled with default values."""

    shop: Shop
    defaulted: Mapping[str, Sequence[str]]

    def compared_with(self, original: Shop) -> DataFrame:
        """Return one row per imported column with counts of rows, nulls and differences from `original`, joined on id."""

        def compare_table(table: str) -> DataFrame:
            join_key = id_column(table)
            columns = SOURCE_TABLES[table].names
            new_df = pack_strings(self.shop[table]).alias("new")
            old_df = pack_strings(original[table]).alias("old")
            joined = new_df.join(
                old_df, F.expr(f"new.{join_key} = old.{join_key}"), "left"
            )
            metric_exprs = (
                f"""struct('{table}' AS table_name, '{name}' AS column_name,
                    {name in self.defaulted[table]} AS defaulted, count(*) AS n_rows,
                    count_if(new.{name} IS NULL) AS n_nulls,
                    count_if(new.{name} IS DISTINCT FROM old.{name}) AS n_changed)"""
                for name in columns
            )
            return joined.selectExpr(
                f"array({', '.join(metric_exprs)}) AS figures"
            ).select(F.inline("figures"))

        return union_all(map(compare_table, SOURCE_TABLES))


def import_exports(
    spark: SparkSession, export_dir: str, target_dir: str
) -> ImportResult:
    """Import the ten source tables from `<table>.<format>` exports in any supported format to a new source directory.

    All exports are checked for missing columns before any table is written. Business rules are not validated.
    """
    exports = {table: _find_export(spark, export_dir, table) for table in SOURCE_TABLES}
    defaulted_columns = dict(
        map_concurrently(
            spark,
            lambda table: (table, _get_defaulted_columns(exports[table], table)),
            exports,
        )
    )
    target_shop = Shop(spark, target_dir)

    def write_table(table: str) -> None:
        exports[table][table].write.parquet(
            target_shop.path(table), compression=PARQUET_CODEC
        )

    map_concurrently(spark, write_table, exports)
    return ImportResult(target_shop, defaulted_columns)


def _get_defaulted_columns(export: Shop, table: str) -> list[str]:
    missing = [
        name
        for name in SOURCE_TABLES[table].names
        if name not in export.columns_in_files(table)
    ]
    defaulted = [name for name in missing if has_default(table, name)]
    if missing_required := [
        name
        for name in missing
        if name not in (*defaulted, *OPTIONAL_COLUMNS.get(table, ()))
    ]:
        raise MissingColumnsError(export.path(table), missing_required)
    return defaulted


def _find_export(spark: SparkSession, export_dir: str, table: str) -> Shop:
    candidates = (
        Shop(spark, export_dir, file_format) for file_format in EXPORT_FORMATS
    )
    matches = [export for export in candidates if exists(spark, export.path(table))]
    if len(matches) != 1:
        raise FileNotFoundError(
            f"{export_dir} must hold {table} in exactly one of the formats {EXPORT_FORMATS}"
        )
    return matches[0]
