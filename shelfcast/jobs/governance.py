"""Publish tagged and masked models and the data catalogue, and apply retention policies."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators.frames import count_rows_by_table
from shelfcast.plans.governance import (
    render_catalogue_markdown,
    build_column_catalogue,
    build_model_catalogue,
    protected,
    retained_rows,
    with_tags,
)
from shelfcast.plans.staging import SOURCE_BY_MODEL, stage_table
from shelfcast.session import map_concurrently
from shelfcast.sources.files import write_text
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table


def _write_silver_models(
    shop: Shop, target_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    def write_model(model: str) -> tuple[str, DataFrame]:
        table = Table(shop.spark, f"{target_dir}/{model}")
        table.replace(
            transform(with_tags(stage_table(shop, SOURCE_BY_MODEL[model]), model))
        )
        return model, table.read()

    return dict(map_concurrently(shop.spark, write_model, SOURCE_BY_MODEL))


def publish_tagged(shop: Shop, target_dir: str) -> DataFrame:
    """Write the silver models with tags and descriptions, and return the column catalogue of the written tables."""
    return build_column_catalogue(_write_silver_models(shop, target_dir, lambda df: df))


def publish_masked(shop: Shop, target_dir: str) -> dict[str, DataFrame]:
    """Write the silver models for analysts with PII columns hashed or masked, and return the written tables."""
    return _write_silver_models(shop, target_dir, protected)


def publish_catalogue(warehouse: Warehouse) -> DataFrame:
    """Write `catalogue.md` in the warehouse's folder from the published models' tags; return one row per model."""
    models = warehouse.models()
    write_text(
        warehouse.spark,
        f"{warehouse.folder}/catalogue.md",
        render_catalogue_markdown(models),
    )
    return build_model_catalogue(models)


def apply_retention_policy(shop: Shop, target_dir: str, as_of: date) -> DataFrame:
    """Copy the tables containing personal data to a new source directory, excluding expired rows.

    Nothing is overwritten, so an incorrect `target_dir` cannot damage the input. Returns the retained
    and expired row counts per table.
    """
    retained = retained_rows(shop, as_of)
    map_concurrently(
        shop.spark,
        lambda table: retained[table].write.parquet(f"{target_dir}/{table}.parquet"),
        retained,
    )
    target_shop = Shop(shop.spark, target_dir)
    source_counts = count_rows_by_table({table: shop[table] for table in retained})
    target_counts = count_rows_by_table(
        {table: target_shop[table] for table in retained}
    ).withColumnRenamed("row_count", "kept_rows")
    return source_counts.join(target_counts, "table_name").selectExpr(
        "table_name", "kept_rows", "row_count - kept_rows AS expired_rows"
    )
