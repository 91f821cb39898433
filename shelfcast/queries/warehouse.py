"""Queries for the warehouse models and the jobs that load and publish them."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import Period
from shelfcast.jobs import bootstrap, governance, manifests
from shelfcast.jobs.calendar import top_up_calendar
from shelfcast.jobs.catch_up import OrderStore, catch_up
from shelfcast.jobs.fact_merge import merge_deliveries
from shelfcast.jobs.lake import export_to_lake
from shelfcast.jobs.order_lookup import build_order_details
from shelfcast.jobs.refresh import refresh_warehouse
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators import frames
from shelfcast.plans import calendar, feed, reports
from shelfcast.plans.governance import (
    Roles,
    build_column_catalogue,
    build_pii_guard_report,
    build_masking_report,
)
from shelfcast.plans.staging import stage_table
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.shop import Shop

PREVIOUS_REFRESH = datetime(2026, 3, 14, tzinfo=UTC)
AS_OF = date(2026, 3, 15)
SPRING_SEASON = Period(date(2025, 3, 17), date(2025, 6, 15))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _rebuild_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _create_warehouse(spark).rebuild(table, Shop(spark, source_dir)).read()


def _build_order_store_and_warehouse(shop: Shop) -> tuple[OrderStore, Warehouse]:
    store = OrderStore(shop.spark, new_scratch_path(shop.spark, "orders"))
    warehouse = _create_warehouse(shop.spark)
    run_concurrently(
        shop.spark,
        lambda: warehouse.rebuild("fact_sales", shop),
        lambda: store.seed(shop),
    )
    return store, warehouse


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer accounts with lowercased emails."""
    return stage_table(Shop(spark, source_dir), "customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with their UTC date, filling missing channels with the default."""
    return stage_table(Shop(spark, source_dir), "shop_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "order_items")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "products")


def stg_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inventory records cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "inventory")


def stg_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipments cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "shipments")


def stg_marketing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return marketing events, including anonymous ones, cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "marketing_events")


def stg_rag_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shop assistant conversations, with their full text, cast to the declared schema."""
    return stage_table(Shop(spark, source_dir), "rag_conversations")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension with a hashed surrogate key and consent segment, excluding names and emails."""
    return _rebuild_table(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension with a hashed surrogate key and the category name."""
    return _rebuild_table(spark, source_dir, "dim_product")


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the channel dimension from the distinct acquisition channels in orders."""
    return _rebuild_table(spark, source_dir, "dim_channel")


def dim_calendar_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendar event dimension."""
    return _rebuild_table(spark, source_dir, "dim_calendar_event")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact table: one row per sale with its keys, allocated discount and shipping, and margin."""
    return _rebuild_table(spark, source_dir, "fact_sales")


def fact_by_month(
    spark: SparkSession,
    source_dir: str,
    months_to_rebuild: tuple[int, ...] = (202504,),
    period: Period = SPRING_SEASON,
) -> DataFrame:
    """Write the fact table, rebuild the given months, and report monthly sales in total and within `period`."""
    shop = Shop(spark, source_dir)
    warehouse = _create_warehouse(spark)
    warehouse.rebuild("fact_sales", shop)
    warehouse.rebuild_months(months_to_rebuild, shop)
    return reports.aggregate_monthly_sales(warehouse, period)


def order_event_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's calendar event under each of the three attribution rules."""
    shop = Shop(spark, source_dir)
    return calendar.attribute_orders(
        stage_table(shop, "shop_orders"), shop["calendar_events"]
    )


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of every source table."""
    return frames.count_rows_by_table(Shop(spark, source_dir).source_tables())


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    previous_start: datetime | None = PREVIOUS_REFRESH,
) -> DataFrame:
    """Publish and test all 19 models, record the run, and report on each model."""
    return refresh_warehouse(
        spark,
        source_dir,
        new_scratch_path(spark, "warehouse"),
        "on-demand",
        previous_start,
    )


def lake_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, export its tables and views as Parquet, and report the data lake's contents."""
    warehouse = _create_warehouse(spark)
    warehouse.publish(source_dir)
    return export_to_lake(warehouse, new_scratch_path(spark, "lake"))


def order_catch_up_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed into copies of the order tables, and summarize each order with its lines and shipments."""
    shop = Shop(spark, source_dir)
    store = catch_up(shop, shop["order_feed"], new_scratch_path(spark, "orders"))
    return feed.summarize_orders(
        store.orders.read(), store.lines.read(), store.shipments.read()
    )


def fact_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table, upsert the feed's orders and late-arriving lines, and return the changed rows."""
    shop = Shop(spark, source_dir)
    return merge_deliveries(
        shop, shop["order_feed"], *_build_order_store_and_warehouse(shop)
    ).select(
        "sale_key",
        "change",
        "order_id",
        "date_key",
        "quantity",
        "revenue",
        "discount",
        "shipping_cost",
        "margin",
    )


def order_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order, line, shipment and sales tables, and look up their rows for each order ID in the feed."""
    shop = Shop(spark, source_dir)
    store, warehouse = _build_order_store_and_warehouse(shop)
    return build_order_details(store, warehouse.fact, shop["order_feed"])


def bootstrap_gold_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap the star schema using actual product cost, and return its sales joined to their dimensions."""
    warehouse = _create_warehouse(spark)
    bootstrap.bootstrap_warehouse(Shop(spark, source_dir), warehouse)
    return bootstrap.read_bootstrapped_sales(warehouse)


def bronze_order_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily JSON manifests of order IDs, and read them back as one row per day."""
    shop = Shop(spark, source_dir)
    manifest_dir = new_scratch_path(spark, "manifests")
    manifests.write_manifests(
        shop["shop_orders"], shop["calendar_events"], manifest_dir
    )
    return manifests.read_manifests(spark, manifest_dir)


def calendar_top_up(
    spark: SparkSession, source_dir: str, current_year: int = AS_OF.year
) -> DataFrame:
    """Write the event calendar with any missing annual events added."""
    existing_events_df = Shop(spark, source_dir)["calendar_events"]
    return top_up_calendar(
        existing_events_df, new_scratch_path(spark, "calendar"), current_year
    ).drop("calendar_event_id")


def governance_tagged_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver models with their governance tags, and return the catalogue of the written tables."""
    catalogue_df = governance.publish_tagged(
        Shop(spark, source_dir), new_scratch_path(spark, "silver")
    )
    return catalogue_df.drop("transformation", "update_frequency")


def masked_silver_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver models with PII hashed or masked, and report the masking result for each row with PII."""
    return build_masking_report(
        governance.publish_masked(
            Shop(spark, source_dir), new_scratch_path(spark, "protected")
        )
    )


def model_catalogue(
    spark: SparkSession, source_dir: str, roles: Roles = Roles()
) -> DataFrame:
    """Publish the warehouse and its human-readable catalogue, and return governance metadata for all 19 models."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), roles=roles)
    warehouse.publish(source_dir)
    return governance.publish_catalogue(warehouse)


def warehouse_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, and list every column of its 19 models with its tags and description."""
    warehouse = _create_warehouse(spark)
    warehouse.publish(source_dir)
    return build_column_catalogue(warehouse.models())


def retention_sweep(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Copy the tables containing PII without their expired rows, and count retained and expired rows."""
    return governance.apply_retention_policy(
        Shop(spark, source_dir), new_scratch_path(spark, "retained"), as_of
    )


def pii_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which tables may be sent to models or external services, and which PII columns block the rest."""
    shop = Shop(spark, source_dir)
    return build_pii_guard_report({table: shop[table] for table in SCHEMAS})
