"""Incremental load of the order feed into the order, line and shipment tables.

Loads are idempotent and insert-only: a row is inserted only if its id is new. Overlapping input, resent orders and
repeated or resumed runs therefore create no duplicates, and existing rows are never updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_now
from shelfcast.operators.merging import select_matching_rows
from shelfcast.operators.packed_text import pack_strings, apply_on_packed
from shelfcast.plans import feed
from shelfcast.session import run_concurrently
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.file_changes import detect_source_changes
from shelfcast.sources.indexed import (
    INDEX_DATE_COLUMN,
    UNKNOWN_DATE_KEY,
    IndexedTables,
    filed_on,
)
from shelfcast.sources.scratch import materialize, materialize_all
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table

_INDEXED_ID_COLUMNS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_item_id", "order_id"],
    "shipments": ["shipment_id", "order_id"],
    "quarantine": ["delivery_id"],
}


def quarantine_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, key=["delivery_id"])


class OrderStore:
    """Copies of the shop's three order tables that the feed is loaded into, plus rejected and unreadable records.

    Rows are partitioned on the date the shop received them, so a batch writes to the current month, and are
    looked up by id through an index. Rows from the feed record the `load_id` that inserted them, and orders
    also record their `delivery_id`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.indexed = IndexedTables(spark, folder, _INDEXED_ID_COLUMNS)
        self.orders, self.lines, self.shipments, self.quarantine = (
            self.indexed.tables.values()
        )
        self.unreadable = Table(spark, f"{folder}/unreadable")
        self.ledger = BucketedTable(
            spark, f"{folder}/ledger", "delivery_id long, load_id string"
        )

    def seed(self, shop: Shop) -> None:
        """Copy the shop's tables unless already seeded. Lines and shipments inherit their order's index date."""
        headers = shop["shop_orders"].selectExpr(
            "*", "bigint(NULL) AS delivery_id", "created_at AS received_at"
        )
        orders = _add_load_metadata(headers, "shop_orders", None)
        order_dates = pack_strings(orders.select("order_id", INDEX_DATE_COLUMN))

        def add_index_date(df: DataFrame) -> DataFrame:
            joined = apply_on_packed(
                df, lambda packed_df: packed_df.join(order_dates, "order_id", "left")
            )
            return joined.selectExpr(
                *df.columns, "string(NULL) AS load_id", INDEX_DATE_COLUMN
            ).fillna(UNKNOWN_DATE_KEY, INDEX_DATE_COLUMN)

        seed_dfs = {"shop_orders": orders} | {
            name: add_index_date(shop[name]) for name in ("order_items", "shipments")
        }
        self.indexed.seed(seed_dfs, lambda name: shop[name].count())

    def load(self, deliveries: DataFrame, shop: Shop, load_id: str) -> DataFrame:
        """Validate a batch against the shop's customers and products, insert new rows, and return the validated batch."""
        validated = _validate_deliveries(deliveries, shop)
        self.add(validated, load_id)
        return validated

    def add(self, validated: DataFrame, load_id: str) -> None:
        accepted = feed.select_accepted(validated)
        extractors = {
            "shop_orders": feed.orders_of,
            "order_items": feed.lines_of,
            "shipments": feed.shipments_of,
        }
        # Materialize because the index and the tables both read these rows, which are deduplicated across resends.
        insert_dfs = materialize_all(
            {
                name: _add_load_metadata(extract(accepted), name, load_id)
                for name, extract in extractors.items()
            }
        )
        self.indexed.insert_new(
            insert_dfs
            | {
                "quarantine": feed.select_rejected(validated).select(
                    "*", filed_on("received_at")
                )
            }
        )

    def fetch(self, orders: DataFrame) -> dict[str, DataFrame]:
        """Return the rows of each of the three tables whose order_id appears in `orders`."""
        return self.indexed.fetch(orders.select(F.col("order_id").cast("string")))

    def overlay(self, shop: Shop) -> Shop:
        """Return the shop with its orders, lines and shipments replaced by this store's current tables."""
        return shop.replacing(
            shop_orders=self.orders.read(),
            order_items=self.lines.read(),
            shipments=self.shipments.read(),
        )


def _validate_deliveries(deliveries: DataFrame, shop: Shop) -> DataFrame:
    return materialize(
        feed.validate_deliveries(deliveries, shop["customers"], shop["products"])
    )


def _add_load_metadata(df: DataFrame, table: str, load_id: str | None) -> DataFrame:
    id_column = _INDEXED_ID_COLUMNS[table][0]
    other_columns = F.expr(f"* EXCEPT ({id_column}, received_at)")
    return df.select(
        id_column,
        other_columns,
        F.lit(load_id).cast("string").alias("load_id"),
        filed_on("received_at"),
    )


def catch_up(shop: Shop, deliveries: DataFrame, orders_dir: str) -> OrderStore:
    """Run one incremental load: all deliveries on the first run, then only those no completed run has processed.

    New deliveries are identified by a ledger of delivery ids rather than by timestamp, so late-arriving files and
    clock skew cause no data loss. The ledger is updated only after all other writes.
    """
    store = OrderStore(shop.spark, orders_dir)
    if store.ledger.exists():
        delivery_ids = deliveries.select("delivery_id")
        new_ids = materialize(
            delivery_ids.distinct().join(
                store.ledger.lookup(delivery_ids), "delivery_id", "left_anti"
            )
        )
        deliveries = select_matching_rows(
            deliveries, new_ids, ["delivery_id"]
        ).unionByName(deliveries.filter("delivery_id IS NULL"))
    load_id = f"catch_up-{utc_now().isoformat()}"
    validated, _ = run_concurrently(
        shop.spark,
        lambda: _validate_deliveries(deliveries, shop),
        lambda: store.seed(shop),
    )
    store.add(validated, load_id)
    processed_ids = validated.select(
        "delivery_id", F.lit(load_id).alias("load_id")
    ).dropna()
    store.ledger.append(processed_ids, processed_ids.count(), store.ledger.progress())
    return store


def catch_up_new_files(shop: Shop, orders_dir: str) -> OrderStore:
    """Run `catch_up` on the shop's own feed, reading only the files that no completed run has processed.

    Cost scales with the new data rather than the size of the feed, and a run with no new files writes nothing. If
    files were rewritten or arrived with an old modification time, the whole feed is checked against the ledger.
    """
    if not shop.has_own_files("order_feed"):
        return catch_up(shop, shop["order_feed"], orders_dir)
    store = OrderStore(shop.spark, orders_dir)
    for change in detect_source_changes(
        shop, {"order_feed": (store.ledger.progress() or {}).get("files")}
    ).values():
        catch_up(shop, change.rows, orders_dir)
        store.ledger.record({"files": change.mark})
    return store
