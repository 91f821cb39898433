"""Streaming ingestion of order deliveries, which are expected in the order in which they were received.

Orders are deduplicated against a bucketed table of ids instead of streaming state, so neither memory usage nor
per-batch shuffle size grows with the total number of orders seen.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.catch_up import OrderStore
from shelfcast.jobs.fact_merge import FactChanges, limited_to, with_line_counts
from shelfcast.jobs.quality import record_results
from shelfcast.jobs.run_log import recorded_run
from shelfcast.jobs.standing_suite import IncrementalTestSuite
from shelfcast.jobs.warehouse import GOLD_TABLES, Warehouse
from shelfcast.operators.data_tests import DataTest
from shelfcast.operators.frames import union_all
from shelfcast.operators.merging import select_matching_rows, select_new_rows
from shelfcast.operators.tallies import ChangeSet
from shelfcast.plans import feed
from shelfcast.plans.quality import WAREHOUSE_TESTS
from shelfcast.plans.staging import (
    SOURCE_BY_MODEL,
    build_silver_models,
    get_silver_name,
    stage_table,
)
from shelfcast.plans.star import SourceStar
from shelfcast.session import run_concurrently, map_concurrently
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.file_changes import SourceChange, detect_source_changes
from shelfcast.sources.scratch import materialize, materialize_all
from shelfcast.sources.shop import Shop
from shelfcast.sources.stored_fact import FACT_TABLE
from shelfcast.sources.table import Table
from shelfcast.streaming.batches import BatchId, for_each_batch, has_begun

BATCH_TESTS = [
    test
    for test in WAREHOUSE_TESTS
    if test.model in ("stg_orders", "stg_order_items", "fact_sales")
]
_INCREMENTAL_DIMENSIONS = ("dim_channel", "dim_customer", "dim_product")
_STORED_TABLES = ("shop_orders", "order_items", "shipments")


class NewOrders:
    """A table of the feed's orders that are not already in the shop, each written exactly once.

    A bucketed table in the checkpoint directory indexes the shop's order ids as of the start of the stream, plus
    all ids added since. Each micro-batch looks up its ids in that index instead of scanning either orders table.
    """

    def __init__(self, shop: Shop, table_dir: str, checkpoint_dir: str):
        self.shop = shop
        self.table = Table(shop.spark, table_dir, key=["order_id"])
        self.known = BucketedTable(
            shop.spark, f"{checkpoint_dir}/known_orders", "order_id string"
        )

    def add(self, deliveries: DataFrame) -> None:
        """Append the order headers of valid deliveries whose order id is not yet indexed."""
        if not self.known.exists():
            order_tables = [
                self.shop["shop_orders"],
                *([self.table.read()] if self.table.exists() else []),
            ]
            order_ids = union_all(orders.select("order_id") for orders in order_tables)
            self.known.replace(order_ids, order_ids.count())
        validated = feed.validate_deliveries(
            deliveries, self.shop["customers"], self.shop["products"]
        )
        headers = materialize(
            feed.orders_of(feed.select_accepted(validated)).drop("received_at")
        )
        new_orders = materialize(
            headers.join(self.known.lookup(headers), "order_id", "left_anti")
        )

        # The table can only contain orders missing from the index if a run was interrupted between the two writes.
        write = self.table.insert_new if self.known.progress() else self.table.append
        self.known.record({"writing": True})
        write(new_orders)
        self.known.append(new_orders, new_orders.count())


def stream_new_orders(
    deliveries: DataFrame,
    shop: Shop,
    table_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps the `NewOrders` table up to date."""
    new_orders = NewOrders(shop, table_dir, checkpoint_dir)
    return for_each_batch(
        deliveries,
        lambda batch_df, _: new_orders.add(batch_df),
        checkpoint_dir,
        trigger_interval,
    )


class GoldRefresh:
    """Incrementally updates an order store, a warehouse and the results of its `tests` from the delivery stream.

    The results cover all rows of all models, but each micro-batch tests only its own rows and any new files in the
    other source tables. A rewritten source table is retested on its own. The entire warehouse is tested when a new
    stream starts and after each full refresh.
    """

    SCHEDULE = "stream_gold_refresh"

    def __init__(
        self,
        shop: Shop,
        orders_dir: str,
        warehouse_dir: str,
        tests: Sequence[DataTest] = BATCH_TESTS,
    ):
        self.shop = shop
        self.orders_dir = orders_dir
        self.store = OrderStore(shop.spark, orders_dir)
        self.warehouse = Warehouse(shop.spark, warehouse_dir)
        self.suite = IncrementalTestSuite(
            shop.spark, f"{self.warehouse.monitoring_dir}/standing_suite", tests
        )
        tested_tables = (
            table
            for model, table in SOURCE_BY_MODEL.items()
            if model in self.suite.models
        )
        self._followed = [
            table
            for table in tested_tables
            if table not in _STORED_TABLES and shop.has_own_files(table)
        ]

    def start(
        self,
        deliveries: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query. For a new stream, first republish the warehouse from the store and test it."""
        self.store.seed(self.shop)
        if (
            not has_begun(self.shop.spark, checkpoint_dir)
            or not self.warehouse.is_published()
        ):
            self.warehouse.publish(self.shop.folder, self.orders_dir)
            self._test_whole(None)
        return for_each_batch(deliveries, self.apply, checkpoint_dir, trigger_interval)

    def apply(self, deliveries: DataFrame, batch_id: BatchId) -> None:
        """Load one micro-batch, update the test results, merge it into the star schema, and record the run.

        The star schema is written only after the test results are updated, and stored rows carry their load id. A
        batch replayed after a failure is therefore either already in the results or can recover all its changes.
        """
        spark = self.shop.spark
        warehouse = self.warehouse = Warehouse(spark, self.warehouse.folder)
        with recorded_run(
            warehouse.runs, self.SCHEDULE, f"{batch_id.stream}-{batch_id.number}"
        ) as run:
            orders, lines, loaded = self._load(deliveries, run.run_id)
            batch_star = SourceStar(
                limited_to(self.shop, orders, lines), warehouse.period
            )
            run.rows_processed, new_members, fact_changes = run_concurrently(
                spark,
                loaded["shop_orders"].count,
                lambda: self._new_members(batch_star),
                lambda: FactChanges(warehouse.fact, batch_star, orders),
            )

            watermark = self.suite.mark()
            is_incremental = (
                watermark is not None and watermark["edition"] == warehouse.edition
            )
            if is_incremental and batch_id.is_covered_by(watermark["batch"]):
                self._count(ChangeSet({}), watermark)
            elif is_incremental:
                self._count(
                    self._changes(self._silver(loaded) | new_members, fact_changes),
                    watermark | self._mark(batch_id),
                )
            # Write dimensions before facts so that readers never see an orphaned foreign key.
            map_concurrently(
                spark,
                lambda name: warehouse.table(name).append(new_members[name]),
                new_members,
            )
            fact_changes.write()
            if not is_incremental:
                self._test_whole(batch_id)
            run.error = record_results(
                self.suite.results(), warehouse.test_results, run.run_id
            ).error

    def _load(
        self, deliveries: DataFrame, load_id: str
    ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        """Store a batch. Return its orders with line counts, the candidate sales lines, and its rows by table."""
        accepted = feed.select_accepted(self.store.load(deliveries, self.shop, load_id))
        order_ids = materialize(accepted.select("order_id").distinct())
        candidates = self.store.indexed.near(order_ids)
        in_load = F.col("load_id").eqNullSafe(load_id)
        orders_with_counts = with_line_counts(
            select_matching_rows(candidates["shop_orders"], order_ids, ["order_id"]),
            candidates["order_items"],
        )
        loaded = materialize_all(
            {"touched": orders_with_counts}
            | {table: df.filter(in_load) for table, df in candidates.items()}
        )
        orders = loaded.pop("touched")
        pending_lines = select_matching_rows(
            candidates["order_items"].filter(~in_load),
            loaded["shop_orders"],
            ["order_id"],
        )
        return (
            orders,
            loaded["order_items"].unionByName(materialize(pending_lines)),
            loaded,
        )

    def _new_members(self, batch_star: SourceStar) -> dict[str, DataFrame]:
        tables = {name: self.warehouse.table(name) for name in _INCREMENTAL_DIMENSIONS}
        new_members = {
            name: select_new_rows(
                GOLD_TABLES[name].plan(batch_star), table.read(), table.key
            )
            for name, table in tables.items()
        }
        return {
            name: members
            for name, members in materialize_all(new_members).items()
            if not members.isEmpty()
        }

    def _changes(
        self, added: dict[str, DataFrame], fact_changes: FactChanges
    ) -> ChangeSet:
        if not self.suite.may_read(FACT_TABLE, "shipping_cost"):
            return ChangeSet(added | {FACT_TABLE: fact_changes.inserts})
        before, after = fact_changes.updates()
        return ChangeSet(
            added | {FACT_TABLE: fact_changes.inserts.union(after)},
            {FACT_TABLE: before},
        )

    def _count(self, changes: ChangeSet, watermark: dict) -> None:
        """Apply a batch's changes and those of the other source tables to the test results in a single update."""
        file_watermarks = watermark.get("files", {})
        source_changes = detect_source_changes(
            self.shop, {table: file_watermarks.get(table) for table in self._followed}
        )
        if added := {**changes.added, **self._silver(_rows_by_table(source_changes))}:
            rewritten = [
                get_silver_name(table)
                for table, change in source_changes.items()
                if change.rewritten
            ]
            self.suite.update(
                ChangeSet(added, changes.removed),
                watermark
                | {"files": file_watermarks | _watermarks_by_table(source_changes)},
                rewritten,
            )

    def _silver(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        batch_shop = self.shop.replacing(**tables)
        return {
            get_silver_name(table): stage_table(batch_shop, table) for table in tables
        }

    def _test_whole(self, batch_id: BatchId | None) -> None:
        source_changes = detect_source_changes(self.shop, dict.fromkeys(self._followed))
        silver = build_silver_models(
            self.store.overlay(self.shop).replacing(**_rows_by_table(source_changes))
        )
        watermark = self._mark(batch_id) | {
            "files": _watermarks_by_table(source_changes)
        }
        self.suite.test_whole(ChainMap(silver, self.warehouse.models()), watermark)

    def _mark(self, batch_id: BatchId | None) -> dict:
        return {
            "edition": self.warehouse.edition,
            "batch": batch_id and batch_id._asdict(),
        }


def _rows_by_table(source_changes: Mapping[str, SourceChange]) -> dict[str, DataFrame]:
    return {table: change.rows for table, change in source_changes.items()}


def _watermarks_by_table(
    source_changes: Mapping[str, SourceChange],
) -> dict[str, Sequence[int]]:
    return {table: change.mark for table, change in source_changes.items()}
