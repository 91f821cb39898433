"""Test the shuffle and write volume of warehouse jobs per order line, with automatic broadcast joins disabled."""

import random
from uuid import UUID

import pytest

from shelfcast.jobs.catch_up import OrderStore
from shelfcast.jobs.importing import import_exports
from shelfcast.jobs.lake import export_to_lake
from shelfcast.jobs.quality import backfill_test_history
from shelfcast.jobs.standing_suite import IncrementalTestSuite
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.jobs.warehouse_status import get_star_status
from shelfcast.operators.data_tests import unique
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table
from tests.measuring import rows_moved
from tests.shops import make_feed_line

N_LINES = 20_000
# Total size of the order line ids as raw UUID strings.
ID_BYTES = 36 * N_LINES


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def shop(make_shop) -> Shop:
    """Build a shop with few orders and many lines, where the random line ids are the only incompressible data."""
    rng = random.Random(3)
    lines = [
        {"order_item_id": UUID(int=rng.getrandbits(128)), "order_id": f"o{n % 4}"}
        for n in range(N_LINES)
    ]
    return make_shop(
        shop_orders=[{"order_id": f"o{n}"} for n in range(4)], order_items=lines
    )


def test_backfill_shuffles_each_line_once_for_date_join_and_three_times_per_run(
    spark, shop, tmp_path
):
    with rows_moved(spark) as metrics:
        backfill_test_history(shop, Table(spark, tmp_path), [2025])
    assert metrics["shuffled"] < 8 * N_LINES


def test_key_counts_are_smaller_than_raw_keys_in_both_shuffles_and_on_disk(
    spark, shop, tmp_path
):
    suite = IncrementalTestSuite(spark, tmp_path, [unique("lines", "order_item_id")])
    with rows_moved(spark) as metrics:
        suite.test_whole({"lines": shop["order_items"]}, {})
    assert (
        metrics["shuffled_bytes"] < 1.6 * ID_BYTES
        and metrics["written_bytes"] < 0.7 * ID_BYTES
    )


def test_month_partitioned_table_shuffles_and_writes_fewer_bytes_than_raw_ids(
    spark, shop, tmp_path
):
    table = Table(spark, tmp_path, date_key="day")
    lines_df = shop["order_items"].selectExpr("*", "20250115 AS day")
    with rows_moved(spark) as metrics:
        table.replace(lines_df)
    assert (
        metrics["shuffled_bytes"] < 0.8 * ID_BYTES
        and metrics["written_bytes"] < 0.7 * ID_BYTES
    )
    assert sorted(table.read().collect()) == sorted(lines_df.collect())


def test_feed_lines_are_deduplicated_only_once(spark, make_shop, tmp_path):
    source = make_shop(
        order_feed=[
            {
                "order_id": "o1",
                "order_lines": [make_feed_line(str(n)) for n in range(N_LINES)],
            }
        ]
    )
    store = OrderStore(spark, tmp_path)
    store.seed(source)
    with rows_moved(spark) as metrics:
        store.load(source["order_feed"], source, "only")
    assert metrics["shuffled"] < 6.5 * N_LINES
    assert store.lines.read().count() == N_LINES


def test_orphans_are_counted_once_without_shuffling_sales(spark, shop, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(shop.folder)
    for dimension in map(warehouse.table, ("dim_customer", "dim_product")):
        dimension.replace(dimension.read().limit(0))
    with rows_moved(spark) as metrics:
        status = get_star_status(warehouse, warehouse.period).first()
    assert (status.n_sales, status.n_orphans) == (N_LINES, N_LINES)
    assert metrics["shuffled"] < N_LINES * 1.5


def test_indexing_stored_lines_adds_one_shuffle(spark, shop, tmp_path):
    with rows_moved(spark) as metrics:
        OrderStore(spark, tmp_path).seed(shop)
    assert metrics["shuffled"] < 3.5 * N_LINES


def test_lines_are_packed_for_order_date_join(spark, shop, tmp_path):
    store = OrderStore(spark, tmp_path)
    with rows_moved(spark) as metrics:
        store.seed(shop)
    assert metrics["shuffled_bytes"] < 1.9 * ID_BYTES
    assert store.lines.read([202501]).count() == N_LINES


def test_import_writes_and_compares_data_smaller_than_raw_ids(spark, shop, tmp_path):
    with rows_moved(spark) as metrics:
        report = (
            import_exports(spark, shop.folder, str(tmp_path))
            .compared_with(shop)
            .collect()
        )
    assert (
        metrics["shuffled_bytes"] < 1.7 * ID_BYTES
        and metrics["written_bytes"] < 0.7 * ID_BYTES
    )
    assert {row.n_changed for row in report} == {0}


def test_lake_stores_lines_and_sales_in_fewer_bytes_than_raw_ids(spark, shop, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.publish(shop.folder)
    with rows_moved(spark) as metrics:
        export_to_lake(warehouse, str(tmp_path / "lake"))
    assert metrics["written_bytes"] < 1.3 * ID_BYTES
