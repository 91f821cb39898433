"""Tests that incremental jobs read only new source files and detect any other file change."""

import os
from itertools import count
from pathlib import Path

import pytest

from shelfcast.jobs.catch_up import catch_up_new_files
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.quality import WAREHOUSE_TESTS
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.file_changes import BucketedReplica, detect_source_changes
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table
from tests.comparing import by, rows
from tests.measuring import rows_moved
from tests.shops import BASE_TABLES, make_feed_line, write_rows
from tests.stopping import stopped_at


class IncrementalShop(Shop):
    """A shop with one directory per table. By default, each file's mtime is one second after the previous one."""

    def __init__(self, spark, folder: Path):
        super().__init__(spark, folder)
        self._clock = count(1_700_000_000)
        for table in SCHEMAS:
            self.write(table, "first", BASE_TABLES.get(table, []))

    def file(self, table: str, name: str) -> Path:
        return Path(self.path(table), f"{name}.parquet")

    def write(
        self, table: str, name: str, records: list[dict], at: float | None = None
    ) -> None:
        write_rows(self.file(table, name), table, records)
        os.utime(self.file(table, name), (at or next(self._clock),) * 2)

    def make_unreadable(self, table: str, name: str) -> None:
        """Deliberately corrupt a file for the test, preserving its size and mtime."""
        path = self.file(table, name)
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def shop(spark, tmp_path) -> IncrementalShop:
    return IncrementalShop(spark, tmp_path / "the shop")


def customers(*ids: str) -> list[dict]:
    return [{"customer_id": id_} for id_ in ids]


def make_deliveries(*delivery_ids: int) -> list[dict]:
    return [
        {
            "delivery_id": n,
            "order_id": f"o{n}",
            "order_lines": [make_feed_line(f"l{n}")],
        }
        for n in delivery_ids
    ]


def test_detects_new_files_as_appends_and_other_changes_as_rewrites(shop):
    watermarks = {
        "customers": None,
        "products": detect_source_changes(shop, {"products": None})["products"].mark,
    }

    def poll_changes() -> dict[str, tuple]:
        changes = detect_source_changes(shop, watermarks)
        watermarks.update(
            {table: list(change.mark) for table, change in changes.items()}
        )
        return {
            table: (change.rewritten, sorted(by("customer_id", change.rows)))
            for table, change in changes.items()
        }

    assert poll_changes() == {"customers": (True, ["c1"])}
    assert poll_changes() == {}
    shop.make_unreadable("customers", "first")
    shop.write("customers", "second", customers("c2"))
    shop.write("customers", "third", customers("c3"))
    shop.write("customers", "_unfinished", customers("hidden"))
    assert poll_changes() == {"customers": (False, ["c2", "c3"])}
    shop.write("customers", "first", customers("c0"))
    assert poll_changes() == {"customers": (True, ["c0", "c2", "c3"])}
    shop.write(
        "customers",
        "late",
        customers("c4"),
        at=shop.file("customers", "first").stat().st_mtime,
    )
    assert poll_changes() == {"customers": (True, ["c0", "c2", "c3", "c4"])}
    for name in ("first", "second", "third", "late"):
        shop.file("customers", name).unlink()
    assert poll_changes() == {"customers": (True, [])}
    shop.write("customers", "old", customers("c5"), at=5)
    assert poll_changes() == {"customers": (False, ["c5"])}


def test_bucketed_replica_stays_in_sync_after_interruption(spark, shop, tmp_path):
    def lookup_customer_ids(source: Shop = shop) -> list[str]:
        keys_df = create_literal_df(
            spark, zip(["c1", "c2", "c2", "c9", None]), "customer_id string"
        )
        replica = BucketedReplica(
            source, "customers", ["customer_id", "country"], tmp_path / "copy"
        )
        return sorted(row.customer_id for row in replica.lookup(keys_df).collect())

    assert lookup_customer_ids() == ["c1"]
    shop.write("customers", "second", customers("c2", "c3"))
    with stopped_at("append", "copy", BucketedTable):
        lookup_customer_ids()
    assert lookup_customer_ids() == lookup_customer_ids() == ["c1", "c2"]
    shop.write("customers", "first", customers("c9"))
    assert lookup_customer_ids() == ["c2", "c9"]
    assert lookup_customer_ids(
        shop.replacing(customers=shop["customers"].filter("customer_id != 'c9'"))
    ) == ["c2"]


def test_catch_up_reads_only_new_feed_files_including_late_arrivals(
    spark, shop, tmp_path
):
    def run_catch_up() -> list[str]:
        return sorted(
            row.order_id
            for row in catch_up_new_files(shop, tmp_path / "orders")
            .lines.read()
            .collect()
        )

    shop.write("order_feed", "monday", make_deliveries(1, 2))
    assert run_catch_up() == ["o1", "o2"]
    shop.write("order_feed", "late", make_deliveries(2, 3), at=5)
    assert run_catch_up() == ["o1", "o2", "o3"]

    for name in ("monday", "late"):
        shop.make_unreadable("order_feed", name)
    shop.write("order_feed", "tuesday", make_deliveries(1, 4))
    with stopped_at("record", "ledger", BucketedTable):
        run_catch_up()
    assert run_catch_up() == ["o1", "o2", "o3", "o4"]

    paths_before = set(tmp_path.rglob("*"))
    assert len(run_catch_up()) == 4 and set(tmp_path.rglob("*")) == paths_before


def test_catch_up_shuffle_does_not_grow_with_feed_history(spark, tmp_path):
    shuffled_counts = []
    for history_size in (500, 5_000):
        shop = IncrementalShop(spark, tmp_path / f"shop{history_size}")
        store_dir = tmp_path / f"orders{history_size}"
        shop.write(
            "order_feed", "history", make_deliveries(*range(100, 100 + history_size))
        )
        catch_up_new_files(shop, store_dir)
        shop.write("order_feed", "today", make_deliveries(*range(100)))
        with rows_moved(spark) as metrics:
            catch_up_new_files(shop, store_dir)
        shuffled_counts.append(metrics["shuffled"])

    assert 0 < shuffled_counts[1] <= shuffled_counts[0] < 5_000
