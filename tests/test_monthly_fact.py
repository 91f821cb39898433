"""Tests for reading, rebuilding, upserting and compacting the fact table by monthly partition."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators.frames import create_literal_df
from shelfcast.sources import table as table_module
from shelfcast.sources.table import Table
from tests.comparing import by, rows
from tests.shops import make_feed_line

ORDER_DATES = {"march": "2025-03-31", "april": "2025-04-01", "may": "2025-05-20"}
SALES = {
    "shop_orders": [
        {"order_id": name, "order_date": day, "shipping_cost": 6}
        for name, day in ORDER_DATES.items()
    ],
    "order_items": [{"order_id": name} for name in ORDER_DATES],
}


@pytest.fixture
def warehouse(spark, make_shop, tmp_path) -> Warehouse:
    sales_warehouse = Warehouse(spark, tmp_path / "warehouse")
    sales_warehouse.rebuild("fact_sales", make_shop(**SALES))
    return sales_warehouse


def list_data_files(root_dir, month: int) -> list[Path]:
    return sorted(Path(root_dir).rglob(f"year_month={month}/*.parquet"))


def test_date_range_lists_overlapping_months():
    assert Period(date(2024, 11, 30), date(2025, 1, 1)).months == [
        202411,
        202412,
        202501,
    ]
    assert Period(date(2025, 1, 2), date(2025, 1, 1)).months == []
    assert Period.month(202402) == Period(date(2024, 2, 1), date(2024, 2, 29))


def test_rebuild_months_overwrites_partitions_atomically(make_shop, warehouse):
    march_files = list_data_files(warehouse.folder, 202503)
    order_items = [{"order_id": name, "quantity": 5} for name in ("march", "april")]
    updated = make_shop(shop_orders=SALES["shop_orders"], order_items=order_items)
    failing_df = updated["order_items"].withColumn(
        "quantity", F.expr("if(quantity > 0, raise_error('disk full'), 1)")
    )

    def read_quantities() -> dict:
        return {
            order_id: sale["quantity"]
            for order_id, sale in by("order_id", warehouse.fact_sales()).items()
        }

    with pytest.raises(Exception, match="disk full"):
        warehouse.rebuild_months(
            [202504, 202505], updated.replacing(order_items=failing_df)
        )
    assert read_quantities() == {"march": 1, "april": 1, "may": 1}

    warehouse.rebuild_months([202504, 202505], updated)
    assert read_quantities() == {"march": 1, "april": 5}
    assert list_data_files(warehouse.folder, 202503) == march_files
    stale_dirs = {
        Path(path).name for path in warehouse.table("fact_sales").stale_folders()
    }
    assert {name for name in stale_dirs if "month" in name} == {
        "year_month=202504",
        "year_month=202505",
    }


def test_compacts_only_partitions_with_many_small_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    table = Table(spark, tmp_path, key=["k"], date_key="day")
    batches = [
        [("a", 20250101, 0), ("b", 20250201, 0)],
        [("a", 20250101, 1)],
        [("b", 20250201, 2)],
    ]
    for batch in [*batches, [("b", 20250201, 3)]]:
        table.upsert(create_literal_df(spark, batch, "k string, day int, v int"))

    assert sorted(Table(spark, tmp_path).read().collect()) == [
        ("a", 20250101, 1),
        ("b", 20250201, 3),
    ]
    assert [len(table.read([month]).inputFiles()) for month in (202501, 202502)] == [
        2,
        1,
    ]
    assert len(list_data_files(tmp_path, 202501)) == 2
