"""Test that the star schema is published, queried and exported as one consistent version."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from shelfcast.functions.dates import Period
from shelfcast.jobs import lake
from shelfcast.jobs.lake import (
    export_to_lake,
    commit_pending_export,
    list_stale_exports,
)
from shelfcast.jobs.warehouse import GOLD_TABLES, StarDraft, Warehouse
from shelfcast.jobs.warehouse_status import get_star_status
from tests.comparing import rows
from tests.shops import make_feed_line
from tests.stopping import stopped_at

ORDER_DATES = {
    "march": "2025-03-31",
    "april": "2025-04-01",
    "may": "2025-05-20",
    "next year": "2026-04-01",
}
SALES = {
    "shop_orders": [
        {"order_id": name, "order_date": day} for name, day in ORDER_DATES.items()
    ],
    "order_items": [{"order_id": name} for name in ORDER_DATES],
}


def get_reader_status(reader: Warehouse) -> tuple:
    status = get_star_status(reader, Period.year(2025)).first()
    return status.version, status.n_customers, status.n_sales, status.n_orphans


def test_readers_see_consistent_snapshot_when_publish_is_interrupted(
    spark, make_shop, tmp_path
):
    Warehouse(spark, tmp_path).publish(make_shop(**SALES).folder)
    reader = Warehouse(spark, tmp_path)
    updated_shop = make_shop(
        customers=[{"customer_id": name} for name in ("c1", "c2")],
        shop_orders=[*SALES["shop_orders"], {"order_id": "o1", "customer_id": "c2"}],
        order_items=[*SALES["order_items"], {}],
    )

    with stopped_at("replace", "dim_customer"):
        Warehouse(spark, tmp_path).publish(updated_shop.folder)
    partial_draft = StarDraft(reader, updated_shop)
    uncommitted_draft = StarDraft(reader, updated_shop)
    partial_draft.write(["fact_sales"])
    uncommitted_draft.write(GOLD_TABLES)
    with pytest.raises(ValueError, match="lacks dim_customer"):
        reader.make_current(partial_draft)
    assert get_reader_status(Warehouse(spark, tmp_path)) == (1, 1, 4, 0)

    Warehouse(spark, tmp_path).publish(updated_shop.folder)
    assert get_reader_status(Warehouse(spark, tmp_path)) == (2, 2, 5, 0)
    assert get_reader_status(reader) == (1, 1, 4, 0)
    assert len(reader.stale_stars()) == 3


@pytest.fixture(scope="module")
def spring(spark, tmp_path_factory, make_shop) -> Warehouse:
    """Return a warehouse with every sales partition corrupted except March and April 2025."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("spring"))
    warehouse.publish(make_shop(**SALES).folder)
    for month in (202505, 202604):
        (file,) = Path(warehouse.folder).rglob(f"year_month={month}/*.parquet")
        file.write_bytes(b"deliberately corrupted for the test")
    return warehouse


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
@pytest.mark.parametrize(
    "rest_of_statement",
    [
        "fact_sales JOIN dim_date USING (date_key) WHERE date BETWEEN :start AND :end",
        "dim_date d, fact_sales f WHERE f.date_key = d.date_key AND d.date >= :start AND d.date <= :end_as_text",
        "fact_sales LEFT JOIN dim_date USING (date_key) WHERE year = 2025 AND month IN (3, 4)",
        "fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key) WHERE date < '2025-05-01'",
        "fact_sales WHERE date_key <= 20250430",
        "(SELECT total_revenue AS revenue FROM v_daily_revenue WHERE date BETWEEN :start AND :end)",
    ],
)
def test_sql_prunes_unselected_month_partitions(
    spring, configure, rest_of_statement, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    parameters = {
        "start": date(2025, 3, 17),
        "end": date(2025, 4, 30),
        "end_as_text": "2025-04-30",
    }
    assert (
        spring.sql(f"SELECT sum(revenue) FROM {rest_of_statement}", parameters).first()[
            0
        ]
        == 20
    )


def test_sql_fails_when_reading_corrupt_partition(spring):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spring.sql(
            "SELECT sum(revenue) FROM fact_sales JOIN dim_date USING (date_key) WHERE month = 4"
        ).collect()


def test_export_commit_replaces_all_models_despite_interruption_at_every_rename(
    spark, make_shop, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    lake_dir = tmp_path / "lake"
    warehouse.publish(make_shop(**SALES).folder)

    def list_exported_files(root: Path) -> set[Path]:
        return {file.relative_to(root) for file in root.glob("*/*.parquet/part-*")}

    def fail_after_renames(max_renames: int) -> None:
        rename_counter = count()

        def move_or_fail(*args) -> None:
            if next(rename_counter) == max_renames:
                raise OSError("stopped on purpose")
            original_move(*args)

        monkeypatch.setattr(lake, "move", move_or_fail)

    export_to_lake(warehouse, str(lake_dir))
    old_files = list_exported_files(lake_dir)
    original_move = lake.move
    fail_after_renames(0)
    with pytest.raises(OSError, match="on purpose"):
        export_to_lake(warehouse, str(lake_dir))
    (staging_dir,) = lake_dir.glob("_incoming/*")
    new_files = list_exported_files(staging_dir)

    for _ in range(2 * 19 - 1):
        assert list_stale_exports(spark, str(lake_dir)) == []
        fail_after_renames(1)
        with pytest.raises(OSError, match="on purpose"):
            commit_pending_export(spark, str(lake_dir))
    fail_after_renames(1)

    assert len(commit_pending_export(spark, str(lake_dir))) == 1
    assert commit_pending_export(spark, str(lake_dir)) == []
    assert (
        list_exported_files(lake_dir) == new_files
        and len({file.parent for file in new_files}) == 19
    )
    assert list_exported_files(lake_dir / "_replaced" / staging_dir.name) == old_files
