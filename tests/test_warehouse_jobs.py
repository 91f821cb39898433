"""Tests for the warehouse publishing, export and governance jobs."""

import json
from datetime import date
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs import manifests
from shelfcast.jobs.bootstrap import bootstrap_warehouse, read_bootstrapped_sales
from shelfcast.jobs.calendar import top_up_calendar
from shelfcast.jobs.governance import (
    publish_catalogue,
    publish_masked,
    publish_tagged,
    apply_retention_policy,
)
from shelfcast.jobs.lake import export_to_lake, list_stale_exports
from shelfcast.jobs.refresh import refresh_warehouse
from shelfcast.jobs.run_log import (
    get_last_successful_start,
    merge_run_reports,
    recorded_run,
    run_table,
)
from shelfcast.jobs.warehouse import GOLD_TABLES, GOLD_VIEWS, Warehouse
from shelfcast.operators.data_tests import holds
from shelfcast.plans.governance import PII_CATEGORIES, Roles, build_column_catalogue
from shelfcast.plans.quality import WAREHOUSE_TESTS
from shelfcast.queries import operations_sql, reports_sql, warehouse_sql
from shelfcast.queries.warehouse import AS_OF, pii_guard
from shelfcast.sources.schemas import SOURCE_TABLES
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table
from tests.comparing import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    by,
    rows,
    get_reference_sql,
)
from tests.shops import parse_utc_timestamp
from tests.stopping import stopped_at

ONE_SALE = {"shop_orders": [{"order_id": "o1"}], "order_items": [{}]}


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    Warehouse(
        spark, warehouse_dir, roles=Roles("Head of Shop", "Shop steward")
    ).publish(awkward_dir)
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("view", GOLD_VIEWS)
def test_gold_views_match_reference_sql(warehouse, awkward_dir, view):
    assert_matches_sql(
        warehouse.model("gold", view), getattr(reports_sql, view.upper()), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_channels",
        "period_kpis",
        "sql_revenue_by_day",
        "data_today",
        "data_overview",
        "feature_frame",
        "customer_features",
        "quality_suite",
    ],
)
def test_queries_on_published_warehouse_match_reference_sql(
    spark, warehouse, awkward_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, warehouse.folder), get_reference_sql(name), awkward_dir
    )


def test_parameterized_sql_prevents_injection(warehouse):
    statement = """
        SELECT count(*) FROM stg_orders JOIN DIM_CHANNEL ON channel_name = acquisition_channel
        WHERE channel_name = :c
    """
    assert warehouse.sql(statement, {"c": "tiktok"}).first()[0] > 0
    assert warehouse.sql(statement, {"c": "' OR true --"}).first()[0] == 0


def test_column_catalogue_covers_silver_and_gold_layers(warehouse):
    catalogue = rows(
        build_column_catalogue(warehouse.models()).filter("description IS NOT NULL")
    )
    tags = {
        (row["model"], row["column_name"]): list(row.values())[2:7] for row in catalogue
    }
    assert len({model for model, _ in tags}) == 19
    assert tags["fact_sales", "customer_key"] == [
        True,
        "identifier",
        "C3",
        "indirect",
        1825,
    ]
    assert tags["v_daily_revenue", "total_shipping"] == [
        False,
        "financial",
        "C2",
        "none",
        3650,
    ]


def test_catalogue_has_lineage_and_classification_for_every_model(warehouse):
    for _ in range(2):
        catalogue = by("model", publish_catalogue(warehouse))

    assert len(catalogue) == 19
    for entry in catalogue.values():
        assert set(entry["source_systems"]) <= {*SOURCE_TABLES, *catalogue, "generated"}
        assert (entry["classification"] == "C2") == (
            entry["pii_level"] == "none" or entry["model"] == "fact_sales"
        )
    assert list(catalogue["stg_customers"].values())[:11] == [
        *(
            "silver",
            "stg_customers",
            "C3",
            "direct",
            1825,
            "micro_batch_10min",
            ["customers"],
            10,
            4,
        ),
        *("Head of Shop", "Shop steward"),
    ]
    gold_pii = {
        name: entry["n_pii_columns"]
        for name, entry in catalogue.items()
        if entry["layer"] == "gold"
    }
    assert gold_pii == dict.fromkeys(gold_pii, 0) | {"dim_customer": 1, "fact_sales": 1}
    assert list(catalogue["dim_date"].values())[4:9] == [
        3650,
        "static",
        ["generated"],
        8,
        0,
    ]
    markdown = Path(warehouse.folder, "catalogue.md").read_text()
    assert markdown.count("\n## ") == 19
    assert "| line_total - 0.6 * unit_price * quantity. |" in markdown


def test_views_are_loaded_lazily(warehouse, monkeypatch):
    monkeypatch.setitem(GOLD_VIEWS, "v_top_products", None)
    assert warehouse.models()["dim_date"].count() == 1826


def test_failed_export_preserves_previous_export(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warehouse,
        "contents",
        lambda: [("gold", "dim_date"), ("gold", "v_daily_revenue")],
    )
    first_export = by("model", export_to_lake(warehouse, str(tmp_path)))
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}
    failing_df = spark.range(2).selectExpr(
        "if(id = 1, raise_error('disk full'), 1) AS year"
    )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(GOLD_VIEWS, "v_daily_revenue", lambda _: failing_df)
        export_to_lake(warehouse, str(tmp_path))

    assert {
        file: file.read_bytes() for file in tmp_path.rglob("part-*")
    } == original_files
    assert by("model", export_to_lake(warehouse, str(tmp_path))) == first_export
    (stale_export,) = list_stale_exports(spark, str(tmp_path))
    assert spark.read.parquet(f"{stale_export}/gold/dim_date.parquet").count() == 1826


def test_lake_export_is_complete_and_idempotent(
    spark, warehouse, awkward_dir, tmp_path
):
    warehouse.table("notes").replace(spark.range(0))
    report = by("model", export_to_lake(warehouse, str(tmp_path / "lake")))

    assert by("model", export_to_lake(warehouse, str(tmp_path / "lake"))) == report
    assert len(report) == 19 + 1
    assert list(report["notes"].values()) == [
        "gold",
        "notes",
        "gold/notes.parquet",
        0,
        ["id"],
    ]
    exported = {
        name: spark.read.parquet(str(tmp_path / "lake" / row["path"]))
        for name, row in report.items()
    }
    for name in ("stg_orders", "stg_rag_conversations", "fact_sales"):
        assert_matches_sql(
            exported[name], getattr(warehouse_sql, name.upper()), awkward_dir
        )
        assert report[name]["row_count"] == exported[name].count()
    assert exported["dim_customer"].schema["customer_id"].metadata["pii"]


def test_interrupted_refresh_is_logged_and_can_be_retried(
    spark, make_shop, tmp_path, caplog
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(make_shop(**ONE_SALE).folder)
    source_dir = make_shop(
        shop_orders=[{"order_id": "o1"}, {"created_at": "2025-02-01"}],
        order_items=[{}, {}],
    ).folder

    with stopped_at("replace", "fact_sales"):
        refresh_warehouse(spark, source_dir, tmp_path, "run-1")

    assert warehouse.fact_sales().count() == 1
    assert by("run_id", warehouse.runs.read())["run-1"]["status"] == "failed"
    assert get_last_successful_start(warehouse.runs) is None
    (alert,) = (
        json.loads(record.message)
        for record in caplog.records
        if record.name == "shelfcast.alerts"
    )
    assert (alert["event"], alert["run_id"]) == ("run_failed", "run-1")

    report = by(
        "model",
        refresh_warehouse(
            spark, source_dir, tmp_path, "run-1", parse_utc_timestamp("2025-02-01")
        ),
    )

    assert list(report["fact_sales"].values()) == [
        "gold",
        "fact_sales",
        2,
        0,
        "success",
        1,
    ]
    (run,) = rows(warehouse.runs.read())
    assert (run["status"], run["rows_processed"]) == ("success", 1)
    assert get_last_successful_start(warehouse.runs) == run["started_at"]


def test_run_is_logged_on_start_and_records_error_on_failure(spark, tmp_path):
    runs = run_table(spark, tmp_path)

    def read_run_states() -> list[tuple]:
        return [
            (run["status"], run["ended_at"] is None, run["error_message"])
            for run in rows(runs.read())
        ]

    with pytest.raises(OSError), recorded_run(runs, "nightly", "run-1"):
        assert read_run_states() == [("running", True, None)]
        raise OSError("disk full")
    assert read_run_states() == [("failed", False, "OSError: disk full")]


def test_warehouse_persists_its_date_range(spark, make_shop, tmp_path):
    shop = make_shop(
        shop_orders=[{"order_id": "o1", "order_date": "2030-05-05"}],
        order_items=[{}],
        calendar_events=[{"start_date": "2030-05-01", "end_date": "2030-05-09"}],
    )
    refresh_warehouse(spark, shop.folder, tmp_path, "run-1", period=Period.year(2030))
    Warehouse(spark, tmp_path).publish(shop.folder)

    (event,) = rows(QUERIES["v_sales_by_calendar_event"](spark, str(tmp_path)))
    assert (event["year"], event["total_revenue"]) == (2030, 10)
    assert Warehouse(spark, tmp_path).dim_date().count() == 365


def test_failing_custom_data_test_fails_run_without_blocking_publish(
    spark, make_shop, tmp_path
):
    tests = [
        *WAREHOUSE_TESTS,
        holds("v_daily_revenue", "total_revenue", "busy_day", "total_revenue > 100"),
    ]
    report = by(
        "model",
        refresh_warehouse(
            spark, make_shop(**ONE_SALE).folder, tmp_path, "run-1", tests=tests
        ),
    )

    assert list(report["v_daily_revenue"].values())[2:5] == [1, 1, "failed"]
    assert (
        Warehouse(spark, tmp_path)
        .test_results.read()
        .filter("run_id = 'run-1'")
        .count()
        == 58 + 1
    )


def test_incremental_run_report_upserts_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    log_df = Shop(spark, awkward_dir)["ops_log"]
    table = run_table(spark, tmp_path)
    for year in (2024, 2025, 2026, 2026):
        merge_run_reports(
            table, log_df.filter(Period.year(year).has_instant("logged_at"))
        )
    assert_matches_sql(table.read(), operations_sql.RUN_LOG_UPSERT, awkward_dir)


def test_bootstrap_rerun_inserts_only_new_rows(spark, awkward_dir, tmp_path):
    shop = Shop(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path)
    bootstrap_warehouse(
        shop.replacing(shop_orders=shop["shop_orders"].filter("order_id < 'o3'")),
        warehouse,
    )
    bootstrap_warehouse(shop, warehouse)

    assert_matches_sql(
        read_bootstrapped_sales(warehouse),
        warehouse_sql.BOOTSTRAP_GOLD_LOAD,
        awkward_dir,
    )
    gold_rows = {
        name: by(warehouse.table(name).key[0], warehouse.table(name).read())
        for name in GOLD_TABLES
    }
    assert len(gold_rows["fact_sales"]) == read_bootstrapped_sales(warehouse).count()


def test_manifest_write_overwrites_only_target_partition(spark, make_shop, tmp_path):
    def write_and_read_manifests(orders_by_day: dict, period=None) -> dict:
        shop = make_shop(
            shop_orders=[
                {"order_id": i, "order_date": day}
                for day, ids in orders_by_day.items()
                for i in ids
            ],
            calendar_events=[
                {
                    "event_type": "nikah",
                    "start_date": "2025-06-02",
                    "end_date": "2025-06-02",
                }
            ],
        )
        manifests.write_manifests(
            shop["shop_orders"], shop["calendar_events"], str(tmp_path), period
        )
        partitions = by("folder", manifests.read_manifests(spark, str(tmp_path)))
        return {
            path: (row["event"], "".join(row["order_ids"]), row["order_count"])
            for path, row in partitions.items()
        }

    write_and_read_manifests({"2025-06-01": "ba", "2025-06-02": "zc"})
    (first_file,) = (tmp_path / "year=2025/month=06/day=01").glob("*.json")
    record = json.loads(first_file.read_text())
    assert record == {
        "date": "2025-06-01",
        "event": None,
        "order_ids": ["a", "b"],
        "count": 2,
    }

    assert write_and_read_manifests(
        {"2025-06-01": "x", "2025-06-02": "lkjihgfedc"}, Period.around(date(2025, 6, 2))
    ) == {
        "year=2025/month=06/day=01": (None, "ab", 2),
        "year=2025/month=06/day=02": ("Sale", "cdefghijkl", 10),
    }


def test_high_volume_day_writes_one_complete_manifest_record(
    spark, make_shop, tmp_path
):
    orders_df = spark.range(600_000).select(
        F.col("id").alias("order_id"),
        F.lit(parse_utc_timestamp("2025-06-01")).alias("order_date"),
    )
    shop = make_shop().replacing(shop_orders=orders_df)
    manifests.write_manifests(
        shop["shop_orders"], shop["calendar_events"], str(tmp_path)
    )

    (record,) = (
        json.loads(line)
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    )
    assert record["count"] == len(set(record["order_ids"])) == 600_000


def test_top_up_calendar_is_idempotent(make_shop, tmp_path):
    names = ["Summer Sale 2026", "Summer Sale 2026", "black friday 2026"]
    dates = {"start_date": "2026-01-01", "end_date": "2026-01-02"}
    shop = make_shop(calendar_events=[{"event_name": name, **dates} for name in names])

    first_df = top_up_calendar(shop["calendar_events"], tmp_path, 2029)
    second_df = top_up_calendar(first_df, tmp_path, 2029)

    assert len(by("calendar_event_id", first_df)) == 3 + 17
    assert by("event_name", first_df.filter("origin = 'added'"))["Black Friday 2029"][
        "start_date"
    ] == date(2029, 11, 30)
    assert_same_rows(rows(second_df.drop("origin")), rows(first_df.drop("origin")))


def test_governance_tags_are_stored_in_parquet_metadata(spark, awkward_dir, tmp_path):
    catalogue = rows(publish_tagged(Shop(spark, awkward_dir), str(tmp_path)))

    tags = {
        (row["model"], row["column_name"]): list(row.values())[2:8] for row in catalogue
    }
    assert len(tags) == len(catalogue) == 67
    assert tags["stg_customers", "email"] == [True, "contact", "C3", "direct", 1825, 60]
    assert tags["stg_orders", "total_amount"] == [
        False,
        "financial",
        "C2",
        "indirect",
        1825,
        500,
    ]
    assert tags["stg_orders", "order_day"] == [
        False,
        "none",
        "C2",
        "indirect",
        1825,
        500,
    ]
    assert tags["stg_rag_conversations", "question"] == [
        True,
        "behavioral",
        "C3",
        "indirect",
        1095,
        20,
    ]
    assert tags["stg_products", "sku"] == [False, "none", "C2", "none", 3650, 19]
    assert all(row["description"].endswith(".") for row in catalogue)
    files = Table(spark, tmp_path / "stg_shipments").read().inputFiles()
    assert (
        spark.read.parquet(*files).schema["tracking_number"].metadata["pii_category"]
        == "identifier"
    )


def test_masking_preserves_joins_and_covers_newly_tagged_columns(
    make_shop, tmp_path, monkeypatch
):
    monkeypatch.setitem(PII_CATEGORIES, "city", "contact")
    shop = make_shop(
        **ONE_SALE, customers=[{"customer_id": "c1", "city": ""}, {"customer_id": "c2"}]
    )
    models = publish_masked(shop, str(tmp_path))

    (customer,) = rows(
        models["stg_customers"].join(models["stg_orders"], "customer_id", "left_semi")
    )
    assert list(customer.values())[:6] == [
        md5(b"c1").hexdigest(),
        "***",
        "***",
        "***",
        "France",
        "***",
    ]
    assert models["stg_customers"].filter("city IS NULL").count() == 1
    assert len(models) == 10
    assert rows(models["stg_products"]) == rows(shop["products"])


def test_retention_is_idempotent_and_cannot_overwrite_input(
    spark, awkward_dir, tmp_path
):
    first = by(
        "table_name",
        apply_retention_policy(Shop(spark, awkward_dir), str(tmp_path / "once"), AS_OF),
    )
    second = by(
        "table_name",
        apply_retention_policy(
            Shop(spark, tmp_path / "once"), str(tmp_path / "twice"), AS_OF
        ),
    )

    assert all(row["expired_rows"] > 0 for row in first.values())
    assert second == {table: row | {"expired_rows": 0} for table, row in first.items()}
    with pytest.raises(Exception, match="already exists"):
        apply_retention_policy(Shop(spark, awkward_dir), awkward_dir, AS_OF)
    assert pq.read_metadata(Path(awkward_dir) / "shop_orders.parquet").num_rows == 500


def test_pii_guard_allows_only_tables_without_pii(spark, awkward_dir):
    report = by("table_name", pii_guard(spark, awkward_dir))
    allowed_counts = {
        table: row["rows_passed"] for table, row in report.items() if row["allowed"]
    }
    assert len(report) == 12
    assert allowed_counts == {
        "categories": 8,
        "calendar_events": 22,
        "products": 19,
        "inventory": 30,
        "ops_log": 400,
    }
    assert report["order_feed"] == {
        "table_name": "order_feed",
        "banned_columns": [
            "customer_id",
            "order_id",
            "order_lines.order_item_id",
            "shipment.tracking_number",
        ],
        "allowed": False,
        "rows_passed": 0,
    }
