"""Test source readers, table storage and the shared scratch directory."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from shelfcast.jobs.importing import MissingColumnsError, import_exports
from shelfcast.operators import merging
from shelfcast.operators.frames import create_literal_df, union_all
from shelfcast.plans.star import SourceStar
from shelfcast.sources import table as table_module
from shelfcast.sources.database import copy_database, uuid_range_predicates
from shelfcast.sources.files import CommitLog
from shelfcast.sources.order_files import read_order_files
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import shared_folder
from shelfcast.sources.shop import Shop, conform_to_schema
from shelfcast.sources.table import Table, find_tables
from tests.comparing import assert_same_rows, by, rows


def pairs(spark, *data):
    return create_literal_df(spark, data, "k string, v int")


def content(table: Table) -> dict:
    stored_rows = table.read().collect()
    assert len(stored_rows) == len(dict(stored_rows))
    return dict(stored_rows)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "pairs", key=["k"])


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("small_table_bytes", [0, merging.SMALL_TABLE_BYTES])
def test_insert_preserves_existing_rows_and_upsert_overwrites_them(
    spark, table, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", small_table_bytes)
    table.insert_new(pairs(spark, ("a", 1), (None, 1)))
    table.insert_new(pairs(spark, ("a", 2), ("b", 2)))
    assert content(table) == {"a": 1, None: 1, "b": 2}

    table.upsert(pairs(spark, ("a", 3), (None, 3), ("c", 3)))
    table.upsert(pairs(spark, ("a", None)))
    assert content(table) == {"a": None, None: 3, "b": 2, "c": 3}

    table.replace(pairs(spark, ("z", 9)))
    assert content(table) == {"z": 9}


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(pairs(spark, ("a", 1)))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS k", "if(id = 3, raise_error('disk full'), 1) AS v"
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert content(table) == {"a": 1}


def test_read_snapshot_is_isolated_from_later_writes(spark, table):
    table.replace(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert (dict(snapshot_df.collect()), content(table)) == ({"a": 1}, {"a": 2})


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        table.append(create_literal_df(spark, [("b", "text")], "k string, v string"))


def test_table_is_compacted_and_lists_stale_folders(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    for value in range(3):
        table.upsert(pairs(spark, ("a", value), (f"k{value}", value)))

    assert content(table) == {"a": 2, "k0": 0, "k1": 1, "k2": 2}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    (discovered_table,) = find_tables(spark, str(tmp_path))
    assert len(discovered_table.stale_folders()) == 3


def test_append_compaction_does_not_rewrite_base_or_compacted_data(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    active_folders = []
    for value in range(5):
        table.append(pairs(spark, (f"k{value}", value)))
        active_folders.append({Path(file).parent for file in table.read().inputFiles()})

    assert content(table) == {f"k{value}": value for value in range(5)}
    assert [len(folders) for folders in active_folders] == [1, 2, 2, 3, 3]
    assert active_folders[0] < active_folders[2] < active_folders[4]


def test_commit_log_ignores_draft_from_interrupted_run(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.record({"n": 1})
    # Simulate a truncated commit file.
    (tmp_path / "00000002.json.abc.draft").write_text('{"n": ')
    assert commit_log.latest() == {"n": 1}
    commit_log.record({"n": 2})
    assert commit_log.latest() == {"n": 2}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(make_mock_session({}))


def test_conform_to_schema_fills_missing_columns_with_defaults(spark):
    partial_df = create_literal_df(
        spark, [(7, "12.5", "x")], "order_id int, total_amount string, extra string"
    )
    orders_df = conform_to_schema(partial_df, "shop_orders")
    (order,) = rows(orders_df)
    assert orders_df.schema.simpleString() == SCHEMAS["shop_orders"].simpleString()
    assert (order["order_id"], order["total_amount"], order["shipping_cost"]) == (
        "7",
        Decimal("12.5"),
        0,
    )
    assert (order["payment_status"], order["acquisition_channel"]) == ("pending", None)
    assert order["created_at"] is not None


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_rows_round_trip_through_other_file_formats(
    spark, awkward_dir, tmp_path, file_format
):
    categories_df = Shop(spark, awkward_dir)["categories"]
    categories_df.write.save(
        str(tmp_path / f"categories.{file_format}"),
        file_format,
        header=True,
        escape='"',
    )
    assert_same_rows(
        rows(Shop(spark, tmp_path, file_format)["categories"]), rows(categories_df)
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_reader_defaults_missing_columns_and_preserves_nulls(
    spark, make_shop, tmp_path, file_format
):
    shop = make_shop(
        shop_orders=[{"order_id": "o1", "order_status": None}, {}], order_items=[{}]
    )
    partial_df = shop["shop_orders"].drop(
        "shipping_cost", "payment_status", "created_at"
    )
    reordered_df = partial_df.select(partial_df.columns[::-1]).withColumn(
        "extra", F.lit(1)
    )
    reordered_df.write.save(
        str(tmp_path / f"shop_orders.{file_format}"), file_format, header=True
    )

    orders_df = Shop(spark, tmp_path, file_format)["shop_orders"]

    order = by(
        "order_id",
        orders_df.filter("payment_status = 'pending' AND created_at IS NOT NULL"),
    )["o1"]
    assert (order["total_amount"], order["shipping_cost"], order["order_status"]) == (
        10,
        0,
        None,
    )
    assert orders_df.schema.simpleString() == SCHEMAS["shop_orders"].simpleString()
    assert not any(field.metadata for field in orders_df.schema)
    assert (
        SourceStar(shop.replacing(shop_orders=orders_df))
        .fact_sales()
        .first()
        .shipping_cost
        == 0
    )


def test_import_validates_required_columns_and_reports_defaulted_columns(
    spark, make_shop, tmp_path
):
    customers = [
        {
            "customer_id": "c1",
            "country": "Spain",
            "city": ' "a",\r\nb\\N ',
            "last_name": "",
        }
    ]
    source_shop = make_shop(customers=customers)
    export_dir = Path(make_shop().folder)
    (export_dir / "customers.parquet").unlink()

    def export_without(*columns: str) -> None:
        options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        source_shop["customers"].drop(*columns).write.csv(
            str(export_dir / "customers.csv"), "overwrite", **options
        )

    export_without("email")
    with pytest.raises(MissingColumnsError, match=r"customers\.csv .* email"):
        import_exports(spark, str(export_dir), str(tmp_path))
    assert not list(tmp_path.iterdir())

    export_without("country", "acquisition_source")
    report = rows(
        import_exports(spark, str(export_dir), str(tmp_path)).compared_with(source_shop)
    )
    assert len(report) == 66
    assert [
        tuple(row.values()) for row in report if row["defaulted"] or row["n_changed"]
    ] == [("customers", "country", True, 1, 0, 1)]


def test_uuid_ranges_partition_table_evenly(spark, sample_dir):
    count_exprs = [
        F.count_if(F.expr(predicate))
        for predicate in uuid_range_predicates("order_id", 5)
    ]
    partition_sizes = Shop(spark, sample_dir)["shop_orders"].agg(*count_exprs).first()
    assert sum(partition_sizes) == 5000
    assert all(900 < size < 1100 for size in partition_sizes)


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_database_copy_contains_each_row_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, n_tasks
):
    shop = Shop(spark, awkward_dir)

    def mock_jdbc(_reader, _url, table, predicates, properties):
        source_df = shop["shop_orders" if table == "orders" else table]
        return union_all(source_df.filter(predicate) for predicate in predicates)

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    copied_shop = copy_database(spark, "jdbc:stand-in", str(tmp_path), n_tasks)

    for table in ("shop_orders", "inventory"):
        assert_same_rows(rows(copied_shop[table]), rows(shop[table]))


def test_malformed_order_records_are_quarantined(spark, tmp_path):
    # Synthetic delivery records, deliberately malformed.
    malformed_records = [
        '{"delivery_id": 2, "total_amount": "a lot"}',
        '{"delivery_id": 3, "order_lines": [{"quantity": "x"}]}',
        "{oops",
    ]
    valid_record = '{"delivery_id": 1, "received_at": "2026-03-15T01:02:03.000004", "total_amount": 0.07, "order_status": ""}'
    (tmp_path / "orders.json").write_text("\n".join([valid_record, *malformed_records]))
    quarantine_table = Table(spark, tmp_path / "unreadable")

    deliveries_df = read_order_files(
        spark, str(tmp_path / "orders.json"), quarantine_table
    )

    assert deliveries_df.select("delivery_id").count() == 1
    (delivery,) = rows(deliveries_df)
    assert delivery["received_at"].isoformat() == "2026-03-15T01:02:03.000004+00:00"
    assert (delivery["total_amount"], delivery["order_status"]) == (Decimal("0.07"), "")
    assert sorted(row["raw_line"] for row in rows(quarantine_table.read())) == sorted(
        malformed_records
    )
