"""End-to-end CLI tests, from order feed ingestion to the restock plan."""

import json
import shutil
from itertools import count

import pytest

from shelfcast.cli import COMMANDS, build_parser, main
from tests import shops
from tests.comparing import rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that points each named folder option under `tmp_path` and returns the result rows."""
    outputs = (tmp_path / f"output-{n}" for n in count())

    def run_command(
        command: str, folders: str, *options: str, status: int = 0
    ) -> list[dict] | None:
        output = next(outputs)
        folder_options = [f"--{name}={tmp_path / name}" for name in folders.split()]
        assert (
            main([command, *folder_options, *options, f"--output={output}"]) == status
        )
        return rows(spark.read.parquet(str(output))) if output.exists() else None

    tables = shops.make_seasonal_tables()
    line = shops.make_feed_line("fed", product_id="Oils")
    delivery = {"order_id": "fed", "order_date": "2025-11-30", "order_lines": [line]}
    log_entries = [{"run_id": "earlier"}, {"kind": "metric", "mape": 0.9}]
    shops.write_shop(
        tmp_path / "source", **tables, order_feed=[delivery], ops_log=log_entries
    )
    return run_command


@pytest.fixture
def landing(run, tmp_path) -> None:
    """Copy every source table to the landing zone."""
    for file in (tmp_path / "source").iterdir():
        (tmp_path / "landing" / file.stem).mkdir(parents=True)
        shutil.copy(file, tmp_path / "landing" / file.stem)


def test_end_to_end_from_order_feed_to_restock_plan(run, tmp_path):
    run("catch-up", "source orders")
    report = run("refresh", "source orders warehouse", "--run-id=first")
    assert {(model["run_status"], model["new_orders"]) for model in report} == {
        ("success", 701)
    }
    assert {model["pass_rate"] for model in run("test-history", "warehouse")} == {1}
    assert run("smoke-checks", "warehouse", status=1)

    run("rebuild-months", "warehouse", "--month=2025-11")
    statement = "--statement=SELECT count(*) AS n FROM fact_sales WHERE order_id = :id"
    assert run("sql", "warehouse", statement, "--parameter", "id", "fed") == [{"n": 1}]

    (status,) = run("status", "warehouse", "--days", "2025-11-30", "2025-11-30")
    assert (status["version"], status["n_sales"], status["range_revenue"]) == (
        1,
        2004,
        40,
    )
    (tmp_path / "id-files").write_text("unknown\n")
    table_names = [
        row["table_name"]
        for row in run("look-up", "orders warehouse id-files", "--order-id=fed")
    ]
    assert sorted(table_names) == ["fact_sales", "none", "order_items", "shop_orders"]

    (decision,) = run("retrain", "warehouse models", "--trees=2", "--trigger=drift")
    assert (decision["upstream_status"], decision["decision"]) == (
        "success",
        "promoted",
    )
    run("promote", "models", f"--version={decision['model_version']}")
    assert run("model-card", "models")[0]["model_version"] == decision["model_version"]
    assert (
        len(run("forecast", "warehouse models", "--category=Robes", "--horizon=7")) == 7
    )
    assert {
        row["signal"] for row in run("restock", "warehouse models", "--lead-time=2")
    } == {"orange", "green"}

    (monitor_result,) = run("monitor", "warehouse models", "--mape-threshold=0.001")
    (model_health,) = run("model-health", "warehouse models")
    assert (model_health["mape"], model_health["action"]) == (
        monitor_result["mape"],
        "trigger_retrain",
    )
    assert model_health["last_promotion_ms"] is not None
    (run_health,) = run("run-health", "warehouse models")
    assert (run_health["last_run_id"], run_health["freshness"]) == ("first", "green")
    (stale,) = run("stale-folders", "", f"--folder={tmp_path / 'warehouse'}")
    assert stale["folder"].endswith("year_month=202511")


def test_catch_up_ingests_json_deliveries(run, tmp_path):
    # Synthetic input: one valid delivery and one truncated JSON line.
    delivery = {
        "delivery_id": 1,
        "received_at": "2026-03-15T00:00:00Z",
        "order_id": "sent",
        "customer_id": "c1",
    }
    (tmp_path / "json-files").write_text(
        json.dumps(delivery | {"total_amount": 5}) + '\n{"delivery_id": '
    )

    for _ in range(2):
        run("catch-up", "source orders json-files")

    stored_orders = run("read-table", "", f"--table={tmp_path / 'orders/shop_orders'}")
    assert [order["order_id"] for order in stored_orders if order["delivery_id"]] == [
        "sent"
    ]
    assert len(run("read-table", "", f"--table={tmp_path / 'orders/unreadable'}")) == 1


@pytest.mark.parametrize(
    ("command", "folders", "table", "n_rows"),
    [
        (
            "stream-gold",
            "source orders warehouse",
            "warehouse/stars/*/fact_sales",
            2004,
        ),
        ("stream-orders", "source target", "target", 1),
        ("stream-fact", "source target", "target/fact_sales", 2003),
        ("stream-demand", "source target", "target", 2003),
        ("stream-runs", "target", "target", 1),
    ],
)
def test_stream_processes_landing_zone_files(
    run, landing, tmp_path, command, folders, table, n_rows
):
    run(command, f"{folders} landing checkpoint", "--every=once")
    (table_path,) = tmp_path.glob(table)
    assert len(run("read-table", "", f"--table={table_path}")) == n_rows


def test_streamed_threshold_breach_requests_retraining(spark, run, landing, tmp_path):
    run("stream-requests", "target landing checkpoint", "--every=once")
    assert spark.read.parquet(str(tmp_path / "target")).first().reasons == ["mape"]


def test_exports_are_imported_and_published_with_masking(run, tmp_path):
    imported = run("import-files", "target", f"--exports={tmp_path / 'source'}")
    assert [table["defaulted_columns"] for table in imported] == [[]] * 10

    run(
        "publish-masked",
        "",
        f"--source={tmp_path / 'target'}",
        f"--target={tmp_path / 'analysts'}",
    )
    assert (
        run("read-table", "", f"--table={tmp_path / 'analysts/stg_customers'}")[0][
            "email"
        ]
        == "***"
    )


def test_merge_customers_succeeds_and_finish_export_is_noop_on_complete_lake(run):
    assert run("merge-customers", "source target") == []
    assert run("finish-export", "target") == []


def test_stale_sources_fail_the_freshness_check(run):
    assert {table["freshness"] for table in run("freshness", "source", status=1)} == {
        "red",
        None,
    }


def test_runs_predefined_query_by_name(run):
    assert len(run("query", "source", "--name=stock_by_category")) == 4


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out
