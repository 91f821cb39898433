"""Command-line interface. Each command runs a single job, so it can be launched from any scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import Period, utc_now
from shelfcast.jobs import forecasting, governance, training
from shelfcast.jobs.bootstrap import bootstrap_warehouse
from shelfcast.jobs.calendar import top_up_calendar
from shelfcast.jobs.catch_up import OrderStore, catch_up, catch_up_new_files
from shelfcast.jobs.customer_merge import merge_customers
from shelfcast.jobs.importing import import_exports
from shelfcast.jobs.lake import (
    export_to_lake,
    commit_pending_export,
    list_stale_exports,
)
from shelfcast.jobs.manifests import write_manifests
from shelfcast.jobs.monitoring import monitor_model, report_column_drift
from shelfcast.jobs.operations_log import build_operations_log
from shelfcast.jobs.order_lookup import build_order_details
from shelfcast.jobs.refresh import refresh_warehouse
from shelfcast.jobs.run_log import get_last_successful_start
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.jobs.warehouse_status import get_star_status
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.explaining import explain_model
from shelfcast.ml.registry import ModelRegistry
from shelfcast.ml.segments import segment_customers, profile_segments
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans import operations
from shelfcast.plans.audits import smoke_checks, check_source_freshness
from shelfcast.plans.customers import customer_features
from shelfcast.plans.drift import Thresholds
from shelfcast.plans.forecasts import MAX_HORIZON
from shelfcast.plans.governance import Roles, build_column_catalogue
from shelfcast.plans.quality import WAREHOUSE_TESTS, compute_suite_pass_rates
from shelfcast.plans.stock import StockPolicy
from shelfcast.session import build_session
from shelfcast.sources.bucketed import find_stale_bucket_dirs
from shelfcast.sources.database import copy_database
from shelfcast.sources.order_files import read_order_files
from shelfcast.sources.scratch import materialize
from shelfcast.sources.shop import Shop
from shelfcast.sources.stored_fact import FACT_TABLE, StoredFact
from shelfcast.sources.table import Table, find_tables
from shelfcast.streaming.batches import REFRESH_INTERVAL, read_stream
from shelfcast.streaming.operations import stream_retrain_requests, stream_run_log
from shelfcast.streaming.orders import GoldRefresh, stream_new_orders
from shelfcast.streaming.sales import FactStream, stream_daily_demand

MAX_DISPLAY_ROWS = 100
QUERY_MODULES = (
    "warehouse",
    "reports",
    "quality",
    "demand",
    "models",
    "stock",
    "customers",
    "operations",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"shelfcast.queries.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _copy_database(spark, url, target, tasks=16):
    """Copy the source tables from the shop's database into a new source folder."""
    copy_database(spark, url, target, tasks)


def _import_files(spark, exports, target):
    """Import Parquet, JSON or CSV exports into a new source folder, and list the columns filled with defaults."""
    defaulted_columns = import_exports(spark, exports, target).defaulted
    return create_literal_df(
        spark,
        defaulted_columns.items(),
        "table_name string, defaulted_columns array<string>",
    )


def _refresh(
    spark,
    source,
    warehouse,
    orders=None,
    run_id=None,
    previous_start=None,
    days=None,
    roles=None,
):
    """Publish and test the warehouse, and record the run. Exits with 1 if a test fails."""
    previous_start = previous_start or get_last_successful_start(
        Warehouse(spark, warehouse).runs
    )
    run_id = run_id or utc_now().isoformat()
    period = Period(*days) if days else None
    roles = Roles(*roles) if roles else None
    return refresh_warehouse(
        spark,
        source,
        warehouse,
        run_id,
        previous_start,
        orders,
        period=period,
        roles=roles,
    )


def _rebuild_months(spark, warehouse, month):
    """Rebuild the given months of the sales fact table from the sources, leaving the others untouched."""
    Warehouse(spark, warehouse).rebuild_months(month)


def _status(spark, warehouse, days=None):
    """Report the current star schema version, row counts and revenue. Exits with 1 if there are orphaned sales."""
    dwh = Warehouse(spark, warehouse)
    return get_star_status(dwh, Period(*days) if days else dwh.period)


def _look_up(spark, orders, warehouse, order_id=None, id_files=None):
    """List the stored header, lines, shipments and sales for the given orders."""
    order_ids = create_literal_df(spark, zip(order_id or []), "order_id string")
    if id_files:
        order_ids = order_ids.union(spark.read.text(id_files))
    return build_order_details(
        OrderStore(spark, orders), Warehouse(spark, warehouse).fact, order_ids
    )


def _merge_customers(spark, source, target):
    """Copy the customer tables, deduplicating accounts by email, and list the accounts merged into another."""
    return (
        merge_customers(Shop(spark, source), target)
        .accounts.filter("NOT kept")
        .drop("email")
    )


def _smoke_checks(spark, warehouse):
    """Run the acceptance checks. Exits with 1 if one fails."""
    return smoke_checks(Warehouse(spark, warehouse))


def _test_history(spark, warehouse):
    """Report the data test pass rate by run and model."""
    return compute_suite_pass_rates(
        Warehouse(spark, warehouse).test_results.read()
    ).orderBy("tested_at", ascending=False)


def _freshness(spark, source):
    """Report how long ago each source table last changed. Exits with 1 if one is two days behind."""
    return check_source_freshness(Shop(spark, source), utc_now())


def _catalogue(spark, warehouse, by_model=False):
    """List every column or model of the warehouse with its governance tags and description."""
    dwh = Warehouse(spark, warehouse)
    return (
        governance.publish_catalogue(dwh)
        if by_model
        else build_column_catalogue(dwh.models())
    )


def _catch_up(spark, source, orders, json_files=None):
    """Incrementally load the order feed."""
    shop = Shop(spark, source)
    if json_files:
        catch_up(
            shop,
            read_order_files(spark, json_files, OrderStore(spark, orders).unreadable),
            orders,
        )
    else:
        catch_up_new_files(shop, orders)


def _stream_gold(
    spark, source, landing, orders, warehouse, checkpoint, every=REFRESH_INTERVAL
):
    """Continuously refresh the warehouse and its test results from the deliveries that land in order_feed."""
    job = GoldRefresh(Shop(spark, source), orders, warehouse, WAREHOUSE_TESTS)
    job.start(
        _read_landing_stream(spark, landing, "order_feed"), checkpoint, every
    ).awaitTermination()
    return job.suite.results()


def _stream_orders(spark, source, landing, target, checkpoint, every=REFRESH_INTERVAL):
    """Stream new orders into a table from the deliveries that land in order_feed."""
    deliveries = _read_landing_stream(spark, landing, "order_feed")
    stream_new_orders(
        deliveries, Shop(spark, source), target, checkpoint, every
    ).awaitTermination()


def _stream_fact(spark, source, landing, target, checkpoint, every=REFRESH_INTERVAL):
    """Build the sales fact table from the rows that land in shop_orders and order_items."""
    orders = _read_landing_stream(spark, landing, "shop_orders")
    lines = _read_landing_stream(spark, landing, "order_items")
    FactStream(Shop(spark, source), target).start(
        orders, lines, checkpoint, every
    ).awaitTermination()


def _stream_demand(spark, source, landing, target, checkpoint, every=REFRESH_INTERVAL):
    """Continuously update daily demand per category from the rows that land in order_items."""
    lines = _read_landing_stream(spark, landing, "order_items")
    stream_daily_demand(
        lines, Shop(spark, source), target, checkpoint, every
    ).awaitTermination()


def _stream_runs(spark, landing, target, checkpoint, every=REFRESH_INTERVAL):
    """Continuously update the run table from the reports that land in ops_log."""
    stream_run_log(
        _read_landing_stream(spark, landing, "ops_log"), target, checkpoint, every
    ).awaitTermination()


def _stream_requests(spark, landing, target, checkpoint, every=REFRESH_INTERVAL):
    """Request retraining for each model check in ops_log that breaches a threshold."""
    stream_retrain_requests(
        _read_landing_stream(spark, landing, "ops_log"), target, checkpoint, every
    ).awaitTermination()


def _read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return read_stream(spark, table, f"{landing}/{table}")


def _bootstrap(spark, source, warehouse):
    """Run the initial load of the star schema using actual product cost."""
    bootstrap_warehouse(Shop(spark, source), Warehouse(spark, warehouse))


def _export(spark, warehouse, target):
    """Export every table and view to the data lake."""
    return export_to_lake(Warehouse(spark, warehouse), target)


def _finish_export(spark, target):
    """Commit an export that was interrupted while replacing the previous one, and list the paths that were pending."""
    return create_literal_df(
        spark, zip(commit_pending_export(spark, target)), "path string"
    )


def _manifests(spark, source, target, days=None):
    """Write the daily JSON manifests of order ids."""
    shop = Shop(spark, source)
    write_manifests(
        shop["shop_orders"],
        shop["calendar_events"],
        target,
        Period(*days) if days else None,
    )


def _top_up_calendar(spark, source, target, as_of=None):
    """Write the event calendar with any missing annual events added."""
    return top_up_calendar(
        Shop(spark, source)["calendar_events"], target, (as_of or utc_now()).year
    )


def _publish_tags(spark, source, target):
    """Publish the silver models with their governance tags, and list the catalogue."""
    return governance.publish_tagged(Shop(spark, source), target)


def _publish_masked(spark, source, target):
    """Publish the silver models for analysts, with PII hashed or masked."""
    governance.publish_masked(Shop(spark, source), target)


def _sweep(spark, source, target, as_of=None):
    """Copy the tables that contain PII, excluding rows past their retention period."""
    return governance.apply_retention_policy(
        Shop(spark, source), target, as_of or utc_now().date()
    )


def _sql(spark, warehouse, statement, parameter=None):
    """Run a SQL query against the warehouse's models."""
    return Warehouse(spark, warehouse).sql(statement, dict(parameter or []))


def _train(spark, warehouse, models, trees=Boosting.trees, rate=Boosting.learning_rate):
    """Train a demand model and promote it to the current version."""
    return training.train_demand_model(
        Warehouse(spark, warehouse), models, Boosting(trees, rate)
    ).metrics.read()


def _retrain(
    spark,
    warehouse,
    models,
    trigger="schedule",
    trees=Boosting.trees,
    rate=Boosting.learning_rate,
):
    """Train a candidate model if the last refresh succeeded, and promote it if it meets the promotion criteria."""
    dwh = Warehouse(spark, warehouse)
    params = Boosting(trees, rate)
    return training.retrain_and_promote(
        dwh, build_operations_log(dwh, models), models, trigger, settings=params
    )


def _promote(spark, models, version):
    """Roll back to a retained model version, after checking that it loads."""
    training.roll_back(ModelRegistry(spark, models), version)


def _model_card(spark, models):
    """Generate a model card of the current model's data, features and errors, and save it with the model as card.md."""
    return ModelRegistry(spark, models).current().publish_card()


def _explain(spark, models):
    """Rank the current model's features by importance."""
    model = ModelRegistry(spark, models).current()
    explain_model(model)
    return model.feature_importance.read().orderBy("influence_rank")


def _forecast(spark, warehouse, models, category=None, horizon=MAX_HORIZON, start=None):
    """Forecast demand with the current model."""
    return forecasting.forecast_demand(
        Warehouse(spark, warehouse), models, category, horizon, start
    )


def _restock(
    spark,
    warehouse,
    models,
    lead_time=StockPolicy.lead_time,
    warning_margin=StockPolicy.warning_margin,
):
    """Generate a restock plan."""
    return forecasting.plan_restock(
        Warehouse(spark, warehouse), models, StockPolicy(lead_time, warning_margin)
    )


def _monitor(
    spark,
    warehouse,
    models,
    drift_threshold=Thresholds.drift,
    mape_threshold=Thresholds.mape,
):
    """Check the current model for drift and forecast error."""
    dwh = Warehouse(spark, warehouse)
    return monitor_model(
        dwh, models, dwh.monitoring_dir, Thresholds(drift_threshold, mape_threshold)
    )


def _drift_report(spark, warehouse, models):
    """Test every feature, the target and the current model's prediction for drift."""
    dwh = Warehouse(spark, warehouse)
    return report_column_drift(dwh, models, dwh.monitoring_dir)


def _run_health(spark, warehouse, models):
    """Report on the warehouse's recent runs and its freshness."""
    return operations.run_health(
        build_operations_log(Warehouse(spark, warehouse), models), utc_now()
    )


def _model_health(spark, warehouse, models):
    """Report on the latest model check and the last promotion."""
    return operations.model_health(
        build_operations_log(Warehouse(spark, warehouse), models)
    )


def _segments(spark, warehouse, k=4, profiles=False):
    """Group customers into behavioural segments."""
    segmented = segment_customers(customer_features(Warehouse(spark, warehouse)), k)
    return profile_segments(segmented) if profiles else segmented


def _read_table(spark, table):
    """Read a stored table. With --output, this makes a plain Parquet copy of it."""
    folder, _, name = table.rstrip("/").rpartition("/")
    return (
        StoredFact(spark, folder or ".") if name == FACT_TABLE else Table(spark, table)
    ).read()


def _stale_folders(spark, folder):
    """List superseded table data, star schema versions, lake exports and models under a folder. Nothing is deleted."""
    stale_paths = [
        *(
            path
            for table in find_tables(spark, folder)
            for path in table.stale_folders()
        ),
        *find_stale_bucket_dirs(spark, folder),
        *Warehouse(spark, folder).stale_stars(),
        *list_stale_exports(spark, folder),
        *ModelRegistry(spark, folder).retired_folders(),
    ]
    return create_literal_df(spark, zip(stale_paths), "folder string")


def _query(spark, name, source):
    """Run a predefined query. Sales queries also accept a published warehouse as their source."""
    return discover_queries()[name](spark, source)


COMMANDS = {
    "copy-database": _copy_database,
    "import-files": _import_files,
    "refresh": _refresh,
    "rebuild-months": _rebuild_months,
    "status": _status,
    "look-up": _look_up,
    "merge-customers": _merge_customers,
    "smoke-checks": _smoke_checks,
    "test-history": _test_history,
    "freshness": _freshness,
    "catalogue": _catalogue,
    "catch-up": _catch_up,
    "stream-gold": _stream_gold,
    "stream-orders": _stream_orders,
    "stream-fact": _stream_fact,
    "stream-demand": _stream_demand,
    "stream-runs": _stream_runs,
    "stream-requests": _stream_requests,
    "bootstrap": _bootstrap,
    "export": _export,
    "finish-export": _finish_export,
    "manifests": _manifests,
    "top-up-calendar": _top_up_calendar,
    "publish-tags": _publish_tags,
    "publish-masked": _publish_masked,
    "sweep": _sweep,
    "sql": _sql,
    "train": _train,
    "retrain": _retrain,
    "promote": _promote,
    "model-card": _model_card,
    "explain": _explain,
    "forecast": _forecast,
    "restock": _restock,
    "monitor": _monitor,
    "drift-report": _drift_report,
    "run-health": _run_health,
    "model-health": _model_health,
    "segments": _segments,
    "read-table": _read_table,
    "stale-folders": _stale_folders,
    "query": _query,
}

# A command exits with 1 if any result row matches its predicate.
FAILURE_CONDITIONS = {
    "refresh": "run_status = 'failed'",
    "status": "n_orphans > 0",
    "smoke-checks": "NOT passed",
    "freshness": "freshness = 'red'",
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _month(text: str) -> int:
    return int(datetime.strptime(text, "%Y-%m").strftime("%Y%m"))


def _interval(text: str) -> str | None:
    return None if text == "once" else text


# Each command's options come from its handler's signature. Parameters without a default are required.
OPTIONS = {
    "source": {"help": "folder of the source tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "orders": {"help": "folder of the order tables that the feed is loaded into"},
    "models": {"help": "folder of the saved models"},
    "target": {"help": "folder to write to"},
    "folder": {"help": "a warehouse, order, lake or model folder"},
    "exports": {
        "help": "folder with each table as <table>.parquet, <table>.json or <table>.csv"
    },
    "table": {"help": "folder of a stored table"},
    "url": {"help": "JDBC URL of the database"},
    "tasks": {"type": int, "help": "connections that read each table"},
    "json_files": {
        "help": "read the deliveries from these JSON lines instead of from order_feed"
    },
    "order_id": {"action": "append", "help": "may be repeated"},
    "id_files": {
        "help": "text files with one order id per line, for any number of orders"
    },
    "landing": {
        "help": "folder in which Parquet files arrive, in a subfolder for each table"
    },
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "every": {
        "type": _interval,
        "help": "time between batches, or 'once' to stop when the input is used up",
    },
    "by_model": {
        "action": "store_true",
        "help": "one row per model instead of per column; also writes catalogue.md",
    },
    "run_id": {
        "help": "id under which the run is recorded; the current time by default"
    },
    "previous_start": {
        "type": _instant,
        "help": "start of the last successful run; looked up by default",
    },
    "as_of": {"type": date.fromisoformat, "help": "the day to take as today"},
    "days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the days to cover",
    },
    "month": {
        "type": _month,
        "action": "append",
        "help": "a month as YYYY-MM; may be repeated",
    },
    "roles": {
        "nargs": 2,
        "metavar": ("OWNER", "STEWARD"),
        "help": "titles of those responsible for the data",
    },
    "statement": {"help": "SQL text, with :name for each parameter"},
    "parameter": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
        "help": "may be repeated",
    },
    "trees": {"type": int, "help": "number of boosted trees"},
    "rate": {
        "type": float,
        "help": "learning rate; raise it when you lower the number of trees",
    },
    "version": {"help": "name of a saved model version"},
    "trigger": {"help": "what started the retraining, for the log"},
    "category": {
        "action": "append",
        "help": "may be repeated; all categories by default",
    },
    "horizon": {"type": int, "help": "days to forecast, from 1 to 30"},
    "start": {"type": date.fromisoformat, "help": "first day to forecast"},
    "lead_time": {"type": int, "help": "days from a reorder to its delivery"},
    "warning_margin": {
        "type": int,
        "help": "days of cover beyond the lead time that still count as low",
    },
    "drift_threshold": {
        "type": float,
        "help": "share of drifting features that calls for retraining",
    },
    "mape_threshold": {
        "type": float,
        "help": "relative error that calls for retraining",
    },
    "k": {"type": int, "help": "number of segments"},
    "profiles": {
        "action": "store_true",
        "help": "describe the segments instead of listing customers",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shelfcast")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *params = inspect.signature(handler).parameters.values()
        for param in params:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **OPTIONS[param.name]
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    result = COMMANDS[command](
        SparkSession.getActiveSession() or build_session(), **options
    )
    if result is None:
        return 0
    if command in FAILURE_CONDITIONS:
        result = materialize(result)
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(
        command in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[command]).isEmpty()
    )
