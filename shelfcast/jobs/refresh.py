"""Scheduled warehouse refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs.quality import run_suite
from shelfcast.jobs.run_log import recorded_run
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators.data_tests import DataTest
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.governance import Roles
from shelfcast.plans.quality import WAREHOUSE_TESTS
from shelfcast.session import run_concurrently

SCHEDULE = "warehouse_refresh"


def filter_orders_since(orders: DataFrame, since: datetime | None) -> DataFrame:
    return orders if since is None else orders.filter(F.col("created_at") >= since)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_id: str,
    previous_start: datetime | None = None,
    orders_dir: str | None = None,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS,
    period: Period | None = None,
    roles: Roles | None = None,
) -> DataFrame:
    """Publish all models, test them and record the run. Returns one row per published model.

    `previous_start` is the start time of the last successful run; orders created since then count as new.
    `period` sets the warehouse's date range for this and later runs, and `roles` sets its governance roles.
    Failing tests mark the run as failed and raise an alert, but do not block any model from being published.
    """
    warehouse = Warehouse(spark, warehouse_dir, period, roles)
    with recorded_run(warehouse.runs, SCHEDULE, run_id) as run:
        warehouse.publish(source_dir, orders_dir)
        models = warehouse.models()
        suite_result, run.rows_processed, *row_counts = run_concurrently(
            spark,
            lambda: run_suite(models, warehouse.test_results, run_id, tests),
            filter_orders_since(models["stg_orders"], previous_start).count,
            *(lambda name=name: models[name].count() for name in models),
        )
        run.error = suite_result.error

    report_rows = [
        (
            layer,
            name,
            row_count,
            suite_result.failed_tests[name],
            run.status,
            run.rows_processed,
        )
        for (layer, name), row_count in zip(
            warehouse.contents(), row_counts, strict=True
        )
    ]
    return create_literal_df(
        spark,
        report_rows,
        "layer string, model string, row_count bigint, failed_tests int, run_status string, new_orders bigint",
    )
