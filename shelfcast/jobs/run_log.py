"""Run log table with one record per run, partially updated by later status reports."""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import utc_now
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.merging import apply_updates
from shelfcast.plans import operations
from shelfcast.plans.operations import (
    FAILED,
    RUN_COLUMNS,
    RUNNING,
    LAST_REPORT_COLUMNS,
    SUCCESS,
)
from shelfcast.sources.table import Table

alerts = logging.getLogger("shelfcast.alerts")

_RUN_SCHEMA = (
    "run_id string, dag_id string, status string, rows_processed bigint,"
    " started_at timestamp, ended_at timestamp, error_message string, run_at timestamp"
)


def run_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, key=["run_id"])


def _merge_runs(
    table: Table, runs: DataFrame, update_columns: Sequence[str] = LAST_REPORT_COLUMNS
) -> None:
    table.upsert(
        apply_updates(runs, table.read(), table.key, update_columns)
        if table.exists()
        else runs
    )


def merge_run_reports(table: Table, log_df: DataFrame) -> None:
    """Upsert runs from an operations log batch. This is idempotent, but batches must be applied in order."""
    _merge_runs(table, operations.runs(log_df).select(*RUN_COLUMNS))


def get_last_successful_start(table: Table) -> datetime | None:
    if not table.exists():
        return None
    (micros,) = (
        table.read()
        .filter(f"status = '{SUCCESS}'")
        .selectExpr("unix_micros(max(started_at))")
        .first()
    )
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


@dataclass
class RunContext:
    """Mutable run state that a job updates as it executes. Setting `error` marks the run as failed."""

    run_id: str
    started_at: datetime
    rows_processed: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return SUCCESS if self.error is None else FAILED


@contextmanager
def recorded_run(table: Table, schedule: str, run_id: str) -> Iterator[RunContext]:
    """Record the enclosed block as a run, and log an alert if it fails.

    The run is first written as running, so a killed job still leaves a record. It is then updated with its final
    status and error, even if the block raises. A retried run keeps its original start time.
    """
    run = RunContext(run_id, utc_now())

    def write_status(status: str, ended_at: datetime | None) -> None:
        record = (
            run_id,
            schedule,
            status,
            run.rows_processed,
            run.started_at,
            ended_at,
            run.error,
            run.started_at,
        )
        _merge_runs(
            table,
            create_literal_df(table.spark, [record], _RUN_SCHEMA),
            [*LAST_REPORT_COLUMNS, "error_message"],
        )

    write_status(RUNNING, None)
    try:
        yield run
    except BaseException as error:
        run.error = f"{type(error).__name__}: {error}"
        raise
    finally:
        if run.error is not None:
            alert = {
                "event": "run_failed",
                "schedule": schedule,
                "run_id": run_id,
                "error": run.error,
            }
            alerts.error(json.dumps(alert))
        write_status(run.status, utc_now())
