"""Streaming queries over the operations log, whose records may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.run_log import run_table
from shelfcast.operators.merging import select_matching_rows
from shelfcast.plans import operations
from shelfcast.plans.drift import Thresholds
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Table
from shelfcast.streaming.batches import BatchId, for_each_batch, writer


def add_run_reports(log: DataFrame, batch: BatchId, table: Table) -> None:
    """Merge a micro-batch's run reports into the run table, skipping batches that are already committed.

    The run summaries and the batch id are committed atomically. A new stream overwrites the table.
    """
    last_committed = table.progress()
    if batch.is_covered_by(last_committed):
        return
    batch_summaries = materialize(operations.summarize_runs(log))
    if batch.continues(last_committed):
        combined_summaries = batch_summaries.unionByName(
            select_matching_rows(table.read(), batch_summaries, table.key)
        )
        table.upsert(
            operations.merge_run_summaries(combined_summaries), batch._asdict()
        )
    else:
        table.replace(batch_summaries, batch._asdict())


def stream_run_log(
    log: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep the run table up to date. The table is the only state, so memory does not grow with the number of runs."""
    table = run_table(log.sparkSession, table_dir)
    return for_each_batch(
        log, partial(add_run_reports, table=table), checkpoint_dir, trigger_interval
    )


def stream_retrain_requests(
    log: DataFrame,
    requests_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Append a retrain request for each model check that breaches a threshold. Spark's file sink is exactly-once."""
    requests = operations.retrain_requests(log, thresholds)
    return (
        writer(requests, checkpoint_dir, trigger_interval)
        .format("parquet")
        .start(str(requests_dir))
    )
