"""Test that rows are counted exactly once when a task fails midway and is retried, as after executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ordering
from shelfcast.sources.scratch import materialize_with_metrics
from shelfcast.sources.table import Table
from tests.comparing import by

N_ROWS = 60_000


def make_ids_with_task_failures(spark: SparkSession) -> DataFrame:
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")
            yield batch.assign(attempt=TaskContext.get().attemptNumber())

    return spark.range(N_ROWS, numPartitions=2).mapInPandas(
        fail_on_first_attempt, "id long, attempt long"
    )


def test_table_contains_only_rows_from_successful_attempt(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_ids_with_task_failures(spark))

    rows_by_id = by("id", table.read())
    assert len(rows_by_id) == N_ROWS
    assert {row["attempt"] for row in rows_by_id.values()} == {1}


def test_checkpoint_metrics_count_each_row_once(spark):
    materialized_df, metrics = materialize_with_metrics(
        make_ids_with_task_failures(spark), n_rows=F.count("*")
    )
    assert metrics["n_rows"] == materialized_df.where("attempt = 1").count() == N_ROWS


def test_row_numbers_are_contiguous_across_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10_000)
    numbered_df = ordering.with_row_number(
        make_ids_with_task_failures(spark), [], ["id"]
    )
    assert numbered_df.where("position = id + 1").count() == N_ROWS
