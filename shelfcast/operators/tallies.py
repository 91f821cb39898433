"""Additive data test metrics, which can be updated incrementally without rescanning unchanged rows.

A row-level rule needs only the number of rows that violate it. Every other test is evaluated per value from a
tally: the number of suspect rows and the number of parent rows with that value. Both counts and tallies are additive
across batches, with a removed row counting as -1. The delta of a test result is the failure count of the affected
values' tallies after the change, minus their failure count before it.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.data_tests import DataTest, select_suspect_values
from shelfcast.operators.frames import union_all
from shelfcast.operators.packed_text import pack_strings, apply_on_packed

# `number` is the index of a test in its suite.
TALLY_SCHEMA = "value string, number int, n_suspects long, n_parents long"
METRIC_COLUMNS = ("n_rows", "failing_rows", "failures")


class ChangeSet(NamedTuple):
    """Added and removed rows per model. An update appears in both: new values in `added`, old values in `removed`."""

    added: Mapping[str, DataFrame]
    removed: Mapping[str, DataFrame] = {}

    def signed(self) -> Iterator[tuple[int, Mapping[str, DataFrame]]]:
        return zip((1, -1), self, strict=True)


def compute_row_metric_deltas(
    changes: ChangeSet, tests: Sequence[DataTest]
) -> list[DataFrame]:
    """Return (number, `METRIC_COLUMNS`) deltas: row counts for all tests, and failure counts for row-level rules."""

    def compute_deltas(sign: int, df: DataFrame, model: str) -> DataFrame:
        def build_metrics(index: int, test: DataTest) -> Column:
            failure_delta = sign * F.count_if(
                test.suspect(F.col(test.column)) if test.is_row_rule else F.lit(False)
            )
            return F.struct(
                F.lit(index), sign * F.count("*"), failure_delta, failure_delta
            )

        metrics = F.array(
            *(
                build_metrics(index, test)
                for index, test in enumerate(tests)
                if test.model == model
            )
        )
        return (
            df.select(metrics.alias("figures"))
            .select(F.inline("figures"))
            .toDF("number", *METRIC_COLUMNS)
        )

    tested_models = {test.model for test in tests}
    return [
        compute_deltas(sign, dfs[model], model)
        for sign, dfs in changes.signed()
        for model in dfs
        if model in tested_models
    ]


def compute_tally_deltas(
    changes: ChangeSet, tests: Sequence[DataTest]
) -> DataFrame | None:
    """Return the non-zero tally deltas as `TALLY_SCHEMA`, or None if no test tracks tallies for these models."""
    value_tests = {
        index: test for index, test in enumerate(tests) if not test.is_row_rule
    }
    delta_dfs = [
        suspects.selectExpr(
            "value",
            "number",
            f"if(in_parent, 0, {sign}) AS n_suspects",
            f"if(in_parent, {sign}, 0) AS n_parents",
        )
        for sign, models in changes.signed()
        for suspects in select_suspect_values(models, value_tests, among=set(models))
    ]
    return (
        summed(union_all(delta_dfs).filter("value IS NOT NULL")) if delta_dfs else None
    )


def retract_tallies(
    stored_df: DataFrame, models: Collection[str], tests: Sequence[DataTest]
) -> DataFrame:
    """Return the deltas that retract all rows of `models` from the stored tallies. The rows need not still exist."""
    is_tested = F.col("number").isin(
        [index for index, test in enumerate(tests) if test.model in models]
    )
    parent_test_indexes = [
        index
        for index, test in enumerate(tests)
        if test.parent and test.parent[0] in models
    ]
    conditions = {
        "n_suspects": is_tested,
        "n_parents": F.col("number").isin(parent_test_indexes),
    }
    deltas = stored_df.withColumns(
        {
            name: F.when(cond, -F.col(name)).otherwise(0)
            for name, cond in conditions.items()
        }
    )
    return deltas.filter("n_suspects != 0 OR n_parents != 0")


def summed(tallies: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_suspects", "n_parents")]
    totals = apply_on_packed(
        tallies, lambda df: df.groupBy("value", "number").agg(*sums)
    )
    return totals.filter("n_suspects != 0 OR n_parents != 0")


def compute_value_metric_deltas(
    stored_df: DataFrame, deltas: DataFrame, tests: Sequence[DataTest]
) -> DataFrame:
    """Return (number, `METRIC_COLUMNS`) deltas from the tally `deltas` and the stored tallies of the same values."""
    combined = union_all(
        [
            stored_df.selectExpr(
                "*", "n_suspects AS old_suspects", "n_parents AS old_parents"
            ),
            deltas,
        ]
    )
    columns = ("n_suspects", "n_parents", "old_suspects", "old_parents")
    totals = (
        pack_strings(combined)
        .groupBy("value", "number")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in columns))
    )
    before, after = (
        _tally_failure_counts(
            F.col(f"{prefix}_suspects"), F.col(f"{prefix}_parents"), tests
        )
        for prefix in ("old", "n")
    )
    return _aggregate_by_test(
        totals, *(new - old for new, old in zip(after, before, strict=True))
    )


def compute_initial_value_metrics(
    tallies: DataFrame, tests: Sequence[DataTest]
) -> DataFrame:
    """Like `compute_value_metric_deltas`, for aggregated tallies with no prior state. Avoids the shuffle by value."""
    return _aggregate_by_test(
        tallies, *_tally_failure_counts(F.col("n_suspects"), F.col("n_parents"), tests)
    )


def _tally_failure_counts(
    n_suspects: Column, n_parents: Column, tests: Sequence[DataTest]
) -> tuple[Column, Column]:
    """Return the failing row count and the failure count for a single tally."""

    def has_count_mode(mode: str) -> Column:
        return F.col("number").isin(
            [index for index, test in enumerate(tests) if test.counts == mode]
        )

    is_failing = (n_parents == 0) & (n_suspects > has_count_mode("repeats").cast("int"))
    failing_rows = F.when(is_failing, n_suspects).otherwise(0)
    return failing_rows, F.when(has_count_mode("rows"), failing_rows).otherwise(
        is_failing.cast("long")
    )


def _aggregate_by_test(
    tallies: DataFrame, failing_rows: Column, failures: Column
) -> DataFrame:
    metrics = tallies.groupBy("number").agg(
        F.lit(0).cast("long"), F.sum(failing_rows), F.sum(failures)
    )
    return metrics.toDF("number", *METRIC_COLUMNS)
