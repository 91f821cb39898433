"""Incremental data tests that keep full-table results up to date as rows are inserted and deleted.

An initial full run stores each test's metrics, plus a bucketed table of the underlying value counts (tallies):
the row count for every key, every unaccepted value, and every foreign key with or without its parent.
Each batch then looks up and shuffles only its own values. A duplicate of a years-old key, or a late-arriving
parent of orphaned rows, changes the results exactly as a new full run would.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import tallies
from shelfcast.operators.data_tests import DataTest
from shelfcast.operators.frames import create_literal_df, union_all
from shelfcast.operators.tallies import METRIC_COLUMNS, TALLY_SCHEMA, ChangeSet
from shelfcast.sources.bucketed import BucketedTable
from shelfcast.sources.scratch import materialize_with_metrics


class IncrementalTestSuite:
    """A suite of incremental data tests whose state is persisted in a directory.

    Each run takes a `checkpoint` describing how much input the results cover. It is committed atomically with
    the metrics and tallies, so after an interruption the caller can tell whether a batch has been applied.
    """

    def __init__(self, spark: SparkSession, folder: str, tests: Sequence[DataTest]):
        self.spark = spark
        self.tests = list(tests)
        self.models = {
            model for test in tests for model in (test.model, *(test.parent or ())[:1])
        }
        self.tallies = BucketedTable(spark, folder, TALLY_SCHEMA, merge=tallies.summed)
        self._definitions = [
            repr(
                (
                    test.model,
                    test.name,
                    test.counts,
                    test.parent,
                    test.suspect(F.col(test.column)),
                )
            )
            for test in tests
        ]

    def mark(self) -> dict | None:
        """Return the latest checkpoint, or None if the current test definitions have not had a full run."""
        state = self.tallies.progress()
        return state["mark"] if state and state["tests"] == self._definitions else None

    def may_read(self, model: str, column: str) -> bool:
        """Return whether any test definition mentions both names. If none does, updates to the column can be skipped."""
        return any(
            model in definition and column in definition.lower()
            for definition in self._definitions
        )

    def test_whole(self, models: Mapping[str, DataFrame], checkpoint: dict) -> None:
        """Run the tests on all rows of the models, replacing any existing state."""
        changes = ChangeSet({model: models[model] for model in self.models})
        metrics = self._added(
            [[0] * len(METRIC_COLUMNS)] * len(self.tests),
            tallies.compute_row_metric_deltas(changes, self.tests),
        )
        n_values = sum(
            n_rows
            for test, (n_rows, *_) in zip(self.tests, metrics, strict=True)
            if not test.is_row_rule
        )
        # The tallies are not treated as valid state until progress is recorded below.
        self.tallies.replace(self._value_tallies(changes), n_values)
        metrics = self._added(
            metrics,
            [tallies.compute_initial_value_metrics(self.tallies.read(), self.tests)],
        )
        self.tallies.record(
            {
                "tests": self._definitions,
                "mark": checkpoint,
                "at_start": metrics,
                "figures": metrics,
            }
        )

    def update(
        self,
        changes: ChangeSet,
        checkpoint: dict,
        overwritten_models: Collection[str] = (),
    ) -> None:
        """Update the results with the rows inserted and deleted since the last checkpoint.

        Each of `overwritten_models` now contains only its inserted rows. Its stored tallies are retracted in place
        of the deleted rows, so no other model is read and only the changed tallies are written.
        """
        state = self._state()
        tally_deltas = self._value_tallies(changes)
        metrics = list(state["figures"])
        if overwritten_models:
            tally_deltas = tallies.summed(
                tally_deltas.unionByName(
                    tallies.retract_tallies(
                        self.tallies.read(), overwritten_models, self.tests
                    )
                )
            )
        for test_index, test in enumerate(self.tests):
            if test.model in overwritten_models:
                metrics[test_index] = (
                    [0] * len(METRIC_COLUMNS)
                    if test.is_row_rule
                    else [0, *metrics[test_index][1:]]
                )
        tally_deltas, write_metrics = materialize_with_metrics(
            tally_deltas, n_values=F.count("*")
        )
        value_metric_deltas = tallies.compute_value_metric_deltas(
            self.tallies.lookup(tally_deltas), tally_deltas, self.tests
        )
        metrics = self._added(
            metrics,
            [
                value_metric_deltas,
                *tallies.compute_row_metric_deltas(changes, self.tests),
            ],
        )
        self.tallies.append(
            tally_deltas,
            write_metrics.get("n_values", 0),
            state | {"mark": checkpoint, "figures": metrics},
        )

    def results(self) -> DataFrame:
        """Return one row per test. The two `*_before` columns hold the metrics from the last full run.

        `failing_rows` counts the rows that violate a test. `failures` follows the test's own definition: `unique`
        and `accepted_values` count each distinct failing value once.
        """
        state = self._state()
        results = [
            (
                test.model,
                test.column,
                test.name,
                *initial_metrics[:2],
                *metrics,
                "fail" if metrics[-1] else "pass",
            )
            for test, initial_metrics, metrics in zip(
                self.tests, state["at_start"], state["figures"], strict=True
            )
        ]
        return create_literal_df(
            self.spark,
            results,
            "model string, column_name string, test string, rows_before long, failing_rows_before long,"
            " n_rows long, failing_rows long, failures long, status string",
        )

    def _state(self) -> dict:
        if self.mark() is None:
            raise FileNotFoundError(
                f"{self.tallies.path} holds no results of these tests; run them whole first"
            )
        return self.tallies.progress()

    def _value_tallies(self, changes: ChangeSet) -> DataFrame:
        return tallies.compute_tally_deltas(changes, self.tests) or create_literal_df(
            self.spark, [], TALLY_SCHEMA
        )

    @staticmethod
    def _added(
        metrics: Sequence[Sequence[int]], delta_dfs: Iterable[DataFrame]
    ) -> list[list[int]]:
        """Return each test's metrics with the deltas added. Collects `delta_dfs`, which have only a few rows per test."""
        metrics = list(metrics)
        for test_index, *deltas in union_all(delta_dfs).collect():
            metrics[test_index] = [
                value + delta
                for value, delta in zip(metrics[test_index], deltas, strict=True)
            ]
        return metrics
