"""Test that incrementally updated data test results match a full run."""

import random

import pytest

from shelfcast.jobs.standing_suite import IncrementalTestSuite
from shelfcast.operators.data_tests import (
    accepted_values,
    holds,
    not_null,
    relationship,
    run_tests,
    unique,
)
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.tallies import ChangeSet
from shelfcast.plans.quality import WAREHOUSE_TESTS
from shelfcast.queries.quality_sql import SUITE_AFTER_FEED
from shelfcast.sources import bucketed
from tests.comparing import assert_same_rows, rows
from tests.shops import make_feed_line

COLUMNS = {
    "child": "id string, parent_id int, status string",
    "parent": "parent_id int",
}
TESTS = [
    unique("child", "id"),
    relationship("child", "parent_id", "parent"),
    accepted_values("child", "status", ["ok"]),
    not_null("child", "id"),
    holds("child", "parent_id", "small", "parent_id < 6"),
    unique("parent", "parent_id"),
]


def make_dataframes(spark, tables: dict[str, list]) -> dict:
    return {
        name: create_literal_df(spark, records, COLUMNS[name])
        for name, records in tables.items()
    }


def assert_matches_full_run(suite: IncrementalTestSuite, models) -> None:
    expected_df = run_tests(models, suite.tests)
    assert_same_rows(
        rows(suite.results().select(expected_df.columns)), rows(expected_df)
    )


def test_later_batches_detect_duplicate_keys_and_resolve_orphans(spark, tmp_path):
    suite = IncrementalTestSuite(spark, tmp_path, TESTS[:3])

    def get_failure_counts() -> list[tuple]:
        return [(row["failing_rows"], row["failures"]) for row in rows(suite.results())]

    suite.test_whole(
        make_dataframes(
            spark, {"child": [("a", 1, "lost"), ("b", 2, "ok")], "parent": [(1,)]}
        ),
        {"step": 0},
    )
    assert get_failure_counts() == [(0, 0), (1, 1), (1, 1)]
    suite.update(
        ChangeSet(
            make_dataframes(spark, {"child": [("a", 2, "lost"), ("a", None, None)]})
        ),
        {"step": 1},
    )
    assert get_failure_counts() == [(3, 1), (2, 2), (2, 1)]
    suite.update(ChangeSet(make_dataframes(spark, {"parent": [(2,)]})), {"step": 2})
    assert get_failure_counts() == [(3, 1), (0, 0), (2, 1)]

    reopened_suite = IncrementalTestSuite(spark, tmp_path, TESTS[:3])
    assert reopened_suite.mark() == {"step": 2}
    assert list(rows(reopened_suite.results())[1].values())[3:] == [
        2,
        1,
        4,
        0,
        0,
        "pass",
    ]


def test_random_inserts_and_deletes_match_full_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "MAX_APPENDS", 2)
    rng = random.Random(4)

    def generate_rows(n: int) -> dict[str, list]:
        ids = [None, "", *map(str, range(150))]
        parent_ids = [None, *range(12)]
        child_rows = [
            (
                rng.choice(ids),
                rng.choice(parent_ids),
                rng.choice([None, "ok", "OK", ""]),
            )
            for _ in range(n)
        ]
        return {
            "child": child_rows,
            "parent": [(rng.choice(parent_ids),) for _ in range(min(n, 3))],
        }

    tables = generate_rows(20)
    suite = IncrementalTestSuite(spark, tmp_path, TESTS)
    suite.test_whole(make_dataframes(spark, tables), {})
    for batch_size in (5, 120, 0, 10):
        added, removed = generate_rows(batch_size), {}
        for name, records in tables.items():
            removed[name] = [
                records.pop(rng.randrange(len(records)))
                for _ in range(len(records) // 3)
            ]
            records += added[name]
        suite.update(
            ChangeSet(make_dataframes(spark, added), make_dataframes(spark, removed)),
            {},
        )

        assert_matches_full_run(suite, make_dataframes(spark, tables))
        assert all(
            row["n_rows"] == len(tables[row["model"]]) for row in rows(suite.results())
        )


def test_overwritten_model_is_retested_without_old_rows_or_other_models(
    spark, tmp_path
):
    tables = {
        "child": [("a", 1, "lost"), ("a", 7, "ok"), (None, 2, "ok")],
        "parent": [(1,), (1,)],
    }
    suite = IncrementalTestSuite(spark, tmp_path, TESTS)
    suite.test_whole(make_dataframes(spark, tables), {})
    for overwritten in (
        {"parent": [(2,), (7,)]},
        {"child": [("a", 1, "new"), ("b", 2, "ok")]},
        {"parent": []},
    ):
        tables |= overwritten
        suite.update(ChangeSet(make_dataframes(spark, overwritten)), {}, overwritten)

        assert_matches_full_run(suite, make_dataframes(spark, tables))
        assert all(
            row["n_rows"] == len(tables[row["model"]]) for row in rows(suite.results())
        )


def test_changed_test_definitions_require_full_run(spark, tmp_path):
    models = make_dataframes(spark, {"child": [("a", 7, "new")]})
    IncrementalTestSuite(
        spark, tmp_path, [holds("child", "parent_id", "small", "parent_id < 6")]
    ).test_whole(models, {})
    changed_suite = IncrementalTestSuite(
        spark, tmp_path, [holds("child", "parent_id", "small", "parent_id < 9")]
    )

    assert changed_suite.mark() is None
    with pytest.raises(FileNotFoundError, match="run them whole"):
        changed_suite.update(ChangeSet(models), {})
