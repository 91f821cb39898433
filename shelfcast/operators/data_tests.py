"""Declarative data quality tests, executed in a single query.

Each test selects its suspect rows: those that violate a rule, or all rows with a non-null value for
uniqueness and referential integrity tests. Row-level rules are counted during the scan. For the other
tests, all suspect values are counted in a single shuffle, so hot keys are partially aggregated
beforehand and no joins between tables are needed.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.frames import create_literal_df, union_all
from shelfcast.operators.packed_text import apply_on_packed


@dataclass(frozen=True)
class DataTest:
    """A data quality test on one column. Create instances with the factory functions below.

    `suspect` maps the column to a row predicate. `counts` defines what counts as one failure: each matching
    row, each distinct matching value, or each duplicated value. Values present in `parent` pass.
    """

    model: str
    column: str
    name: str
    suspect: Callable[[Column], Column]
    counts: Literal["rows", "values", "repeats"]
    parent: tuple[str, str] | None = None

    @property
    def is_row_rule(self) -> bool:
        return self.counts == "rows" and self.parent is None


def not_null(model: str, column: str, name: str = "not_null") -> DataTest:
    return DataTest(model, column, name, F.isnull, "rows")


def unique(model: str, column: str) -> DataTest:
    return DataTest(model, column, "unique", F.isnotnull, "repeats")


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    return DataTest(
        model, column, "accepted_values", lambda value: ~value.isin(*values), "values"
    )


def relationship(
    model: str, column: str, parent_model: str, parent_column: str | None = None
) -> DataTest:
    parent = (parent_model, parent_column or column)
    return DataTest(model, column, "relationships", F.isnotnull, "rows", parent)


def holds(model: str, column: str, name: str, condition: str) -> DataTest:
    """Create a row-level test from a SQL condition on any of the model's columns. A null result passes."""
    return DataTest(model, column, name, lambda _: ~F.expr(condition), "rows")


def run_tests(models: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Run the tests and return one row (model, column_name, test, failures, status) per test."""
    row_rules, value_tests = defaultdict(dict), {}
    for test_id, test in enumerate(tests):
        (row_rules[test.model] if test.is_row_rule else value_tests)[test_id] = test
    failure_count_dfs = [_count_row_failures(models, row_rules)] if row_rules else []
    if value_tests:
        counts_rows = F.col("number").isin(
            [test_id for test_id, test in value_tests.items() if test.counts == "rows"]
        )
        failures = F.sum(F.when(counts_rows, F.col("n_rows")).otherwise(1))
        failure_count_dfs.append(
            _find_violations(models, value_tests)
            .groupBy("number")
            .agg(failures.alias("failures"))
        )
    return (
        _build_test_metadata(failure_count_dfs[0].sparkSession, tests)
        .join(union_all(failure_count_dfs), "number", "left")
        .selectExpr("model", "column_name", "test", "coalesce(failures, 0) AS failures")
        .withColumn("status", F.expr("if(failures = 0, 'pass', 'fail')"))
    )


def find_failing_values(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row (model, column_name, test, value, n_rows) per failing value."""
    violations_df = _find_violations(models, dict(enumerate(tests)))
    enriched_df = violations_df.join(
        _build_test_metadata(violations_df.sparkSession, tests), "number"
    )
    return enriched_df.select("model", "column_name", "test", "value", "n_rows")


def _build_test_metadata(spark: SparkSession, tests: Sequence[DataTest]) -> DataFrame:
    return create_literal_df(
        spark,
        [
            (test_id, test.model, test.column, test.name, test.counts)
            for test_id, test in enumerate(tests)
        ],
        "number int, model string, column_name string, test string, counts string",
    )


def _count_row_failures(
    models: Mapping[str, DataFrame], rules: Mapping[str, Mapping[int, DataTest]]
) -> DataFrame:
    """Return (number, failures) for each row-level rule, using a single `count_if` aggregation grouped by model."""
    rule_columns = [f"rule_{i}" for i in range(max(map(len, rules.values())))]
    flags_df = union_all(
        models[model].select(
            F.lit(model_index).alias("model"),
            *(
                test.suspect(F.col(test.column)).alias(name)
                for name, test in zip(rule_columns, model_rules.values(), strict=False)
            ),
        )
        for model_index, (model, model_rules) in enumerate(rules.items())
    )
    counts_df = flags_df.groupBy("model").agg(
        F.array(*map(F.count_if, rule_columns)).alias("failures")
    )
    numbered_df = counts_df.withColumn(
        "number",
        F.lit([list(model_rules) for model_rules in rules.values()])[F.col("model")],
    )
    return numbered_df.select(F.inline(F.arrays_zip("number", "failures"))).dropna()


def _find_violations(
    models: Mapping[str, DataFrame], tests: Mapping[int, DataTest]
) -> DataFrame:
    uniqueness_test_ids = [
        test_id for test_id, test in tests.items() if test.counts == "repeats"
    ]

    def aggregate_violations(suspects_df: DataFrame) -> DataFrame:
        return (
            suspects_df.groupBy("number", "value")
            .agg(F.expr("count(*) AS n_rows"), F.expr("bool_or(in_parent) AS excused"))
            .filter(
                ~F.col("excused")
                & ((F.col("n_rows") > 1) | ~F.col("number").isin(uniqueness_test_ids))
            )
        )

    return apply_on_packed(
        union_all(select_suspect_values(models, tests)), aggregate_violations
    )


def select_suspect_values(
    models: Mapping[str, DataFrame],
    tests: Mapping[int, DataTest],
    among: Collection[str] | None = None,
) -> list[DataFrame]:
    """Return a (number, in_parent, value) DataFrame per model with each test's suspect values and parent values.

    If `among` is given, only those models are included.
    """
    checks_by_model = defaultdict(list)
    for test_id, test in tests.items():
        checks_by_model[test.model].append(
            (test_id, False, test.column, test.suspect(F.col(test.column)))
        )
        if test.parent:
            parent_model, parent_column = test.parent
            checks_by_model[parent_model].append(
                (test_id, True, parent_column, F.lit(True))
            )

    def stack_checks(model: str) -> DataFrame:
        stack_args = [
            arg
            for test_id, in_parent, column, predicate in checks_by_model[model]
            for arg in (
                F.lit(test_id),
                F.lit(in_parent),
                F.when(predicate, F.expr(f"string({column})")),
                predicate,
            )
        ]
        stacked = F.stack(F.lit(len(checks_by_model[model])), *stack_args)
        return models[model].select(
            stacked.alias("number", "in_parent", "value", "suspect")
        )

    return [
        stack_checks(model).filter("suspect")
        for model in checks_by_model
        if among is None or model in among
    ]
