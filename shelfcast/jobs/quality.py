"""Run data quality tests and persist their results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import to_utc_date, utc_now
from shelfcast.jobs.warehouse import get_models_to_test
from shelfcast.operators.data_tests import DataTest, run_tests
from shelfcast.operators.packed_text import (
    pack_strings,
    get_string_columns,
    unpack_strings,
)
from shelfcast.plans.quality import WAREHOUSE_TESTS, run_load_tests
from shelfcast.plans.star import SourceStar
from shelfcast.session import map_concurrently
from shelfcast.sources.scratch import materialize, materialize_all
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table


@dataclass(frozen=True)
class SuiteResult:
    """One result row per test, and the failed test count for each model with failures."""

    results: DataFrame
    failed_tests: Counter

    @property
    def passed(self) -> bool:
        return not self.failed_tests

    @property
    def error(self) -> str | None:
        if self.passed:
            return None
        return f"{self.failed_tests.total()} data tests failed on {', '.join(sorted(self.failed_tests))}"


def run_suite(
    models: Mapping[str, DataFrame],
    history: Table,
    run_id: str,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS,
) -> SuiteResult:
    """Run the tests and append their results to `history` with the run id and a timestamp."""
    return record_results(run_tests(models, tests), history, run_id)


def record_results(results: DataFrame, history: Table, run_id: str) -> SuiteResult:
    """Append one result row per test to `history`, regardless of how the results were computed."""
    return _record(
        results.select("model", "column_name", "test", "failures", "status").toArrow(),
        history,
        run_id,
    )


def _record(arrow_results: pa.Table, history: Table, run_id: str) -> SuiteResult:
    results = history.spark.createDataFrame(arrow_results)
    history.append(
        results.coalesce(1).withColumns(
            {"run_id": F.lit(run_id), "tested_at": F.lit(utc_now())}
        )
    )
    failed_tests = Counter(
        result["model"] for result in arrow_results.to_pylist() if result["failures"]
    )
    return SuiteResult(results, failed_tests)


def get_yearly_snapshots(shop: Shop, years: Sequence[int]) -> dict[int, Shop]:
    """Return a shop snapshot per year, limited to orders created by year end and their items and shipments.

    Items and shipments are joined to orders only once, regardless of the number of years or reads.
    """
    if not years:
        return {}
    created_year = F.year(to_utc_date("created_at"))
    # Materialize first, because Spark cannot split a skewed key in a join directly on top of an aggregate.
    order_years = materialize(
        pack_strings(shop["shop_orders"])
        .groupBy("order_id")
        .agg(F.min(created_year).alias("first_year"))
    )
    child_tables = {table: shop[table] for table in ("order_items", "shipments")}
    joined_tables = materialize_all(
        {
            table: pack_strings(df).join(order_years, "order_id")
            for table, df in child_tables.items()
        }
    )

    def build_snapshot(year: int) -> Shop:
        filtered_tables = {
            table: unpack_strings(
                df.filter(F.col("first_year") <= year),
                get_string_columns(child_tables[table]),
            )
            for table, df in joined_tables.items()
        }
        return shop.replacing(
            shop_orders=shop["shop_orders"].filter(created_year <= year),
            **filtered_tables,
        )

    return {year: build_snapshot(year) for year in years}


def backfill_test_history(shop: Shop, history: Table, years: Sequence[int]) -> None:
    """Append a test run per year-end snapshot, with the year as its run id, then a 'latest' run on all rows.

    The runs are independent, so they execute concurrently and are then recorded in order.
    """
    snapshots = {
        str(year): snapshot
        for year, snapshot in get_yearly_snapshots(shop, sorted(years)).items()
    } | {"latest": shop}

    def run_snapshot_tests(run_id: str) -> pa.Table:
        return run_tests(
            get_models_to_test(SourceStar(snapshots[run_id])), WAREHOUSE_TESTS
        ).toArrow()

    for run_id, results in zip(
        snapshots,
        map_concurrently(shop.spark, run_snapshot_tests, snapshots),
        strict=True,
    ):
        _record(results, history, run_id)


def record_load_quality(shop: Shop, history_dir: str) -> DataFrame:
    """Upsert one result per daily load and test, and return the full history."""
    history = Table(shop.spark, history_dir, key=["run_day", "table_name", "test"])
    history.upsert(run_load_tests(shop))
    return history.read()
