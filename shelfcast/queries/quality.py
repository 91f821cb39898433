"""Data quality tests and audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.catch_up import quarantine_table
from shelfcast.jobs.quality import backfill_test_history, record_load_quality, run_suite
from shelfcast.jobs.warehouse import open_star, get_models_to_test
from shelfcast.operators import data_tests
from shelfcast.plans import audits, feed, quality
from shelfcast.plans.star import SourceStar
from shelfcast.queries.operations import CHECKED_AT
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 58 declared tests on the staging models and the star schema, and return each test's result."""
    history_table = Table(spark, new_scratch_path(spark, "test-results"))
    return run_suite(
        get_models_to_test(open_star(spark, source_dir)), history_table, "on-demand"
    ).results


def suite_pass_rates(
    spark: SparkSession, source_dir: str, years: tuple[int, ...] = (2023, 2024, 2025)
) -> DataFrame:
    """Test year-end snapshots for `years` and the current data, and return pass rates per run and model."""
    history_table = Table(spark, new_scratch_path(spark, "test-results"))
    backfill_test_history(Shop(spark, source_dir), history_table, years)
    return quality.compute_suite_pass_rates(history_table.read()).drop("tested_at")


def failing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the values that fail the declared tests, with a row count for each."""
    return data_tests.find_failing_values(
        get_models_to_test(open_star(spark, source_dir)), quality.WAREHOUSE_TESTS
    )


def warehouse_smoke_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run smoke checks: minimum row counts, required event windows, no invalid sales and a visible seasonal peak."""
    return audits.smoke_checks(open_star(spark, source_dir))


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine feed deliveries that violate the shop's constraints, and return them with rejection reasons."""
    shop = Shop(spark, source_dir)
    quarantine = quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    validated_df = feed.validate_deliveries(
        shop["order_feed"], shop["customers"], shop["products"]
    )
    quarantine.insert_new(feed.select_rejected(validated_df))
    return quarantine.read().select("delivery_id", "received_at", "order_id", "reasons")


def null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null counts and null rates for every column of every source table."""
    return audits.compute_null_rates(Shop(spark, source_dir).source_tables())


def source_freshness(
    spark: SparkSession, source_dir: str, now: datetime = CHECKED_AT
) -> DataFrame:
    """Return the time since each source table last changed, with a colour-coded freshness status."""
    return audits.check_source_freshness(Shop(spark, source_dir), now)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return natural key values that occur more than once."""
    return audits.find_duplicate_keys(Shop(spark, source_dir))


def unaccepted_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment, order and shipment statuses that are not among the accepted values."""
    return audits.find_invalid_statuses(Shop(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows whose foreign key has no matching parent row."""
    return audits.find_orphan_references(Shop(spark, source_dir))


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows that violate the shop's value constraints or arithmetic consistency rules."""
    return audits.rule_violations(Shop(spark, source_dir))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all order lines against the sales fact table, reporting lines kept and lines dropped by reason."""
    return audits.reconcile_lines(SourceStar.open(spark, source_dir))


def allocation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose header does not match their sales lines, with the allocated discount and shipping."""
    return audits.allocation_gaps(SourceStar.open(spark, source_dir))


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the test results of each daily load, and report the pass rate per load and table."""
    return quality.compute_load_pass_rates(
        record_load_quality(
            Shop(spark, source_dir), new_scratch_path(spark, "load-quality")
        )
    )


def quality_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each load and table against the stored history, flagging anomalous row or failure counts."""
    history_df = record_load_quality(
        Shop(spark, source_dir), new_scratch_path(spark, "load-quality")
    )
    return quality.detect_load_anomalies(history_df)
