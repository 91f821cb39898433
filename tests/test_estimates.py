"""Tests that approximate queries match the exact results within their documented error bounds."""

import pytest

from shelfcast.plans import summaries
from shelfcast.queries import customers, customers_sql, reports, reports_sql
from tests.comparing import by, query_duckdb_rows, rows


@pytest.fixture(params=["largest", "awkward_dir", "empty_dir"])
def source_dir(request, data_dir) -> str:
    return (
        str(data_dir / "sf0.1")
        if request.param == "largest"
        else request.getfixturevalue(request.param)
    )


def test_period_kpis_from_daily_summaries(spark, source_dir):
    estimates = by("period", reports.approx_period_kpis(spark, source_dir))
    exact_rows = query_duckdb_rows(reports_sql.EXACT_CALENDAR_PERIOD_KPIS, source_dir)
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["period"]]
        assert list(estimate.values())[:4] == list(expected.values())[:4]
        assert estimate["approx_customers"] == pytest.approx(
            expected["n_customers"], rel=0.02, abs=1
        )


def test_customer_sketch_has_bounded_size_and_deduplicates_across_days(spark):
    orders_df = spark.range(900_000).selectExpr(
        "date_add(DATE '2025-01-30', int(id div 300000)) AS date",
        "md5(string(id % 400000)) AS customer_key",
        "1.0 AS revenue",
        "1 AS units",
    )
    daily_df = summaries.daily_summaries(orders_df)
    assert max(len(row["customers"]) for row in rows(daily_df)) < 70_000
    all_time_kpis = by("period", summaries.compute_period_kpis(daily_df))["all"]
    assert all_time_kpis["approx_customers"] == pytest.approx(400_000, rel=0.02)


def test_monthly_drift_from_quantiles(spark, source_dir):
    estimates = {
        (r["month"], r["column_name"]): r
        for r in rows(reports.approx_monthly_sales_drift(spark, source_dir))
    }
    exact_rows = query_duckdb_rows(reports_sql.EXACT_MONTHLY_SALES_DRIFT, source_dir)
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        approx_fields = {"ks_d": pytest.approx(expected["ks_d"], abs=0.004)}
        assert (
            estimates[expected["month"], expected["column_name"]]
            == expected | approx_fields
        )


def test_customer_quantiles(spark, source_dir):
    quantiles = rows(customers.approx_customer_quantiles(spark, source_dir))
    features = query_duckdb_rows(customers_sql.CUSTOMER_FEATURES, source_dir)
    assert len(quantiles) == (28 if features else 0)
    for quantile in quantiles:
        values, probability = [
            float(row[quantile["feature"]]) for row in features
        ], quantile["percentile"] / 100
        assert quantile["n_customers"] == len(values)
        assert quantile["value"] in values
        assert (
            sum(value < quantile["value"] for value in values)
            <= (probability + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= quantile["value"] for value in values)
            >= (probability - 0.001) * len(values) - 1
        )
