"""Tests for the built-in model queries on data with negative quantities, orphan records and unusual category names."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.jobs import training
from shelfcast.ml.boosting import Boosting
from shelfcast.plans.demand import FEATURES
from shelfcast.queries import demand_sql, models, operations_sql
from tests.comparing import by, query_duckdb_rows, query_duckdb_table, rows

FAST_BOOSTING = Boosting(trees=5, learning_rate=0.5)
ROW_KEY = ["category", "date"]


@pytest.fixture(scope="module")
def holdout_errors(spark, awkward_dir) -> dict:
    return by("category", models.train_demand_model(spark, awkward_dir, FAST_BOOSTING))


@pytest.fixture(autouse=True)
def no_second_training(holdout_errors, monkeypatch):
    monkeypatch.delattr(training, "train_demand_model")


@pytest.fixture(scope="module")
def frame(awkward_dir) -> pd.DataFrame:
    return (
        query_duckdb_table(demand_sql.FEATURE_FRAME, awkward_dir)
        .to_pandas()
        .set_index(ROW_KEY)
        .sort_index()
    )


@pytest.fixture(scope="module")
def scores(spark, awkward_dir, holdout_errors) -> pd.DataFrame:
    return (
        models.score_demand_history(spark, awkward_dir, FAST_BOOSTING)
        .toPandas()
        .set_index(ROW_KEY)
        .sort_index()
    )


def test_holdout_is_evaluated_against_lag_7_baseline(holdout_errors, awkward_dir):
    baseline = {
        row["category"]: row["rmse"]
        for row in query_duckdb_rows(demand_sql.FORECAST_ERROR_METRICS, awkward_dir)
    }
    assert {
        category: row["baseline_rmse"] for category, row in holdout_errors.items()
    } == pytest.approx(baseline)
    assert holdout_errors[None]["rmse"] < baseline[None]


def test_every_category_and_date_is_scored_and_explained(
    spark, awkward_dir, frame, scores
):
    shap_pdf = models.explain_demand_model(spark, awkward_dir, FAST_BOOSTING).toPandas()
    wide_pdf = shap_pdf.pivot(index=ROW_KEY, columns="feature").sort_index()

    assert scores[["units", "lag_7"]].equals(frame[["units", "lag_7"]])
    assert np.allclose(wide_pdf["feature_value"][list(FEATURES)], frame[list(FEATURES)])
    reconstructed_scores = (
        wide_pdf["shap_value"].sum(axis=1) + shap_pdf["base_value"][0]
    )
    assert np.allclose(reconstructed_scores.clip(lower=0), scores["prediction"])


def test_monitoring_evaluates_last_30_days(spark, awkward_dir, scores):
    (metrics,) = rows(models.monitor_model(spark, awkward_dir, FAST_BOOSTING))
    current_window = scores.groupby("category").tail(30)
    drift_rows = query_duckdb_rows(demand_sql.FEATURE_DRIFT, awkward_dir)

    assert metrics["n_current"] == len(current_window)
    assert metrics["rmse"] == pytest.approx(
        current_window.eval("(prediction - units) ** 2").mean() ** 0.5, abs=1e-4
    )
    assert metrics["n_drifted"] == sum(
        row["drifted"] and row["monitored"] for row in drift_rows
    )


def test_column_drift_report_includes_category_and_prediction(
    spark, awkward_dir, scores
):
    report = by(
        "column_name", models.column_drift_report(spark, awkward_dir, FAST_BOOSTING)
    )
    current_window = scores.groupby("category").tail(30)

    sample_sizes = [3 * len(current_window), len(current_window)]
    assert list(report.pop("category_code").values())[1:] == [
        "js",
        *sample_sizes,
        None,
        None,
        0,
        None,
        False,
    ]
    assert report.pop("prediction")["current_mean"] == pytest.approx(
        current_window["prediction"].mean()
    )
    for name, *stats, _ in (
        row.values() for row in query_duckdb_rows(demand_sql.FEATURE_DRIFT, awkward_dir)
    ):
        assert list(report.pop(name).values())[1:] == pytest.approx(
            ["ks", *sample_sizes, *stats]
        )
    assert not report


def test_every_sold_category_is_forecast_and_restocked(spark, awkward_dir, frame):
    forecast = rows(models.forecast_demand(spark, awkward_dir, FAST_BOOSTING))
    plan = rows(models.restock_plan(spark, awkward_dir, FAST_BOOSTING))
    sold_categories = set(frame.index.get_level_values("category"))

    assert sorted(row["category"] for row in forecast) == sorted(
        [*sold_categories] * 30
    )
    assert all(
        0 <= row["lower_bound"] <= row["prediction"] <= row["upper_bound"]
        for row in forecast
    )
    assert plan
    for row in plan:
        if row["category"] in sold_categories:
            assert row["stock_units"] + row["reorder_units"] >= row["forecast_units"]
        else:
            assert (row["signal"], row["reorder_units"]) == (None, None)


def test_retraining_respects_training_gate(spark, awkward_dir):
    (decision,) = rows(
        models.retrain_and_promote(spark, awkward_dir, Boosting(trees=1))
    )
    (gate,) = query_duckdb_rows(operations_sql.TRAINING_GATE, awkward_dir)

    assert (decision["decision"] != "blocked") == gate.pop("allowed")
    assert {name: decision[name] for name in gate} == gate
