"""Acceptance tests for the demand model with its default 400 trees, trained once on the sample shop."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans.demand import FEATURES

ROW_KEY = ["category", "date"]


@pytest.fixture(scope="module")
def answers(full_size_model) -> dict[str, pd.DataFrame]:
    return {name: result.rows for name, result in full_size_model.result().items()}


@pytest.fixture(scope="module")
def scores(answers) -> pd.DataFrame:
    return answers["score_demand_history"].set_index(ROW_KEY).sort_index()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_queries_join_sales_once_and_saved_model_queries_skip_the_join(full_size_model):
    join_counts = {
        name: result.sales_joins for name, result in full_size_model.result().items()
    }
    assert join_counts == dict.fromkeys(join_counts, 1) | {
        "model_card": 0,
        "explain_demand_model": 0,
    }


def test_holdout_error_beats_lag_7_baseline_and_matches_model_card(answers):
    metrics = answers["train_demand_model"]
    (overall,) = metrics.query("scope == 'global'").itertuples()
    assert overall.actual_units >= 500
    assert overall.rmse <= 0.95 * overall.baseline_rmse
    assert overall.rmse == pytest.approx(
        rmse(metrics.query("scope == 'category'")["rmse"]), abs=2e-4
    )

    (card,) = answers["model_card"].itertuples()
    assert (card.mape, card.smape, card.rmse) == (
        overall.mape,
        overall.smape,
        overall.rmse,
    )


def test_historical_predictions_have_low_error_and_bias(scores):
    assert (scores["prediction"] >= 0).all()
    assert rmse(scores.eval("prediction - units")) <= 0.75 * rmse(
        scores.eval("lag_7 - units")
    )
    assert scores["prediction"].sum() == pytest.approx(scores["units"].sum(), rel=0.1)


def test_forecast_is_near_recent_demand_and_within_prediction_intervals(answers):
    forecast = answers["forecast_demand"]
    recent_units = forecast.query("step == 1")["recent_units"].sum()

    assert recent_units >= 500
    assert 0.4 * recent_units <= forecast["prediction"].sum() <= 2.5 * recent_units
    assert forecast.eval("0 <= lower_bound <= prediction <= upper_bound").all()
    assert set(forecast.groupby("category").size()) == {30}


def test_monitoring_rmse_does_not_exceed_lag_7_baseline(answers):
    (metrics,) = answers["monitor_model"].itertuples()
    assert metrics.rmse <= metrics.baseline_rmse
    assert (
        (metrics.action == "trigger_retrain")
        == metrics.breached
        == (metrics.drift_score >= 0.5 or metrics.mape >= 0.3)
    )


def test_shap_values_sum_to_predictions(answers, scores):
    shap_pdf = answers["explain_demand_model"]
    (base_value,) = shap_pdf["base_value"].unique()
    by_row = shap_pdf.groupby(ROW_KEY)
    raw_scores = by_row["raw_prediction"].first()

    assert set(by_row.size()) == {len(FEATURES)}
    assert base_value == pytest.approx(raw_scores.mean())
    assert (
        (base_value + by_row["shap_value"].sum() - raw_scores).abs()
        <= 1e-6 * raw_scores.abs().clip(lower=1)
    ).all()
    assert np.allclose(raw_scores.clip(lower=0), scores["prediction"])
