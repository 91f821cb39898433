"""Tests for model training, promotion, forecasting, monitoring and explanation, using few trees for speed."""

import math
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs import forecasting, training
from shelfcast.jobs.monitoring import MonitoringLogs, monitor_model
from shelfcast.ml import boosting
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.explaining import explain_model
from shelfcast.ml.forecasting import UnknownCategoryError
from shelfcast.ml.forest import TreeEnsemble
from shelfcast.ml.registry import ModelRegistry, NoModelError, SavedModel
from shelfcast.operators.privacy import PersonalDataError
from shelfcast.plans.calendar import build_calendar_features
from shelfcast.plans.demand import FEATURES, aggregate_daily_units
from shelfcast.plans.drift import Thresholds
from shelfcast.plans.star import SourceStar
from shelfcast.sources.files import write_json
from tests import shops
from tests.comparing import assert_same_rows, by, rows

FAST_BOOSTING = Boosting(trees=6, learning_rate=0.5)
SINGLE_TREE_BOOSTING = Boosting(trees=1, depth=2)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> SourceStar:
    return SourceStar.open(
        spark,
        shops.write_shop(
            tmp_path_factory.mktemp("seasonal"), **shops.make_seasonal_tables()
        ),
    )


@pytest.fixture(scope="module")
def model_dir(star, tmp_path_factory) -> str:
    registry_dir = str(tmp_path_factory.mktemp("models"))
    training.train_demand_model(star, registry_dir, FAST_BOOSTING)
    return registry_dir


@pytest.fixture(scope="module")
def model(spark, model_dir) -> SavedModel:
    return ModelRegistry(spark, model_dir).current()


def test_model_beats_lag_7_baseline_on_holdout(model):
    metrics = by("category", model.metrics.read())
    overall = metrics.pop(None)
    assert overall["n_rows"] == 4 * 30
    assert overall["mape"] <= 0.30
    assert overall["rmse"] <= 0.95 * overall["baseline_rmse"]
    assert overall["rmse"] ** 2 == pytest.approx(
        np.mean([row["rmse"] ** 2 for row in metrics.values()]), rel=1e-3
    )
    assert metrics["Sandals"]["mape"] is None

    (card,) = rows(model.publish_card())
    assert (card["mape"], card["n_observations"], model.card["n_train_rows"]) == (
        overall["mape"],
        2800,
        2680,
    )
    assert (card["first_date"], card["last_date"]) == (
        date(2024, 1, 1),
        date(2025, 11, 30),
    )
    assert (card["target"], card["feature_names"]) == ("units", list(FEATURES))
    assert card["trained_at"].isoformat() == model.card["trained_at"]
    assert card["categories"] == ["Kits", "Oils", "Robes", "Sandals"]
    assert [entry["rmse"] for entry in card["category_metrics"]] == [
        metrics[name]["rmse"] for name in sorted(metrics)
    ]
    markdown = Path(model.path, "card.md").read_text()
    assert all(
        part in markdown
        for part in ("| n_observations | 2800 |", "| Sandals | - |", "customer_id")
    )


def test_loaded_model_scores_match_refitted_model(star, model, model_dir):
    training_df = model.training_frame.read()
    expected_df = boosting.score(
        boosting.fit(training_df.repartition(5), 4, FAST_BOOSTING), training_df, 4
    )
    assert_same_rows(
        rows(forecasting.score_history(star, model_dir)), rows(expected_df)
    )


def test_fit_rejects_personal_data(model):
    with pytest.raises(PersonalDataError):
        boosting.fit(
            model.training_frame.read().withColumn("customer_id", F.lit("c1")),
            4,
            FAST_BOOSTING,
        )


def _reference_forecast(
    model: SavedModel, category_code: int, sales: dict, calendar: dict, start: date
) -> list[float]:
    series = {min(sales) + timedelta(n): 0.0 for n in range((start - min(sales)).days)}
    series |= {day: units for day, units in sales.items() if day < start}
    for day in (start + timedelta(n) for n in range(30)):
        features = {"category_code": category_code, **calendar[day]}
        for n in (7, 14, 30):
            window_units = [
                units
                for past_day, units in series.items()
                if (day - past_day).days <= n
            ]
            features[f"lag_{n}"] = series.get(day - timedelta(n), 0.0)
            features[f"rolling_{n}d"] = (
                sum(window_units) / len(window_units) if window_units else 0.0
            )
        series[day] = max(
            0.0,
            model.regressor.predict(
                Vectors.dense([features[name] for name in FEATURES])
            ),
        )
    return [series[start + timedelta(n)] for n in range(30)]


@pytest.mark.parametrize("start", [None, date(2025, 2, 20)])
def test_forecast_matches_recursive_reference(star, model, model_dir, start):
    forecast = rows(
        forecasting.forecast_demand(star, model_dir, start=start).orderBy("step")
    )
    daily_units = rows(aggregate_daily_units(star, "category"))
    calendar = by(
        "date", build_calendar_features(star.dim_calendar_event(), Period.year(2025))
    )

    assert len(forecast) == 4 * 30
    for category, metadata in by("category", model.categories.read()).items():
        sales = {
            row["date"]: row["units"]
            for row in daily_units
            if row["category"] == category
        }
        origin = start or max(sales) + timedelta(1)
        actual = [row for row in forecast if row["category"] == category]
        expected = _reference_forecast(
            model, metadata["category_code"], sales, calendar, origin
        )
        assert [row["forecast_date"] for row in actual] == [
            origin + timedelta(n) for n in range(30)
        ]
        assert actual[0]["recent_units"] == sum(
            units for day, units in sales.items() if 0 < (origin - day).days <= 30
        )
        for row, prediction in zip(actual, expected, strict=True):
            interval = [
                max(0, prediction - 1.96 * metadata["rmse"]),
                prediction,
                prediction + 1.96 * metadata["rmse"],
            ]
            assert [
                row["lower_bound"],
                row["prediction"],
                row["upper_bound"],
            ] == pytest.approx(interval, abs=0.00501)


def test_forecast_clamps_horizon_and_rejects_invalid_requests(
    star, model_dir, tmp_path
):
    max_horizon_rows = rows(
        forecasting.forecast_demand(star, model_dir, ["Oils"], horizon=999).orderBy(
            "step"
        )
    )
    assert len(max_horizon_rows) == 30
    assert (
        rows(forecasting.forecast_demand(star, model_dir, ["Oils"], horizon=0))
        == max_horizon_rows[:1]
    )
    with pytest.raises(ValueError, match="Hats"):
        forecasting.forecast_demand(star, model_dir, ["Oils", "Hats"])
    with pytest.raises(NoModelError):
        forecasting.forecast_demand(star, str(tmp_path))


def test_restock_plan_raises_on_sold_category_unknown_to_model(star, model_dir):
    renamed_df = star.shop["categories"].replace(
        "Robes", "New best seller", "category_name"
    )
    with pytest.raises(UnknownCategoryError, match="New best seller"):
        forecasting.plan_restock(
            SourceStar(star.shop.replacing(categories=renamed_df)), model_dir
        )


def test_restock_plan_reorders_only_low_stock(star, model_dir):
    plan = by("category", forecasting.plan_restock(star, model_dir))
    assert (
        plan["Robes"]["signal"],
        plan["Oils"]["signal"],
        plan["Oils"]["reorder_units"],
    ) == ("red", "green", 0)
    assert plan["Robes"]["forecast_units"] == pytest.approx(30 * 30 * 8 / 7, rel=0.15)
    assert (
        plan["Robes"]["reorder_units"]
        == math.ceil(plan["Robes"]["forecast_units"] / 30 * 51) - 100
    )


def test_monitoring_triggers_retraining_only_on_demand_drift(
    spark, star, model, model_dir, tmp_path
):
    inflated_quantity = F.expr(
        "if(order_id >= '2025-10-15', quantity * 3 + 50, quantity)"
    )
    renamed_category = F.expr(
        "if(category_name = 'Kits', 'Unknown to the model', category_name)"
    )
    drifted_star = SourceStar(
        star.shop.replacing(
            order_items=star.shop["order_items"].withColumn(
                "quantity", inflated_quantity
            ),
            categories=star.shop["categories"].withColumn(
                "category_name", renamed_category
            ),
        )
    )
    (stable,) = rows(monitor_model(star, model_dir, str(tmp_path)))
    (drifted,) = rows(
        monitor_model(drifted_star, model_dir, str(tmp_path), Thresholds(mape=9))
    )

    assert (stable["n_current"], stable["n_reference"], stable["action"]) == (
        120,
        360,
        "no_action",
    )
    assert stable["rmse"] <= stable["baseline_rmse"]
    assert (drifted["drift_score"], drifted["target_drift"], drifted["action"]) == (
        1,
        1,
        "trigger_retrain",
    )
    logs = MonitoringLogs(spark, str(tmp_path))
    assert (logs.metrics.read().count(), logs.window_errors.read().count()) == (2, 4)
    (request,) = rows(logs.retrain_requests.read())
    assert (request["measured_at"], request["model_version"]) == (
        drifted["measured_at"],
        model.version,
    )


def _brute_force_shapley(forest: TreeEnsemble, row: np.ndarray) -> np.ndarray:
    def expectation(node: int, subset: set) -> float:
        left = forest.left[node]
        right = forest.right[node]
        feature = forest.feature[node]
        if left == node:
            return forest.value[node]
        if feature not in subset:
            return (
                sum(
                    forest.cover[child] * expectation(child, subset)
                    for child in (left, right)
                )
                / forest.cover[node]
            )
        goes_left = (
            forest.left_codes[node, int(row[0])]
            if feature == 0
            else row[feature] <= forest.threshold[node]
        )
        return expectation(left if goes_left else right, subset)

    shap_values = np.zeros(len(row))
    for root, features in zip(
        forest.roots, np.split(forest.feature, forest.roots[1:]), strict=True
    ):
        split_features = set(features[features >= 0])
        subset_values = {
            frozenset(subset): expectation(root, set(subset))
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        }
        for subset, subset_value in subset_values.items():
            for feature in split_features - subset:
                inverse_weight = len(split_features) * math.comb(
                    len(split_features) - 1, len(subset)
                )
                shap_values[feature] += (
                    subset_values[subset | {feature}] - subset_value
                ) / inverse_weight
    return shap_values


def test_shap_values_match_brute_force_and_sum_to_prediction(model):
    shap_pdf = explain_model(model).toPandas()
    per_row = shap_pdf.groupby(["category", "date"]).agg(
        total=("shap_value", "sum"), raw=("raw_prediction", "first")
    )
    scores = (
        model.score(model.training_frame.read())
        .toPandas()
        .set_index(["category", "date"])["raw_prediction"]
    )

    assert len(shap_pdf) == 2800 * 17
    (base_value,) = shap_pdf["base_value"].unique()
    assert base_value == pytest.approx(scores.mean())
    assert np.allclose(per_row["raw"], scores[per_row.index])
    assert np.allclose(per_row["total"] + base_value, per_row["raw"])

    for category, day in (("Robes", date(2025, 3, 15)), ("Sandals", date(2024, 1, 3))):
        sample = shap_pdf[
            (shap_pdf["category"] == category) & (shap_pdf["date"] == day)
        ]
        sample = sample.set_index("feature").loc[list(FEATURES)]
        assert np.allclose(
            sample["shap_value"],
            _brute_force_shapley(model.forest, sample["feature_value"].to_numpy()),
        )

    importance = by("feature", model.feature_importance.read())
    assert importance["in_nikah_season"]["mean_abs_shap"] == 0
    lag_7_shap = shap_pdf.query("feature == 'lag_7'")["shap_value"]
    assert importance["lag_7"]["mean_abs_shap"] == pytest.approx(
        lag_7_shap.abs().mean()
    )


def test_training_without_sales_raises_and_saves_no_model(spark, empty_dir, tmp_path):
    with pytest.raises(training.NotEnoughSalesError, match="no sales"):
        training.train_demand_model(SourceStar.open(spark, empty_dir), str(tmp_path))
    assert not ModelRegistry(spark, tmp_path).has_current()
    assert not list(tmp_path.glob("versions/*"))


def test_single_category_with_constant_demand_yields_trees_without_splits(
    make_shop, tmp_path
):
    star = SourceStar(
        make_shop(
            **shops.make_daily_sales(
                {"Robes": shops.units_by_date(date(2025, 1, 1), [5] * 90)}
            )
        )
    )
    model = training.train_demand_model(star, str(tmp_path), Boosting(trees=2))

    assert {
        row["prediction"]
        for row in rows(forecasting.forecast_demand(star, str(tmp_path)))
    } == {5}
    assert {
        (row["shap_value"], row["base_value"]) for row in rows(explain_model(model))
    } == {(0, 5)}


def test_retraining_changes_current_model_only_on_promotion(
    spark, star, make_shop, tmp_path
):
    registry = ModelRegistry(spark, tmp_path)

    def retrain(log_entries: list[dict], settings: Boosting) -> dict:
        ops_log = make_shop(ops_log=log_entries)["ops_log"]
        return rows(
            training.retrain_and_promote(star, ops_log, tmp_path, settings=settings)
        )[0]

    failed_run_log = [
        {"run_id": "old", "status": "success"},
        {"run_id": "new", "status": "failed"},
    ]
    blocked = retrain(failed_run_log, SINGLE_TREE_BOOSTING)
    assert (blocked["decision"], blocked["model_version"], registry.has_current()) == (
        "blocked",
        None,
        False,
    )

    promoted = retrain(
        [{"kind": "retrain", "promoted": True, "new_mape": 0.9}], Boosting(trees=1)
    )
    assert (
        promoted["upstream_status"],
        promoted["current_mape"],
        promoted["decision"],
    ) == ("unknown", 0.9, "promoted")

    held = retrain(
        [*failed_run_log, {"run_id": "new", "status": "success"}],
        Boosting(trees=1, depth=1),
    )
    assert (held["current_mape"], held["decision"]) == (promoted["new_mape"], "held")
    assert [version_dir.name for version_dir in tmp_path.glob("versions/*")] == [
        promoted["model_version"]
    ]
    assert registry.current().card["mape"] == promoted["new_mape"]
    retrain_log = rows(registry.retrain_log.read().orderBy("decided_at"))
    assert [row["decision"] for row in retrain_log] == ["blocked", "promoted", "held"]


def test_registry_retains_current_and_latest_five_versions(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    version_dirs = [registry.new_version() for _ in range(7)]
    with pytest.raises(NoModelError):
        registry.promote(version_dirs[0].name)

    for version_dir in version_dirs:
        write_json(spark, SavedModel(spark, version_dir.path).card_path, {})
        registry.promote(version_dir.name)
    registry.promote(version_dirs[0].name)

    assert registry.current().version == version_dirs[0].name
    assert registry.kept_versions() == [
        version_dir.name for version_dir in (version_dirs[0], *version_dirs[2:])
    ]
    assert registry.retired_folders() == [version_dirs[1].path]


def test_feature_snapshot_overwrites_only_its_own_version(spark, tmp_path: Path):
    v1_df = training.snapshot_features(spark.range(1), str(tmp_path), "v1")
    for n_rows in (2, 3):
        v2_df = training.snapshot_features(spark.range(n_rows), str(tmp_path), "v2")
    assert (v1_df.count(), v2_df.count()) == (1, 3)
