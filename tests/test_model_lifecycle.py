"""Tests that the serving model changes only on promotion or rollback."""

from datetime import date
from pathlib import Path

import pytest

from shelfcast.jobs import training
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.registry import ModelRegistry, NoModelError
from shelfcast.plans.star import SourceStar
from shelfcast.queries import models
from tests import shops
from tests.comparing import rows

FAST_BOOSTING = Boosting(trees=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def rehearsal(spark, tmp_path_factory):
    """Return the lifecycle stages and the resulting registry, with the promotion gate patched to pass any candidate."""
    source_dir = shops.write_shop(
        tmp_path_factory.mktemp("shop"), **shops.make_seasonal_tables()
    )
    model_dir = str(tmp_path_factory.mktemp("models"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            training, "earns_promotion", lambda new_mape, *_: new_mape.isNotNull()
        )
        stages = models.model_lifecycle(
            spark, source_dir, FAST_BOOSTING, model_dir
        ).toPandas()
    return stages.set_index(["stage", "category", "date"]).sort_index(), ModelRegistry(
        spark, model_dir
    )


def test_rollback_restores_original_predictions_and_categories(rehearsal):
    stages, registry = rehearsal
    serving = stages.loc["serving"]
    retrained = stages.loc["retrained"]

    assert len(serving) == 4 * 30 and serving.equals(stages.loc["rolled_back"])
    assert set(
        serving[serving["prediction"].isna()].index.get_level_values("category")
    ) == {"Kits"}
    assert retrained["prediction"].notna().all() and retrained["model_mape"].equals(
        retrained["candidate_mape"]
    )
    assert (
        set(serving["model_version"])
        == {registry.current().version}
        != set(retrained["model_version"])
    )
    retrain_log = rows(registry.retrain_log.read().orderBy("decided_at"))
    assert [entry["decision"] for entry in retrain_log] == ["promoted", "rolled_back"]


def test_rollback_to_current_unknown_or_corrupt_version_leaves_registry_unchanged(
    rehearsal,
):
    _, registry = rehearsal
    current_version = registry.current().version
    (other_version,) = set(registry.kept_versions()) - {current_version}
    for path in Path(
        registry.folder, "versions", other_version, "regressor", "data"
    ).glob("*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")

    training.roll_back(registry, current_version)
    for version, expected_error in (
        ("unknown", "keeps no version"),
        (other_version, "does not load"),
    ):
        with pytest.raises(NoModelError, match=expected_error):
            training.roll_back(registry, version)
    assert (registry.current().version, registry.retrain_log.read().count()) == (
        current_version,
        2,
    )


def test_new_sales_are_scored_by_existing_model_and_leave_model_card_unchanged(
    spark, tmp_path, monkeypatch
):
    def write_sales(units: list[int]) -> str:
        return shops.write_shop(
            tmp_path,
            **shops.make_daily_sales(
                {"Robes": shops.units_by_date(date(2025, 1, 1), units)}
            )
        )

    source_dir = write_sales([10] * 150)
    card = rows(models.model_card(spark, source_dir, FAST_BOOSTING))
    write_sales([10] * 150 + [50] * 30)

    (metrics,) = rows(models.monitor_model(spark, source_dir, FAST_BOOSTING))
    assert (metrics["mape"], metrics["action"]) == (0.8, "trigger_retrain")
    monkeypatch.delattr(SourceStar, "sales")
    assert rows(models.model_card(spark, source_dir, FAST_BOOSTING)) == card
