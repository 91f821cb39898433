"""Demand model training, and gated retraining that decides whether to promote a candidate model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_now
from shelfcast.ml import boosting
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.registry import ModelRegistry, SavedModel
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.demand import (
    FEATURES,
    HOLDOUT_DAYS,
    Demand,
    build_category_codes,
    feature_frame,
)
from shelfcast.plans.forecasts import (
    PROMOTION_TOLERANCE,
    earns_promotion,
    compute_error_metrics,
)
from shelfcast.plans.operations import evaluate_training_gate
from shelfcast.plans.star import StarSchema
from shelfcast.session import map_concurrently
from shelfcast.sources.files import OwnedFolder, write_json
from shelfcast.sources.table import Table


class NotEnoughSalesError(ValueError):
    pass


def snapshot_features(features_df: DataFrame, folder: str, version: str) -> DataFrame:
    """Write a versioned feature snapshot and read it back. Other versions are left unchanged."""
    snapshot = Table(features_df.sparkSession, f"{folder}/{version}")
    snapshot.replace(features_df)
    return snapshot.read()


def log_decisions(log_table: Table, decisions_df: DataFrame) -> None:
    """Append promotion decisions to a log table with a `decided_at` timestamp."""
    log_table.append(decisions_df.withColumn("decided_at", F.lit(utc_now())))


def _train_or_discard(
    folder: OwnedFolder, star: StarSchema, demand: Demand, settings: Boosting
) -> SavedModel:
    try:
        return _fit_and_save(
            SavedModel(star.spark, folder.path), star, demand, settings
        )
    except Exception:
        folder.discard()
        raise


def _fit_and_save(
    model: SavedModel, star: StarSchema, demand: Demand, settings: Boosting
) -> SavedModel:
    category_codes = build_category_codes(demand)
    n_categories = category_codes.count()
    if not n_categories:
        raise NotEnoughSalesError(
            "There are no sales to train on; load the warehouse first"
        )
    if demand.period.days <= HOLDOUT_DAYS:
        raise NotEnoughSalesError(
            f"Training needs more than {HOLDOUT_DAYS} days of sales"
        )
    model.training_frame.replace(
        feature_frame(demand, star.dim_calendar_event(), category_codes)
    )
    features_df = model.training_frame.read()
    is_holdout = demand.holdout.has_day("date")

    # The validation fit and the final fit on all data are independent, so run them concurrently.
    validation_model, final_model = map_concurrently(
        star.spark,
        lambda df: boosting.fit(df, n_categories, settings),
        [features_df.filter(~is_holdout), features_df],
    )
    final_model.save(model.regressor_path)
    if model.regressor.totalNumNodes != final_model.totalNumNodes:
        raise OSError(
            f"The model saved to {model.regressor_path} does not load as it was fitted"
        )

    errors_df = compute_error_metrics(
        boosting.score(validation_model, features_df.filter(is_holdout), n_categories),
        "prediction",
    )
    model.metrics.replace(
        errors_df.withColumns(
            {name: F.round(name, 4) for name in ("mape", "smape", "rmse")}
        )
    )
    metrics_df = model.metrics.read()
    model.categories.replace(
        category_codes.join(metrics_df.select("category", "rmse"), "category", "left")
    )
    global_metrics = metrics_df.filter("scope = 'global'").first()
    model_card = {
        "version": model.version,
        "trained_at": utc_now().isoformat(),
        "target": "units",
        "feature_names": FEATURES,
        "settings": asdict(settings),
        "tree_weights": final_model.treeWeights,
        "first_date": demand.period.first,
        "last_date": demand.period.last,
        "n_categories": n_categories,
        "n_observations": n_categories * demand.period.days,
        "n_train_rows": n_categories * demand.period.days - global_metrics.n_rows,
        **{
            metric: global_metrics[metric]
            for metric in ("mape", "smape", "rmse", "baseline_rmse")
        },
    }
    write_json(star.spark, model.card_path, model_card)
    return model


def train_demand_model(
    star: StarSchema,
    model_dir: str,
    settings: Boosting = Boosting(),
    demand: Demand | None = None,
) -> SavedModel:
    """Validate a model on the last 30 days, refit it on all data, then save and promote it."""
    registry = ModelRegistry(star.spark, model_dir)
    model = _train_or_discard(
        registry.new_version(), star, demand or Demand.by("category", star), settings
    )
    registry.promote(model.version)
    return model


@dataclass(frozen=True)
class PromotionDecision:
    """The outcome for a model version ('blocked', 'held', 'promoted' or 'rolled_back') and the reason for it."""

    current_mape: float | None
    decision: str
    reason: str
    new_mape: float | None = None
    model_version: str | None = None

    def log(
        self,
        registry: ModelRegistry,
        trigger: str,
        upstream_status: str | None = None,
        n_sales: int | None = None,
    ) -> DataFrame:
        """Append the decision to the registry's retrain log and return it as a single-row DataFrame."""
        decision_df = create_literal_df(
            registry.spark,
            [(upstream_status, n_sales, *asdict(self).values(), trigger)],
            "upstream_status string, n_sales bigint, current_mape double,"
            " decision string, reason string, new_mape double, model_version string, trigger string",
        )
        log_decisions(registry.retrain_log, decision_df)
        return decision_df


class CandidateModel:
    """A newly trained model version that is saved but not yet promoted."""

    def __init__(
        self,
        registry: ModelRegistry,
        star: StarSchema,
        demand: Demand,
        settings: Boosting,
    ):
        self._registry = registry
        self._folder = registry.new_version()
        self.model = _train_or_discard(self._folder, star, demand, settings)

    def challenge(
        self, current_mape: float | None, tolerance: float = PROMOTION_TOLERANCE
    ) -> PromotionDecision:
        """Promote the candidate if its holdout MAPE is within tolerance of `current_mape`, otherwise discard it."""
        new_mape = self.model.card["mape"]
        version = self.model.version
        mape_df = create_literal_df(
            self._registry.spark,
            [(new_mape, current_mape)],
            "new double, current double",
        )
        if mape_df.select(
            earns_promotion(F.col("new"), F.col("current"), tolerance)
        ).first()[0]:
            self._registry.promote(version)
            reason = (
                "there is no error to beat"
                if current_mape is None
                else "its error is within tolerance"
            )
            return PromotionDecision(
                current_mape, "promoted", reason, new_mape, version
            )
        self._folder.discard()
        reason = (
            "its error is undefined"
            if new_mape is None
            else "its error is beyond tolerance"
        )
        return PromotionDecision(current_mape, "held", reason, new_mape, version)


def retrain_and_promote(
    star: StarSchema,
    ops_log: DataFrame,
    model_dir: str,
    trigger: str = "schedule",
    tolerance: float = PROMOTION_TOLERANCE,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train a candidate if the warehouse is healthy, and promote it if its MAPE is within tolerance.

    The baseline MAPE comes from the registry's current model, falling back to the last promotion in `ops_log`.
    Returns the decision ('blocked', 'held' or 'promoted'), which is also appended to the retrain log.
    """
    registry = ModelRegistry(star.spark, model_dir)
    gate = evaluate_training_gate(ops_log, star.sales()).first()
    current_mape = (
        registry.current().card["mape"] if registry.has_current() else gate.current_mape
    )
    if gate.allowed:
        decision = CandidateModel(
            registry, star, Demand.by("category", star), settings
        ).challenge(current_mape, tolerance)
    else:
        reason = (
            "the newest warehouse run failed" if gate.n_sales else "there are no sales"
        )
        decision = PromotionDecision(current_mape, "blocked", reason)
    return decision.log(registry, trigger, gate.upstream_status, gate.n_sales)


def roll_back(registry: ModelRegistry, version: str) -> None:
    """Roll back to a retained version without retraining, and log the rollback. No-op if it is already current.

    A version that is not retained or fails to load is rejected, leaving the current version unchanged.
    """
    current_version = registry.current().version
    if version == current_version:
        return
    model = registry.verified(version)
    registry.promote(version)
    PromotionDecision(
        None,
        "rolled_back",
        f"it replaces {current_version}",
        model.card["mape"],
        version,
    ).log(registry, "rollback")
