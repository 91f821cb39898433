"""Simulate the demand model lifecycle on historical sales: serving, champion/challenger evaluation and rollback."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs import training
from shelfcast.ml.boosting import Boosting
from shelfcast.ml.registry import ModelRegistry
from shelfcast.operators.frames import union_all
from shelfcast.plans.demand import HISTORY_DAYS, HOLDOUT_DAYS, Demand, feature_frame
from shelfcast.plans.star import StarSchema
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize


def get_recent_predictions(
    star: StarSchema, model_dir: str, demand: Demand
) -> DataFrame:
    """Score the last 30 days with the current model using actual lags. Unknown categories get null predictions."""
    model = ModelRegistry(star.spark, model_dir).current()
    recent_demand = demand.latest(HOLDOUT_DAYS + HISTORY_DAYS)
    features_df = feature_frame(
        recent_demand, star.dim_calendar_event(), model.categories.read()
    )
    return model.score(features_df.filter(demand.holdout.has_day("date"))).select(
        "category",
        "date",
        "units",
        "lag_7",
        F.expr("if(category_code IS NULL, NULL, prediction) AS prediction"),
        F.lit(model.version).alias("model_version"),
        F.lit(model.card["mape"]).cast("double").alias("model_mape"),
    )


def simulate_lifecycle(
    star: StarSchema, model_dir: str, params: Boosting = Boosting()
) -> DataFrame:
    """Run three lifecycle stages in an empty model directory and return `get_recent_predictions` for each.

    'serving': an initial version, trained without the last 30 days, predicts out of sample. 'retrained': a candidate
    trained on all sales has been evaluated by the promotion gate. 'rolled_back': the initial version is restored.
    """
    registry = ModelRegistry(star.spark, model_dir)
    if registry.has_current():
        raise FileExistsError(
            f"{model_dir} already serves a model; rehearse in a new folder"
        )
    demand = Demand.by("category", star)
    pre_holdout_demand = Demand.by(
        "category",
        star,
        Period(demand.period.first, demand.holdout.first - timedelta(1)),
    )
    # Training a candidate does not affect the serving model, so it can run concurrently with the initial training.
    initial_model, candidate = run_concurrently(
        star.spark,
        lambda: training.train_demand_model(
            star, model_dir, params, pre_holdout_demand
        ),
        lambda: training.CandidateModel(registry, star, demand, params),
    )

    def snapshot_predictions(
        stage: str, candidate_mape: float | None = None
    ) -> DataFrame:
        predictions = get_recent_predictions(star, model_dir, demand)
        candidate_mape_col = (
            F.lit(candidate_mape).cast("double").alias("candidate_mape")
        )
        return materialize(
            predictions.select(F.lit(stage).alias("stage"), "*", candidate_mape_col)
        )

    serving_df = snapshot_predictions("serving")
    decision = candidate.challenge(initial_model.card["mape"])
    decision.log(registry, trigger="rehearsal")
    retrained_df = snapshot_predictions("retrained", decision.new_mape)
    training.roll_back(registry, initial_model.version)
    return union_all([serving_df, retrained_df, snapshot_predictions("rolled_back")])
