"""Batch inference with the current demand model: scoring, forecasting and restock planning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.ml.forecasting import forecast_with_model
from shelfcast.ml.registry import ModelRegistry
from shelfcast.plans import stock
from shelfcast.plans.demand import Demand, feature_frame
from shelfcast.plans.forecasts import MAX_HORIZON
from shelfcast.plans.star import StarSchema
from shelfcast.plans.stock import StockPolicy


def score_history(star: StarSchema, model_dir: str) -> DataFrame:
    """Return the feature DataFrame with the current model's prediction for each row, using actual lag values."""
    model = ModelRegistry(star.spark, model_dir).current()
    demand = Demand.by("category", star)
    return model.score(
        feature_frame(demand, star.dim_calendar_event(), model.categories.read())
    )


def forecast_demand(
    star: StarSchema,
    model_dir: str,
    categories: Sequence[str] | None = None,
    horizon: int = MAX_HORIZON,
    start: date | None = None,
) -> DataFrame:
    """Forecast 1 to 30 days with the current model. See `forecast_with_model`."""
    model = ModelRegistry(star.spark, model_dir).current()
    demand = Demand.by("category", star)
    return forecast_with_model(
        model, demand, star.dim_calendar_event(), horizon, start, categories
    )


def plan_restock(
    star: StarSchema, model_dir: str, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Build a restock plan from stock levels and the current model's forecast, starting today for all categories."""
    model = ModelRegistry(star.spark, model_dir).current()
    demand = Demand.by("category", star)
    forecast = forecast_with_model(
        model, demand, star.dim_calendar_event(), start=demand.today
    )
    return stock.build_restock_plan(
        stock.aggregate_category_stock(star.shop, stocked_only=True), forecast, policy
    )
