"""Recursive multi-step forecasting with the trained model."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.ml.registry import SavedModel
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.series import collect_histories
from shelfcast.plans.calendar import CALENDAR_FEATURES, build_calendar_features
from shelfcast.plans.demand import FEATURES, HISTORY_DAYS, LAGS, ROLLING_WINDOWS, Demand
from shelfcast.plans.forecasts import (
    FALLBACK_RMSE,
    MAX_HORIZON,
    explode_predictions,
    clamp_horizon,
    with_prediction_intervals,
)

_MAX_REPORTED_CATEGORIES = 100


class UnknownCategoryError(ValueError):
    """Raised for a category the model was not trained on, since omitting it would look like zero demand."""


def forecast_with_model(
    model: SavedModel,
    demand: Demand,
    calendar_df: DataFrame,
    horizon: int = MAX_HORIZON,
    start: date | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Forecast the given categories (default: all with sales), with prediction intervals from holdout errors.

    Without `start`, each category's forecast begins the day after its last sale. Each series is a single
    row holding its last 30 days, and predictions are vectorized across the series in a task.
    """
    horizon = clamp_horizon(horizon)
    requested_df = (
        demand.daily
        if categories is None
        else create_literal_df(model.spark, zip(categories), "category string")
    )
    categories_df = (
        requested_df.select("category")
        .distinct()
        .join(model.categories.read(), "category", "left")
    )
    unknown_rows = (
        categories_df.where("category_code IS NULL")
        .orderBy("category")
        .limit(_MAX_REPORTED_CATEGORIES)
        .collect()
    )
    if unknown_rows:
        names = [row.category for row in unknown_rows]
        raise UnknownCategoryError(
            f"Model {model.version} does not know the categories {names}; train a new one"
        )

    date_range = Period(
        start or demand.period.first, (start or demand.today) + timedelta(horizon - 1)
    )
    # Safe to collect: at most one row per day in the warehouse's date range.
    calendar_pdf = (
        build_calendar_features(calendar_df, date_range)
        .toArrow()
        .sort_by("date")
        .to_pandas()
    )
    forecast_udf = _make_recursive_forecaster(model, calendar_pdf, horizon)

    series_df = collect_histories(demand.daily, ["category"], HISTORY_DAYS, start).join(
        categories_df, "category"
    )
    series_df = series_df.withColumns(
        {
            "predictions": forecast_udf(
                "category_code", F.datediff("start", F.lit(date_range.first)), "history"
            ),
            "recent_units": F.expr(
                "bigint(aggregate(history, 0D, (so_far, units) -> so_far + units))"
            ),
            "rmse": F.coalesce("rmse", F.lit(model.card["rmse"]), F.lit(FALLBACK_RMSE)),
        }
    )
    return with_prediction_intervals(
        explode_predictions(series_df, ["category", "recent_units", "rmse"])
    ).selectExpr(
        "category",
        "step",
        "forecast_date",
        "recent_units",
        *(
            f"round({column}, 2) AS {column}"
            for column in ("prediction", "lower_bound", "upper_bound")
        ),
        "rmse",
    )


def _make_recursive_forecaster(
    model: SavedModel, calendar_pdf: pd.DataFrame, horizon: int
):
    forest = model.forest
    calendar_features = {
        feature: calendar_pdf[feature].to_numpy() for feature in CALENDAR_FEATURES
    }

    @F.pandas_udf("array<double>")
    def forecast_udf(
        category_codes: pd.Series, start_offsets: pd.Series, histories: pd.Series
    ) -> pd.Series:
        history_lengths = histories.map(len).to_numpy()
        units = np.zeros((len(histories), HISTORY_DAYS + horizon))
        for row, history in enumerate(histories):
            units[row, HISTORY_DAYS - len(history) : HISTORY_DAYS] = history

        for step in range(horizon):
            day = HISTORY_DAYS + step
            features = {
                "category_code": category_codes.to_numpy(),
                **{f"lag_{n}": units[:, day - n] for n in LAGS},
                # A series shorter than the window is averaged over its available days.
                **{
                    f"rolling_{n}d": units[:, day - n : day].sum(axis=1)
                    / np.clip(history_lengths + step, 1, n)
                    for n in ROLLING_WINDOWS
                },
                **{
                    name: values[start_offsets.to_numpy() + step]
                    for name, values in calendar_features.items()
                },
            }
            units[:, day] = forest.predict(
                np.column_stack([features[name] for name in FEATURES])
            ).clip(min=0)
        return pd.Series(list(units[:, HISTORY_DAYS:]))

    return forecast_udf
