"""SHAP feature attribution for the demand model's predictions."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.ml.registry import SavedModel
from shelfcast.operators.frames import repartition_by_keys
from shelfcast.operators.ordering import with_rank
from shelfcast.plans.demand import FEATURES
from shelfcast.sources.scratch import materialize

# Each task traverses every leaf regardless of its row count, so smaller tasks would only duplicate that work.
ROWS_PER_TASK = 1500


def compute_shap_values(model: SavedModel, features_df: DataFrame) -> DataFrame:
    """Return SHAP values in long format, with one row per input row and feature.

    An input row's SHAP values plus `base_value`, the mean training prediction, sum to its `raw_prediction`.
    """
    forest = model.forest

    @F.pandas_udf("raw_prediction double, shap_values array<double>")
    def explain(feature_values: pd.Series) -> pd.DataFrame:
        feature_matrix = np.stack(feature_values)
        return pd.DataFrame(
            {
                "raw_prediction": forest.predict(feature_matrix),
                "shap_values": list(forest.shap_values(feature_matrix)),
            }
        )

    vectors_df = repartition_by_keys(
        features_df, ["category", "date"], features_df.count() // ROWS_PER_TASK
    ).selectExpr(
        "category",
        "date",
        f"CAST(array({', '.join(FEATURES)}) AS array<double>) AS feature_values",
    )
    explained_df = materialize(
        vectors_df.withColumn("explanation", explain("feature_values"))
    )
    return explained_df.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("position", "feature")
    ).select(
        "category",
        "date",
        "feature",
        F.expr("feature_values[position] AS feature_value"),
        F.expr("explanation.shap_values[position] AS shap_value"),
        F.lit(forest.mean_prediction()).alias("base_value"),
        "explanation.raw_prediction",
    )


def explain_model(model: SavedModel) -> DataFrame:
    """Return SHAP values for the model's training data and save ranked feature importances with the model version."""
    shap_df = compute_shap_values(model, model.training_frame.read())
    importance_df = shap_df.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap")
    )
    ranked_df = with_rank(importance_df, "mean_abs_shap", "influence_rank")
    model.feature_importance.replace(
        ranked_df.withColumn("model_version", F.lit(model.version))
    )
    return shap_df
