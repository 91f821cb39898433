"""The demand model: a single gradient-boosted tree ensemble trained across all categories."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.privacy import assert_no_pii
from shelfcast.plans.demand import FEATURES
from shelfcast.sources.scratch import materialize

# Boosting runs a Spark job per level of each tree, so the overhead of extra tasks is incurred thousands of times.
ROWS_PER_TASK = 50_000
UNKNOWN_CATEGORY = -1


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. A depth of 5 allows up to 32 leaves."""

    trees: int = 400
    learning_rate: float = 0.05
    depth: int = 5
    min_rows_per_leaf: int = 20
    column_share: float = 0.9
    bins: int = 64
    seed: int = 42


def _with_feature_vector(df: DataFrame, n_categories: int) -> DataFrame:
    # Mark the feature as categorical so that trees split on sets of categories rather than on code order.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories}}
    code_col = (
        F.coalesce("category_code", F.lit(UNKNOWN_CATEGORY))
        .cast("double")
        .alias("_code", metadata=nominal_metadata)
    )
    input_cols = [
        "_code" if feature == "category_code" else feature for feature in FEATURES
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(assert_no_pii(df).select("*", code_col)).drop("_code")


def fit(df: DataFrame, n_categories: int, params: Boosting) -> GBTRegressionModel:
    """Train a regressor for `units` with squared loss. Training is deterministic for the same input rows."""
    n_partitions = max(math.ceil(df.count() / ROWS_PER_TASK), 1)
    partitioned_df = df.repartition(
        n_partitions, "category", "date"
    ).sortWithinPartitions("category", "date")
    regressor = GBTRegressor(
        labelCol="units",
        predictionCol="raw_prediction",
        maxIter=params.trees,
        # Spark fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        stepSize=params.learning_rate / 2,
        maxDepth=params.depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy=str(float(params.column_share)),
        maxBins=max(params.bins, n_categories),
        seed=params.seed,
    )
    return regressor.fit(
        materialize(
            _with_feature_vector(partitioned_df, n_categories).select(
                "units", "features"
            )
        )
    )


def score(regressor: GBTRegressionModel, df: DataFrame, n_categories: int) -> DataFrame:
    """Add the model's `raw_prediction` and a `prediction` column clipped to a minimum of 0."""
    scored_df = regressor.transform(_with_feature_vector(df, n_categories)).drop(
        "features"
    )
    return scored_df.withColumn("prediction", F.greatest("raw_prediction", F.lit(0.0)))
