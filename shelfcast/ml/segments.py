"""Behavioural customer segmentation with k-means."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.privacy import PII_COLUMNS, assert_no_pii
from shelfcast.operators.scaling import with_z_scores
from shelfcast.plans.customers import BEHAVIOUR_FEATURES, profile_groups
from shelfcast.session import map_concurrently
from shelfcast.sources.scratch import materialize

CUSTOMERS_PER_TASK = 100_000
MAX_ITERATIONS = 300
# A run has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002


def segment_customers(
    features_df: DataFrame, k: int = 4, starts: int = 10, seed: int = 42
) -> DataFrame:
    """Return each customer's key, behaviour features and `segment`, using the best of `starts` k-means runs.

    Cluster IDs are arbitrary, so segments are numbered from 0 by descending mean spend.
    """
    behaviour_df = assert_no_pii(
        features_df.select("customer_key", *BEHAVIOUR_FEATURES),
        PII_COLUMNS - {"customer_key"},
    )
    scaled_df = with_z_scores(behaviour_df, BEHAVIOUR_FEATURES)
    n_partitions = math.ceil(scaled_df.count() / CUSTOMERS_PER_TASK)
    if not n_partitions:
        return behaviour_df.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(
        inputCols=[f"z_{name}" for name in BEHAVIOUR_FEATURES], outputCol="features"
    )
    partitioned_df = scaled_df.repartition(
        n_partitions, "customer_key"
    ).sortWithinPartitions("customer_key")
    vectors_df = materialize(
        assembler.transform(partitioned_df).select(*behaviour_df.columns, "features")
    )
    clustered_df = _fit_best_kmeans(vectors_df, k, starts, seed).transform(vectors_df)

    spend_window = Window.orderBy(F.desc("mean_spend"), "first_key")
    segment_lookup_df = (
        clustered_df.groupBy("cluster")
        .agg(
            F.expr("sum(monetary) / count(*) AS mean_spend"),
            F.expr("min(customer_key) AS first_key"),
        )
        .select("cluster", (F.row_number().over(spend_window) - 1).alias("segment"))
    )
    # The lookup has only k rows, so it is safe to broadcast.
    return clustered_df.join(F.broadcast(segment_lookup_df), "cluster").select(
        *behaviour_df.columns, "segment"
    )


def _fit_best_kmeans(
    vectors_df: DataFrame, k: int, starts: int, seed: int
) -> KMeansModel:
    def fit(run_index: int) -> tuple[tuple, KMeansModel]:
        model = KMeans(
            k=k,
            seed=seed + run_index,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            predictionCol="cluster",
        ).fit(vectors_df)
        n_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return (n_empty_clusters, model.summary.trainingCost), model

    _, best_model = min(
        map_concurrently(vectors_df.sparkSession, fit, range(starts)),
        key=lambda result: result[0],
    )
    return best_model


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, share and mean behaviour features, rounded to one decimal place."""
    profiles_df = profile_groups(segmented_df, ["segment"])
    metric_columns = [
        "share_pct",
        *(f"mean_{feature}" for feature in BEHAVIOUR_FEATURES),
    ]
    return assert_no_pii(
        profiles_df.withColumns({name: F.round(name, 1) for name in metric_columns})
    )
