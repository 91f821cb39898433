"""Test customer segmentation against synthetic clusters and a reference k-means implementation."""

import numpy as np
import pytest

from shelfcast.ml.segments import segment_customers, profile_segments
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.customers import BEHAVIOUR_FEATURES
from shelfcast.queries import customers
from tests.comparing import by, rows

COLUMNS = "customer_key string, " + ", ".join(
    f"{name} double" for name in BEHAVIOUR_FEATURES
)


def _squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)


def _reference_kmeans_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = [rng.choice(points)]
    while len(centroids) < 4:
        weights = _squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(200):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
        ]
    return _squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_cost_is_close_to_best_of_ten_reference_runs(spark, data_dir, scale):
    segmented_df = customers.segment_customers(spark, str(data_dir / scale))
    pdf = segmented_df.toPandas()
    features = pdf[list(BEHAVIOUR_FEATURES)].astype(float)
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    distances = _squared_distances(
        points, [points[pdf["segment"] == n].mean(axis=0) for n in range(4)]
    )

    assert (distances.argmin(axis=1) == pdf["segment"]).mean() >= 0.98
    best_cost = min(
        _reference_kmeans_cost(points, np.random.default_rng(seed))
        for seed in range(10)
    )
    assert distances[np.arange(len(pdf)), pdf["segment"]].sum() <= 1.05 * best_cost

    profiles = profile_segments(segmented_df).orderBy("segment").toPandas()
    assert profiles["mean_monetary"].is_monotonic_decreasing
    assert list(profiles["n_customers"]) == list(pdf.groupby("segment").size())
    assert set(profiles["total_customers"]) == {len(pdf)}
    means = features.groupby(pdf["segment"]).mean()
    assert (
        np.abs(
            profiles[[f"mean_{name}" for name in BEHAVIOUR_FEATURES]].to_numpy()
            - means.to_numpy()
        ).max()
        <= 0.0500001
    )


@pytest.mark.parametrize(
    ("spends", "k"),
    [([5, 900, 70, 300], 4), ([5, 900], 4), ([5], 4), ([5, 900, 70], 3)],
)
def test_synthetic_clusters_are_recovered_and_ranked_by_spend(spark, spends, k):
    features = [
        (f"{spend}-{n}", 1, 1, spend, spend, 0, None)
        for spend in spends
        for n in range(1 + 2000 // spend)
    ]
    segments = by(
        "customer_key",
        segment_customers(create_literal_df(spark, features, COLUMNS), k, starts=3),
    )
    assert len(segments) == len(features)
    assert all(
        row["segment"] == sorted(spends, reverse=True).index(row["monetary"])
        for row in segments.values()
    )


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert rows(customers.segment_profiles(spark, empty_dir)) == []
