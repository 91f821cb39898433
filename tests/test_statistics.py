"""Test exact KS p-values against brute-force enumeration, and correlations against NumPy."""

import math
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.statistics import exact_kolmogorov_p_value, kolmogorov_p_value
from shelfcast.operators.correlations import compute_correlations
from shelfcast.operators.frames import create_literal_df


def exact_p_values(spark, cases) -> list[float]:
    df = create_literal_df(spark, cases, "gap long, n long, m long")
    return [
        row[0]
        for row in df.select(
            exact_kolmogorov_p_value(*map(F.col, df.columns))
        ).collect()
    ]


def test_exact_p_values_match_exhaustive_permutation_test(spark):
    expected = {}
    for n, m in [(1, 1), (1, 6), (2, 5), (4, 4), (3, 9), (7, 5), (6, 10)]:
        splits = combinations(range(n + m), n)
        ks_counts = Counter(
            max(map(abs, accumulate(m if i in split else -n for i in range(n + m))))
            for split in splits
        )
        for scaled_d in range(n * m + 1):
            expected[scaled_d, n, m] = (
                sum(count for stat, count in ks_counts.items() if stat >= scaled_d)
                / ks_counts.total()
            )
    assert exact_p_values(spark, expected) == pytest.approx(
        list(expected.values()), rel=1e-12
    )


def test_exact_p_value_is_precise_when_tiny_and_null_for_empty_samples(spark):
    disjoint_p_value, *undefined_p_values = exact_p_values(
        spark, [(30 * 90, 30, 90), (None, 30, 0), (None, 0, 0)]
    )
    assert disjoint_p_value == pytest.approx(2 / math.comb(120, 30), rel=1e-12, abs=0)
    assert undefined_p_values == [None, None]


def test_small_sample_is_significant_only_under_exact_test(spark):
    (exact,) = exact_p_values(spark, [(56, 30, 2)])
    asymptotic = (
        spark.range(1)
        .select(kolmogorov_p_value(F.lit(56 / 60), F.lit(30), F.lit(2)))
        .first()[0]
    )
    assert exact < 0.05 < asymptotic


def test_correlations_are_stable_for_large_means_and_null_for_constants(spark):
    x, noise = np.random.default_rng(0).integers(100, size=(2, 60))
    y = 10**9 - 3 * x + noise
    group_constant = np.repeat([0.1, 0.7], 30)
    data = zip(
        np.repeat(["a", None], 30),
        x.tolist(),
        y.tolist(),
        group_constant.tolist(),
        strict=True,
    )
    df = create_literal_df(
        spark, data, "shelf string, x long, y long, flat double"
    ).repartition(7)
    actual = {
        row[:4]: row[4:]
        for row in compute_correlations(df, "shelf", ["y", "x", "flat"]).collect()
    }

    assert len(actual) == 3 * 3
    assert actual["shelf", None, "x", "y"] == (
        30,
        pytest.approx(np.corrcoef(x[30:], y[30:])[0, 1]),
    )
    assert actual["global", None, "flat", "y"] == (
        60,
        pytest.approx(np.corrcoef(group_constant, y)[0, 1]),
    )
    assert actual["shelf", "a", "flat", "x"] == (30, None)
