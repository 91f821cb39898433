"""Test the general-purpose operators against brute-force results on small datasets."""

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.statistics import kolmogorov_p_value
from shelfcast.operators import merging, ordering, skew
from shelfcast.operators.data_tests import (
    accepted_values,
    holds,
    not_null,
    relationship,
    run_tests,
    unique,
)
from shelfcast.operators.distributions import js_distance, ks_distance, value_counts
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.merging import apply_updates, first_per_key, select_new_rows
from shelfcast.operators.privacy import PersonalDataError, assert_no_pii
from shelfcast.operators.scaling import with_z_scores
from shelfcast.operators.series import (
    fill_gaps,
    collect_histories,
    with_lags_and_rolling_means,
)
from tests.comparing import by, rows
from tests.shops import units_by_date


@pytest.fixture(params=[1_000_000, 40], ids=["one slice", "many slices"])
def slicing(request, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", request.param)


def test_running_sums_and_totals(spark, slicing):
    rng = random.Random(0)
    data = [
        (rng.choice(["hot", "hot", "a", "b", None]), n, rng.randint(-5, 5))
        for n in rng.sample(range(300), 300)
    ]
    df = create_literal_df(spark, data, "key string, n int, amount int")

    result = by(
        "n",
        ordering.with_running_totals(
            df, ["key"], ["n"], {"so_far": "amount"}, {"whole": "amount"}
        ),
    )

    assert len(result) == len(data)
    for key, n, _ in data:
        assert result[n]["so_far"] == sum(
            amount for k, m, amount in data if k == key and m <= n
        )
        assert result[n]["whole"] == sum(amount for k, _, amount in data if k == key)


def test_tied_values_have_same_rank(spark, slicing):
    rng = random.Random(1)
    values = [rng.choice([7, rng.randint(-80, 80)]) for _ in range(300)]

    ranked = rows(
        ordering.with_rank(
            create_literal_df(spark, enumerate(values), "id int, value int"),
            "value",
            "rank",
        )
    )

    assert sorted(row["id"] for row in ranked) == list(range(300))
    assert all(
        row["rank"] == 1 + sum(value > row["value"] for value in values)
        for row in ranked
    )


def _make_value_counts(spark, groups: dict, value_type: str):
    samples = [
        (name, value, is_current)
        for name, pair in groups.items()
        for is_current, values in zip((False, True), pair, strict=True)
        for value in values
    ]
    return value_counts(
        create_literal_df(
            spark, samples, f"name string, value {value_type}, is_current boolean"
        ),
        ["name"],
    )


def test_ks_distance_is_exact(spark, slicing):
    rng = random.Random(2)
    reference = [rng.randint(0, 150) for _ in range(200)]
    current = [rng.choice([9, rng.randint(20, 170)]) for _ in range(90)]
    groups = {
        "random": (reference, current),
        "worked": ([1, 2, 3, 4], [3, 4, 5, 6]),
        "one side": ([], [1, 2]),
    }

    result = by("name", ks_distance(_make_value_counts(spark, groups, "int"), ["name"]))

    cdf_diffs = (
        abs(sum(v <= x for v in reference) / 200 - sum(v <= x for v in current) / 90)
        for x in reference + current
    )
    assert result["random"]["ks_d"] == pytest.approx(max(cdf_diffs))
    assert result["worked"]["ks_d"] == 0.5
    assert (result["one side"]["ks_d"], result["one side"]["reference_mean"]) == (
        None,
        None,
    )


def test_js_distance_ranges_from_zero_to_one(spark):
    groups = {
        "same": (["a", None, None], ["a", "a", None, None, None, None]),
        "apart": (["a"], ["b"]),
        "half": (["a", "b"], ["b", "c"]),
        "one side": (["a"], []),
    }
    result = by(
        "name", js_distance(_make_value_counts(spark, groups, "string"), ["name"])
    )
    assert [result[name]["js_d"] for name in groups] == pytest.approx(
        [0, 1, math.sqrt(0.5), None]
    )


def test_p_values_match_tabulated_critical_values(spark):
    statistics_df = create_literal_df(
        spark, [(0.1,), (1.3581,), (1.6276,), (None,)], "d double"
    )
    p_values = rows(
        statistics_df.select(
            kolmogorov_p_value(F.col("d"), F.lit(2), F.lit(2)).alias("p")
        )
    )
    assert [row["p"] for row in p_values] == pytest.approx(
        [1, 0.05, 0.01, None], abs=1e-4
    )


@pytest.mark.parametrize("max_salted_keys", [1, 100])
def test_salted_join_distributes_hot_key_without_dropping_rows(
    spark, monkeypatch, configure, max_salted_keys
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", max_salted_keys)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    keys = (
        ["hot"] * 1500
        + ["warm"] * 50
        + [f"k{n % 100}" for n in range(250)]
        + ["no header", None]
    )
    details_df = create_literal_df(spark, enumerate(keys), "id int, key string")
    headers_df = create_literal_df(
        spark, [(k,) for k in {*keys, "no details"} - {"no header"}], "key string"
    )

    joined_df = skew.join_with_group_size(details_df, headers_df, "key", "id", "size")
    result = by("id", joined_df.withColumn("task", F.spark_partition_id()))

    assert sorted(result) == list(range(1800))
    assert all(row["size"] == keys.count(row["key"]) for row in result.values())
    assert max(Counter(row["task"] for row in result.values()).values()) < 600


def test_deduplication_keeps_first_row_per_key_including_nulls(spark):
    data = [("a", 2, "late"), ("a", 1, None), ("b", 1, "b"), ("c", 1, "c")]
    batch_df = create_literal_df(spark, data, "k string, n int, v string")
    existing_df = create_literal_df(spark, [("b",), ("z",)], "k string")
    new_rows = by(
        "k", select_new_rows(first_per_key(batch_df, ["k"], ["n"]), existing_df, ["k"])
    )
    assert {key: row["v"] for key, row in new_rows.items()} == {"a": None, "c": "c"}


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", 0)
    existing_df = spark.range(2_000_000).selectExpr("id", "string(id) AS k")
    batch_df = spark.range(500_000).selectExpr("string(id) AS k")

    counts = (
        merging.prefilter_by_keys(existing_df, batch_df, ["k"])
        .selectExpr("count_if(id < 500000)", "count(*)")
        .first()
    )

    assert counts[0] == 500_000
    assert counts[1] < 500_100
    assert merging.select_matching_rows(existing_df, batch_df, ["k"]).count() == 500_000


def test_update_writes_nulls_and_preserves_nulls_in_immutable_columns(spark):
    schema = "k string, fixed string, free string"
    existing_df = create_literal_df(spark, [("a", None, "old")], schema)
    batch_df = create_literal_df(
        spark, [("a", "ignored", None), ("b", "new", "new")], schema
    )
    merged_df = apply_updates(batch_df, existing_df, ["k"], ["free"])
    assert sorted(map(tuple, merged_df.collect())) == [
        ("a", None, None),
        ("b", "new", "new"),
    ]


def _make_series_df(spark, **units_by_key):
    data = [
        (key, day, n) for key, units in units_by_key.items() for day, n in units.items()
    ]
    return create_literal_df(spark, data, "key string, date date, units long")


def test_fills_gaps_from_series_start_or_common_start_date(spark):
    daily_df = _make_series_df(spark, a={date(2025, 1, 2): 5, date(2025, 1, 4): 7})

    def get_filled_units(start):
        return [
            row["units"]
            for row in rows(
                fill_gaps(daily_df, ["key"], date(2025, 1, 5), start).orderBy("date")
            )
        ]

    assert get_filled_units(None) == [5, 0, 7, 0]
    assert get_filled_units(date(2025, 1, 1)) == [0, 5, 0, 7, 0]


def test_lags_and_rolling_means_use_only_prior_days_of_same_series(spark):
    start = date(2025, 1, 1)
    week = [1, 2, 3, 4, 5, 6, 7]
    panel_df = _make_series_df(
        spark,
        a=units_by_date(start, [*week, 8]),
        b=units_by_date(start, [*week, 900, 900]),
    )

    features = rows(with_lags_and_rolling_means(panel_df, ["key"], [7], [7]))

    actual = {
        (row["key"], row["date"].day): (row["lag_7"], row["rolling_7d"])
        for row in features
    }
    assert actual["a", 7] == actual["b", 7] == (0, 0)
    assert actual["a", 8] == actual["b", 8] == (1, 4)


def test_histories_end_before_start_date_and_exclude_days_before_first_sale(spark):
    daily_df = _make_series_df(
        spark,
        old={date(2024, 1, 1): 9, date(2025, 1, 8): 2, date(2025, 1, 10): 9},
        young={date(2025, 1, 9): 3},
        unborn={date(2025, 2, 1): 1},
    )
    fixed_start = by("key", collect_histories(daily_df, ["key"], 3, date(2025, 1, 10)))
    default_start = by("key", collect_histories(daily_df, ["key"], 3))
    assert {key: row["history"] for key, row in fixed_start.items()} == {
        "old": [0, 2, 0],
        "young": [3],
        "unborn": [],
    }
    assert (default_start["old"]["start"], default_start["old"]["history"]) == (
        date(2025, 1, 11),
        [2, 0, 9],
    )


def test_z_scores_treat_nulls_as_zero_and_ignore_floating_point_noise(spark):
    df = create_literal_df(
        spark,
        [(1, None, 0.1 + 0.2), (2, 4, 0.3)],
        "id int, spread int, constant double",
    )
    scores = by("id", with_z_scores(df, ["spread", "constant"]))
    assert [(scores[n]["z_spread"], scores[n]["z_constant"]) for n in (1, 2)] == [
        (-1, 0),
        (1, 0),
    ]


def test_pii_check_detects_nested_fields_and_ignores_partial_name_matches(spark):
    non_pii_df = create_literal_df(spark, [], "product_name string, emails_sent int")
    assert assert_no_pii(non_pii_df) is non_pii_df

    schema = "EMAIL string, lines array<struct<order_id: string>>, tags map<string, struct<phone: int>>"
    nested_df = create_literal_df(spark, [], schema)
    with pytest.raises(PersonalDataError, match=r"EMAIL, lines\.order_id, tags\.phone"):
        assert_no_pii(nested_df)


def test_failure_counts_for_each_data_test_type(spark):
    data = [
        ("a", 1),
        ("a", -1),
        ("a", -2),
        ("x", None),
        ("x", 0),
        ("y", 0),
        (None, 0),
        (None, 0),
    ]
    child_df = create_literal_df(spark, data, "k string, n int")
    parent_df = create_literal_df(spark, [("a",), ("a",), (None,)], "id string")
    tests = [
        not_null("child", "k"),
        unique("child", "k"),
        accepted_values("child", "k", ["a"]),
        relationship("child", "k", "parent", "id"),
        holds("child", "n", "not_negative", "n >= 0"),
        holds("child", "n", "small", "n < 5"),
    ]

    results = by("test", run_tests({"child": child_df, "parent": parent_df}, tests))

    assert {name: row["failures"] for name, row in results.items()} == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 2,
        "relationships": 3,
        "not_negative": 2,
        "small": 0,
    }
    assert (results["small"]["status"], results["unique"]["status"]) == ("pass", "fail")
