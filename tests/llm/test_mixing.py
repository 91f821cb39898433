"""Tests for source mixing, checked against a reference simulation of weighted fair queuing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from shelfcast.operators.frames import create_literal_df
from tests.comparing import by, rows
from tests.llm import corpora

# Document count per source, in code point order. The data is skewed: one source holds most of the corpus.
SOURCES = {"": 10, "B": 400, "a": 30, "blank": 3, "é": 60, "～": 5, "🙂": 40, None: 20}
WEIGHTS = dict(zip(SOURCES, [3, 1, 2, 3, 1, 2, 3, 1], strict=True))
COLUMNS = "doc_id long, source string, text string"


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (n, source, None if source == "blank" else "w " * rng.randrange(60))
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return create_literal_df(spark, make_corpus(), COLUMNS)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs))


@pytest.fixture(scope="module")
def targets() -> dict:
    sizes = Counter()
    for _, source, text in make_corpus():
        sizes[source] += len(corpora.words(text))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sources_meet_word_targets_and_copies_round_to_whole_documents(mix, targets):
    shares = rows(mix.shares())
    assert len(shares) == len(make_corpus())
    for source, target in targets.items():
        source_rows = [row for row in shares if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert abs(sum(row["taken"] for row in source_rows) - target) < len(SOURCES)
        assert (
            sum(
                row["taken"] not in (0, row["size"], 2 * row["size"])
                for row in source_rows
            )
            <= 1
        )
        assert all(
            abs(row["copies"] * row["size"] - row["taken"]) <= row["size"] / 2
            for row in source_rows
        )


def test_schedule_matches_queue_simulation(mix, docs, targets):
    queues = defaultdict(list)
    for row in (
        docs.withColumn(
            "turn", F.explode(MixConfig().turns(F.xxhash64("doc_id", "text")))
        )
        .sort("turn")
        .collect()
    ):
        queues[row.source] += [(row.doc_id, row.turn.epoch)] * len(
            corpora.words(row.text)
        )
    entries = []
    for source, queue in queues.items():
        indexed = enumerate(queue, start=1)
        for (doc_id, _, _), words in groupby(
            indexed, lambda word, target=targets[source]: (*word[1], word[0] <= target)
        ):
            positions = [position for position, _ in words]
            entries.append(
                (
                    positions[-1] / targets[source],
                    source is not None,
                    source,
                    doc_id,
                    len(positions),
                )
            )
            if positions[-1] >= targets[source]:
                break
    expected = [
        doc_id for *_, doc_id, n_words in sorted(entries) for _ in range(n_words)
    ]

    schedule = rows(mix.schedule.orderBy("finish", "source", "turn"))
    assert [entry["position"] for entry in schedule] == [
        0,
        *accumulate(entry["words"] for entry in schedule[:-1]),
    ]
    budget = int(1.5 * sum(map(len, queues.values())) / 2)
    assert [
        entry["doc_id"] for entry in schedule for _ in range(entry["words"])
    ] == expected[:budget]
    largest_source_ids = [
        entry["doc_id"] for entry in schedule if entry["source"] == "B"
    ][:50]
    assert largest_source_ids != sorted(largest_source_ids)


def test_sampled_documents_match_plan(mix, docs):
    sampled = rows(mix.take(docs))
    assert Counter(row["doc_id"] for row in sampled) == +Counter(
        dict(mix.shares().select("doc_id", "copies").collect())
    )
    assert {row["doc_id"] for row in sampled} <= {
        entry["doc_id"] for entry in rows(mix.schedule)
    }
    assert {tuple(row.values()) for row in sampled} <= set(make_corpus())


def test_meets_targets_with_single_long_document_and_duplicate_rows(spark):
    records = [(1, "long", "w " * 2_000), *[(2, "equal", "two words")] * 1_000]
    records += [(n, "many", "w " * 50) for n in range(3, 43)]
    docs = create_literal_df(spark, records, COLUMNS)
    weights = create_literal_df(
        spark, [("long", 1), ("equal", 2), ("many", 9)], "source string, weight int"
    )
    mix = plan_mix(docs, weights)

    by_source = (
        mix.shares()
        .groupBy("source")
        .agg(F.max("target"), F.sum("taken"), F.sum("copies"), F.count("*"))
    )
    assert sorted(by_source.collect()) == [
        ("equal", pytest.approx(10_000 / 3), 3_334, 1_667, 1_000),
        ("long", pytest.approx(5_000 / 3), 1_666, 1, 1),
        ("many", 4_000, 4_000, 80, 40),
    ]
    assert dict(mix.take(docs).groupBy("source").count().collect()) == {
        "equal": 1_667,
        "long": 1,
        "many": 80,
    }


def test_plan_is_independent_of_partitioning_and_row_order(spark, mix, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    weights = create_literal_df(spark, WEIGHTS.items(), "source string, weight long")
    rerun_mix = plan_mix(
        create_literal_df(spark, make_corpus()[::-1], COLUMNS), weights
    )
    assert by("doc_id", rerun_mix.shares()) == by("doc_id", mix.shares())


def test_skips_unweighted_sources_and_caps_copies_at_max_epochs(spark):
    docs = create_literal_df(
        spark, [(1, "a", "x y"), (1, "a", "x y"), (2, "b", "x"), (3, "c", "x")], COLUMNS
    )
    weights = create_literal_df(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    shares = plan_mix(docs, weights, MixConfig(budget_share=9, max_epochs=3)).shares()
    actual = shares.select("doc_id", "target", "copies").collect()
    assert sorted(actual) == [(1, 12, 3), (1, 12, 3), (2, 0, 0), (3, 0, 0)]
