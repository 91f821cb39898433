"""Tests that importance resampling matches hashing every feature directly, whichever features are in the head."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.hashed_ngrams import Features, HeadTailHasher, find_frequent_features
from shelfcast.llm.importance import (
    SamplingConfig,
    fit_importance_model,
    rank_by_importance,
    resample,
)
from shelfcast.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))


def hash_ngrams(text: str | None, features: Features) -> list[int]:
    words = tokenize_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, features.max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def reference_sample(
    docs: list[tuple],
    target: list[str | None],
    features: Features,
    sampling: SamplingConfig,
) -> list[dict]:
    doc_buckets = [hash_ngrams(text, features) for _, text in docs]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, features)
    )
    n_source = source_counts.total() + features.buckets
    n_target = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }

    results = []
    for (doc_id, text), buckets in zip(docs, doc_buckets, strict=True):
        digest = hashlib.sha256(
            f"{sampling.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        counts = {
            "doc_id": doc_id,
            "n_words": len(tokenize_words(text)),
            "n_features": len(buckets),
        }
        results.append(
            counts | {"weight": weight, "score": weight + gumbel_noise, "rank": None}
        )
    eligible = [row for row in results if row["n_words"] >= sampling.min_words]
    eligible.sort(key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"]))
    for rank, row in enumerate(
        eligible[: sampling.percent * len(eligible) // 100], start=1
    ):
        row["rank"] = rank
    return results


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[str | None]]:
    rng = random.Random(11)
    texts = [
        corpora.prose(rng, rng.randrange(5, 90), language)
        for language in [*corpora.SYLLABLES] * 30
    ]
    docs = list(
        enumerate(
            [
                *texts,
                *corpora.EDGE_CASE_TEXTS,
                corpora.prose(rng, corpora.LONG_TEXT_WORDS),
            ]
        )
    )
    in_domain_text = corpora.prose(rng, 300, "sud")
    docs += [(500, in_domain_text), (500, in_domain_text), (None, in_domain_text)]
    return docs, [None, "", *(corpora.prose(rng, 400, "sud") for _ in range(20))]


@pytest.mark.parametrize(
    "features",
    [
        Features(1, 10_000),
        Features(2, 997, head_size=40),
        Features(2, 997, head_size=0),
    ],
    ids=str,
)
def test_ranking_matches_reference(spark, corpus, features):
    docs, target = corpus
    docs_df = create_literal_df(spark, docs, "doc_id long, text string").repartition(5)
    sampling = SamplingConfig(percent=30, seed=7)
    ranked = rank_by_importance(
        docs_df,
        fit_importance_model(docs_df, corpora.documents(spark, target), features),
        sampling,
    )
    assert_same_rows(rows(ranked), reference_sample(docs, target, features, sampling))


def test_importance_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in rows(queries.read_table(spark, sample_dir))
    ]
    target = [
        row["text"] for row in rows(queries.read_table(spark, sample_dir, "benchmark"))
    ]
    expected = reference_sample(docs, target, Features(max_words=1), SamplingConfig())
    for row in expected:
        del row["n_words"]
    assert_same_rows(rows(queries.importance_draw(spark, sample_dir)), expected)


def test_head_and_tail_buckets_match_direct_hashing(spark):
    features = Features(buckets=2**31)
    hasher = HeadTailHasher(
        spark, features, [b"a", "é".encode(), b"a a", b"a b", b"9 ab"]
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text("aAbé9 _\x00\n語", max_size=12), min_size=1, max_size=6))
    def check(texts):
        n_words, doc_indices, buckets = hasher.hash(pa.array(texts))
        assert n_words.tolist() == [len(tokenize_words(text)) for text in texts]
        assert [buckets[doc_indices == n].tolist() for n in range(len(texts))] == [
            hash_ngrams(t, features) for t in texts
        ]

    check()


def test_head_contains_only_most_frequent_short_features(spark):
    docs = corpora.documents(
        spark,
        [
            f"Of the rare{n} of the THE {'x' * 99} {'x' * 99} {'x' * 99}"
            for n in range(50)
        ],
    )
    assert sorted(
        find_frequent_features(docs.repartition(3), Features(head_size=3))
    ) == [b"of", b"of the", b"the"]


def test_score_ties_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(SamplingConfig, "noise", lambda *_: 0)
    docs = create_literal_df(
        spark,
        [(doc_id, "same text") for doc_id in (9, None, 3, 5)],
        "doc_id long, text string",
    )
    ranked = rank_by_importance(
        docs,
        fit_importance_model(docs, docs.limit(0)),
        SamplingConfig(percent=75, min_words=2),
    )
    assert {row["doc_id"]: row["rank"] for row in rows(ranked)} == {
        3: 1,
        5: 2,
        9: 3,
        None: None,
    }


def test_resample_selects_in_domain_documents_and_preserves_columns(spark, corpus):
    rng = random.Random(5)
    labelled = [
        (n, corpora.prose(rng, 60, lang), lang)
        for n, lang in enumerate([*corpora.SYLLABLES] * 40)
    ]
    docs = create_literal_df(spark, labelled, "doc_id long, text string, rank string")
    sampled = rows(
        resample(
            docs, corpora.documents(spark, corpus[1]), draw=SamplingConfig(percent=25)
        )
    )
    assert [row["rank"] for row in sampled] == ["sud"] * 30
