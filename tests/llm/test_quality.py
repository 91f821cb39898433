"""Tests for text quality signals, weakly supervised labeling rules and the additive classifier."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.quality_classifier import Training, fit_quality_model, quality_score
from shelfcast.llm.quality_rules import (
    LABELING_RULES,
    LabelingRule,
    fit_label_model,
    apply_label_model,
    filter_quality_documents,
)
from shelfcast.llm.signals import count_text, compute_text_signals
from tests.comparing import by, rows
from tests.llm import corpora


def reference_counts(text: str) -> tuple:
    words = corpora.words(text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(
            bool(corpora.words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


@given(
    st.text("ab É\n\t#🙂 ", max_size=80)
    | st.text()
    | st.sampled_from(corpora.EDGE_CASE_TEXTS[1:])
)
def test_base_counts_match_reference(text):
    assert count_text(text)[:5] == reference_counts(text)


def test_label_model_recovers_rule_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    specificity = np.array([0.9, 0.6, 0.7, 0.3, 0.85])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    rules = [
        LabelingRule(f"v{n}", good=f"v{n} = 1", bad=f"v{n} = -1") for n in range(5)
    ]

    model = fit_label_model(
        spark.createDataFrame(pa.table({f"v{n}": votes[:, n] for n in range(5)})), rules
    )

    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(specificity, abs=0.02)


def test_rejects_junk_but_keeps_document_with_one_negative_vote(spark):
    rng = random.Random(1)
    clean = [corpora.prose(rng, 150) for _ in range(300)]
    junk = [corpora.junk(rng, 150) for _ in range(60)]
    edge_cases = [
        corpora.prose(rng, 300) + "\nRefrain." * 9,
        corpora.prose(rng, 50),
        corpora.prose(rng, 49),
        None,
    ]
    signals = compute_text_signals(
        corpora.documents(spark, [*clean, *junk, *edge_cases])
    )
    predictions = rows(
        apply_label_model(signals, fit_label_model(signals)).orderBy("doc_id")
    )

    assert [row["kept"] for row in predictions] == [True] * 300 + [False] * 60 + [
        True,
        True,
        False,
        False,
    ]
    assert predictions[360]["votes"].count(-1) == 1
    assert sum(not row["base_failed"] for row in predictions[300:360]) > 20


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    texts = [
        corpora.prose(rng, rng.randrange(50, 400), lang)
        for lang in list(corpora.SYLLABLES) * 70
    ]
    assert filter_quality_documents(corpora.documents(spark, texts)).count() == len(
        texts
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = by("doc_id", queries.quality_scores(spark, sample_dir))
    held_out = [
        (scores[doc_id]["predicted"], quality)
        for doc_id, quality, _ in labels.collect()
        if scores[doc_id]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, quality in held_out
                    if quality == label
                ]
            )
            >= 0.9
        )

    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    tables = {
        "labels": labels.withColumn("quality", flipped),
        "documents": queries.read_table(spark, sample_dir),
    }
    folder = corpora.write_tables(
        tmp_path, {name: df.toArrow() for name, df in tables.items()}
    )
    assert by("doc_id", queries.quality_scores(spark, folder)) == scores


def test_classifier_learns_feature_interactions_and_missing_values(spark):
    rng = np.random.default_rng(1)
    x, noise, y, null_draw = rng.random((4, 4_000))
    label = ((x > 0.5) != (y > 0.5)) | (null_draw < 0.1)
    columns = {
        "x": x,
        "noise": noise,
        "y": y,
        "gap": pa.array(noise, mask=null_draw < 0.1),
        "label": label.astype(int),
    }
    train_df, test_df = (
        spark.createDataFrame(pa.table(columns)[split])
        for split in (slice(3_000), slice(3_000, None))
    )

    def evaluate_accuracy(pairs: int) -> float:
        model = fit_quality_model(
            train_df, "label", ["x", "noise", "y", "gap"], Training(2_000, pairs=pairs)
        )
        assert [term.features for term in model.terms[4:]] == [(0, 2)][:pairs]
        return (
            test_df.filter(F.round(quality_score(model)) == F.col("label")).count()
            / 1_000
        )

    assert evaluate_accuracy(pairs=0) < 0.65
    assert evaluate_accuracy(pairs=1) > 0.93


def test_posteriors_match_reference_expectation_maximization(spark):
    rng = random.Random(3)
    texts = [
        rng.choice([corpora.prose, corpora.prose, corpora.junk])(
            rng, rng.randrange(20, 200)
        )
        for _ in range(90)
    ]
    signals = compute_text_signals(corpora.documents(spark, texts))
    predictions = rows(apply_label_model(signals, fit_label_model(signals)))
    vote_matrix = [row["votes"] for row in predictions]
    posteriors = []

    def estimate_rate(cases: list[tuple[float, bool]], prior: float) -> float:
        return (
            sum(weight for weight, is_correct in cases if is_correct) + 10 * prior
        ) / (sum(w for w, _ in cases) + 10)

    for _ in range(60):
        weighted_votes = list(zip(posteriors, vote_matrix, strict=False))
        class_prior = (sum(posteriors) + 10 * 0.8) / (len(posteriors) + 10)
        joint_good, joint_bad = [class_prior] * len(vote_matrix), [
            1 - class_prior
        ] * len(vote_matrix)
        for rule in range(len(LABELING_RULES)):
            sensitivity = max(
                estimate_rate(
                    [
                        (p, votes[rule] == 1)
                        for p, votes in weighted_votes
                        if votes[rule]
                    ],
                    0.97,
                ),
                0.5,
            )
            specificity = max(
                estimate_rate(
                    [
                        (1 - p, votes[rule] == -1)
                        for p, votes in weighted_votes
                        if votes[rule]
                    ],
                    0.5,
                ),
                1 - sensitivity,
            )
            for doc_idx, votes in enumerate(vote_matrix):
                joint_good[doc_idx] *= {1: sensitivity, 0: 1, -1: 1 - sensitivity}[
                    votes[rule]
                ]
                joint_bad[doc_idx] *= {1: 1 - specificity, 0: 1, -1: specificity}[
                    votes[rule]
                ]
        posteriors = [
            p_good / (p_good + p_bad)
            for p_good, p_bad in zip(joint_good, joint_bad, strict=True)
        ]
    assert [row["quality_probability"] for row in predictions] == pytest.approx(
        posteriors, abs=1e-6
    )


def test_lookup_table_scores_match_reference_boosted_trees(spark):
    rng = random.Random(4)
    config = Training(cycles=4, rate=0.3, pairs=1)
    points = [[rng.randrange(5) for _ in range(3)] for _ in range(150)]
    labels = [int(rng.random() < (x + 4 * (y > 1) * (z > 2)) / 8) for x, y, z in points]
    all_indices = range(150)
    log_odds = np.full(150, np.log((sum(labels) + 1) / (151 - sum(labels))))

    def compute_step_and_gain(indices) -> tuple[float, float]:
        predicted = 1 / (1 + np.exp(-log_odds[indices]))
        gradient = (np.take(labels, indices) - predicted).sum()
        hessian = (predicted * (1 - predicted)).sum() + config.l2
        return gradient / hessian, gradient**2 / hessian

    def compute_gain(leaves: list) -> float:
        return sum(compute_step_and_gain(indices)[1] for indices in leaves if indices)

    def grow_tree(indices, features: tuple, depth: int = config.depth) -> list:
        candidates = product(features, range(4) if depth else ())
        splits = (
            [
                [i for i in indices if (points[i][f] > threshold) == side]
                for side in (0, 1)
            ]
            for f, threshold in candidates
        )
        best = max([[indices], *splits], key=compute_gain)
        return (
            best
            if len(best) == 1
            else [
                leaf for child in best for leaf in grow_tree(child, features, depth - 1)
            ]
        )

    def boost(terms: list[tuple]) -> None:
        for features in terms * config.cycles:
            for indices in grow_tree(all_indices, features):
                log_odds[indices] += config.rate * compute_step_and_gain(indices)[0]

    boost([(0,), (1,), (2,)])
    boost(
        [
            max(
                combinations(range(3), 2),
                key=lambda pair: compute_gain(grow_tree(all_indices, pair)),
            )
        ]
    )

    columns = dict(zip("xyz", zip(*points, strict=True), strict=True))
    df = spark.createDataFrame(pa.table({"id": all_indices, "label": labels} | columns))
    scores = df.orderBy("id").select(
        quality_score(fit_quality_model(df, "label", list("xyz"), config))
    )
    assert [score for (score,) in scores.collect()] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
