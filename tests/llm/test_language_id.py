"""Tests for language identification: held-out accuracy, features, sampling, training and calibration."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from shelfcast.llm import language_id, queries
from shelfcast.llm.language_id import (
    NGramConfig,
    Training,
    fit_language_model,
    identify_languages,
)
from shelfcast.operators.frames import create_literal_df
from tests.comparing import rows
from tests.llm import corpora


def make_labelled_examples(
    seed: int, count: int, wrong_share: float = 0.0
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    languages = list(corpora.SYLLABLES)
    return [
        (
            corpora.prose(rng, rng.randrange(5, 40), lang),
            rng.choice(languages) if rng.random() < wrong_share else lang,
        )
        for lang in rng.choices(languages, [6, 2, 1], k=count)
    ]


def make_examples_df(spark, examples):
    return create_literal_df(spark, examples, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_examples_df(
            spark,
            [
                *make_labelled_examples(1, 300),
                ("no label", None),
                (None, "void"),
                ("1 2", "void"),
            ],
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir).select("doc_id", "lang")
    held_out = rows(
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert 150 < len(held_out) < 250
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out]) >= 0.98


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = rows(
        identify_languages(
            corpora.documents(spark, corpora.EDGE_CASE_TEXTS), model, keep=["text"]
        )
    )
    undetermined = [
        (row["text"], row["score"])
        for row in predictions
        if row["lang_pred"] not in corpora.SYLLABLES
    ]
    assert undetermined == [(None, 0), ("", 0), (" \t\r\n\v\f", 0), ("12 345 --- 6", 0)]
    assert model.languages == ("nor", "ost", "sud")


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = corpora.prose(rng, 5_000, "nor") + " " + corpora.prose(rng, 100_000, "ost")
    assert (
        identify_languages(corpora.documents(spark, [text]), model).first().lang_pred
        == "ost"
    )


@pytest.mark.parametrize("stretch", [2, 100])
def test_features_count_every_character_ngram(monkeypatch, stretch):
    monkeypatch.setattr(language_id, "_STRETCH", stretch)
    padded = " été été "
    ngram_counts = Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )
    assert sorted(NGramConfig().count("Été été")[1]) == sorted(ngram_counts.values())


def test_idf_uses_all_documents_when_training_sample_is_capped(spark, model):
    small_model = fit_language_model(
        make_examples_df(spark, make_labelled_examples(1, 300)),
        training=Training(max_examples=9, l1=0.05),
    )
    doc_freqs = Counter(
        feature
        for text, _ in make_labelled_examples(1, 300)
        for feature in NGramConfig().count(text)[0]
    )

    assert np.allclose(
        small_model.idf[list(doc_freqs)],
        1 + np.log(301 / (1 + np.array(list(doc_freqs.values())))),
    )
    assert np.array_equal(small_model.idf, model.idf)
    assert 0 < len(small_model.features) < len(model.features) < len(doc_freqs)


def test_ngram_budget_limits_sample_without_truncating_texts(spark):
    rng, ngrams = random.Random(5), NGramConfig()
    long_examples = [
        (corpora.prose(rng, 3_000, lang), lang)
        for lang in corpora.SYLLABLES
        for _ in range(20)
    ]
    sample = rows(
        language_id._sample_per_language(
            make_examples_df(spark, long_examples), ngrams, Training(max_ngrams=15_000)
        ).orderBy("rank")
    )

    assert {(row["text"], row["lang"]) for row in sample} < set(long_examples)
    for lang in corpora.SYLLABLES:
        sizes = [
            len(ngrams.count(row["text"])[0]) for row in sample if row["lang"] == lang
        ]
        assert sum(sizes[:-1]) < 5_000 <= sum(sizes)


def test_many_languages_allocate_memory_only_for_sampled_features(spark):
    docs = spark.range(176).selectExpr(
        "concat('word ', md5(string(id))) AS text", "string(id) AS lang"
    )
    tracemalloc.start()
    try:
        model = fit_language_model(docs)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < len(model.idf) * len(model.languages) * model.weights.itemsize / 4
    assert (
        identify_languages(docs, model, ["lang"]).filter("lang != lang_pred").isEmpty()
    )


def test_temperature_scaling_reduces_log_loss_on_noisy_held_out_labels(spark):
    noisy_model = fit_language_model(
        make_examples_df(spark, make_labelled_examples(3, 1_500, wrong_share=0.3))
    )
    test_df = make_examples_df(spark, make_labelled_examples(4, 1_000, wrong_share=0.3))

    def log_loss(temperature: float) -> float:
        predictions = rows(
            identify_languages(
                test_df, replace(noisy_model, temperature=temperature), keep=["lang"]
            )
        )
        return -np.log(
            [
                row["score"] if row["lang_pred"] == row["lang"] else 1 - row["score"]
                for row in predictions
            ]
        ).mean()

    assert noisy_model.temperature > 1.1
    assert log_loss(noisy_model.temperature) < min(
        log_loss(1), log_loss(2 * noisy_model.temperature)
    )


def test_predictions_match_reference_ftrl_implementation(spark):
    examples = make_labelled_examples(8, 30)
    ngrams = NGramConfig()
    config = Training()
    languages = sorted({lang for _, lang in examples})
    doc_freqs = Counter(f for text, _ in examples for f in ngrams.count(text)[0])
    z, n = defaultdict(float), defaultdict(float)

    def tf_idf(text: str) -> dict:
        counts = zip(*ngrams.count(text), strict=True)
        values = {
            f: (1 + math.log(count)) * (1 + math.log(31 / (1 + doc_freqs[f])))
            for f, count in counts
        }
        norm = math.hypot(*values.values())
        return {f: value / norm for f, value in values.items()}

    def get_weight(key: tuple) -> float:
        denominator = (config.beta + math.sqrt(n[key])) / config.alpha + config.l2
        return (
            0
            if abs(z[key]) <= config.l1
            else (math.copysign(config.l1, z[key]) - z[key]) / denominator
        )

    def predict_proba(text: str, temperature: float = 1) -> dict:
        values = tf_idf(text).items()
        exp_logits = [
            math.exp(
                sum(value * get_weight((f, lang)) for f, value in values) / temperature
            )
            for lang in languages
        ]
        return {
            lang: exp_logit / sum(exp_logits)
            for lang, exp_logit in zip(languages, exp_logits, strict=True)
        }

    sample = rows(
        language_id._sample_per_language(
            make_examples_df(spark, examples), ngrams, config
        ).orderBy("rank", "lang")
    )
    train_rows = [row for row in sample if row["rank"] % config.calibrate_every]
    rng = np.random.default_rng(config.seed)
    for row in (
        train_rows[i]
        for _ in range(config.epochs)
        for i in rng.permutation(len(train_rows))
    ):
        for (lang, prob), (f, value) in product(
            predict_proba(row["text"]).items(), tf_idf(row["text"]).items()
        ):
            gradient = (prob - (lang == row["lang"])) * value
            sigma = (
                math.sqrt(n[f, lang] + gradient**2) - math.sqrt(n[f, lang])
            ) / config.alpha
            z[f, lang] += gradient - sigma * get_weight((f, lang))
            n[f, lang] += gradient**2

    model = fit_language_model(make_examples_df(spark, examples))
    assert len(sample) == len(examples)
    for row in rows(
        identify_languages(
            make_examples_df(spark, make_labelled_examples(7, 20)), model, keep=["text"]
        )
    ):
        expected = predict_proba(row["text"], model.temperature)
        assert row["lang_pred"] == max(expected, key=expected.get)
        assert row["score"] == pytest.approx(max(expected.values()), abs=1e-4)
