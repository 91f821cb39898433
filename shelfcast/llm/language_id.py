"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample using FTRL-Proximal with elastic-net penalties (McMahan et al., 2013), then calibrated by
temperature scaling on a held-out part of that sample (Guo et al., 2017).

Texts that are null or contain no letters are labelled `und` with score 0, as are all texts if there was no
training data. Long texts are not truncated. Rows with a null `lang` are excluded from training. Ties between
languages are broken by code point order, duplicate rows get the same prediction, and empty input gives an
empty result. An output column replaces any `keep` column with the same name.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.layout import stored
from shelfcast.llm.texts import (
    split_batches,
    vectorize_text_fn,
    map_text_batches,
    sanitized_text_column,
)

UNDETERMINED = "und"
# Long texts are processed in chunks of this many characters, which gives the same counts with less memory.
_STRETCH = 1 << 20
_FEATURES_AT_ONCE = 4096


@dataclass(frozen=True)
class NGramConfig:
    """Character n-grams of length 1 to `longest` from the lower-cased text, hashed to `bits` bits."""

    longest: int = 4
    bits: int = 18

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of a text and their counts."""
        padded = f" {text.lower()} "
        if len(padded) <= _STRETCH:
            return np.unique(self._hash(padded), return_counts=True)
        chunks = (
            padded[start : start + _STRETCH + self.longest]
            for start in range(0, len(padded), _STRETCH)
        )
        counts = sum(
            np.bincount(self._hash(chunk), minlength=1 << self.bits) for chunk in chunks
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def _hash(self, text: str) -> np.ndarray:
        """Hash the n-grams that start within the first `_STRETCH` characters of the text."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        features = []
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * 0x9E3779B1
            features.append(hashes[:_STRETCH] >> (32 - self.bits))
        return np.concatenate(features).view(np.int32)


@dataclass(frozen=True)
class Training:
    """Sampling limits and hyperparameters for training.

    The sample collected to the driver holds at most `max_examples` texts, split evenly across languages. To
    bound memory use on very long texts, sampling for a language also stops once it reaches its share of
    `max_ngrams` n-gram counts (8 bytes each). Texts are never truncated.
    """

    max_examples: int = 5_000
    max_ngrams: int = 25_000_000
    calibrate_every: int = 5
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has one row per entry in `features`, the features not zeroed by the L1 penalty."""

    ngrams: NGramConfig
    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


class _TrainingExample(NamedTuple):
    """A labelled sparse vector whose `features` are indices into the sample's vocabulary."""

    features: np.ndarray
    values: np.ndarray
    language: int


def fit_language_model(
    docs: DataFrame,
    ngrams: NGramConfig = NGramConfig(),
    training: Training = Training(),
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns of `docs`."""
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("text", "lang")
    idf = _compute_idf(labelled, ngrams)
    schema = "grams array<int>, counts array<int>"
    sample = _sample_per_language(labelled, ngrams, training)
    rows = map_text_batches(
        sample, vectorize_text_fn(ngrams.count), schema, ["lang", "rank"]
    ).toArrow()
    labels = rows["lang"].to_pylist()
    ranks = rows["rank"].to_pylist()
    languages = sorted(set(labels))

    # Allocate weights only for features present in the sample, regardless of the size of the hash space.
    vocabulary = np.sort(pc.unique(pc.list_flatten(rows["grams"])).to_numpy())
    feature_index = _build_feature_index(vocabulary, len(idf))
    train_set, calibration_set = [], []
    for i in sorted(range(len(rows)), key=lambda i: (ranks[i], labels[i])):
        features = rows["grams"][i].values.to_numpy()
        counts = rows["counts"][i].values.to_numpy()
        example = _TrainingExample(
            feature_index.take(features),
            _tf_idf(features, counts, idf),
            languages.index(labels[i]),
        )
        (train_set if ranks[i] % training.calibrate_every else calibration_set).append(
            example
        )

    weights = _train_ftrl(train_set, (len(vocabulary), len(languages)), training)
    nonzero_mask = weights.any(axis=1)
    temperature = _fit_temperature(calibration_set, weights)
    return LanguageModel(
        ngrams,
        tuple(languages),
        idf,
        vocabulary[nonzero_mask],
        weights[nonzero_mask],
        temperature,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, lang_pred and score (its calibrated probability) for each input row."""
    ngrams, languages = model.ngrams, model.languages
    # Features without a weight all map to a trailing row of zeros.
    weight_row_index = _build_feature_index(model.features, len(model.idf))
    scaled_weights = np.pad(model.weights / model.temperature, [(0, 1), (0, 0)])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, weight_row_index, scaled_weights)
    )

    def predict(text: str) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        idf, feature_index, weights = broadcast_model.value
        features, counts = ngrams.count(text)
        probabilities = _softmax(
            _tf_idf(features, counts, idf)
            @ weights.take(feature_index.take(features), axis=0)
        )
        return languages[probabilities.argmax()], float(probabilities.max())

    return map_text_batches(
        docs, vectorize_text_fn(predict), "lang_pred string, score double", keep
    )


def _build_feature_index(features: np.ndarray, n_hashes: int) -> np.ndarray:
    """Map each hash to its index in `features`, or to `len(features)` if it is absent."""
    index = np.full(n_hashes, len(features), np.int32)
    index[features] = np.arange(len(features))
    return index


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(docs: DataFrame, ngrams: NGramConfig) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(1 << ngrams.bits, np.int64)
        for chunk in split_batches(batches):
            for text in chunk["text"].to_pylist():
                frequencies[ngrams.count(text)[0]] += 1
        seen = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": seen, "documents": frequencies[seen]})

    partial_counts = docs.select(sanitized_text_column()).mapInArrow(
        count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), 1 << ngrams.bits
    )
    # Every text is padded with a space, so the highest frequency is the number of documents.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, ngrams: NGramConfig, training: Training
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language, adding a 1-based `rank`.

    A pre-filter keeps about twice each language's quota, so the ranking window never gets a large partition.
    """
    hashed = labelled.withColumn(
        "draw", F.xxhash64("text", F.lit(training.seed)) / 2.0**64 + 0.5
    )
    language_counts = stored(
        hashed.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")),
        "languages",
    )
    n_languages = max(language_counts.count(), 1)
    quota = training.max_examples // n_languages
    if not quota:
        raise ValueError(
            f"There are more languages than max_examples, {training.max_examples}"
        )
    candidates = (
        hashed.join(language_counts, "lang")
        .filter(F.col("draw") * F.col("texts") < 2 * quota + 20)
        .distinct()
    )
    with_sizes = map_text_batches(
        candidates,
        vectorize_text_fn(lambda text: (len(ngrams.count(text)[0]),)),
        "size long",
        candidates.columns,
    )
    window = Window.partitionBy("lang").orderBy("draw")
    ranked = with_sizes.withColumns(
        {"rank": F.row_number().over(window), "held": F.sum("size").over(window)}
    )
    return ranked.filter(
        (F.col("rank") <= quota)
        & (F.col("held") - F.col("size") < training.max_ngrams / n_languages)
    )


def _train_ftrl(
    examples: Sequence[_TrainingExample], shape: tuple[int, int], training: Training
) -> np.ndarray:
    """Train with FTRL-Proximal and return the (feature, language) weight matrix."""
    # Per-coordinate accumulators from McMahan et al.: `z` sums adjusted gradients and `n` sums squared gradients.
    z = np.zeros(shape, np.float32)
    n = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + np.sqrt(n)) / training.alpha + training.l2
        )

    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for i in rng.permutation(len(examples)):
            features, values, language = examples[i]
            active_z = z.take(features, axis=0)
            active_n = n.take(features, axis=0)
            weights = compute_weights(active_z, active_n)
            errors = _softmax(values @ weights)
            errors[language] -= 1
            gradient = np.outer(values, errors)
            n[features] = updated_n = active_n + gradient**2
            z[features] = (
                active_z
                + gradient
                - weights * (np.sqrt(updated_n) - np.sqrt(active_n)) / training.alpha
            )
    # Overwrite `z` with the weights block by block to avoid allocating another array of this size.
    for start in range(0, len(z), _FEATURES_AT_ONCE):
        block = slice(start, start + _FEATURES_AT_ONCE)
        z[block] = compute_weights(z[block], n[block])
    return z


def _fit_temperature(
    examples: Sequence[_TrainingExample], weights: np.ndarray
) -> float:
    """Return the softmax temperature that minimizes cross-entropy, or 1 if there are no examples."""
    if not examples:
        return 1.0
    logits = np.array(
        [example.values @ weights[example.features] for example in examples], float
    )
    # Label smoothing, weighted as one example, keeps the temperature above 0 when no example is misclassified.
    smoothing = 1 / (len(examples) + 1)
    one_hot = np.equal.outer(
        [example.language for example in examples], range(weights.shape[1])
    )
    targets = (1 - smoothing) * one_hot + smoothing / weights.shape[1]

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(np.geomspace(0.02, 50, 201), key=loss))
