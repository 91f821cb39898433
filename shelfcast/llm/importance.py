"""Importance resampling of a corpus towards a target distribution (Xie et al., 2023, arXiv:2302.03169).

The corpus and the target are each modelled as a smoothed distribution over hashed unigram and bigram buckets, using
exact counts over all their texts. A document's weight is its log-likelihood ratio under the two. Adding Gumbel noise
and taking the top-k scores samples documents without replacement, in proportion to the likelihood ratio. Weights and
noise are fixed-point integers (thousandths of a nat) and the noise is derived from a hash of the id, so the sample
is deterministic across partitionings and reruns.

Null or empty text has no features and a weight of 0. Long texts are not truncated. Ties are broken by the smaller
id. A null id hashes like an empty string and sorts last in ties. Duplicate rows are counted separately and get
consecutive ranks. An empty corpus returns no rows, and an empty target is treated as the uniform distribution. Only
`doc_id` and `text` are read, so extra columns cannot cause name collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hashed_ngrams import Features, HeadTailHasher, find_frequent_features
from shelfcast.llm.layout import stored, with_prefix_sums
from shelfcast.llm.texts import map_text_batches

UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling `percent` of the documents with at least `min_words` words, rounding the count down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def noise(self, doc_id: Column) -> Column:
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), doc_id.cast("string")), 256
        )
        uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (`gains`), added to a document's weight for each feature occurrence."""

    hasher: HeadTailHasher
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, n_features, weight) for each document."""

        def compute_weights(texts: pa.Array) -> tuple[np.ndarray, ...]:
            n_words, text_indices, buckets = self.hasher.hash(texts)
            weights = np.zeros(len(texts), np.int64)
            np.add.at(weights, text_indices, self.gains.take(buckets))
            return n_words, np.bincount(text_indices, minlength=len(texts)), weights

        return map_text_batches(
            docs,
            compute_weights,
            "n_words long, n_features long, weight long",
            ["doc_id"],
        )


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit per-bucket log ratios from the `text` of the target and the corpus, with add-one smoothing on both."""
    hasher = HeadTailHasher(
        docs.sparkSession, features, find_frequent_features(docs, features)
    )
    corpus_counts, target_counts = (
        hasher.bucket_totals(df) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        hasher, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def rank_by_importance(
    docs: DataFrame, model: ImportanceModel, draw: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the output of `model.weigh` with a score and a 1-based rank (null if not sampled). No text is shuffled."""
    scored = stored(
        model.weigh(docs).withColumn(
            "score", F.col("weight") + draw.noise(F.col("doc_id"))
        ),
        "scores",
    )
    has_min_words = F.col("n_words") >= draw.min_words
    sample_size = draw.percent * scored.filter(has_min_words).count() // 100
    ordered = with_prefix_sums(
        scored.filter(has_min_words),
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        rank=F.lit(1),
    )
    ranked = ordered.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return ranked.unionByName(scored.filter(~has_min_words), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the sampled documents with all their columns, including every row that shares a sampled `doc_id`."""
    ranked = rank_by_importance(
        docs, fit_importance_model(docs, target, features), draw
    )
    sampled_ids = ranked.filter("rank IS NOT NULL").select("doc_id")
    return docs.join(
        sampled_ids, docs["doc_id"].eqNullSafe(sampled_ids["doc_id"]), "left_semi"
    )
