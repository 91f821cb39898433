"""Predefined corpus queries over a directory with the `documents`, `labels`, `embeddings` and `benchmark` tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from shelfcast.llm.hashed_ngrams import Features
from shelfcast.llm.importance import (
    SamplingConfig,
    fit_importance_model,
    rank_by_importance,
)
from shelfcast.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.license_templates import FAMILY_NAME_TEMPLATES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import assign_cyclic_weights, plan_mix
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import pseudonymize, get_or_derive_secret
from shelfcast.llm.quality_classifier import fit_quality_model, quality_score
from shelfcast.llm.quality_rules import fit_label_model, apply_label_model
from shelfcast.llm.secret_scan import DETECTORS, SecretScanner
from shelfcast.llm.signals import compute_text_signals
from shelfcast.llm.token_alignment import align_tokens
from shelfcast.llm.token_counts import TokenCounter
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.sources.scratch import materialize

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _is_holdout() -> Column:
    """Flag the 20% of documents that are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_table(spark, source_dir).withColumn("held_out", _is_holdout())
    return identify_languages(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's predicted probability of being good and whether it meets `MIN_QUALITY_SCORE`."""
    signals_df = materialize(compute_text_signals(read_table(spark, source_dir)))
    labels_df = (
        read_table(spark, source_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_quality_model(signals_df.join(labels_df, "doc_id"), "quality")
    scored_df = signals_df.select(
        "doc_id", _is_holdout().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts and probability."""
    signals_df = materialize(compute_text_signals(read_table(spark, source_dir)))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = apply_label_model(signals_df, fit_label_model(signals_df))
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the words sampled per document for a data mix of 150% of the corpus, with source weights 3, 1 and 2."""
    docs = read_table(spark, source_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).shares()


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group same-label embeddings linked by cosine similarity >= 0.98 and flag the one to keep in each group."""
    return find_near_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), SearchConfig(threshold=0.98)
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licenses in each document. The base columns cover the plain MIT, Apache and GPL family names."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in FAMILY_NAME_TEMPLATES]
        ),
    )
    reported_matches = F.concat(
        base_matches, F.filter("matches", lambda match: match["primary"])
    )
    scanned_df = scan_licenses(read_table(spark, source_dir)).withColumns(
        {"base": base_matches, "counting": reported_matches}
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("counting").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replacement count and the PII types replaced."""
    docs = read_table(spark, source_dir)
    return docs.select(
        "doc_id",
        pseudonymize(F.col("text"), get_or_derive_secret(docs)).alias("treated"),
    ).select(
        "doc_id",
        "treated.text",
        F.size("treated.pseudonyms").cast("long").alias("n_replaced"),
        F.array_join(
            F.array_sort(F.array_distinct("treated.pseudonyms.kind")), ","
        ).alias("kinds"),
    )


def shingle_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    chunks_df = pack_documents(
        read_table(spark, source_dir),
        vocabulary_file(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
    )
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def paragraph_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and its breakdown by paragraph."""
    return TokenCounter(spark, vocabulary_file(COUNTING_VOCABULARY)).by_pattern(
        read_table(spark, source_dir)
    )


def importance_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's unigram importance weight relative to the benchmark, and its rank in the 10% sample."""
    docs = read_table(spark, source_dir)
    model = fit_importance_model(
        docs,
        read_table(spark, source_dir, "benchmark"),
        Features(max_words=1, buckets=10_000),
    )
    return rank_by_importance(
        docs, model, SamplingConfig(percent=10, min_words=20, seed=2024)
    ).drop("n_words")


def token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align two tokenizers' output per document, reporting how common its links are and a digest of its groups."""
    aligned_df = align_tokens(
        read_table(spark, source_dir), *map(vocabulary_file, ALIGNED_VOCABULARIES)
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the spans of secrets in each document. The per-kind counts and the digest cover plaintext secrets only.

    Each span covers the full match, so an assignment's span runs from its key to the end of its value.
    """

    def format_spans(findings_col: str) -> Column:
        return F.array_join(
            F.transform(
                findings_col,
                lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanner = SecretScanner(
        [replace(detector, whole_match=True) for detector in DETECTORS]
    )
    scanned_df = scanner.scan(read_table(spark, source_dir))
    return scanned_df.withColumn(
        "plain", F.filter("findings", lambda finding: F.size(finding["encodings"]) == 0)
    ).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        (F.size("findings") - F.size("plain")).cast("long").alias("n_encoded"),
    )
