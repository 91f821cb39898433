"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Every stage handles very long texts without truncation and returns
an empty DataFrame for empty input. Run as a script, this reads documents from one folder and writes the packed
sequences to another.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from shelfcast.llm.mixing import assign_cyclic_weights, plan_mix
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import (
    get_configured_secret,
    pseudonymize,
    get_or_derive_secret,
)
from shelfcast.llm.quality_rules import filter_quality_documents
from shelfcast.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, read_table
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.session import build_session
from shelfcast.sources.files import OwnedFolder
from shelfcast.sources.scratch import application_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped; a probability of exactly 0.5 passes. Duplicate rows get the same outcome.
    """
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    The similarity threshold is inclusive. Identical rows are reduced to one. Null and blank texts never count as
    duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute n_chars, since replacing a spelled-out date can change the text length.

    No rows are dropped, and null and empty texts are unchanged. Duplicate rows get the same pseudonyms.
    """
    pseudonymized = docs.withColumn(
        "text", pseudonymize(F.col("text"), get_or_derive_secret(docs))["text"]
    )
    return (
        pseudonymized.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymized
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, so each document appears zero, one or two times.

    A null source is a separate source, and null and empty texts have zero weight. Duplicate rows count individually.
    A document is included if its source's cutoff falls exactly at its midpoint.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).take(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token ids into segments that are packed into 4,096-token sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately, and ties in
    curve order are broken by id.
    """
    segments = pack_documents(
        docs, vocabulary_file(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared folder and read back. It is deleted once the next stage's output
    is written, so that no intermediate text containing PII is left behind.
    """
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        folder = OwnedFolder(spark, application_folder(spark), name)
        result.write.parquet(folder.path, mode="append", compression="zstd")
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the pieces of training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the pieces"
    )
    folders = parser.parse_args()
    session = build_session()
    get_configured_secret(session)  # Fail fast if no secret is configured.
    run(session, folders.source).write.parquet(folders.output)
