"""Pack documents into training sequences, placing similar documents next to each other.

Each document's token counts are feature-hashed into a vector and reduced to a few dimensions by random projection.
Documents are range-sorted by the Hilbert key of that point and concatenated, and the stream is split into
fixed-length sequences, so only the last sequence needs padding. Each text is tokenized once, only keys and
lengths are sorted, and the token IDs are shuffled once.

A null or empty text yields only the end-of-sequence (EOS) token, and a long text spans as many sequences as it
needs. Documents with the same key are ordered by `doc_id`, nulls first. Duplicate rows are packed as separate
documents. Empty input gives no pieces. Only `doc_id` and `text` are read, so other column names cannot collide.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hilbert import hilbert_keys
from shelfcast.llm.layout import stored, with_prefix_sums
from shelfcast.llm.texts import map_text_batches
from shelfcast.llm.tokenizing import ID_BYTES, make_text_encoder


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Token IDs are hashed to `hash_bits` bits, and their counts projected to `dimensions` coordinates of `bits` bits."""

    dimensions: int = 6
    bits: int = 10
    hash_bits: int = 11
    seed: int = 0

    def keys(self, documents: list[np.ndarray]) -> np.ndarray:
        """Compute the Hilbert key for each array of token IDs."""
        n_buckets = 1 << self.hash_bits
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, n_buckets), np.float32
        )

        def project(ids: np.ndarray) -> np.ndarray:
            counts = np.bincount(
                ids * 0x9E3779B1 >> (32 - self.hash_bits), minlength=n_buckets
            )
            return projection @ np.sqrt(counts.astype(np.float32) / len(ids))

        # A projected unit vector has standard normal coordinates, so this sigmoid makes them roughly uniform.
        coords = 1 / (1 + np.exp(-1.7 * np.array([project(ids) for ids in documents])))
        return hilbert_keys(np.rint(coords * ((1 << self.bits) - 1)), self.bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int = 4096,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (the part of a document within one sequence).

    The columns are doc_id, start (token offset in the document), length, ids (little-endian uint32 token IDs),
    doc_tokens (including the EOS token), sequence_id, offset (in the sequence), and doc_position
    (the document's start offset in the stream, which distinguishes duplicate documents).
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_file)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_batch(texts: pa.Array) -> tuple:
        ids = pc.binary_join_element_wise(encode(texts), eos_bytes, b"")
        documents = [np.frombuffer(value.as_buffer(), "<u4") for value in ids]
        return ids, [*map(len, documents)], curve.keys(documents)

    encoded = map_text_batches(
        docs, encode_batch, "ids binary, doc_tokens long, key long", ["doc_id"]
    )
    # Materialize so both sides of the join see the same row IDs, even if tasks are retried.
    encoded = stored(
        encoded.selectExpr(
            "*", "xxhash64(ids) AS digest", "monotonically_increasing_id() AS row"
        ),
        "ids",
    )
    positions = with_prefix_sums(
        encoded.drop("ids"),
        ["key", "doc_id", "digest", "row"],
        doc_position="doc_tokens",
    )
    positioned = encoded.select("row", "ids").join(
        positions.drop("key", "digest"), "row"
    )

    sequence_ids_expr = f"sequence(doc_position DIV {max_tokens}, (doc_position + doc_tokens - 1) DIV {max_tokens})"
    sequence_start = F.col("sequence_id") * max_tokens - F.col("doc_position")
    start = F.greatest(sequence_start, F.lit(0))
    end = F.least(sequence_start + max_tokens, "doc_tokens")
    return positioned.withColumn(
        "sequence_id", F.explode(F.expr(sequence_ids_expr))
    ).select(
        "doc_id",
        start.alias("start"),
        (end - start).alias("length"),
        F.substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
        "doc_position",
    )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, the doc_ids and offsets of its pieces, and its ids.

    Token IDs are padded to `max_tokens` unless the token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.expr(
        f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {max_tokens}))"
    )
    padded_ids = F.rpad(ids, padded_length, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    content_cols = (
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
        padded_ids.alias("ids"),
    )
    return grouped.select("sequence_id", "n_tokens", *content_cols)
