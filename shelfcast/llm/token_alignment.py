"""Token alignment between two tokenizers, for model distillation or vocabulary transfer.

Both tokenizers encode the text with a leading space. Their shared token boundaries split the text into groups,
and two tokens are linked if their byte ranges overlap; `diagonals` computes both. Each id pair is counted once
per document that links it. For each id in A, the most frequent pairs are its best translations into B.

Null or empty texts have no tokens, nor do texts that fail to round-trip byte for byte through either tokenizer.
Long texts are aligned without truncation. All pairs tied for the highest count are marked best. Duplicate rows
count as separate documents, and a null `doc_id` is treated like any other. Empty input produces no rows and no
pairs. Only `doc_id` and `text` are read, so other column names cannot collide.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.byte_strings import concat_runs
from shelfcast.llm.diagonals import align
from shelfcast.llm.layout import stored, with_prefix_sums
from shelfcast.llm.texts import split_batches, map_text_batches
from shelfcast.llm.vocabularies import TokenizerPair

# At 17 bytes per pair, this caps the broadcast at 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

# Align whole texts in chunks of about this size so that the working arrays fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024
# Separator after an id in serialized groups: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")
_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class _AlignedTexts:
    """A batch of texts aligned as one concatenated sequence, which is safe because every text ends a group."""

    def __init__(self, tokenizers: TokenizerPair, encoded: pa.RecordBatch):
        self._size_b = tokenizers.sizes[1]
        self._ids_a, self._starts_a = tokenizers.ids(encoded["ids_a"])
        self._ids_b, self._starts_b = tokenizers.ids(encoded["ids_b"])
        lengths_a, lengths_b = tokenizers.token_lengths
        self._alignment = align(
            np.cumsum(lengths_a.take(self._ids_a)),
            np.cumsum(lengths_b.take(self._ids_b)),
        )
        self.n_a, self.n_b = (
            np.diff(starts).astype(np.int64)
            for starts in (self._starts_a, self._starts_b)
        )
        self.n_groups = np.diff(np.searchsorted(self._alignment.last_a, self._starts_a))

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of (pair key, text index, link count), sorted by the integer key that encodes each id pair."""
        link_a = self._alignment.link_a
        link_b = self._alignment.link_b
        n_texts = len(self.n_a)
        text_indices = np.repeat(np.arange(n_texts), self.n_a)
        link_keys = (self._ids_a * (self._size_b * n_texts) + text_indices)[
            link_a
        ] + self._ids_b[link_b] * n_texts
        unique_keys, link_counts = np.unique(link_keys, return_counts=True)
        return *np.divmod(unique_keys, n_texts), link_counts

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3`. `id_strings` holds every id with each of `_SEPARATORS`."""
        last_a = self._alignment.last_a
        last_b = self._alignment.last_b
        indices_a = self._ids_a * len(_SEPARATORS)
        indices_b = self._ids_b * len(_SEPARATORS)
        indices_a[last_a] += 1
        indices_b[last_b] += 2
        indices_b[self._starts_b[1:][self.n_b > 0] - 1] += 1

        sizes_a = np.diff(last_a, prepend=-1)
        sizes_b = np.diff(last_b, prepend=-1)
        indices = np.empty(len(indices_a) + len(indices_b), np.int64)
        indices[
            np.arange(len(indices_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        ] = indices_a
        indices[np.arange(len(indices_b)) + np.repeat(last_a + 1, sizes_b)] = indices_b
        return concat_runs(
            id_strings.take(indices), self._starts_a + self._starts_b
        ).view(pa.string())


@dataclass(frozen=True)
class CorpusAlignment:
    """An encoded corpus and its linked token id `pairs`: (id_a, id_b, n_documents, best)."""

    tokenizers: TokenizerPair
    encoded: DataFrame
    pairs: DataFrame

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return one row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

        n_best counts the document's links whose pair is marked best, and count_sum sums n_documents over its
        links. The most frequent pairs use a broadcast lookup, so only links of rare pairs need a join.
        """
        keyed_pairs = self.pairs.withColumn(
            "pair", F.col("id_a") * self.tokenizers.sizes[1] + F.col("id_b")
        )
        pair_counts = keyed_pairs.select("pair", "n_documents", "best")
        if pair_counts.count() <= max_broadcast_pairs:
            return self._looked_up(pair_counts).drop("row", "rare_links")

        ranked = with_prefix_sums(
            pair_counts, [F.desc("n_documents"), "pair"], place=F.lit(1)
        )
        is_frequent = F.col("place") < max_broadcast_pairs
        partial_stats = stored(
            self._looked_up(ranked.filter(is_frequent).drop("place")), "alignments"
        )
        rare_stats = (
            partial_stats.select("row", F.inline("rare_links"))
            .join(ranked.filter(~is_frequent), "pair")
            .groupBy("row")
            .agg(
                F.expr("sum(if(best, repeats, 0)) AS rare_best"),
                F.expr("sum(repeats * n_documents) AS rare_sum"),
            )
        )
        totals = {
            "n_best": F.col("n_best") + F.zeroifnull("rare_best"),
            "count_sum": F.col("count_sum") + F.zeroifnull("rare_sum"),
        }
        return (
            partial_stats.join(rare_stats, "row", "left")
            .withColumns(totals)
            .drop("row", "rare_links", "rare_best", "rare_sum")
        )

    def _looked_up(self, pair_counts: DataFrame) -> DataFrame:
        """Compute per-document statistics by broadcasting `pair_counts`. Unmatched links are returned in rare_links."""
        lookup = pair_counts.toArrow().sort_by("pair")
        # Append a sentinel for unmatched pairs, which sorts last and has a count of 0.
        columns = [np.append(lookup["pair"].to_numpy(), np.iinfo(np.int64).max)]
        columns += [
            np.append(lookup["n_documents"].to_numpy(), 0),
            np.append(lookup["best"].to_numpy(), False),
        ]
        broadcast_lookup = pair_counts.sparkSession.sparkContext.broadcast(columns)
        tokenizers = self.tokenizers

        def compute_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_keys, n_documents, is_best = broadcast_lookup.value
            id_strings = pa.array(
                [
                    f"{token_id}{sep}"
                    for token_id in range(max(tokenizers.sizes))
                    for sep in _SEPARATORS
                ]
            )
            for chunk in split_batches(batches, "ids_a", _CHUNK_BYTES):
                aligned = _AlignedTexts(tokenizers, chunk)
                pair_keys, text_indices, link_counts = aligned.linked_pairs()
                positions = np.searchsorted(lookup_keys, pair_keys)
                unmatched = np.flatnonzero(lookup_keys[positions] != pair_keys)
                positions[unmatched] = -1
                sums = np.zeros((3, len(chunk)), np.int64)
                for total, weight in zip(
                    sums, (1, is_best[positions], n_documents[positions]), strict=True
                ):
                    np.add.at(total, text_indices, link_counts * weight)
                stats = [
                    aligned.n_a,
                    aligned.n_b,
                    aligned.n_groups,
                    *sums,
                    aligned.groups(id_strings),
                ]
                rare_links = _build_list_array(
                    text_indices[unmatched],
                    len(chunk),
                    pair=pair_keys[unmatched],
                    repeats=link_counts[unmatched],
                )
                yield pa.record_batch(
                    [chunk["row"], chunk["doc_id"], *stats, rare_links], names
                )

        passthrough_ddl = self.encoded.select("row", "doc_id").schema.toDDL()
        schema = StructType.fromDDL(
            f"{passthrough_ddl}, {_ALIGNMENT_SCHEMA}, rare_links array<struct<pair: long, repeats: long>>"
        )
        names = schema.names
        return self.encoded.mapInArrow(compute_stats, schema)


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> CorpusAlignment:
    """Encode each document once with both tokenizers, materialize the token ids and count the linked pairs."""
    tokenizers = TokenizerPair(docs.sparkSession, file_a, file_b)
    token_ids = map_text_batches(
        docs, tokenizers.encode, "ids_a binary, ids_b binary", ["doc_id"]
    )
    encoded = stored(
        token_ids.withColumn("row", F.monotonically_increasing_id()), "token-ids"
    )

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids_a", _CHUNK_BYTES):
            pair_keys, n_documents = np.unique(
                _AlignedTexts(tokenizers, chunk).linked_pairs()[0], return_counts=True
            )
            id_a, id_b = np.divmod(pair_keys, tokenizers.sizes[1])
            yield pa.record_batch({"id_a": id_a, "id_b": id_b, "n": n_documents})

    partial_counts = encoded.select("ids_a", "ids_b").mapInArrow(
        count_pairs, "id_a long, id_b long, n long"
    )
    pair_counts = partial_counts.groupBy("id_a", "id_b").agg(
        F.sum("n").alias("n_documents")
    )
    # Window partitions are bounded: each id_a has at most one row per id in B's vocabulary.
    is_best = F.col("n_documents") == F.max("n_documents").over(
        Window.partitionBy("id_a")
    )
    return CorpusAlignment(
        tokenizers,
        encoded,
        stored(pair_counts.withColumn("best", is_best), "token-pairs"),
    )


def _build_list_array(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Group `fields` by row index into an Arrow array with one list of structs per row."""
    order = np.argsort(row_indices, kind="stable")
    records = pa.StructArray.from_arrays(
        [values[order] for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[order], np.arange(n_rows + 1)), records
    )
