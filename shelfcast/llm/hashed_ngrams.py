"""CRC-32 feature hashing of word unigrams and bigrams, using a head-tail vocabulary.

A few thousand features make up most of any corpus. These frequent features (the head) are broadcast with the exact
CRC state of each word and the bucket of each bigram, so hashing them takes only a lookup. Other words (the tail)
are hashed directly, and a tail bigram resumes from the CRC state of its first word. The head therefore affects only
performance: any head, including an empty one, gives the same buckets.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A bigram is two
consecutive words of one text, joined by a space.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_strings import pack, unpack
from shelfcast.llm.layout import with_prefix_sums
from shelfcast.llm.texts import split_batches, sanitized_text_column

_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# When finding frequent features, a task prunes its counts once they exceed this multiple of `head_size` rows.
_SUMMARY_SIZE_FACTOR = 8


@dataclass(frozen=True)
class Features:
    """Settings for hashing n-grams of up to `max_words` words into `buckets`. At most `head_size` are broadcast."""

    max_words: int = 2
    buckets: int = 10_000
    head_size: int = 50_000
    max_head_bytes: int = 64

    def __post_init__(self):
        if self.max_words not in (1, 2) or self.buckets < 1:
            raise ValueError(
                "Features have one or two words and need at least one bucket"
            )


class HeadTailHasher:
    """Hashes n-gram features, using a broadcast lookup table for the frequent ones."""

    def __init__(self, spark: SparkSession, features: Features, head: Iterable[bytes]):
        self.features = features
        ngrams = [feature.split(b" ") for feature in head]
        # Index 0 is the sentinel for tail features in both the word and bigram tables.
        words = [b"", *dict.fromkeys(word for ngram in ngrams for word in ngram)]
        word_to_idx = {word: idx for idx, word in enumerate(words)}
        bigrams = [ngram for ngram in ngrams if len(ngram) == 2]
        self._head = spark.sparkContext.broadcast(
            (
                pa.array(words, pa.binary()),
                np.array([zlib.crc32(word) for word in words], np.uint32),
                pa.array(
                    [
                        -1,
                        *(
                            word_to_idx[first] * len(words) + word_to_idx[second]
                            for first, second in bigrams
                        ),
                    ],
                    pa.int64(),
                ),
                np.array(
                    [
                        0,
                        *(
                            zlib.crc32(b" ".join(bigram)) % features.buckets
                            for bigram in bigrams
                        ),
                    ],
                    np.uint32,
                ),
            )
        )

    def hash(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, the text index of each feature and the bucket of each feature."""
        head_words, head_states, head_bigrams, head_bigram_buckets = self._head.value
        words, n_words = split_words(texts)
        text_indices = np.repeat(np.arange(len(texts)), n_words)

        word_ids = _lookup_head_indices(words, head_words)
        crc_states = head_states.take(word_ids)
        tail_indices = np.flatnonzero(word_ids == 0)
        crc_states[tail_indices] = _update_crc(
            words.take(tail_indices), np.zeros(len(tail_indices), np.uint32)
        )
        buckets = crc_states % self.features.buckets
        if self.features.max_words == 1:
            return n_words, text_indices, buckets

        starts = _bigram_starts(text_indices)
        bigram_ids = _lookup_head_indices(
            pa.array(word_ids[starts] * len(head_words) + word_ids[starts + 1]),
            head_bigrams,
        )
        bigram_buckets = head_bigram_buckets.take(bigram_ids)
        tail_indices = np.flatnonzero(bigram_ids == 0)
        suffixes = pc.binary_join_element_wise(
            b"", words.take(starts[tail_indices] + 1), b" "
        )
        bigram_buckets[tail_indices] = (
            _update_crc(suffixes, crc_states[starts[tail_indices]])
            % self.features.buckets
        )
        return (
            n_words,
            np.concatenate([text_indices, text_indices[starts]]),
            np.concatenate([buckets, bigram_buckets]),
        )

    def bucket_totals(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all texts. Each task shuffles at most one row per bucket."""
        n_buckets = self.features.buckets

        def count_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for chunk in split_batches(batches):
                counts += np.bincount(self.hash(chunk["text"])[2], minlength=n_buckets)
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
            )

        partial_counts = docs.select(sanitized_text_column()).mapInArrow(
            count_buckets, "bucket long, n long"
        )
        bucket_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = np.zeros(n_buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
        return totals


def find_frequent_features(docs: DataFrame, features: Features) -> list[bytes]:
    """Return the head vocabulary: the approximate top-k features, merged from each partition's top-k counts."""

    def count_top_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tables = []
        for chunk in split_batches(batches):
            count_tables += [
                _count_features(ngrams, features.max_head_bytes)
                for ngrams in _iter_ngrams(chunk["text"], features.max_words)
            ]
            if sum(map(len, count_tables)) > _SUMMARY_SIZE_FACTOR * features.head_size:
                count_tables = [_top_k_features(count_tables, 2 * features.head_size)]
        if count_tables:
            yield from _top_k_features(count_tables, features.head_size).to_batches()

    partial_counts = docs.select(sanitized_text_column()).mapInArrow(
        count_top_features, "feature binary, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n"))
    ranked = with_prefix_sums(totals, [F.desc("n"), "feature"], place=F.lit(1))
    return (
        ranked.filter(F.col("place") < features.head_size)
        .toArrow()["feature"]
        .to_pylist()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of all words in order and the word count of each text."""
    data, text_offsets = unpack(texts)
    in_word = _IS_WORD_BYTE.take(data)
    prev_in_word = np.append(False, in_word)
    prev_in_word[text_offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = _LOWERCASE_TABLE.take(data[in_word])
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return pack(word_bytes, word_offsets), np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    )


def _bigram_starts(text_indices: np.ndarray) -> np.ndarray:
    return np.flatnonzero(text_indices[:-1] == text_indices[1:])


def _lookup_head_indices(values: pa.Array, head: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=head).fill_null(0).to_numpy().astype(np.int64)


def _update_crc(values: pa.Array, crc_states: np.ndarray) -> np.ndarray:
    """Return each running CRC-32 state updated with the corresponding value."""
    return np.fromiter(
        map(zlib.crc32, values.to_numpy(False), crc_states.tolist()),
        np.uint32,
        len(values),
    )


def _iter_ngrams(texts: pa.Array, max_words: int) -> Iterator[pa.Array]:
    words, n_words = split_words(texts)
    yield words
    if max_words == 2:
        starts = _bigram_starts(np.repeat(np.arange(len(texts)), n_words))
        yield pc.binary_join_element_wise(
            words.take(starts), words.take(starts + 1), b" "
        )


def _count_features(values: pa.Array, max_bytes: int) -> pa.Table:
    distinct, counts = values.value_counts().flatten()
    return pa.table({"feature": distinct, "n": counts}).filter(
        pc.less_equal(pc.binary_length(distinct), max_bytes)
    )


def _top_k_features(count_tables: list[pa.Table], k: int) -> pa.Table:
    totals = (
        pa.concat_tables(count_tables)
        .group_by("feature", use_threads=False)
        .aggregate([("n", "sum")])
    )
    top_indices = np.argsort(-totals["n_sum"].to_numpy(), kind="stable")[:k]
    return pa.table({"feature": totals["feature"], "n": totals["n_sum"]}).take(
        top_indices
    )
