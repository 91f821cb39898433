"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately would produce different tokens from those a model sees. Instead, the character
spans of the document's tokens are interval-joined to its section spans. A token that overlaps several sections
is allocated to exactly one by a rule from `ALLOCATION_RULES`, and a token that overlaps none is unattributed,
so the counts always sum to the document total.

Spans are zero-based, half-open ranges of code points. Null text is treated as empty and has no tokens. Sections
that are empty, out of range or have a null bound get no tokens, and a null section list is treated as empty. Ties
go to the first section listed. Very long texts yield the same tokens as a single-pass encoding. Duplicate rows get
identical counts, and empty input produces empty output. An output column replaces a `keep` column of the same name.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.texts import column, vectorize_text_fn, map_text_batches

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A paragraph is a line plus its trailing newlines.
PARAGRAPH_PATTERN = r"(?P<paragraph>[^\n]+\n*)"

# Each rule maps the (start, end) of a token-section overlap to a sort key. The token goes to the lowest key.
ALLOCATION_RULES = {
    "largest_overlap": lambda start, end: start - end,
    "first_character": lambda start, end: start,
    "last_character": lambda start, end: -end,
}

# Long whitespace runs matched by the lookahead in `SPLIT_PATTERN`. The encoder's regex engine overflows its stack on a
# million whitespace characters. Python treats the separators \x1c-\x1f as whitespace, but Unicode and the encoder do not.
_LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?![\S\x1c-\x1f])"
)

_SPANS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


class TokenCounter:
    """Counts tokens per section using an allocation rule and a byte-level BPE file of base64 tokens and ranks.

    Results have one row per input row: the `keep` columns, n_tokens, n_crossing (tokens that cross a section
    boundary), n_unattributed, and sections (name, start, end, n_tokens).
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str,
        rule: str = "largest_overlap",
        pattern: str = SPLIT_PATTERN,
    ):
        with open(ranks_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._lengths = np.bincount(list(ranks.values()), [*map(len, ranks)]).astype(
            np.uint16
        )
        self._pattern = pattern
        self._rule = ALLOCATION_RULES[rule]

    def by_spans(
        self, docs: DataFrame, spans: Column, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Count tokens per span in an array of (name, start, end). Spans may overlap and need not be sorted."""

        def count_tokens(text: str, row_spans: list[dict | None] | None) -> tuple:
            return self._attribute(
                text, [tuple(span.values()) for span in row_spans or () if span]
            )

        return map_text_batches(
            docs,
            vectorize_text_fn(count_tokens),
            _COUNTS_SCHEMA,
            keep,
            [spans.cast(_SPANS_TYPE)],
        )

    def by_pattern(
        self,
        docs: DataFrame,
        pattern: str = PARAGRAPH_PATTERN,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Count tokens per match of a Python regex. Each section is named after the group that matched it."""
        section_regex = re.compile(pattern)

        def count_tokens(text: str) -> tuple:
            return self._attribute(
                text,
                [
                    (match.lastgroup, *match.span())
                    for match in section_regex.finditer(text)
                ],
            )

        return map_text_batches(
            docs, vectorize_text_fn(count_tokens), _COUNTS_SCHEMA, keep
        )

    def by_fields(
        self,
        records: DataFrame,
        fields: Sequence[str],
        separator: str = "\n",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Count tokens per column after concatenating `fields` with `separator`. Nulls are treated as empty."""
        values = [F.coalesce(column(name).cast("string"), F.lit("")) for name in fields]
        spans, start = [], F.lit(0)
        for name, value in zip(fields, values, strict=True):
            spans.append(F.struct(F.lit(name), start, start + F.length(value)))
            start = start + F.length(value) + len(separator)
        docs = records.withColumns(
            {"text": F.concat_ws(separator, *values), "sections": F.array(*spans)}
        )
        return self.by_spans(docs, F.col("sections"), keep)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "blanks",
            pat_str=r"\s+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    def _ids(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's token ids in chunks. Splitting at pre-token boundaries is safe, as no token crosses them."""
        position = 0
        for match in (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if self._pattern == SPLIT_PATTERN
            else ()
        ):
            yield self._encoding.encode_to_numpy(text[position : match.start()])
            yield self._blank_encoding.encode_to_numpy(match[0])
            position = match.end()
        yield self._encoding.encode_to_numpy(text[position:])

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets. Tokens that split a multi-byte character all span it."""
        byte_lengths = self._lengths.take(np.concatenate([*self._ids(text)]))
        byte_ends = np.cumsum(byte_lengths, dtype=np.int64)
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _attribute(self, text: str, sections: list[tuple]) -> tuple:
        token_starts, token_ends = self.token_spans(text)
        bounds = [
            (0, 0) if None in (start, end) or end <= start else (start, end)
            for _, start, end in sections
        ]
        section_starts, section_ends = np.array(bounds, np.int64).reshape(-1, 2).T

        # Interval join: tokens are sorted, so each section overlaps a contiguous range of them.
        first_tokens = np.searchsorted(token_ends, section_starts, side="right")
        n_matches = np.searchsorted(token_starts, section_ends) - first_tokens
        section_idx = np.repeat(np.arange(len(sections)), n_matches)
        token_idx = np.arange(len(section_idx)) + np.repeat(
            first_tokens - (np.cumsum(n_matches) - n_matches), n_matches
        )
        overlap = np.maximum(
            token_starts[token_idx], section_starts[section_idx]
        ), np.minimum(token_ends[token_idx], section_ends[section_idx])

        order = np.lexsort((self._rule(*overlap), token_idx))
        best_matches = order[np.diff(token_idx[order], prepend=-1) > 0]
        counts = np.bincount(
            section_idx[best_matches], minlength=len(sections)
        ).tolist()
        crossing_tokens = set(
            token_idx[
                (overlap[0] > token_starts[token_idx])
                | (overlap[1] < token_ends[token_idx])
            ].tolist()
        )
        section_counts = [
            (*span, count) for span, count in zip(sections, counts, strict=True)
        ]
        return (
            len(token_starts),
            len(crossing_tokens),
            len(token_starts) - len(best_matches),
            section_counts,
        )
