"""License detection using a positional index of rare words.

Each template, from a license name to a full text, is split into passages, and its words are weighted by inverse
document frequency (IDF) over the corpus. The index stores each passage's rarest words and their positions, enough
that every match must contain at least one. A document's indexed words are looked up, and postings that imply the
same passage start are intersected. A template matches when its passages appear in order with all of its key
phrases and enough of its total weight. SPDX tags name their licenses explicitly and are parsed directly.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty texts have no
words and no matches, and long texts are not truncated. All overlapping matches are reported, but a match mostly
covered by higher-weight matches is not primary, so a license is not classified as the licenses it cites. Ties go
to the earlier match. Duplicate rows get the same matches, and empty input gives an empty result. A result column
replaces any `keep` column with the same name.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.license_templates import TAG, TEMPLATES, LicenseTemplate
from shelfcast.llm.texts import (
    split_batches,
    vectorize_text_fn,
    map_text_batches,
    sanitized_text_column,
)

PASSAGE_WORDS = 30

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SPDX_TERM = r"(?:\.?[\w+-])++"
_SPDX_TAG = re.compile(
    rf"(?i)SPDX-License-Identifier:[ \t(]*({_SPDX_TERM}(?:[ )]+(?:AND|OR|WITH)[ (]+{_SPDX_TERM})*)"
)
# Captures a license ID without its -only, -or-later or + suffix. Operators and exceptions match but are not captured.
_SPDX_ID = re.compile(
    r"WITH [\w.-]+|(?:AND|OR)\b|(\w[\w.-]*?)(?:-only|-or-later)?(?=[.+-]*+(?![\w.+-]))",
    re.I,
)
_MATCH_SCHEMA = "struct<start: long, end: long, label: string, template: string, coverage: double, score: double, primary: boolean>"


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


class LicenseMatch(NamedTuple):
    """A matched word span. `score` is `coverage` (the fraction of template weight matched) times template strength."""

    start: int
    end: int
    label: str
    template: str
    coverage: float
    score: float
    primary: bool = True


class _Passage(NamedTuple):
    """A template chunk starting at `offset`. Positions in `phrases` and `postings` are relative to the chunk."""

    offset: int
    words: list[bytes]
    weights: list[float]
    phrases: list[tuple[int, list[bytes]]]
    postings: list[int]
    least_support: float


class _PassageMatch(NamedTuple):
    weight: float
    start: int
    end: int


class LicenseIndex:
    """Positional index of license templates. A template and each matched passage must reach `min_coverage` by weight.

    A word may be up to `drift` words from its expected position in a passage. A passage may be up to `max_gap` words
    from its expected start, capped at a third of the template to avoid matching text from an adjacent license.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        min_coverage: float = 0.7,
        drift: int = 3,
        max_gap: int = 200,
    ):
        self.min_coverage = min_coverage
        self.drift = drift
        self.max_gap = max_gap
        self._by_rarest_key_word: dict[
            bytes, list[tuple[LicenseTemplate, set[bytes], list[_Passage]]]
        ] = {}
        self._rare_words = set()
        for template in templates:
            passages = list(self._passages(template, idf))
            keywords = {
                word
                for passage in passages
                for _, phrase in passage.phrases
                for word in phrase
            }
            rarest_keyword = max(sorted(keywords), key=idf.__getitem__)
            self._by_rarest_key_word.setdefault(rarest_keyword, []).append(
                (template, keywords, passages)
            )
            self._rare_words |= {
                passage.words[position]
                for passage in passages
                for position in passage.postings
            }

    def scan(self, text: str) -> tuple[int, list[LicenseMatch]]:
        """Return the word count of `text` and its license matches, sorted by position."""
        words = _tokenize(text)
        candidates = [*self._template_matches(words), *_find_spdx_matches(text, words)]
        covered = bytearray(len(words))
        matches = []
        for _, match in sorted(candidates, key=lambda entry: (-entry[0], entry[1])):
            length = match.end - match.start
            matches.append(
                match._replace(
                    primary=2 * covered.count(1, match.start, match.end) <= length
                )
            )
            covered[match.start : match.end] = b"\1" * length
        return len(words), sorted(matches)

    def _passages(
        self, template: LicenseTemplate, idf: Mapping[bytes, float]
    ) -> Iterator[_Passage]:
        words, phrases = _tokenize(template.text), []
        for phrase in map(_tokenize, template.key_phrases or [template.text]):
            idx = next(
                (
                    idx
                    for idx in range(len(words))
                    if phrase and words[idx : idx + len(phrase)] == phrase
                ),
                None,
            )
            if idx is None:
                raise ValueError(
                    f"The text of {template.name!r} lacks one of its key phrases"
                )
            phrases.append((idx, phrase))
        inside_phrases = {
            idx + n for idx, phrase in phrases for n in range(1, len(phrase))
        }
        boundaries = sorted(
            set(range(PASSAGE_WORDS, len(words) - PASSAGE_WORDS // 2, PASSAGE_WORDS))
            - inside_phrases
        )

        for start, end in zip([0, *boundaries], [*boundaries, len(words)], strict=True):
            weights = [idf[word] for word in words[start:end]]
            postings = []
            # Index the rarest words until their total weight exceeds twice the weight a match may be missing.
            max_missing = (1 - self.min_coverage) * sum(weights)
            indexed_weight = 0.0
            for position in sorted(
                range(end - start), key=weights.__getitem__, reverse=True
            ):
                if indexed_weight <= 2 * max_missing:
                    postings.append(position)
                    indexed_weight += weights[position]
            passage_phrases = [
                (idx - start, phrase) for idx, phrase in phrases if start <= idx < end
            ]
            yield _Passage(
                start,
                words[start:end],
                weights,
                passage_phrases,
                postings,
                indexed_weight - max_missing - 1e-9,
            )

    def _template_matches(
        self, words: list[bytes]
    ) -> Iterator[tuple[float, LicenseMatch]]:
        """Yield (matched weight, match) for each template match."""
        candidates = self._possible(set(words))
        word_index = defaultdict(list)
        for idx, word in enumerate(words if candidates else ()):
            if word in self._rare_words:
                word_index[word].append(idx)

        for template, (first_passage, *rest) in candidates:
            total_weight = sum(
                sum(passage.weights) for passage in (first_passage, *rest)
            )
            last_end = 0
            for first_match in self._find(
                first_passage,
                words,
                word_index,
                range(-len(first_passage.words), len(words)),
            ):
                match = (
                    self._follow(first_match, rest, words, word_index)
                    if first_match.end > last_end
                    else None
                )
                if (
                    match
                    and (coverage := min(match.weight / total_weight, 1.0))
                    >= self.min_coverage
                ):
                    score = template.strength * coverage
                    last_end = match.end
                    yield match.weight, LicenseMatch(
                        match.start,
                        match.end,
                        template.label,
                        template.name,
                        coverage,
                        score,
                    )

    def _possible(
        self, vocabulary: set[bytes]
    ) -> list[tuple[LicenseTemplate, list[_Passage]]]:
        """Return the candidate templates whose keywords all appear in `vocabulary`."""
        buckets = (
            self._by_rarest_key_word[word]
            for word in self._by_rarest_key_word.keys() & vocabulary
        )
        return [
            (template, passages)
            for bucket in buckets
            for template, keywords, passages in bucket
            if keywords <= vocabulary
        ]

    def _follow(
        self,
        first_match: _PassageMatch,
        rest: list[_Passage],
        words: list[bytes],
        word_index: Mapping,
    ) -> _PassageMatch | None:
        """Extend `first_match` with the remaining passages. Return None if a passage with a key phrase is missing."""
        (weight, start, end), shift = first_match, first_match.start
        for passage in rest:
            expected, gap = shift + passage.offset, min(
                self.max_gap, rest[-1].offset // 3
            )
            starts = range(
                max(expected - gap, end - PASSAGE_WORDS // 2), expected + gap + 1
            )
            if candidates := self._find(passage, words, word_index, starts):
                match = min(
                    candidates,
                    key=lambda candidate, expected=expected: abs(
                        candidate.start - expected
                    ),
                )
                weight = weight + match.weight
                end = match.end
                shift = match.start - passage.offset
            elif passage.phrases:
                return None
        return _PassageMatch(weight, start, end)

    def _find(
        self, passage: _Passage, words: list[bytes], word_index: Mapping, starts: range
    ) -> list[_PassageMatch]:
        """Find matches of `passage` aligned at a position in `starts`, keeping the best of any that overlap."""
        matches = []
        for start in self._placements(passage, word_index, starts):
            if match := self._verify(passage, words, start):
                if matches and match.start < matches[-1].end:
                    match = max(
                        matches.pop(), match, key=lambda m: (m.weight, m.start - m.end)
                    )
                matches.append(match)
        return matches

    def _placements(
        self, passage: _Passage, word_index: Mapping, starts: range
    ) -> Iterable[int]:
        """Return the candidate starts where enough of the passage's rare words appear near their expected offsets."""
        support = defaultdict(float)
        deltas = range(-self.drift, self.drift + 1)
        for position in passage.postings:
            occurrences = word_index.get(passage.words[position], ())
            bounds = (
                starts.start + position - self.drift,
                starts.stop + position + self.drift,
            )
            in_range = occurrences[
                bisect_left(occurrences, bounds[0]) : bisect_left(
                    occurrences, bounds[1]
                )
            ]
            for start in {
                idx - position + delta for idx in in_range for delta in deltas
            }:
                support[start] += passage.weights[position]
        return sorted(
            start
            for start, weight in support.items()
            if weight >= passage.least_support and start in starts
        )

    def _verify(
        self, passage: _Passage, words: list[bytes], start: int
    ) -> _PassageMatch | None:
        alignment = {}
        for position, phrase in passage.phrases:
            idx = self._nearest(words, phrase, start + position)
            if idx is None:
                return None
            alignment |= {position + n: idx + n for n in range(len(phrase))}
        for position, word in enumerate(passage.words):
            if (
                position not in alignment
                and (idx := self._nearest(words, [word], start + position)) is not None
            ):
                alignment[position] = idx
        weight = sum(passage.weights[position] for position in sorted(alignment))
        if weight < self.min_coverage * sum(passage.weights):
            return None
        return _PassageMatch(
            weight, min(alignment.values()), max(alignment.values()) + 1
        )

    def _nearest(
        self, words: list[bytes], phrase: list[bytes], expected: int
    ) -> int | None:
        for distance in range(self.drift + 1):
            for idx in (expected - distance, expected + distance):
                if idx >= 0 and words[idx : idx + len(phrase)] == phrase:
                    return idx
        return None


def _find_spdx_matches(
    text: str, words: list[bytes]
) -> Iterator[tuple[float, LicenseMatch]]:
    """Yield a match for each license in an SPDX expression, with infinite weight so it outranks template matches."""
    char_offset = word_offset = 0
    for tag in _SPDX_TAG.finditer(text) if b"spdx" in words else ():
        for id_match in filter(
            lambda token: token[1], _SPDX_ID.finditer(text, *tag.span(1))
        ):
            char_offset, word_offset = id_match.start(), word_offset + len(
                _tokenize(text[char_offset : id_match.start()])
            )
            yield math.inf, LicenseMatch(
                word_offset,
                word_offset + len(_tokenize(id_match[0])),
                id_match[1].lower(),
                "spdx tag",
                1.0,
                TAG,
            )


def license_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[bytes, float]:
    """Compute the inverse document frequency of each template word over `docs`."""
    vocabulary = {word for template in templates for word in _tokenize(template.text)}
    doc_count_key = b""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter({doc_count_key: 0})
        for chunk in split_batches(batches):
            for text in chunk["text"].to_pylist():
                counts.update(
                    [doc_count_key, *vocabulary.intersection(_tokenize(text))]
                )
        yield pa.record_batch(
            {"word": list(counts), "documents": list(counts.values())}
        )

    partial_counts = docs.select(sanitized_text_column()).mapInArrow(
        count_partition, "word binary, documents long"
    )
    counts = Counter(
        {
            bytes(word): doc_freq
            for word, doc_freq in partial_counts.groupBy("word").sum().collect()
        }
    )
    return {
        word: 1 + math.log((1 + counts[doc_count_key]) / (1 + counts[word]))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with the `keep` columns, n_words, and matches as zero-based word spans.

    If `index` is omitted, it is built from the default templates with IDF weights from `docs`. Text is never shuffled.
    """
    index = index or LicenseIndex(TEMPLATES, license_word_idf(docs))
    return map_text_batches(
        docs,
        vectorize_text_fn(index.scan),
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
        keep,
    )
