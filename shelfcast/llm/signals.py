"""Language-agnostic text quality signals: surface-level counts and the ratios derived from them."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.texts import (
    vectorize_text_fn,
    map_text_batches,
    hash_ngrams,
    hash_words,
)

_LETTER, _CAPITAL, _SPACE, _DIGIT, _SYMBOL, _FULL_STOP, _EXCLAMATION, _OTHER = range(8)
_CHARS_BY_CLASS = {
    _SPACE: " \t\n\v\f\r",
    _SYMBOL: "#*$%&|<>",
    _FULL_STOP: ".?。？।؟",
    _EXCLAMATION: "!！",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": _CAPITAL,
    "Nd": _DIGIT,
    **dict.fromkeys(["Ll", "Lt", "Lm", "Lo", "Mn", "Mc"], _LETTER),
}


def _build_char_class_table() -> np.ndarray:
    """Map each code point below 65,536 to its character class. Higher ones clip to the last entry, `_OTHER`."""
    classes = np.array(
        [
            _CLASS_BY_UNICODE_CATEGORY.get(unicodedata.category(chr(n)), _OTHER)
            for n in range(1 << 16)
        ],
        np.uint8,
    )
    for char_class, chars in _CHARS_BY_CLASS.items():
        classes[[*map(ord, chars)]] = char_class
    return classes


_CHAR_CLASS_TABLE = _build_char_class_table()


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among #*$%&|<>
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: (
        int  # words covered by a repeated trigram, including its first occurrence
    )
    n_lines: int
    n_distinct_words: int
    n_top_word: int  # occurrences of the most frequent word
    n_short_words: int  # up to three characters, starting and ending with a letter; mostly function words
    n_letterless_words: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_full_stops: int
    n_exclamations: int


# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_rate": ("n_symbols", "n_words"),
    "full_stop_rate": ("n_full_stops", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letterless_share": ("n_letterless_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}


def compute_text_signals(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `TextCounts` and `RATIOS` for each row. All signals are 0 for null or empty text."""
    counts = map_text_batches(
        docs,
        vectorize_text_fn(count_text),
        ", ".join(f"{name} long" for name in TextCounts._fields),
        keep,
    )
    return counts.withColumns(
        {
            name: F.col(numerator) / F.greatest(denominator, F.lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def count_text(text: str) -> TextCounts:
    classes = _CHAR_CLASS_TABLE.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
    )
    class_counts = np.bincount(classes, minlength=_OTHER + 1)
    in_word = classes != _SPACE
    is_letter = classes <= _CAPITAL
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    encoded = text.encode()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    word_hashes = hash_words(encoded)
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    return TextCounts(
        n_words=len(word_hashes),
        word_chars=len(classes) - class_counts[_SPACE],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_hashes),
        n_lines=len(lines),
        n_distinct_words=len(word_counts),
        n_top_word=word_counts.max(initial=0),
        n_short_words=np.count_nonzero(
            (ends - starts <= 3) & is_letter[starts] & is_letter[ends - 1]
        ),
        n_letterless_words=np.count_nonzero(~np.logical_or.reduceat(is_letter, starts)),
        n_letters=class_counts[_LETTER] + class_counts[_CAPITAL],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_full_stops=class_counts[_FULL_STOP],
        n_exclamations=class_counts[_EXCLAMATION],
    )


def _count_repeated_words(word_hashes: np.ndarray, ngram_size: int = 3) -> int:
    _, ngram_ids, ngram_counts = np.unique(
        hash_ngrams(word_hashes, ngram_size), return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(ngram_counts[ngram_ids] > 1)
    # Repeated n-grams can overlap, so count only the words not covered by the previous one.
    return np.minimum(np.diff(starts, prepend=-ngram_size), ngram_size).sum()
