"""Text tokenization using the vocabulary files of public tokenizers."""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.byte_strings import concat_runs, pack, unpack
from shelfcast.llm.texts import splitmix64

ID_BYTES = 4
# Each Python worker caches fragments in 2^22 slots of 20 bytes, and clears the cache once its ids exceed `CACHE_BYTES`.
_SLOT_BITS = 22
CACHE_BYTES = 48 * 1024**2
_WORDS_PER_BATCH = 300

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(_WHITESPACE_BYTES))
# A space starts a word unless the next byte could begin more UTF-8 whitespace or a special token.
_IS_WORD_START = ~np.isin(
    np.arange(256), list(_WHITESPACE_BYTES + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3<[")
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
# Mask n pads an 8-byte value after its first n bytes with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 256**n for n in range(9)], np.uint64)
# Tokenizer pipeline steps that are known to process each word independently.
_WORD_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_SPACE_KEEPING_PRE_TOKENIZERS = [_BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Split", "pattern": _WORD_PATTERN, "behavior": "Removed", "invert": True},
    _BYTE_LEVEL_PRE_TOKENIZER,
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder` (default: TOKENIZER_DIR). Only the driver reads the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that encodes texts as little-endian uint32 token ids.

    If the tokenizer's config shows that it never merges across word boundaries, each distinct word is encoded
    once and cached, which gives the same ids several times faster. Other tokenizers encode whole texts.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    use_fragment_cache = _respects_word_boundaries(json.loads(tokenizer.to_str()))
    # Workers reuse their copy of a broadcast value, so an encoder stored in it persists across tasks.
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(texts: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state = broadcast_state.value
        if not use_fragment_cache:
            return _encode_texts(worker_state["tokenizer"], texts.to_pylist())
        if "encoder" not in worker_state:
            worker_state["encoder"] = _FragmentEncoder(worker_state["tokenizer"])
        return worker_state["encoder"].encode(texts)

    return encode


def _respects_word_boundaries(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    safe_normalizers = (
        [*_WORD_NORMALIZERS, _COLLAPSE_WHITESPACE_NORMALIZER]
        if pre_tokenizers == _SPACE_DROPPING_PRE_TOKENIZERS
        else _WORD_NORMALIZERS
    )
    return (
        pre_tokenizers
        in (_SPACE_KEEPING_PRE_TOKENIZERS, _SPACE_DROPPING_PRE_TOKENIZERS)
        and all(
            step in safe_normalizers for step in get_steps("normalizer", "normalizers")
        )
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


class FragmentCache:
    """A direct-mapped cache of an encoding function's results for fragments shorter than 16 bytes."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]):
        self._encode_new = encode_fn
        self._forget()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the encoded bytes for each fragment of `data` between consecutive `offsets`."""
        if len(self._ids) > CACHE_BYTES:
            self._forget()
        entries = self._entries_of(data, offsets)
        return pack(self._ids, self._starts).take(entries)

    def _forget(self) -> None:
        self._keys, self._entries = np.zeros((1 << _SLOT_BITS, 2), np.uint64), np.zeros(
            1 << _SLOT_BITS, np.int32
        )
        self._ids, self._starts = bytearray(), np.zeros(1, np.int32)

    def _entries_of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each fragment's cache entry index, encoding and storing any cache misses first."""
        lengths = np.diff(offsets)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", np.pad(data, (0, 15)), strides=1
        )
        head, tail = (
            uint64_windows[offsets[:-1] + shift]
            | _PADDING_MASKS.take(lengths - shift, mode="clip")
            for shift in (0, 8)
        )
        slots = (splitmix64(splitmix64(tail) + head) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        keys = self._keys.take(slots, axis=0)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(
            (keys[:, 0] != head) | (keys[:, 1] != tail) | (lengths >= 16)
        )

        new_fragments = pack(data, offsets).take(misses).dictionary_encode()
        ids, starts = unpack(self._encode_new(new_fragments.dictionary))
        entries[misses] = len(self._starts) - 1 + new_fragments.indices.to_numpy()
        self._starts = np.concatenate([self._starts, len(self._ids) + starts[1:]])
        self._ids += ids.tobytes()

        cacheable = misses[lengths[misses] < 16]
        inserts = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[inserts]], self._entries[slots[inserts]] = (
            np.column_stack([head[inserts], tail[inserts]]),
            entries[inserts],
        )
        return entries


class _FragmentEncoder:
    """Splits texts at word boundaries and encodes each distinct fragment once."""

    def __init__(self, tokenizer: Tokenizer):
        self._memory = FragmentCache(partial(_encode_new, tokenizer))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_starts = unpack(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_starts - 1] = (
            False  # A trailing space does not belong to the next text's first word.
        )
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        return concat_runs(
            self._memory.encode(data, offsets), np.searchsorted(offsets, text_starts)
        )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each whitespace byte that precedes a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE.take(data[:-1]) & _IS_WORD_START.take(data[1:])
    return is_boundary


def _encode_new(tokenizer: Tokenizer, fragments: pa.Array) -> pa.Array:
    """Encode uncached fragments. Those starting at a word boundary are concatenated, which halves encoding time."""
    data, starts = unpack(fragments)
    is_word = _find_word_boundaries(data)[starts[:-1]] & (np.diff(starts) > 1)
    words, non_words = (
        fragments.filter(mask).cast(pa.string()).to_numpy(False)
        for mask in (is_word, ~is_word)
    )
    encoded_batches = (
        _encode_word_batch(tokenizer, words[i : i + _WORDS_PER_BATCH])
        for i in range(0, len(words), _WORDS_PER_BATCH)
    )
    return pa.concat_arrays(
        [_encode_texts(tokenizer, non_words), *encoded_batches]
    ).take(np.argsort(np.argsort(is_word, kind="stable")))


def _encode_word_batch(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    first_tokens = np.searchsorted(
        [start for start, _ in encoding.offsets], np.cumsum([0, *map(len, words)])
    )
    return pack(np.array(encoding.ids, "<u4"), ID_BYTES * first_tokens)
