"""Tokenizers whose tokens map to byte sequences, and joint encoding of texts with two of them."""

import json
import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.byte_strings import concat_runs, pack, unpack
from shelfcast.llm.tokenizing import FragmentCache

# Byte-level BPE maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
_SPACE_MARKER = "▁"


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer loaded from JSON. Special token strings are encoded as ordinary text."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.tokens = [
            added_tokens.get(token_id)
            or tokenizer.id_to_token(token_id)
            .translate(_CHAR_TO_BYTE)
            .encode("latin-1")
            for token_id in range(tokenizer.get_vocab_size())
        ]
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.stops_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceVocabulary:
    """A SentencePiece tokenizer loaded from a serialized model."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = [model.id_to_piece(token_id) for token_id in range(len(model))]
        self.tokens = [
            (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.stops_at_spaces = not any(
            re.search(b"[^ ] ", token) for token in self.tokens
        )
        self._own_space = (
            " " if self.tokens[model.encode("a")[0]].startswith(b" ") else ""
        )

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode space-prefixed texts, stripping the space first if the model adds its own, as most do."""
        return self._model.encode(
            [text.removeprefix(self._own_space) for text in texts], num_threads=1
        )


_VOCABULARY_BY_SUFFIX = {
    ".json": ByteLevelVocabulary,
    ".model": SentencePieceVocabulary,
}


class TokenizerPair:
    """Tokenizers A and B for use on executors, each loaded from a byte-level `.json` or SentencePiece `.model` file."""

    def __init__(self, spark: SparkSession, file_a: str, file_b: str):
        files = [
            (path.suffix, path.read_bytes()) for path in map(Path, (file_a, file_b))
        ]
        self.token_lengths = [
            np.array([*map(len, vocabulary.tokens)], np.int32)
            for vocabulary in _open(files)
        ]
        self.sizes = [len(lengths) for lengths in self.token_lengths]
        self.id_type = np.dtype("<u2" if max(self.sizes) <= 1 << 16 else "<u4")
        # Workers reuse their copy of a broadcast value, so an encoder stored in it persists across tasks.
        self._shared = spark.sparkContext.broadcast({"files": files})

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each text with a leading space and return the token ids of A and B, packed as `id_type`.

        Texts that are empty, or that fail to round-trip byte for byte through either tokenizer, get no ids.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = _JointEncoder(_open(worker_state["files"]))
        encodings = worker_state["encoder"].encode(texts)
        return [
            pack(ids.astype(self.id_type), starts * self.id_type.itemsize)
            for ids, starts in encodings
        ]

    def ids(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack token ids into a flat array, plus each text's start offset and the final end offset."""
        data, starts = unpack(packed)
        return data.view(self.id_type).astype(np.int64), starts // self.id_type.itemsize


def _open(files: Sequence[tuple[str, bytes]]) -> list:
    return [_VOCABULARY_BY_SUFFIX[suffix](content) for suffix, content in files]


class _JointEncoder:
    """Encodes each distinct word once if neither tokenizer merges across spaces; otherwise encodes whole texts.

    Each fragment is cached as a single list of tagged ids: 4 * id for A and 4 * id + 1 for B. The `_MISSPELT`
    sentinel replaces ids that do not decode back to the fragment.
    """

    _MISSPELT = 2

    def __init__(self, vocabularies: Sequence):
        self._vocabularies = vocabularies
        self._spellings = [
            pa.array(vocabulary.tokens, pa.binary()) for vocabulary in vocabularies
        ]
        self._memory = FragmentCache(self._encode_new)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
        data, text_starts = unpack(
            pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if all(vocabulary.stops_at_spaces for vocabulary in self._vocabularies):
            is_boundary[:-1] = _find_spaces_after_words(data)
            is_boundary[text_starts - 1] = (
                False  # A trailing space would become a fragment without a word.
            )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)

        packed, starts = unpack(
            concat_runs(
                self._memory.encode(data, offsets),
                np.searchsorted(offsets, text_starts),
            )
        )
        tagged_ids, starts = packed.view("<u4"), starts // 4
        tags = tagged_ids & 3
        for text_idx in np.unique(
            np.searchsorted(
                starts, np.flatnonzero(tags == self._MISSPELT), side="right"
            )
            - 1
        ):
            tags[starts[text_idx] : starts[text_idx + 1]] = self._MISSPELT
        positions_by_tag = (np.flatnonzero(tags == tag) for tag in (0, 1))
        return [
            (tagged_ids[positions] >> 2, np.searchsorted(positions, starts))
            for positions in positions_by_tag
        ]

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.string()).to_numpy(False).tolist()
        tagged_arrays = []
        for tag, (vocabulary, token_bytes) in enumerate(
            zip(self._vocabularies, self._spellings, strict=True)
        ):
            encoded = vocabulary.encode(texts)
            ids = np.fromiter(chain.from_iterable(encoded), "<u4")
            starts = np.cumsum([0, *map(len, encoded)])
            is_lossless = pc.equal(
                concat_runs(token_bytes.take(ids), starts), fragments
            )
            tagged_arrays.append(
                pc.if_else(
                    is_lossless,
                    pack(4 * ids + tag, 4 * starts),
                    self._MISSPELT.to_bytes(4, "little"),
                )
            )
        return pc.binary_join_element_wise(*tagged_arrays, b"")


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a character known not to be whitespace.

    In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    mask = data == 0x20
    mask[1:] &= data[:-1] > 0x20
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask
