"""Tests for Hilbert curve ordering, tokenization and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.hilbert import hilbert_keys
from shelfcast.llm.packing import HilbertCurveConfig, assemble_sequences, pack_documents
from shelfcast.llm.tokenizing import make_text_encoder, vocabulary_file
from shelfcast.operators.frames import create_literal_df
from shelfcast.sources.scratch import materialize
from tests.comparing import rows
from tests.llm import corpora

LENGTH, END = 96, 2


def decode_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def reference_token_ids(path: str, texts: list) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_file(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    """Return documents whose language is doc_id % 3, followed by edge cases, a duplicate row and a null-id row."""
    rng = random.Random(1)
    texts = [
        corpora.prose(rng, rng.randrange(150, 250), lang)
        for lang in list(corpora.SYLLABLES) * 50
    ]
    records = list(
        enumerate(
            [
                *texts,
                *corpora.EDGE_CASE_TEXTS,
                corpora.prose(rng, corpora.LONG_TEXT_WORDS),
            ]
        )
    )
    return [*records, records[0], (None, "no id")]


@pytest.fixture(scope="module")
def pieces(spark, table, vocabulary):
    return materialize(
        pack_documents(
            create_literal_df(spark, table, "doc_id long, text string"),
            vocabulary,
            END,
            LENGTH,
        )
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragment_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(2)
    parts = [
        *"ab Z.,'s!#<|>1 \n\t\r\v\x1c\x85  　̸́éΣİ語🙂",
        "<|endoftext|>",
        "'ll",
        "  ",
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=25)) for _ in range(3_000)),
    ]
    encode = make_text_encoder(spark, vocabulary_file(name))
    expected = reference_token_ids(vocabulary_file(name), texts)

    assert [
        decode_token_ids(ids) for ids in encode(pa.array(texts)).to_pylist()
    ] == expected
    assert [
        decode_token_ids(ids) for ids in encode(pa.array(texts)[5:]).to_pylist()
    ] == expected[5:]
    assert encode(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_pieces_concatenate_to_document_token_ids(pieces, table, vocabulary):
    ids_by_doc = defaultdict(list)
    for piece in rows(pieces.orderBy("start")):
        ids = ids_by_doc[piece["doc_id"], piece["doc_position"], piece["doc_tokens"]]
        assert (piece["start"], piece["length"]) == (
            len(ids),
            len(decode_token_ids(piece["ids"])),
        )
        ids += decode_token_ids(piece["ids"])

    expected = zip(
        table, reference_token_ids(vocabulary, [text for _, text in table]), strict=True
    )
    assert Counter(
        (doc_id, n_tokens, *ids) for (doc_id, _, n_tokens), ids in ids_by_doc.items()
    ) == Counter((doc_id, len(ids) + 1, *ids, END) for (doc_id, _), ids in expected)


def test_sequences_are_full_and_contiguous_and_only_last_is_padded(pieces):
    stream = []
    for piece in rows(pieces.orderBy("sequence_id", "offset")):
        assert (piece["sequence_id"], piece["offset"]) == divmod(len(stream), LENGTH)
        assert 0 < piece["length"] <= LENGTH - piece["offset"]
        stream += decode_token_ids(piece["ids"])

    sequences = rows(
        assemble_sequences(pieces, LENGTH, pad_id=9).orderBy("sequence_id")
    )
    padding = (
        [] if (len(stream) % LENGTH).bit_count() == 1 else [9] * (-len(stream) % LENGTH)
    )
    assert [
        token_id
        for sequence in sequences
        for token_id in decode_token_ids(sequence["ids"])
    ] == stream + padding


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    pieces = create_literal_df(
        spark, [(n, 0, n, n, bytes(4 * n)) for n in (3, 4)], schema
    )
    assert {
        row["n_tokens"]: len(row["ids"]) // 4
        for row in rows(assemble_sequences(pieces, 6))
    } == {3: 6, 4: 4}


def test_hilbert_order_clusters_documents_by_language(pieces):
    ordered = rows(pieces.filter("start = 0 AND doc_id < 150").orderBy("doc_position"))
    assert (
        np.mean([a["doc_id"] % 3 == b["doc_id"] % 3 for a, b in pairwise(ordered)])
        > 0.8
    )


def test_piece_checksums_match_reference_token_ids(spark, data_dir, vocabulary):
    folder = str(data_dir / "sf0.001")
    texts = dict(queries.read_table(spark, folder).select("doc_id", "text").collect())
    ids_by_doc = dict(
        zip(texts, reference_token_ids(vocabulary, list(texts.values())), strict=True)
    )
    for piece in rows(queries.packed_pieces(spark, folder)):
        expected_ids = np.array([*ids_by_doc[piece["doc_id"]], END], "<u4")[
            piece["start"] :
        ][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids.tobytes())


def test_pieces_match_reference_hilbert_sort_and_split(pieces, table, vocabulary):
    ids_by_doc = [
        [*ids, END]
        for ids in reference_token_ids(vocabulary, [text for _, text in table])
    ]
    keys = HilbertCurveConfig().keys([np.array(ids, np.uint32) for ids in ids_by_doc])
    order = sorted(
        range(len(table)), key=lambda i: (keys[i], table[i][0] is not None, table[i][0])
    )
    stream = enumerate((i, token_id) for i in order for token_id in ids_by_doc[i])
    runs = groupby(stream, lambda token: (token[0] // LENGTH, token[1][0]))
    expected = [
        (sequence, table[i][0], [token_id for _, (_, token_id) in tokens])
        for (sequence, i), tokens in runs
    ]

    actual = rows(pieces.orderBy("sequence_id", "offset"))
    assert [
        (piece["sequence_id"], piece["doc_id"], decode_token_ids(piece["ids"]))
        for piece in actual
    ] == expected


def test_multiword_tokens_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    path = str(tmp_path / "merging.json")
    tokenizer.add_tokens(["New York"])
    tokenizer.save(path)
    (ids,) = make_text_encoder(spark, path)(pa.array(["In New York now"])).to_pylist()
    assert [decode_token_ids(ids)] == reference_token_ids(path, ["In New York now"])
