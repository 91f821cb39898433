"""Test token alignment against a reference that encodes whole texts and aligns them byte by byte."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm import diagonals, queries
from shelfcast.llm.token_alignment import align_tokens
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.llm.vocabularies import TokenizerPair
from shelfcast.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora

FILE_A, FILE_B = map(vocabulary_file, queries.ALIGNED_VOCABULARIES)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0　 \x85\x1f\x00▁é語🙂'.1",
    "  ",
    "the",
    "'s",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def libraries(file_a: str = FILE_A) -> tuple:
    byte_tokenizer = Tokenizer.from_file(file_a)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=FILE_B)


def reference_encodings(text: str | None, file_a: str = FILE_A) -> tuple[list, list]:
    """Return each tokenizer's (token id, byte length) pairs, encoding the whole text in one call."""
    byte_tokenizer, sp_tokenizer = libraries(file_a)
    ids_b = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )
        for id_, piece in zip(ids_b, map(sp_tokenizer.id_to_piece, ids_b), strict=True)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    return list(zip(a.ids, map(len, a.tokens), strict=True)), list(
        zip(ids_b, map(len, piece_bytes), strict=True)
    )


def reference_links(
    lengths_a: list[int], lengths_b: list[int]
) -> list[tuple[int, int]]:
    byte_to_token = (
        [n for n, size in enumerate(lengths) for _ in range(size)]
        for lengths in (lengths_a, lengths_b)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def reference_alignment(docs: list[tuple]) -> tuple[list[dict], Counter]:
    def group_tokens(tokens: list[tuple], boundaries: set[int]) -> list[str]:
        starts = [0, *accumulate(length for _, length in tokens)][:-1]
        keyed_tokens = zip(
            accumulate(start in boundaries for start in starts), tokens, strict=True
        )
        return [
            ",".join(str(token[0]) for _, token in group)
            for _, group in groupby(keyed_tokens, lambda x: x[0])
        ]

    alignments = []
    for doc_id, text in docs:
        a, b = reference_encodings(text)
        lengths = [[length for _, length in tokens] for tokens in (a, b)]
        bounds = set(accumulate(lengths[0])) & set(accumulate(lengths[1]))
        groups = [
            f"{left}|{right}"
            for left, right in zip(
                group_tokens(a, bounds), group_tokens(b, bounds), strict=True
            )
        ]
        alignments.append(
            (
                doc_id,
                a,
                b,
                groups,
                [(a[i][0], b[j][0]) for i, j in reference_links(*lengths)],
            )
        )

    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    documents = [
        {
            "doc_id": doc_id,
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[0]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups": ";".join(groups),
        }
        for doc_id, a, b, groups, links in alignments
    ]
    return documents, counts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "ab", "ab"]), st.sampled_from([1, 1, 2, 70])
        ),
        max_size=30,
    )
)
@example([("ab", 3), ("a", 1), ("ab", 1), ("b", 1), ("ab", 9)])
def test_run_skipping_matches_reference_groups_and_links(runs):
    boundary_sides = [sides for sides, length in runs for _ in range(length)] + [
        "ab"
    ] * bool(runs)
    ends_a, ends_b = (
        np.flatnonzero([side in sides for sides in boundary_sides]) + 1 for side in "ab"
    )
    actual = diagonals.align(ends_a, ends_b)

    assert (
        ends_a[actual.last_a].tolist()
        == ends_b[actual.last_b].tolist()
        == sorted(set(ends_a) & set(ends_b))
    )
    expected = reference_links(np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0))
    assert sorted(zip(actual.link_a, actual.link_b, strict=True)) == expected


@pytest.mark.parametrize("merges_across_spaces", [False, True])
def test_per_word_encoding_matches_whole_text_encoding(
    spark, tmp_path, merges_across_spaces
):
    file_a = FILE_A
    if merges_across_spaces:
        tokenizer, file_a = Tokenizer.from_file(FILE_A), str(tmp_path / "changed.json")
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        tokenizer.add_tokens(["the the"])
        tokenizer.save(file_a)
    tokenizer_pair = TokenizerPair(spark, file_a, FILE_B)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + [" "] * 6), max_size=14).map(
                "".join
            ),
            min_size=1,
        )
    )
    @example(["the the the ", "", " ", "a "])
    def assert_matches_reference(texts):
        encodings = tokenizer_pair.encode(pa.array(texts))
        actual = [
            [np.frombuffer(ids, "<u2").tolist() for ids in encoding.to_pylist()]
            for encoding in encodings
        ]
        expected = [
            [
                [id_ for id_, _ in reference_encodings(text, file_a)[side]]
                for text in texts
            ]
            for side in (0, 1)
        ]
        assert actual == expected

    assert_matches_reference()


@pytest.fixture(scope="module")
def aligned(spark):
    rng = random.Random(12)
    texts = [corpora.prose(rng, 40, language) for language in [*corpora.SYLLABLES] * 8]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "a ▁ mark",
        corpora.prose(rng, corpora.LONG_TEXT_WORDS),
        "the cat sat " * 500,
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (None, "1234567890" * 50),
    ]
    docs_df = create_literal_df(spark, docs, "doc_id long, text string").repartition(3)
    return align_tokens(docs_df, FILE_A, FILE_B), *reference_alignment(docs)


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 50, 0])
def test_documents_match_reference_for_any_broadcast_limit(
    aligned, max_broadcast_pairs
):
    alignment, expected, _ = aligned
    assert_same_rows(rows(alignment.documents(max_broadcast_pairs)), expected)
    assert sum(row["n_a"] == 0 for row in expected) == 3


def test_pairs_use_document_frequency_and_all_ties_are_marked_best(aligned):
    alignment, _, counts = aligned
    pairs = rows(alignment.pairs)
    assert {
        (pair["id_a"], pair["id_b"]): pair["n_documents"] for pair in pairs
    } == counts
    best_counts = Counter(pair["id_a"] for pair in pairs if pair["best"])
    assert (
        set(best_counts) == {id_a for id_a, _ in counts}
        and max(best_counts.values()) > 1
    )


def test_sample_dataset_matches_reference_alignment(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    expected, _ = reference_alignment(
        [
            (row["doc_id"], row["text"])
            for row in rows(queries.read_table(spark, folder))
        ]
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(rows(queries.token_alignments(spark, folder)), expected)
