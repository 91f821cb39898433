"""Test token attribution against hand-computed counts and the offsets from another tokenizer library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.token_counts import ALLOCATION_RULES, TokenCounter
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.operators.frames import create_literal_df
from tests.comparing import rows
from tests.llm import corpora

SCHEMA_WITH_SPANS = (
    "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
)


def make_token_counter(spark, rule: str = "largest_overlap") -> TokenCounter:
    return TokenCounter(spark, vocabulary_file(queries.COUNTING_VOCABULARY), rule)


def section_counts(row: dict) -> list[int]:
    return [section["n_tokens"] for section in row["sections"]]


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first_character", [2, 0, 1]),
        ("largest_overlap", [1, 1, 1]),
        ("last_character", [1, 0, 2]),
    ],
)
def test_token_spanning_three_sections_follows_allocation_rule(spark, rule, expected):
    # The tokens are "The", " information" and " age".
    df = create_literal_df(
        spark,
        [(1, "The in", "formati", "on age")],
        "doc_id long, a string, text string, c string",
    )
    (row,) = rows(
        make_token_counter(spark, rule).by_fields(df, ["a", "text", "c"], separator="")
    )
    assert (
        row["n_tokens"],
        row["n_crossing"],
        row["n_unattributed"],
        section_counts(row),
    ) == (3, 1, 0, expected)


def test_separators_are_unattributed_and_null_fields_are_empty(spark):
    df = create_literal_df(
        spark, [(1, "A title", None)], "doc_id long, title string, body string"
    )
    (row,) = rows(make_token_counter(spark).by_fields(df, ["title", "body"]))
    assert row["n_unattributed"] == 1
    assert [tuple(section.values()) for section in row["sections"]] == [
        ("title", 0, 7, 2),
        ("body", 8, 8, 0),
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_span_counts_match_brute_force_reference(spark, offsets, rule):
    rng = random.Random(1)
    texts = [
        *corpora.EDGE_CASE_TEXTS[:-1],
        *(corpora.prose(rng, 12, name) for name in corpora.SYLLABLES),
    ] * 10
    bounds = [None, *range(-2, 70)]
    docs = [
        (n, text, [("s", *rng.choices(bounds, k=2)) for _ in range(n % 7)] or None)
        for n, text in enumerate(texts)
    ]
    counts_df = make_token_counter(spark, rule).by_spans(
        create_literal_df(spark, docs, SCHEMA_WITH_SPANS), F.col("spans")
    )
    score = {
        "largest_overlap": len,
        "first_character": lambda overlap: -min(overlap),
        "last_character": max,
    }[rule]

    for (_, text, spans), row in zip(
        docs, rows(counts_df.orderBy("doc_id")), strict=True
    ):
        sections = [
            set() if None in span else set(range(*span[1:])) for span in spans or []
        ]
        expected, n_crossing = [0] * len(sections), 0
        for token in (set(range(*span)) for span in offsets(text)):
            if overlapping := [
                n for n, section in enumerate(sections) if section & token
            ]:
                expected[
                    max(
                        overlapping,
                        key=lambda n, token=token: score(sections[n] & token),
                    )
                ] += 1
                n_crossing += any(token - sections[n] for n in overlapping)
        assert (section_counts(row), row["n_crossing"]) == (expected, n_crossing)
        assert (
            row["n_tokens"]
            == len(offsets(text))
            == sum(expected) + row["n_unattributed"]
        )


def test_whole_text_tokens_are_allocated_to_paragraphs(spark, offsets):
    texts = [
        "One two.\n\nThree",
        "\nAfter a gap",
        None,
        corpora.prose(random.Random(2), corpora.LONG_TEXT_WORDS),
    ]
    *short_rows, long_row = rows(
        make_token_counter(spark)
        .by_pattern(corpora.documents(spark, texts))
        .orderBy("doc_id")
    )

    assert [(section_counts(row), row["n_unattributed"]) for row in short_rows] == [
        ([5, 1], 0),
        ([3], 1),
        ([], 0),
    ]
    assert (
        long_row["n_tokens"] == sum(section_counts(long_row)) == len(offsets(texts[-1]))
    )
    assert {section["name"] for section in long_row["sections"]} == {"paragraph"}


def test_encodes_over_a_million_consecutive_newlines(spark):
    starts, ends = make_token_counter(spark).token_spans("a" + "\n" * 1_200_000)
    assert (len(starts), ends[-1]) == (1 + 600_000, 1_200_001)


@pytest.mark.parametrize(
    "text",
    [
        "a " + "\n" * 600_001 + "b",
        "\xa0\n\n" * 40_001 + " b" + "\n" * 100_001 + "\x1c" + "\n" * 100_000,
    ],
    ids=["one run", "three runs"],
)
def test_long_whitespace_runs_match_whole_text_encoding(spark, offsets, text):
    assert list(
        zip(*make_token_counter(spark).token_spans(text), strict=True)
    ) == offsets(text)
