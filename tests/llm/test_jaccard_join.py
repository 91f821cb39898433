"""Tests for PartEnum signatures and for the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import crowds, jaccard_join
from shelfcast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shelfcast.llm.partenum import PartEnum, select_widest_scheme
from shelfcast.operators.frames import create_literal_df
from tests.llm import corpora


@settings(max_examples=600, deadline=None)
@given(
    threshold=st.sampled_from(
        [Fraction(3, 10), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
    subsets=st.sampled_from([(1, 0), (2, 1), (3, 1), (4, 1), (5, 2)]),
    common=st.integers(1, 300),
    share=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(
    threshold, subsets, common, share, seed
):
    union_size = int(common / threshold)
    elements = np.random.default_rng(seed).integers(
        2**64, size=union_size, dtype=np.uint64
    )
    n_left_only = round(share * (union_size - common))
    scheme = PartEnum(threshold, *subsets)
    left = {
        band: set(signatures)
        for band, signatures in scheme.sign(elements[: n_left_only + common])
    }
    right = scheme.sign(elements[n_left_only:])
    assert any(
        len(left.get(band, set()) & set(signatures)) > scheme.spare(band)
        for band, signatures in right
    )


def test_unrelated_sets_have_distinct_signatures_and_fewer_signatures_than_elements():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(4, 5))
    sets = [rng.integers(2**64, size=size, dtype=np.uint64) for size in range(50, 600)]
    signatures = np.concatenate(
        [
            band_signatures
            for elements in sets
            for _, band_signatures in scheme.sign(elements)
        ]
    )
    assert len(set(signatures)) == len(signatures) < 0.7 * sum(map(len, sets))


def make_corpus() -> list[str | None]:
    """Build texts with near-threshold pairs, a chain, a dense group, exact duplicates and a shared passage."""
    rng = random.Random(5)
    originals = [
        corpora.prose(rng, rng.choice([6, 15, 33, 64, 130, 260])) for _ in range(60)
    ]
    passage = corpora.prose(rng, 90)
    dense_group_original = corpora.prose(rng, 150)
    chain = [corpora.prose(rng, 200)]
    for _ in range(12):
        chain.append(corpora.make_near_duplicate(rng, chain[-1], 2))
    numbers = [str(n) for n in range(14)]
    texts = [
        *originals,
        *(
            corpora.make_near_duplicate(rng, text, rng.randrange(1, 5))
            for text in originals
        ),
        *(
            corpora.make_near_duplicate(rng, dense_group_original, rng.randrange(1, 5))
            for _ in range(120)
        ),
        *(passage + " " + corpora.prose(rng, rng.randrange(1, 40)) for _ in range(60)),
        *[originals[0], originals[0].upper(), originals[0].replace(" ", "\t\n")] * 10,
        *(" ".join(numbers[:length]) for length in range(6, 15)),
        *chain,
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


def brute_force_jaccard(
    texts: list, similarity: SimilarityConfig
) -> tuple[list[set], dict]:
    def extract_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    sets = [
        extract_shingles(corpora.words(corpora.ascii_lower(text))) for text in texts
    ]
    overlapping = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in overlapping
    }
    return sets, {
        pair: float(value)
        for pair, value in jaccard.items()
        if value >= Fraction(str(similarity.threshold))
    }


@pytest.mark.parametrize(
    ("similarity", "block_documents"),
    [(SimilarityConfig(3, 0.9), 1_500), (SimilarityConfig(5, 0.8), 12)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, block_documents):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block_documents)
    sets, similar_pairs = brute_force_jaccard(make_corpus(), similarity)
    component_ids = corpora.reference_components(range(len(sets)), similar_pairs)
    actual = find_near_duplicate_groups(
        corpora.documents(spark, make_corpus()), similarity
    )

    assert similarity.threshold in similar_pairs.values()
    assert sorted(actual.collect()) == [
        (n, len(sets[n]), component_ids[n]) for n in component_ids
    ]


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 2_000)
    sets, similar_pairs = brute_force_jaccard(make_corpus(), SimilarityConfig())
    canonical_ids = {sets.index(shingles) for shingles in sets}
    actual = find_similar_pairs(corpora.documents(spark, make_corpus())).collect()
    assert sorted(actual) == [
        (a, b, jaccard)
        for (a, b), jaccard in similar_pairs.items()
        if {a, b} <= canonical_ids
    ]


def test_dense_group_is_resolved_via_its_original_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_links_in_tile", None)
    rng = random.Random(7)
    original = corpora.prose(rng, 150)
    texts = [
        *(corpora.make_near_duplicate(rng, original, 2) for _ in range(1_500)),
        *[original] * 1_500,
    ]
    actual = find_near_duplicate_groups(
        corpora.documents(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert actual.groupBy("component_id").count().collect() == [(0, 3_000)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(6)
    long_text = corpora.prose(rng, corpora.LONG_TEXT_WORDS)
    shared_prefix_text = long_text[: len(long_text) // 2] + corpora.prose(
        rng, corpora.LONG_TEXT_WORDS // 2
    )
    records = [
        (-5, long_text),
        (2**62, corpora.make_near_duplicate(rng, long_text, 300)),
        (3, shared_prefix_text),
    ]
    records += (
        [(4, "a b")] * 3
        + [(5, "A B")] * 2
        + [(6, None), (7, None), (8, ""), (None, "a b"), (None, "a b")]
    )
    deduplicated = drop_near_duplicates(
        create_literal_df(spark, records, "doc_id long, text string")
    ).collect()

    assert Counter(row.doc_id for row in deduplicated) == {
        -5: 1,
        3: 1,
        4: 1,
        6: 1,
        7: 1,
        8: 1,
        None: 2,
    }
    assert set(deduplicated) <= set(records)


@settings(max_examples=200, deadline=None)
@given(
    differences=st.integers(0, 60),
    effort=st.integers(0, crowds.MAX_EFFORT),
    seed=st.integers(0, 2**32),
)
def test_dense_group_signatures_overlap_at_max_distance_for_any_effort(
    differences, effort, seed
):
    elements = np.random.default_rng(seed).integers(2**64, size=100, dtype=np.uint64)
    scheme = select_widest_scheme(Fraction(4, 5), differences, effort)
    full_signatures, subset_signatures = (
        scheme.sign_fully(side, 1, differences)
        for side in (elements, elements[differences:])
    )
    assert set(full_signatures) & set(subset_signatures) and len(
        full_signatures
    ) <= max(effort, 1) * (differences + 1)


def make_templated_pages(count: int, n_choices: int) -> list[str]:
    """Generate pages from a 100-word template with eight slots, each filled with one of `n_choices` words."""
    rng = random.Random(8)
    template = corpora.words(corpora.prose(rng, 100))
    return [
        " ".join(
            f"slot{rng.randrange(n_choices)}" if i % 12 == 6 else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("similarity", "share_left"),
    [(SimilarityConfig(3, 0.9), 10**6), (SimilarityConfig(5, 0.8), 1)],
)
def test_recomputing_dense_group_signatures_preserves_all_matches(
    spark, monkeypatch, similarity, share_left
):
    monkeypatch.setattr(jaccard_join, "CROWD_MEMBERS", 5)
    monkeypatch.setattr(crowds, "MAX_SHARE_LEFT", share_left)
    texts = [
        *make_corpus(),
        *(
            page[: len(page) - n % 4 * 15]
            for n, page in enumerate(make_templated_pages(500, 4))
        ),
    ]
    sets, similar_pairs = brute_force_jaccard(texts, similarity)
    docs = corpora.documents(spark, texts)
    component_ids = corpora.reference_components(range(len(sets)), similar_pairs)

    if similarity.words == 3:
        assert sorted(
            find_near_duplicate_groups(docs, similarity).drop("n_shingles").collect()
        ) == list(component_ids.items())
    else:
        canonical_ids = {sets.index(shingles) for shingles in sets}
        expected = [
            (a, b, jaccard)
            for (a, b), jaccard in similar_pairs.items()
            if {a, b} <= canonical_ids
        ]
        assert sorted(find_similar_pairs(docs, similarity).collect()) == expected


def test_candidate_pairs_for_templated_pages_grow_subquadratically(spark):
    similarity = SimilarityConfig(3, 0.9)

    def count_candidate_pairs(count: int) -> float:
        sets = (
            similarity.shingles(page).view(np.int64)
            for page in make_templated_pages(count, 200)
        )
        members = create_literal_df(
            spark, enumerate(sets), "id long, shingles array<long>"
        ).repartition(4)
        resolved, _ = crowds.build_dense_group_postings(
            members.selectExpr("*", "0L AS centre", "true AS open"), similarity.fraction
        )
        return resolved.first().pairs

    small, medium, large = map(count_candidate_pairs, (1_500, 4_500, 13_500))
    assert max(medium / small, large / medium) < 3**1.4
    assert large < 0.01 * 13_500**2 / 2
