"""Tests for binary quantization and for near-duplicate vector search against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.binary_codes import Quantizer, error_scales, estimate_cosines
from shelfcast.llm.embedding_dedup import (
    LabelPartitioner,
    SearchConfig,
    find_near_duplicate_vectors,
)
from shelfcast.operators.frames import create_literal_df
from tests.comparing import by
from tests.llm import corpora

COLUMNS = "vec_id long, label int, embedding array<float>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, anchors: np.ndarray, cosine) -> np.ndarray:
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * anchors).sum(axis=-1, keepdims=True) * anchors
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [-0.3, 0.5, 0.98])
def test_cosine_estimate_is_unbiased_over_rotations(cosine):
    anchor = np.eye(20)[0]
    pair = np.array(
        [anchor, make_vectors_at_cosine(np.random.default_rng(0), anchor, cosine)]
    )
    encoded_pairs = (
        pa.table(Quantizer(20, seed).encode(pair)) for seed in range(1_000)
    )
    estimates = [
        estimate_cosines(codes[:1], codes[1:]).item() for codes in encoded_pairs
    ]
    assert np.mean(estimates) == pytest.approx(
        cosine, abs=4 * np.std(estimates) / len(estimates) ** 0.5
    )


def test_error_bound_prunes_nearly_all_distant_pairs_and_keeps_close_pairs():
    rng = np.random.default_rng(1)
    search = SearchConfig()
    anchors = units(rng.standard_normal((1_000, 64)))
    left, right = (
        pa.table(Quantizer(64, 0).encode(side))
        for side in (anchors, make_vectors_at_cosine(rng, anchors, 0.98))
    )
    is_candidate = (
        estimate_cosines(left, right)
        + search.confidence * error_scales(left, right, 0.98)
        >= 0.98
    )
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() < 1_010


def make_correlated_vectors(
    rng, count: int, mean_cosine: float, dimension: int = 64
) -> np.ndarray:
    noise = units(rng.standard_normal((count, dimension)))
    return units(
        mean_cosine**0.5 * np.eye(dimension)[0] + (1 - mean_cosine) ** 0.5 * noise
    )


@pytest.mark.parametrize("members", [100, 6_400, 10**9])
@pytest.mark.parametrize("mean_cosine", [0, 0.8])
def test_pairs_at_threshold_share_a_cell_at_any_granularity(members, mean_cosine):
    rng = np.random.default_rng(2)
    # The last 100 vectors are as close to the centroid as possible.
    anchors = np.vstack(
        [
            make_correlated_vectors(rng, 2_000, mean_cosine),
            make_correlated_vectors(rng, 100, 1),
        ]
    )
    partitioner = LabelPartitioner(
        SearchConfig(),
        anchors[:2_000].mean(axis=0),
        members // (1 + 99 * (mean_cosine > 0)),
    )
    left, right = (
        partitioner.cells(side)
        for side in (anchors, make_vectors_at_cosine(rng, anchors, 0.98))
    )
    assert all(
        (a[: len(b)] == b[: len(a)]).any() for a, b in zip(left, right, strict=True)
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.5, 0.8])
def test_candidate_pairs_grow_subquadratically(mean_cosine):
    def count_candidate_pairs(count: int) -> int:
        vectors = make_correlated_vectors(np.random.default_rng(4), count, mean_cosine)
        cells = LabelPartitioner(
            SearchConfig(cell_rows=100), vectors.mean(axis=0), count
        ).cells(vectors)
        cell_sizes = Counter(
            cell for vector_cells in cells for cell in enumerate(vector_cells.tolist())
        )
        return sum(size * (size - 1) // 2 for size in cell_sizes.values())

    small, medium, large = map(count_candidate_pairs, (4_000, 16_000, 64_000))
    assert max(medium / small, large / medium) < 4**1.5
    assert large < 0.12 * 64_000**2 / 2


@pytest.mark.parametrize(
    ("search", "mean_cosine"),
    [
        (SearchConfig(), 0),
        (SearchConfig(cell_rows=20, block_rows=50), 0),
        (SearchConfig(cell_rows=9), 0.8),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, search, mean_cosine):
    rng = np.random.default_rng(3)
    anchors = make_correlated_vectors(rng, 200, mean_cosine, dimension=48)
    chain = [anchors[1]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    dense_group = make_vectors_at_cosine(
        rng, np.tile(anchors[0], (200, 1)), rng.uniform(0.975, 0.999, (200, 1))
    )
    near_threshold = make_vectors_at_cosine(
        rng, anchors, rng.uniform(0.975, 0.985, (200, 1))
    )
    vectors = np.vstack(
        [
            anchors,
            near_threshold * 7,
            dense_group,
            np.tile(dense_group[:2], (20, 1)),
            chain,
        ]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 8 == 7).astype(int)

    unit_vectors = units(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = corpora.reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = create_literal_df(
        spark,
        zip(range(len(vectors)), labels.tolist(), vectors.tolist(), strict=True),
        COLUMNS,
    )

    assert by("vec_id", find_near_duplicate_vectors(embeddings, search)) == {
        n: {
            "vec_id": n,
            "n_links": adjacency[n].sum(),
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n in component_ids
    }


def test_invalid_vectors_are_never_matched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    records = [(10 + n, 1, vector) for n, vector in enumerate(invalid_vectors)]
    records += [
        (1, 1, [1.0, 1.0]),
        (1, 1, [1.0, 1.0]),
        (2, 1, [3e38, 3e38]),
        (3, 1, [1e-44, 1e-44]),
    ]
    records += [
        (4, 1, [1.0, 1.0, 0.0]),
        (5, 2, [1.0, 1.0]),
        (6, None, [1.0, 1.0]),
        (7, None, [1.0, 1.0]),
    ]
    actual = find_near_duplicate_vectors(
        create_literal_df(spark, [*records, (None, 1, [1.0, 1.0])], COLUMNS)
    )

    assert actual.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((id_, 0, id_, True) for id_ in (4, 5, 6, 7, *range(10, 22))),
    ]
