"""Near-duplicate detection for embeddings: LSH bucketing, binary-code filtering and exact cosine verification.

1. Identical vectors within a label are deduplicated to one representative with a copy count.
2. Real embeddings of one label share a direction, so the search uses their residuals from the label's centre.
   Random hyperplanes through the centre partition the label into LSH buckets (`cell`) of a few hundred vectors.
   Enough hash tables (`cut`) are used for a pair at the threshold to share a bucket with the configured
   probability, regardless of data size.
3. Only the residuals' binary codes are shuffled to the buckets. A pair is a candidate if its upper confidence bound
   reaches the threshold.
4. Full vectors are fetched only for candidate pairs, which are then verified in double precision.

An oversized bucket is split into tiles, and each tile returns one row per vector, not per pair. No pair below the
threshold is ever linked. A vector has no links if it is null, zero or contains a null or non-finite component, or
if its label or `vec_id` is null. Vectors of different dimensions are never linked. Rows with the same `vec_id` count
once, using a deterministic choice among their valid vectors. The threshold is inclusive. Empty input gives an
empty result. No other column is read, so extra columns cannot cause name collisions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.binary_codes import (
    CODE_COLUMNS,
    Quantizer,
    error_scales,
    estimate_cosines,
)
from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.layout import TILE_COLUMNS, stored, split_tile, replicate_to_tiles
from shelfcast.operators.merging import prefilter_by_keys
from shelfcast.sources.scratch import materialize

_CELL_KEY = ["space", "cut", "cell"]
_RESIDUAL_CODE_COLUMNS = {**CODE_COLUMNS, "radius": "float"}
_MAX_HYPERPLANES = 62
_VALID_VECTOR_CONDITION = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


@dataclass(frozen=True)
class SearchConfig:
    """Near-duplicate search settings.

    A pair at the threshold is missed with probability at most `miss_rate` + exp(-`confidence`^2 / 2).
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    confidence: float = 5.5
    cell_rows: int = 400
    block_rows: int = 1_500
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def reach(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def cuts(self, radii: np.ndarray, n_planes: int) -> np.ndarray:
        """Return the number of hash tables of `n_planes` hyperplanes needed at each distance from the centre.

        Seen from the centre, a vector's neighbours lie within the angle subtended by a ball of radius `reach` around
        the vector. The centre can only be inside that ball when it is at the origin.
        """
        angles = np.where(
            radii > self.reach,
            np.arcsin(self.reach / radii.clip(self.reach)),
            math.acos(self.threshold),
        )
        miss_prob = 1 - (1 - angles / math.pi) ** n_planes
        return np.ceil(
            math.log(self.miss_rate) / np.log(miss_prob.clip(self.miss_rate**2))
        ).astype(np.int64)


class LabelPartitioner:
    """Partitions one label's vectors into LSH buckets, given the mean and count of its unit vectors."""

    def __init__(self, config: SearchConfig, mean: np.ndarray, n_vectors: int):
        self.search = config
        # A vector close to the centre would need too many hash tables, so keep the centre away from the unit sphere.
        norm = np.linalg.norm(mean)
        max_norm = max(1 - max(1.5 * config.reach, 0.1), 0)
        self.centre = mean * max_norm / norm if norm > max_norm else mean

        mean_sq_radius = 1 - 2 * self.centre @ mean + self.centre @ self.centre
        collision_prob = (
            1
            - math.acos(min(np.sum((mean - self.centre) ** 2) / mean_sq_radius, 1))
            / math.pi
        )
        n_planes = next(
            (
                n
                for n in range(_MAX_HYPERPLANES)
                if n_vectors * collision_prob**n <= config.cell_rows
            ),
            0,
        )
        # For a small or tightly clustered label, LSH would cost more than comparing each pair once.
        self.planes = (
            n_planes
            if config.cuts(np.sqrt([mean_sq_radius]), n_planes)[0]
            * collision_prob**n_planes
            < 1
            else 0
        )

    def offsets(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the direction and norm of each vector's residual from the centre."""
        residuals = unit_vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / radii[:, None], radii

    def cells(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's bucket id in each of the hash tables it needs."""
        directions, radii = self.offsets(unit_vectors)
        n_tables = self.search.cuts(radii, self.planes)
        rng = np.random.default_rng([self.search.seed, 0])
        normals = rng.standard_normal(
            (n_tables.max(), self.planes, unit_vectors.shape[1])
        )
        buckets = np.column_stack(
            [
                (directions @ planes.T > 0) @ (1 << np.arange(self.planes))
                for planes in normals
            ]
        )
        return [row[:n] for row, n in zip(buckets, n_tables, strict=True)]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, label, embedding).

    `n_links` counts the other vectors that are directly linked, and `component_id` is the smallest id in the
    connected component. `kept` is true for the vector with that id.
    """
    vectors = _filter_valid_vectors(embeddings)
    representatives, id_mapping = _group_exact_duplicates(vectors)
    codes = _encode(vectors, representatives, config)
    tiles = _assign_tiles(codes, config)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = _find_candidate_pairs(tile, config)
        ids = np.concatenate(
            [
                left["id"].to_numpy()[pair_mask.any(1)],
                right["id"].to_numpy()[pair_mask.any(0)],
            ]
        )
        return tile.filter(np.isin(tile["id"].to_numpy(), ids)).drop_columns(
            list(_RESIDUAL_CODE_COLUMNS)
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_links(tile, config)

    candidates = materialize(
        tiles.groupBy(*_CELL_KEY, *TILE_COLUMNS).applyInArrow(
            filter_candidates, tiles.drop(*_RESIDUAL_CODE_COLUMNS).schema
        )
    )
    candidate_vectors = candidates.join(
        prefilter_by_keys(codes.drop("space"), candidates, ["id"]), "id"
    )
    tile_links = materialize(
        candidate_vectors.groupBy(*_CELL_KEY, *TILE_COLUMNS).applyInArrow(
            verify_candidates, "id long, root long, links long"
        )
    )

    components = connected_components(tile_links.selectExpr("id AS a", "root AS b"))
    link_counts = materialize(
        tile_links.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    joined = embeddings.select(F.col("vec_id").cast("long")).join(
        id_mapping.join(link_counts, "id", "left"), "vec_id", "left"
    )
    result = joined.selectExpr(
        "vec_id",
        "nvl(links, 0) + nvl(copies - 1, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (id, embedding, identity) for valid vectors.

    `identity` is the exact deduplication key: label, dimension and a 128-bit hash of the vector.
    """
    hashes = (
        F.xxhash64(F.lit(seed), "embedding").alias(f"hash_{seed}") for seed in (1, 2)
    )
    dedup_key = F.struct(
        "label", F.size("embedding").alias("dimension"), *hashes
    ).alias("identity")
    return embeddings.filter(_VALID_VECTOR_CONDITION).select(
        F.col("vec_id").cast("long").alias("id"), "embedding", dedup_key
    )


def _group_exact_duplicates(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group identical vectors, using the smallest id in each group as its representative.

    Return the representatives as (identity, id, copies), and the mapping of all vectors to them as (vec_id, id, copies).
    """
    dedup_keys = materialize(
        vectors.groupBy(F.col("id").alias("vec_id")).agg(
            F.min("identity").alias("identity")
        )
    )
    representatives = materialize(
        dedup_keys.groupBy("identity").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    return representatives, dedup_keys.join(representatives, "identity").drop(
        "identity"
    )


def _encode(
    vectors: DataFrame, representatives: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the representatives with their embeddings, binary codes and LSH buckets.

    Only vectors in the same `space` can be linked. A space is a (label, dimension) group, keyed by its smallest id.
    """
    keyed = representatives.select("*", "identity.label", "identity.dimension")
    spaces = keyed.groupBy("label", "dimension").agg(
        F.min("id").alias("space"), F.count("*").alias("members")
    )
    space_centroids = spaces.filter("members > 1").join(
        _compute_centroids(vectors), ["label", "dimension"]
    )
    joined = keyed.join(vectors.dropDuplicates(["id", "identity"]), ["id", "identity"])
    joined = joined.join(stored(space_centroids, "spaces"), ["label", "dimension"])
    passthrough_cols = ["id", "copies", "space", "embedding"]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = lru_cache(maxsize=4)(
            lambda dimension: Quantizer(dimension, config.seed)
        )
        for batch in batches:
            for space in batch["space"].unique():
                rows = batch.filter(pc.equal(batch["space"], space))
                partitioner = LabelPartitioner(
                    config,
                    rows["mean"][0].values.to_numpy(),
                    rows["members"][0].as_py(),
                )
                unit_vectors = _units(rows["embedding"])
                directions, radii = partitioner.offsets(unit_vectors)
                codes = {
                    **get_quantizer(unit_vectors.shape[1]).encode(directions),
                    "radius": radii.astype(np.float32),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in passthrough_cols}
                    | {"cells": partitioner.cells(unit_vectors), **codes}
                )

    column_types = {
        **dict(joined.select(passthrough_cols).dtypes),
        "cells": "array<long>",
        **_RESIDUAL_CODE_COLUMNS,
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return stored(
        joined.select(*passthrough_cols, "mean", "members").mapInArrow(
            encode_batches, schema
        ),
        "codes",
    )


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    """Return the centroid of the unit vectors in each group as (label, dimension, mean).

    The recall guarantee holds for any centre, so duplicates do not need to be removed first.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["key"].unique():
                rows = batch.filter(pc.equal(batch["key"], key))
                total = _units(rows["embedding"]).sum(axis=0)
                yield pa.record_batch(
                    {"label": rows["label"][:1], "total": [total], "n": [len(rows)]}
                )

    keyed = vectors.selectExpr(
        "identity.label",
        "xxhash64(identity.label, identity.dimension) AS key",
        "embedding",
    )
    partial_sums = keyed.mapInArrow(
        compute_partial_sums,
        f"{keyed.select('label').schema.toDDL()}, total array<double>, n long",
    )
    coordinates = partial_sums.selectExpr(
        "label", "size(total) AS dimension", "n", "posexplode(total) AS (place, total)"
    )
    means = coordinates.groupBy("label", "dimension", "place").agg(
        F.expr("sum(total) / sum(n) AS mean")
    )
    return means.groupBy("label", "dimension").agg(
        F.expr("sort_array(collect_list(struct(place, mean))).mean AS mean")
    )


def _assign_tiles(codes: DataFrame, config: SearchConfig) -> DataFrame:
    bucketed = codes.select(
        "id",
        "space",
        *_RESIDUAL_CODE_COLUMNS,
        F.posexplode("cells").alias("cut", "cell"),
    )
    block_counts = bucketed.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / config.block_rows).alias("blocks")
    )
    with_block_counts = bucketed.join(
        stored(block_counts.filter("blocks > 1"), "crowded-cells"), _CELL_KEY, "left"
    ).fillna(1, "blocks")
    return replicate_to_tiles(
        with_block_counts, F.expr("pmod(xxhash64(id), blocks)"), F.col("blocks")
    ).drop("blocks")


def _find_candidate_pairs(
    tile: pa.Table, config: SearchConfig
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's two blocks and a mask of the pairs that their binary codes cannot rule out."""
    left, right, pair_mask = split_tile(tile)
    if pair_mask.size:
        # Two vectors are linked if the cosine between their residuals is at least `min_cosines`.
        left_radii = left["radius"].to_numpy()[:, None]
        right_radii = right["radius"].to_numpy()
        min_cosines = (left_radii**2 + right_radii**2 - config.reach**2) / (
            2 * left_radii * right_radii
        )
        margins = config.confidence * error_scales(left, right, min_cosines.clip(0, 1))
        pair_mask &= estimate_cosines(left, right) + margins >= min_cosines
    return left, right, pair_mask


def _verify_links(tile: pa.Table, config: SearchConfig) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine and return (id, root, links) for each linked vector.

    `root` is the smallest id in the vector's component within the tile. `links` counts its neighbours, including
    their exact duplicates.
    """
    left, right, pair_mask = _find_candidate_pairs(tile, config)
    # Count each pair only in the first hash table where it shares a bucket.
    table_idx = tile["cut"][0].as_py()
    left_buckets, right_buckets = (
        _to_matrix(pc.list_slice(side["cells"], 0, table_idx + 1))
        for side in (left, right)
    )
    for prev_idx in range(table_idx):
        pair_mask &= np.not_equal.outer(
            left_buckets[:, prev_idx], right_buckets[:, prev_idx]
        )
    row_mask = pair_mask.any(1)
    col_mask = pair_mask.any(0)
    cosines = (
        _units(left["embedding"])[row_mask] @ _units(right["embedding"])[col_mask].T
    )
    pair_mask[np.ix_(row_mask, col_mask)] &= cosines >= config.threshold

    left_idx, right_idx = np.nonzero(pair_mask)
    endpoints = left["id"].to_numpy()[left_idx], right["id"].to_numpy()[right_idx]
    ids, roots = find_local_roots(*endpoints)
    neighbour_copies = np.concatenate(
        [right["copies"].to_numpy()[right_idx], left["copies"].to_numpy()[left_idx]]
    )
    link_counts = np.bincount(
        np.searchsorted(ids, np.concatenate(endpoints)), neighbour_copies
    ).astype(np.int64)
    return pa.table({"id": ids, "root": roots, "links": link_counts})


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _units(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scale first so that squaring extreme components cannot overflow or underflow the norm.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
