"""Exact Jaccard self-join on word shingles, and the near-duplicate groups it produces.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a PartEnum signature are grouped into neighbourhoods, each around a leader.
   Every similar pair falls in some neighbourhood. Only these documents' shingles are ever stored or shuffled.
3. Each candidate is compared with its leader, which resolves a group of close duplicates in linear time.
4. Members that are still unconnected within a neighbourhood are compared in tiles of bounded size. Dense
   neighbourhoods, such as pages built from one template, first get finer-grained signatures; see `crowds`.

Shingles are compared as 64-bit hashes. Null or blank texts have an empty shingle set and match nothing. Rows
with a null `doc_id` also match nothing. Long texts are not truncated. Rows that share a `doc_id` are treated
as one document, which can match on any of its texts. The threshold is inclusive. Empty input gives an empty
result. Other columns are passed through without being read, so their names cannot collide.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.crowds import find_candidate_pairs, build_dense_group_postings
from shelfcast.llm.layout import (
    TILE_COLUMNS,
    materialize_and_clean_shuffles,
    stored,
    persist_uncompressed,
    split_tile,
    replicate_to_tiles,
)
from shelfcast.llm.partenum import PartEnum
from shelfcast.llm.texts import (
    split_batches,
    vectorize_text_fn,
    map_text_batches,
    sanitized_text_column,
    hash_ngrams,
    hash_words,
)
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.merging import select_matching_rows, anti_join_null_safe
from shelfcast.sources.scratch import materialize

# Approximate block size in documents or shingles, whichever limit is reached first. A tile has two blocks.
BLOCK_DOCUMENTS = 1_500
BLOCK_SHINGLES = 600_000
# A neighbourhood with more unresolved (`open`) members than this is treated as a dense group.
CROWD_MEMBERS = 1_000
_MATRIX_CELLS = 3_000_000
_SALTS = 1_000_003
_LINK = "a long, b long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`."""

    words: int = 5
    threshold: float = 0.8

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct shingle hashes, ignoring ASCII case. A text with too few words is one shingle."""
        word_hashes = hash_words(text.encode().lower())
        return np.unique(
            hash_ngrams(word_hashes, max(min(self.words, len(word_hashes)), 1)),
            return_counts=True,
        )[0]

    def reached(self, common, union):
        """Check `common / union` against the threshold, for arrays or columns. Integer arithmetic keeps it exact."""
        return common * self.fraction.denominator >= union * self.fraction.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the connected component's smallest doc_id) for each input row."""
    exact_duplicates = find_exact_duplicates(docs, similarity)
    members, shingle_sets = _generate_candidates(docs, exact_duplicates, similarity)
    leader_edges = _link_to_leaders(members, shingle_sets, similarity)

    def find_tile_components(tile: pa.Table) -> pa.Table:
        a, b, _ = _links_in_tile(tile, similarity)
        return pa.table(list(find_local_roots(a, b)), ["a", "b"])

    tiles, dense_edges = _plan_comparisons(
        _find_unresolved_members(members, leader_edges), shingle_sets, similarity
    )
    edges = tiles.applyInArrow(find_tile_components, "a long, b long").union(
        dense_edges.select("a", "b")
    )
    edges = edges.union(leader_edges).union(exact_duplicates.drop("n_shingles"))
    with_components = exact_duplicates.join(
        connected_components(edges), F.expr("doc_id = id"), "left"
    )
    return with_components.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group, the one with the smallest doc_id. Rows with a null doc_id are all kept."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "component_id").count()
    duplicate_ids = persist_uncompressed(
        id_counts.filter("doc_id <> component_id OR count > 1")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("document")
    )
    deduplicated = anti_join_null_safe(keyed_docs, duplicate_ids, ["doc_id"])
    repeated_ids = duplicate_ids.filter("doc_id = component_id")
    if not repeated_ids.isEmpty():
        first_doc = F.min_by("document", F.struct("document.text")).alias("document")
        deduplicated = deduplicated.union(
            select_matching_rows(keyed_docs, repeated_ids, ["doc_id"])
            .groupBy("doc_id")
            .agg(first_doc)
        )
    return deduplicated.select("document.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair (a < b, jaccard) among the representatives from `find_exact_duplicates`.

    The number of pairs is quadratic in group size; `find_near_duplicate_groups` avoids enumerating them.
    """
    members, shingle_sets = _generate_candidates(
        docs, find_exact_duplicates(docs, similarity), similarity
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        a, b, jaccard = _links_in_tile(tile, similarity)
        return pa.table(
            {"a": np.minimum(a, b), "b": np.maximum(a, b), "jaccard": jaccard}
        )

    tiles, dense_edges = _plan_comparisons(
        members.select("centre", "id", F.lit(True).alias("open")),
        shingle_sets,
        similarity,
    )
    return tiles.applyInArrow(find_tile_pairs, _LINK).union(dense_edges).distinct()


def find_exact_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, representative) for each input row.

    The representative is the smallest doc_id with the same shingle set, or null if the set is empty.
    """

    def hash_shingle_set(text: str) -> tuple[int, bytes]:
        shingles = similarity.shingles(text)
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    digests = materialize(
        map_text_batches(
            texts,
            vectorize_text_fn(hash_shingle_set),
            "n_shingles long, digest binary",
            ["doc_id"],
        )
    )
    representatives = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"))
    )
    return materialize(
        digests.join(materialize(representatives), "digest", "left").drop("digest")
    )


def _generate_candidates(
    docs: DataFrame, exact_duplicates: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbourhood members (centre, id, leader) and their shingle sets (id, shingles)."""
    representative_flags = exact_duplicates.groupBy(F.col("doc_id").alias("id")).agg(
        F.expr("bool_or(doc_id <=> representative) AS stands")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    representatives = anti_join_null_safe(
        texts, persist_uncompressed(representative_flags.filter("NOT stands")), ["id"]
    )
    members = stored(
        _build_neighbourhoods(
            _keep_rarest_signatures(
                _find_shared_signatures(representatives, similarity)
            )
        ),
        "neighbourhoods",
    )

    candidate_texts = select_matching_rows(
        texts, members.select("id").distinct(), ["id"]
    )
    shingle_fn = vectorize_text_fn(
        lambda text: (similarity.shingles(text).view(np.int64),)
    )
    return members, materialize_and_clean_shuffles(
        map_text_batches(
            candidate_texts.distinct(), shingle_fn, "shingles array<long>", ["id"]
        )
    )


def _find_shared_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (id, band, spare, signature) for signatures that occur at least twice.

    A set is kept in a band only if it has more than `spare` such signatures.
    """
    scheme = PartEnum(similarity.fraction)

    def compute_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature_rows = [
                (id_, band, signatures)
                for chunk in split_batches([batch])
                for id_, text in zip(
                    chunk["id"].to_pylist(), chunk["text"].to_pylist(), strict=True
                )
                for band, signatures in scheme.sign(similarity.shingles(text))
            ]
            if signature_rows:
                yield _to_postings_batch(*zip(*signature_rows, strict=True))

    # Salts depend on batch contents, so sort to keep them deterministic across task retries.
    sorted_texts = texts.select("id", sanitized_text_column()).sortWithinPartitions(
        "id", "text"
    )
    postings = sorted_texts.mapInArrow(
        compute_postings, "salt int, band byte, id long, key long"
    )
    with_counts = postings.withColumn(
        "holders", F.count("*").over(Window.partitionBy("key"))
    )
    shared_postings = with_counts.filter("salt IS NOT NULL OR holders > 1")
    signature_sets = shared_postings.groupBy("id", "band").agg(
        F.expr("collect_set(key ^ nvl(salt, 0)) AS signatures")
    )
    spare_count = F.lit([scheme.spare(band) for band in range(1, 32)])[
        F.col("band") - 1
    ]
    candidates = materialize_and_clean_shuffles(
        signature_sets.withColumn("spare", spare_count).filter(
            "size(signatures) > spare"
        )
    )
    return candidates.select(
        "id", "band", "spare", F.explode("signatures").alias("signature")
    )


def _to_postings_batch(ids: tuple, bands: tuple, signatures: tuple) -> pa.RecordBatch:
    """Flatten one batch's signatures into rows, salting the key so that frequent signatures do not cause skew.

    Only signatures that repeat within the batch get a salt, since they are already known to be shared. The first
    occurrence gets salt 0, so it still matches unsalted rows from other batches. The rest spread across partitions.
    """
    lengths = [len(values) for values in signatures]
    flat_ids = np.repeat(ids, lengths)
    flat_signatures = np.concatenate(signatures).view(np.int64)
    order = np.argsort(flat_signatures, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(flat_signatures[order]) == 0)
    salt = np.full(len(flat_signatures), -1, np.int32)
    salt[order[repeat_indices]] = 0
    salt[order[repeat_indices + 1]] = 1 + flat_ids[order[repeat_indices + 1]] % _SALTS
    columns = [
        pa.array(salt, mask=salt < 0),
        np.repeat(np.int8(bands), lengths),
        flat_ids,
        flat_signatures ^ salt.clip(0),
    ]
    return pa.record_batch(columns, ["salt", "band", "id", "key"])


def _keep_rarest_signatures(postings: DataFrame) -> DataFrame:
    """Return (signature, id, rank), dropping each set's most frequent signatures, which are mostly boilerplate.

    The set whose signatures are most widely shared gets the lowest rank, as it is most likely the group's original.
    """
    frequencies = materialize(postings.groupBy("signature").count().filter("count > 2"))
    # Most signatures belong to a single pair. Defaulting their count to 2 still gives a consistent global order.
    with_counts = postings.join(frequencies, "signature", "left").fillna(2, "count")
    sorted_signatures = with_counts.groupBy("id", "band", "spare").agg(
        F.expr("sort_array(collect_list(struct(count, signature))) AS ordered")
    )
    rarest = sorted_signatures.selectExpr(
        "id", "slice(ordered, 1, size(ordered) - spare) AS kept"
    )
    total_frequency = F.expr(
        "aggregate(kept.count, 0L, (total, count) -> total + count)"
    )
    ranked = rarest.select(
        "id",
        "kept.signature",
        F.struct((-total_frequency).alias("rarity"), "id").alias("rank"),
    )
    return materialize(ranked).withColumn("signature", F.explode("signature"))


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return (centre, id, leader) such that all sets with a given signature share a centre.

    A signature's pivot is the best-ranked set that has it, and a set's leader is its best-ranked pivot. Each
    signature is assigned to its pivot's leader. This merges the many overlapping buckets of a near-duplicate
    group without chaining transitively across the corpus.
    """
    buckets = postings.groupBy("signature").agg(
        F.min("rank").alias("pivot"), F.count("*").alias("holders")
    )
    pivots = materialize(buckets.filter("holders > 1").drop("holders"))
    doc_pivots = materialize(
        postings.select("id", "signature")
        .join(pivots, "signature")
        .select("id", "pivot")
        .distinct()
    )
    leaders = materialize(
        doc_pivots.groupBy("id").agg(F.min("pivot")["id"].alias("leader"))
    )
    with_centres = doc_pivots.selectExpr("id", "pivot.id AS pivot").join(
        leaders.toDF("pivot", "centre"), "pivot"
    )
    return with_centres.select("centre", "id").distinct().join(leaders, "id")


def _link_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (id, leader) for documents that match their leader."""
    pairs = (
        members.filter("id <> leader").selectExpr("id AS a", "leader AS b").distinct()
    )
    return materialize_and_clean_shuffles(
        _verify_pairs(pairs, shingle_sets, similarity).selectExpr(
            "a AS id", "b AS leader"
        )
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (a, b, jaccard) for the candidate pairs that meet the similarity threshold."""
    with_shingles = pairs.join(shingle_sets.toDF("a", "ours"), "a").join(
        shingle_sets.toDF("b", "theirs"), "b"
    )
    intersection = "bigint(size(array_intersect(ours, theirs))) AS common"
    with_sizes = with_shingles.selectExpr(
        "a", "b", intersection, "bigint(size(ours)) + size(theirs) AS total"
    )
    intersection = F.col("common")
    union = F.col("total") - F.col("common")
    return with_sizes.filter(similarity.reached(intersection, union)).select(
        "a", "b", (intersection / union).alias("jaccard")
    )


def _find_unresolved_members(members: DataFrame, settled: DataFrame) -> DataFrame:
    """Return (centre, id, open) for neighbourhoods that are not yet connected.

    `settled` holds the verified (id, leader) edges. Members outside the largest component are marked `open`.
    """
    components = members.join(settled.toDF("id", "part"), "id", "left").selectExpr(
        "centre", "id", "nvl(part, id) AS part"
    )
    sizes = components.groupBy("centre", "part").count()
    largest = sizes.groupBy("centre").agg(
        F.expr("max(struct(count, part)).part AS main"), F.expr("count(*) AS parts")
    )
    disconnected = materialize(largest.filter("parts > 1"))
    return materialize(
        components.join(disconnected, "centre").selectExpr(
            "centre", "id", "part <> main AS open"
        )
    )


def _filter_linkable_sets(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets that share enough shingles with all other sets combined to possibly meet the threshold."""
    keyed_sets = shingle_sets.withColumn("set", F.xxhash64("id", "shingles"))
    shingles = keyed_sets.select("set", F.explode("shingles").alias("shingle"))
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set").alias("set")
    )
    unshared_counts = shingle_frequencies.filter("holders = 1").groupBy("set").count()
    set_size = F.size("shingles").cast("long")
    can_match = similarity.reached(set_size - F.zeroifnull("count"), set_size)
    return materialize_and_clean_shuffles(
        keyed_sets.join(unshared_counts, "set", "left")
        .filter(can_match)
        .select("id", "shingles")
    )


def _plan_comparisons(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> tuple[GroupedData, DataFrame]:
    """Return the tiles still to be compared, and the matching pairs from dense groups that need no tiling."""
    shingle_sets = _filter_linkable_sets(
        select_matching_rows(shingle_sets, members, ["id"]), similarity
    )
    dense_groups = materialize(
        members.filter("open")
        .groupBy("centre")
        .count()
        .filter(F.col("count") > CROWD_MEMBERS)
    )
    if dense_groups.isEmpty():
        return _group_into_tiles(members, shingle_sets), create_literal_df(
            shingle_sets.sparkSession, [], _LINK
        )
    dense_members = materialize(
        members.join(dense_groups, "centre", "left_semi").join(shingle_sets, "id")
    )
    resolved_groups, postings = build_dense_group_postings(
        dense_members, similarity.fraction
    )
    dense_edges = _verify_pairs(
        find_candidate_pairs(postings, similarity.fraction), shingle_sets, similarity
    )
    return (
        _group_into_tiles(
            materialize(members.join(resolved_groups, "centre", "left_anti")),
            shingle_sets,
        ),
        dense_edges,
    )


def _group_into_tiles(members: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    """Group members into tiles so that each `open` member is paired with every other member of its neighbourhood."""
    load = F.greatest(F.size("shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS))
    with_load = members.join(shingle_sets.select("id", load.alias("load")), "id")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    block_counts = with_load.groupBy("centre").agg(
        count_blocks(F.col("open")).alias("n_open"),
        count_blocks(~F.col("open")).alias("n_settled"),
        F.count("*").alias("members"),
    )
    with_block_counts = with_load.join(
        materialize(block_counts.filter("n_open > 0 AND members > 1")), "centre"
    )
    block = F.expr(
        "if(open, pmod(xxhash64(id), n_open), n_open + pmod(xxhash64(id), n_settled))"
    )
    tiles = replicate_to_tiles(
        with_block_counts, block, partners=F.expr("n_open + if(open, n_settled, 0)")
    )
    return (
        tiles.select("centre", *TILE_COLUMNS, "block", "id")
        .join(shingle_sets, "id")
        .groupBy("centre", *TILE_COLUMNS)
    )


def _links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left ids, right ids and Jaccard similarities of the matching pairs between a tile's blocks."""
    left, right, pair_mask = split_tile(tile)
    intersection = _intersection_sizes(left["shingles"], right["shingles"])
    sizes = (
        pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
    )
    union = np.add.outer(*sizes) - intersection
    a, b = np.nonzero(pair_mask & similarity.reached(intersection, union))
    return (
        left["id"].to_numpy()[a],
        right["id"].to_numpy()[b],
        intersection[a, b] / union[a, b],
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of every left set with every right set by multiplying incidence matrices."""
    elements = [pc.list_flatten(sets) for sets in (left, right)]
    distinct_left = pc.unique(elements[0])
    shared = distinct_left.filter(pc.is_in(distinct_left, elements[1]))
    sparse_entries = [
        (
            len(sets),
            pc.list_parent_indices(sets).to_numpy(),
            pc.index_in(values, shared).fill_null(-1).to_numpy(),
        )
        for sets, values in zip((left, right), elements, strict=True)
    ]
    chunk_width = _MATRIX_CELLS // max(len(left), len(right))

    def build_incidence_matrix(
        n_sets: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, min(chunk_width, len(shared) - start)), np.float32)
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), chunk_width):
        sizes += (
            build_incidence_matrix(*sparse_entries[0], start)
            @ build_incidence_matrix(*sparse_entries[1], start).T
        ).astype(np.int32)
    return sizes
