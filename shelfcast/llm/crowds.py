"""Recompute signatures for dense groups, to avoid all-pairs comparison of pages that share a template.

Such pages share most of their shingles, and therefore their regular signatures. This module assigns them PartEnum
signatures whose coverage of a set grows with the group size. Shingles common to all members contribute equally
to every member's signatures, so only the uncommon ones determine collisions. Similar sets still always collide.

A pair that shares a signature must also pass two exact filters before its sets are fetched: a size filter and a
parity sketch filter. The Hamming distance of two sketches is a lower bound on the sets' symmetric difference.
A group is left unchanged if its members are so similar that new signatures would save few comparisons.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.partenum import select_widest_scheme
from shelfcast.llm.texts import splitmix64
from shelfcast.sources.scratch import materialize

# New signatures are used only if at most this fraction of a group's pairs remain as candidates.
MAX_SHARE_LEFT = 0.25
# Cap on a member's signatures per allowed difference, which otherwise grow with the square root of the group size.
MAX_EFFORT = 100
_SKETCH = ("sketch_0", "sketch_1")
_POSTINGS_AT_ONCE = 200_000


def build_dense_group_postings(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the dense groups that new signatures prune effectively, and their postings with shared signatures.

    `members` has columns (centre, id, open, shingles). Each returned group is (centre, pairs), where `pairs`
    counts candidate pairs once per shared signature.
    """
    postings = materialize(
        _build_postings(_assign_size_bands(members, threshold), threshold)
    )
    pair_count = F.expr(
        "count_if(open) * (count(*) - (count_if(open) + 1) / 2) AS pairs"
    )
    buckets = materialize(
        postings.groupBy("centre", "signature").agg(pair_count).filter("pairs > 0")
    )
    baseline_counts = (
        members.groupBy("centre").agg(pair_count).toDF("centre", "all_pairs")
    )
    group_counts = baseline_counts.join(
        buckets.groupBy("centre").agg(F.sum("pairs").alias("pairs")), "centre", "left"
    ).fillna(0)
    resolved_groups = materialize(
        group_counts.filter(F.col("pairs") <= MAX_SHARE_LEFT * F.col("all_pairs")).drop(
            "all_pairs"
        )
    )
    shared_buckets = buckets.join(resolved_groups, "centre", "left_semi")
    return resolved_groups, materialize(
        postings.join(shared_buckets, ["centre", "signature"], "left_semi")
    )


def find_candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ID pairs (a < b), at least one `open`, that share a signature and pass the size and sketch filters."""
    hamming_distance = " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in _SKETCH)
    min_diff = f"greatest(abs(x.size - y.size), {hamming_distance})"
    total_size = "(x.size + y.size)"
    numerator, denominator = threshold.as_integer_ratio()
    may_match = f"({total_size} - {min_diff}) * {denominator} >= ({total_size} + {min_diff}) * {numerator}"
    join_condition = F.expr(
        f"x.centre = y.centre AND x.signature = y.signature AND (x.id < y.id OR NOT y.open) AND {may_match}"
    )
    pairs = postings.filter("open").alias("x").join(postings.alias("y"), join_condition)
    return pairs.selectExpr(
        "least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b"
    ).distinct()


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each member to its own narrow size band and to the next one, which may contain larger matches."""
    band = F.ceil(F.log(F.size("shingles")) / math.log(1.001 / threshold))
    band_stats = members.groupBy("centre", band.alias("band")).agg(
        F.max(F.size("shingles")).alias("largest"), F.count("*").alias("crowd")
    )
    return members.withColumn("band", F.explode(F.array(band, band + 1))).join(
        materialize(band_stats), ["centre", "band"]
    )


def _build_postings(banded_df: DataFrame, threshold: Fraction) -> DataFrame:
    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=256)
        def get_scheme(max_set_size: int, group_size: int) -> tuple:
            max_diff = int(2 * max_set_size * (1 - threshold) / (1 + threshold))
            return (
                select_widest_scheme(
                    threshold,
                    max_diff,
                    effort=min(math.isqrt(group_size) // 4, MAX_EFFORT),
                ),
                max_diff,
            )

        for batch in batches:
            buffer, n_buffered = [], 0
            band_stats = zip(
                *(batch[name].to_pylist() for name in ("band", "largest", "crowd")),
                strict=True,
            )
            for row_index, (band, max_set_size, group_size) in enumerate(band_stats):
                elements = (
                    batch["shingles"][row_index].values.to_numpy().view(np.uint64)
                )
                scheme, max_diff = get_scheme(max_set_size, group_size)
                signatures = scheme.sign_fully(elements, band, max_diff)
                buffer.append(
                    (
                        row_index,
                        signatures.view(np.int64),
                        len(elements),
                        *_parity_sketch(elements),
                    )
                )
                n_buffered += len(signatures)
                if n_buffered >= _POSTINGS_AT_ONCE or row_index == len(batch) - 1:
                    yield _to_postings_batch(batch, *zip(*buffer, strict=True))
                    buffer, n_buffered = [], 0

    numeric_fields = ", ".join(
        f"{name} long" for name in ("signature", "size", *_SKETCH)
    )
    return banded_df.mapInArrow(
        compute_signatures, f"centre long, id long, open boolean, {numeric_fields}"
    )


def _parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Build a bit sketch in which each element toggles the one bit it hashes to."""
    n_bits = 64 * len(_SKETCH)
    flip_counts = np.bincount(
        (splitmix64(~elements) % n_bits).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def _to_postings_batch(
    members: pa.RecordBatch, row_indices: tuple, signatures: tuple, *figures: tuple
) -> pa.RecordBatch:
    lengths = [*map(len, signatures)]
    repeated_members = members.select(["centre", "id", "open"]).take(
        np.repeat(row_indices, lengths)
    )
    columns = [
        *repeated_members.columns,
        np.concatenate(signatures),
        *(np.repeat(values, lengths) for values in figures),
    ]
    return pa.record_batch(
        columns, [*repeated_members.column_names, "signature", "size", *_SKETCH]
    )
