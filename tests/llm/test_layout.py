"""Tests for the distributed helpers: text batching, prefix sums, connected components and materialization."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import texts
from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.layout import materialize_and_clean_shuffles, with_prefix_sums
from shelfcast.operators.frames import create_literal_df
from tests.llm import corpora
from tests.test_task_retries import N_ROWS, make_ids_with_task_failures


def test_split_batches_keeps_each_text_intact(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 10)
    input_texts = ["", "abc", "x" * 35, "", "defg", "hijklmn", "o"]
    batch = pa.record_batch({"text": input_texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in texts.split_batches([batch, batch[:0]])
    ]

    assert [text for chunk in chunks for text in chunk] == input_texts
    assert all(chunk and len("".join(chunk[1:])) <= 10 for chunk in chunks)


def test_map_text_batches_handles_invalid_utf8_and_column_name_collisions(spark):
    # Synthetic text that deliberately contains invalid UTF-8.
    docs = spark.sql(
        "SELECT CAST(X'61FF62' AS string) AS text, 'old' AS Seen, 7 AS `a.b`"
    )
    result_df = texts.map_text_batches(
        docs,
        texts.vectorize_text_fn(lambda text: (text,)),
        "seen string",
        ["Seen", "a.b"],
    )
    assert result_df.first().asDict() == {"a.b": 7, "seen": "a�b"}


def test_prefix_sums_span_partitions_despite_task_failures(spark):
    prefix_sums = (
        with_prefix_sums(make_ids_with_task_failures(spark), ["id"], before="id")
        .toArrow()
        .sort_by("id")
    )
    assert prefix_sums["before"].to_pylist() == [0, *accumulate(range(N_ROWS - 1))]


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 400)),
        (-3, -4),
        (-4, -3),
    ]
    components_df = connected_components(
        create_literal_df(spark, [*edges, (7, None), (900, 900)], "a long, b long")
    )
    assert dict(components_df.collect()) == corpora.reference_components(
        {node for edge in edges for node in edge}, edges
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_roots_match_reference_components(edges):
    ids, roots = find_local_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots, strict=True)) == corpora.reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_materialized_result_is_readable_after_shuffle_cleanup(spark):
    def list_shuffle_blocks() -> set[str]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return set(
            re.findall(r"shuffle_\w+", disk_manager.getAllBlocks().mkString(" "))
        )

    blocks_before = list_shuffle_blocks()
    counts_df = materialize_and_clean_shuffles(
        spark.range(1_000).groupBy(F.expr("id % 10")).count()
    )
    assert list_shuffle_blocks() <= blocks_before
    assert [count for _, count in counts_df.collect()] == [100] * 10
