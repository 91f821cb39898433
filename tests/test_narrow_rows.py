"""Tests that string packing and parent counts, which reduce shuffle row size, preserve all values."""

import pytest

from shelfcast.operators import references
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.packed_text import pack_strings, apply_on_packed

# Synthetic test data: a UUID and a hex digest, near misses of both, and invalid UTF-8 bytes.
UUID = b"0a1b2c3d-0000-4e5f-8a9b-00c0ffee0000"
DIGEST = b"0a1b2c3d00004e5f8a9b00c0ffee0000"
TEXTS = [
    *(
        text
        for id_ in (UUID, DIGEST)
        for text in (id_, id_.upper(), id_ + b"\n", id_[:-1] + b"\n", id_[:-1] + b"g")
    ),
    *(
        text
        for id_ in (UUID, DIGEST)
        for text in (id_[:-2] + "é".encode(), id_[:-1] + b"\xff", b"-" + id_[1:])
    ),
    *(
        DIGEST + b"----",
        b"-" * 36,
        b"\x01" + bytes.fromhex(DIGEST.decode()),
        b"",
        b"\x00",
        None,
    ),
]


def test_string_packing_round_trips_without_collisions(spark):
    strings_df = create_literal_df(spark, zip(TEXTS), "raw binary").selectExpr(
        "raw", "string(raw) AS `the.text`"
    )
    packed = dict(pack_strings(strings_df).collect())
    shuffled_df = apply_on_packed(strings_df, lambda df: df.repartition(2))

    assert len(set(packed.values())) == len(TEXTS)
    assert (len(packed[UUID]), len(packed[DIGEST]), packed[None]) == (17, 17, None)
    assert shuffled_df.dtypes == strings_df.dtypes
    assert dict(shuffled_df.selectExpr("raw", "binary(`the.text`)").collect()) == {
        text: text for text in TEXTS
    }


@pytest.mark.parametrize(("threshold", "max_keys"), [("10MB", 9), ("-1", 9), ("-1", 0)])
def test_parent_count_handles_missing_duplicate_and_null_keys(
    spark, configure, monkeypatch, threshold, max_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(references, "MAX_BROADCAST_KEYS", max_keys)
    child_df = create_literal_df(
        spark, enumerate(["one", "one", "two", "none", None]), "id int, k string"
    )
    parent_df = create_literal_df(
        spark, zip(["one", "two", "two", "childless", None]), "k string"
    )

    counts_df = references.with_parent_count(child_df, parent_df, "k", "n")
    assert [row.n for row in counts_df.orderBy("id").collect()] == [1, 1, 2, 0, 0]
