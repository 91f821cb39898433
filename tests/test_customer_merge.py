"""Test customer account deduplication by email. All addresses are synthetic."""

import pytest

from shelfcast.jobs import customer_merge
from shelfcast.jobs.customer_merge import merge_customers
from shelfcast.sources.schemas import CHILD_TABLES
from shelfcast.sources.shop import Shop
from tests.comparing import assert_same_rows, by, rows

ACCOUNTS = [
    ("old", "ÉLO@example.test", "2024-01-01"),
    ("tie b", "élo@example.test", "2025-01-01T00:00:00.000001"),
    ("tie a", "Élo@example.test", "2025-01-01T00:00:00.000001"),
    ("spaced", " élo@example.test", "2026-01-01"),
    ("blank 1", "", "2024-01-01"),
    ("blank 2", "", "2025-01-01"),
]


@pytest.mark.parametrize("max_broadcast_moves", [0, customer_merge.MAX_BROADCAST_MOVES])
def test_child_rows_are_remapped_to_last_updated_account(
    make_shop, tmp_path, monkeypatch, max_broadcast_moves
):
    monkeypatch.setattr(customer_merge, "MAX_BROADCAST_MOVES", max_broadcast_moves)
    shop = make_shop(
        customers=[
            {"customer_id": id_, "email": email, "updated_at": ts}
            for id_, email, ts in ACCOUNTS
        ],
        shop_orders=[
            {"customer_id": id_} for id_ in ("old", "tie b", "blank 1", "unknown")
        ],
        marketing_events=[{"customer_id": id_} for id_ in ("old", None)],
    )
    merged = merge_customers(shop, str(tmp_path))

    assert {
        id_: list(row.values())[2:]
        for id_, row in by("customer_id", merged.overview()).items()
    } == {
        "old": ["tie a", False, 3, 0, 0, 0],
        "tie b": ["tie a", False, 3, 0, 0, 0],
        "tie a": ["tie a", True, 3, 2, 1, 0],
        "spaced": ["spaced", True, 1, 0, 0, 0],
        "blank 1": ["blank 1", True, 1, 1, 0, 0],
        "blank 2": ["blank 2", True, 1, 0, 0, 0],
    }
    assert_same_rows(
        rows(merged.shop["shop_orders"]),
        rows(shop["shop_orders"].replace(["old", "tie b"], "tie a")),
    )
    assert {row["customer_id"] for row in rows(merged.shop["marketing_events"])} == {
        "tie a",
        None,
    }
    assert (
        by("customer_id", merged.shop["customers"])["tie a"]["email"]
        == "élo@example.test"
    )


def test_merge_is_idempotent_and_rejects_overwriting_input(
    spark, awkward_dir, tmp_path
):
    first_run = merge_customers(Shop(spark, awkward_dir), str(tmp_path / "once"))
    second_run = merge_customers(first_run.shop, str(tmp_path / "twice"))

    assert (
        not first_run.accounts.filter("NOT kept").isEmpty()
        and second_run.accounts.filter("NOT kept").isEmpty()
    )
    for table in ("customers", *CHILD_TABLES["customers"]):
        assert_same_rows(rows(second_run.shop[table]), rows(first_run.shop[table]))
    with pytest.raises(Exception, match="already exists"):
        merge_customers(first_run.shop, first_run.shop.folder)
