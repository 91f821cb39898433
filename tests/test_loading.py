"""Tests that feed loading is idempotent: batched, interrupted and repeated runs produce the same tables."""

from pyspark.sql import functions as F
from shelfcast.jobs.catch_up import catch_up
from shelfcast.plans.feed import summarize_orders
from shelfcast.queries import quality_sql, warehouse_sql
from shelfcast.sources.shop import Shop
from tests.comparing import assert_matches_sql, by, rows
from tests.shops import make_feed_line, parse_utc_timestamp
from tests.stopping import stopped_at


def test_redelivered_order_adds_new_lines_without_updating_existing_values(
    make_shop, tmp_path
):
    shop = make_shop(
        order_feed=[
            {
                "delivery_id": 1,
                "received_at": "2026-03-16",
                "order_id": "new",
                "total_amount": 99,
                "order_lines": [
                    make_feed_line("a", quantity=9),
                    make_feed_line("b", quantity=2),
                    make_feed_line("b", quantity=9),
                ],
            },
            {
                "delivery_id": 2,
                "received_at": "2026-03-15",
                "order_id": "new",
                "order_lines": [make_feed_line("a")],
                "shipment": {"shipment_id": "s"},
            },
            {
                "delivery_id": 0,
                "received_at": "2026-03-14",
                "order_id": "new",
                "order_lines": [make_feed_line("c"), make_feed_line("d", quantity=0)],
            },
        ]
    )
    store = catch_up(shop, shop["order_feed"], str(tmp_path))

    (order,) = rows(store.orders.read())
    assert (order["delivery_id"], order["total_amount"], order["payment_status"]) == (
        2,
        10,
        "pending",
    )
    assert (
        order["order_date"] == order["created_at"] == parse_utc_timestamp("2026-03-15")
    )
    assert {
        line: row["quantity"]
        for line, row in by("order_item_id", store.lines.read()).items()
    } == {"a": 1, "b": 2}
    assert by("order_id", store.shipments.read())["new"]["shipment_status"] == "pending"
    (quarantined,) = rows(store.quarantine.read())
    assert (quarantined["reasons"], len(quarantined["order_lines"])) == (
        ["bad_line"],
        2,
    )


def test_interrupted_incremental_load_matches_full_load(spark, awkward_dir, tmp_path):
    shop = Shop(spark, awkward_dir)
    feed_df = shop["order_feed"]
    cutoff = parse_utc_timestamp("2026-03-15T00:30")
    # The batch boundary splits deliveries that share the same received_at timestamp.
    in_first_batch = (F.col("received_at") < cutoff) | (
        (F.col("received_at") == cutoff) & (F.col("delivery_id") < 70)
    )
    store = catch_up(shop, feed_df.filter(in_first_batch), str(tmp_path))
    ledger_before = by("delivery_id", store.ledger.read())

    with stopped_at("append", "order_items"):
        catch_up(shop, feed_df, str(tmp_path))
    assert by("delivery_id", store.ledger.read()) == ledger_before

    for _ in range(2):
        catch_up(shop, feed_df, str(tmp_path))
    summary_df = summarize_orders(
        store.orders.read(), store.lines.read(), store.shipments.read()
    )
    assert_matches_sql(summary_df, warehouse_sql.ORDER_CATCH_UP_LOAD, awkward_dir)
    quarantined_df = store.quarantine.read().select(
        "delivery_id", "received_at", "order_id", "reasons"
    )
    assert_matches_sql(quarantined_df, quality_sql.FEED_QUARANTINE, awkward_dir)


def test_out_of_order_deliveries_are_loaded_exactly_once(make_shop, tmp_path):
    shop = make_shop(
        order_feed=[
            {"delivery_id": 5, "received_at": "2026-03-16", "order_id": "first"},
            {"delivery_id": 6, "received_at": "2036-01-01", "order_id": None},
            {"delivery_id": 7, "received_at": "2026-03-17", "order_id": "next"},
            {"delivery_id": 1, "received_at": "2026-03-15", "order_id": "late"},
        ]
    )
    for arrived_ids in ([5, 6], [5, 6, 7], [1, 5, 6, 7], [1, 5, 6, 7]):
        store = catch_up(
            shop,
            shop["order_feed"].filter(F.col("delivery_id").isin(arrived_ids)),
            str(tmp_path),
        )

    assert set(by("order_id", store.orders.read())) == {"first", "next", "late"}
    assert set(by("delivery_id", store.quarantine.read())) == {6}
    assert set(by("delivery_id", store.ledger.read())) == {1, 5, 6, 7}
