"""Tests that amounts and dates at the limits of their column types cause no overflow or precision loss."""

import pytest

from tests import shops
from tests.comparing import QUERIES, assert_matches_sql, get_reference_sql

MAX_AMOUNT = 99_999_999.99
MAX_UNITS = 2**31 - 1
ORDER_DATES = [
    "0001-01-02",
    "1969-12-31T23:59:59.5",
    "2025-12-21",
    "2026-03-01",
    "9999-12-30",
]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    tables = shops.make_edge_case_tables(seed=5)
    header = {
        "total_amount": 0.01,
        "discount_amount": MAX_AMOUNT,
        "shipping_cost": -MAX_AMOUNT,
    }
    line_item = {
        "quantity": MAX_UNITS,
        "unit_price": MAX_AMOUNT,
        "line_total": MAX_AMOUNT,
    }
    tables["shop_orders"] += [
        {"order_id": day, "order_date": day, "created_at": day, **header}
        for day in ORDER_DATES
    ]
    tables["order_items"] += [{"order_id": day, **line_item} for day in ORDER_DATES * 3]
    tables["inventory"] += [{"stock_quantity": MAX_UNITS}] * 3
    tables["products"][1] |= {"price_eur": MAX_AMOUNT, "cost_eur": MAX_AMOUNT}
    tables["calendar_events"].append(
        {"event_type": "nikah", "start_date": "2026-02-01", "end_date": "2100-12-31"}
    )
    return shops.write_shop(tmp_path_factory.mktemp("extreme"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "bootstrap_gold_load",
        "v_sales_by_calendar_event",
        "data_overview",
        "customer_features",
        "rule_violations",
        "new_orders_per_run",
    ],
)
def test_query_matches_reference_sql(spark, extreme_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, extreme_dir), get_reference_sql(name), extreme_dir
    )
