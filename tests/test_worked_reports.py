"""End-to-end report tests on small datasets with hand-calculated expected values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from shelfcast.jobs.quality import run_suite
from shelfcast.operators.data_tests import holds, not_null, run_tests
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans import drift, feed, quality
from shelfcast.sources.order_files import read_order_files
from shelfcast.sources.table import Table
from tests.comparing import QUERIES, rows
from tests.shops import make_daily_sales, units_by_date, parse_utc_timestamp


@pytest.fixture
def report(spark, make_shop):
    """Provide a helper that runs a query on test tables and returns tuples sorted by the first three columns."""

    def run_query(name: str, **tables) -> list[tuple]:
        result_df = QUERIES[name](spark, make_shop(**tables).folder)
        return [
            tuple(row.values())
            for row in rows(result_df.orderBy(result_df.columns[:3]))
        ]

    return run_query


def test_event_uplift_uses_latest_non_event_days_as_baseline(report):
    orders_per_day = {5: 9, 6: 1, 7: 1, 8: 3, 10: 3, 11: 1}
    windows = {
        "a": ("01-08", "01-09"),
        "b": ("01-10", "01-11"),
        "reversed": ("03-02", "03-01"),
    }
    assert report(
        "event_uplift",
        shop_orders=[
            {"order_date": date(2025, 1, day)}
            for day, n in orders_per_day.items()
            for _ in range(n)
        ],
        calendar_events=[
            {
                "calendar_event_id": name,
                "start_date": f"2025-{start}",
                "end_date": f"2025-{end}",
            }
            for name, (start, end) in windows.items()
        ],
    ) == [
        ("a", "Sale", 2, 3, 2, 1.5, False),
        ("b", "Sale", 2, 4, 2, 2, True),
        ("reversed", "Sale", 0, 0, 0, 0, False),
    ]


def test_backtest_uses_only_data_before_forecast_origin(report):
    # In the week before 1 February, all 14 units sell on the first day. From 1 February, 10 units sell daily.
    units = units_by_date(date(2025, 1, 25), [14, *[0] * 6, *[10] * 30])
    steps = report("forecast_backtest", **make_daily_sales({"Robes": units}))
    assert len(steps) == 30
    assert steps[0] == ("Robes", 1, 1, 10, 7 + 1, 2, 2)
    assert steps[1][3:] == pytest.approx((10, 4 / 7, 10 - 4 / 7, 10 - 4 / 7))


def test_monitor_backfill_flags_breach_as_forecast_errors_accumulate(report):
    # Demand drops from 10 to 2 on day 120, so the 7-day lag forecast has a 400% error on each remaining day.
    checks = report(
        "monitor_backfill",
        **make_daily_sales(
            {"Robes": units_by_date(date(2025, 1, 1), [*[10] * 119, 2, 2, 2])}
        ),
    )
    assert [check[0] for check in checks] == [
        date(2025, 4, 30),
        date(2025, 5, 1),
        date(2025, 5, 2),
    ]
    # The two 30-day features drift because they are still 0 for a third of the reference window.
    assert [check[1:] for check in checks] == [
        pytest.approx((2, 0.4, 0, 4 * days / 30, (64 * days / 30) ** 0.5, days == 3))
        for days in (1, 2, 3)
    ]


def test_new_product_forecast_uses_available_history_and_pooled_error(report):
    sales = {
        "old": units_by_date(date(2025, 1, 1), [*[7] * 7, 14]),
        "young": units_by_date(date(2025, 1, 7), [2, 4]),
    }
    forecast = report("product_baseline_forecast", **make_daily_sales(sales))

    assert [row[:3] for row in forecast[29:31]] == [
        ("old", 30, date(2025, 2, 7)),
        ("young", 1, date(2025, 1, 9)),
    ]
    assert forecast[0][3:] == pytest.approx((3.5 + 4, 0, 7.5 + 1.96 * 7, 7))
    assert forecast[30][3:] == pytest.approx((1.5, 0, 1.5 + 1.96 * 7, 7))
    assert forecast[31][3] == pytest.approx((2 + 4 + 1.5) / 3 / 2)


def test_reconciliation_assigns_first_matching_reason_to_dropped_lines(report):
    lines = [
        ("none", "none", 1),
        ("stranger", "none", 2),
        ("early", "none", 3),
        ("early", "p1", 4),
    ]
    assert report(
        "fact_reconciliation",
        shop_orders=[
            {"order_id": "o1"},
            {"order_id": "stranger", "customer_id": "none", "order_date": "2022-12-31"},
            {"order_id": "early", "order_date": "2022-12-31"},
        ],
        order_items=[
            *({"order_id": o, "product_id": p, "quantity": n} for o, p, n in lines),
            {},
            {"quantity": 5},
        ],
    ) == [
        ("kept", 2, 1, 6, 20),
        ("no_customer", 1, 1, 2, 10),
        ("no_order", 1, 1, 1, 10),
        ("no_product", 1, 1, 3, 10),
        ("outside_dates", 1, 1, 4, 10),
    ]


def test_allocation_gaps_reports_dropped_lines_and_total_mismatches(report):
    charges = {"discount_amount": 4, "shipping_cost": 6}
    totals = {"whole": 10, "half": 20, "free": 0}
    assert report(
        "allocation_gaps",
        shop_orders=[
            {"order_id": name, "total_amount": total, **charges}
            for name, total in totals.items()
        ],
        order_items=[
            *({"order_id": name} for name in totals),
            {"order_id": "half", "product_id": "none"},
        ],
    ) == [("free", 1, 1, 0, 10, 4, 0, 6, 6), ("half", 2, 1, 20, 10, 4, 2, 6, 3)]


def test_demand_seasonality_uses_ordinary_days_as_baseline(report):
    # The data spans Monday to Friday. Both seasonal windows include Thursday; retail windows are always ignored.
    windows = [("ramadan", 9, 10), ("pre_eid_fitr", 9, 9), ("retail", 6, 10)]
    assert report(
        "demand_seasonality",
        **make_daily_sales(
            {
                "Robes": {
                    date(2025, 1, day): n
                    for day, n in {6: 4, 8: 2, 9: 10, 10: 3}.items()
                }
            }
        ),
        calendar_events=[
            {
                "event_type": event_type,
                "start_date": date(2025, 1, start),
                "end_date": date(2025, 1, end),
            }
            for event_type, start, end in windows
        ],
    ) == [
        ("Robes", "season", "ordinary", 3, 2, 4, 1),
        ("Robes", "season", "pre_eid_fitr", 1, 10, 10, 5),
        ("Robes", "season", "ramadan", 1, 3, 3, 1.5),
        ("Robes", "weekday", "mon", 1, 4, 4, 2),
        ("Robes", "weekday", "tue", 1, 0, 0, 0),
        ("Robes", "weekday", "wed", 1, 2, 2, 1),
    ]


def test_order_files_use_defaults_only_for_missing_fields(spark, tmp_path):
    # Synthetic deliveries; the first is duplicated.
    minimal_json = '{"delivery_id": 1, "received_at": "2026-03-15T10:00:00Z", "shipment": {"shipment_id": "s"}}'
    populated_json = (
        '{"delivery_id": 2, "order_date": "2026-01-02T00:00:00Z", "discount_amount": 0.01, "payment_status": "",'
        ' "order_lines": [{"line_total": 1.5}, {}, {"line_total": 2.25}]}'
    )
    (tmp_path / "orders.json").write_text(
        "\n".join([minimal_json, populated_json, minimal_json])
    )
    deliveries_df = read_order_files(
        spark, str(tmp_path / "orders.json"), Table(spark, tmp_path / "unreadable")
    )

    assert [
        tuple(row.values())[4:]
        for row in rows(feed.summarize_deliveries(deliveries_df).orderBy("delivery_id"))
    ] == [
        *[
            (
                parse_utc_timestamp("2026-03-15T10:00"),
                None,
                0,
                0,
                "pending",
                "pending",
                None,
                0,
                0,
                "pending",
            )
        ]
        * 2,
        (
            parse_utc_timestamp("2026-01-02"),
            None,
            Decimal("0.01"),
            0,
            "",
            "pending",
            None,
            3,
            Decimal("3.75"),
            None,
        ),
    ]


def test_failure_counts_as_new_only_if_test_passed_in_previous_run(spark, tmp_path):
    history = Table(spark, tmp_path)
    tests = [
        not_null("a", "v"),
        holds("a", "v", "positive", "v > 0"),
        not_null("b", "v"),
    ]
    for run_id, values in {"z": [None], "y": [None, -1, -2], "x": [-1]}.items():
        models = {
            "a": create_literal_df(spark, zip(values), "v int"),
            "b": create_literal_df(spark, [], "v int"),
        }
        run_suite(models, history, run_id, tests)

    pass_rates = rows(
        quality.compute_suite_pass_rates(history.read())
        .filter("model = 'a'")
        .orderBy("tested_at")
    )
    assert [tuple(row.values())[3:] for row in pass_rates] == [
        (2, 1, 1, 0, 0.5, 2 / 3),
        (2, 0, 3, 1, 0.0, 1 / 3),
        (2, 1, 1, 0, 0.5, 2 / 3),
    ]
    assert (
        "stack"
        not in run_tests(models, tests)._jdf.queryExecution().analyzed().toString()
    )


def test_drift_uses_ks_for_numeric_and_js_for_categorical_columns(spark):
    samples = [(False, 1.0, "a")] * 20 + [(True, 3.0, "a"), (True, 3.0, "b")] * 10
    samples_df = create_literal_df(
        spark, samples, "is_current boolean, amount double, kind string"
    )
    amount_row, kind_row = rows(
        drift.build_full_drift_report(samples_df, ["amount"], ["kind"]).orderBy(
            "column_name"
        )
    )

    assert list(amount_row.values())[1:] == pytest.approx(
        ["ks", 20, 20, 1, 3, 1, 2 * math.exp(-20), True]
    )
    # Entropy is 0.811278 bits for the (3/4, 1/4) mixture, 0 for the reference window and 1 for the current window.
    assert list(kind_row.values())[1:] == pytest.approx(
        ["js", 20, 20, None, None, (0.811278 - 0.5) ** 0.5, None, True]
    )
