"""Tests for business rules on small datasets with hand-calculated expected values."""

import json
from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from shelfcast.functions.dates import Period
from shelfcast.operators import merging
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.privacy import PersonalDataError
from shelfcast.plans import (
    audits,
    briefings,
    calendar,
    forecasts,
    operations,
    quality,
    stock,
)
from shelfcast.plans.demand import Demand, compute_demand_trend
from shelfcast.plans.drift import score_drift_per_series
from shelfcast.plans.staging import stage_customers, stage_table
from shelfcast.plans.star import SourceStar
from shelfcast.plans.stock import StockPolicy
from shelfcast.queries import stock as stock_queries
from shelfcast.queries import stock_sql
from tests.comparing import by, query_duckdb_rows, rows, same
from tests.shops import make_daily_sales, units_by_date, parse_utc_timestamp

JANUARY_START = date(2025, 1, 1)


def key(natural_key: str) -> str:
    return md5(natural_key.encode()).hexdigest()


def test_discount_is_allocated_by_revenue_and_shipping_evenly_across_all_lines(
    make_shop,
):
    shop = make_shop(
        shop_orders=[
            {
                "order_id": "o1",
                "total_amount": 200,
                "discount_amount": 20,
                "shipping_cost": 9,
            },
            {"order_id": "free", "total_amount": 0, "discount_amount": 5},
        ],
        order_items=[
            {"order_item_id": "a", "unit_price": 150, "line_total": 150},
            {"order_item_id": "b", "quantity": 2, "unit_price": 25, "line_total": 50},
            {"order_item_id": "c", "product_id": "unknown"},
            {"order_item_id": "d", "order_id": "free"},
        ],
    )
    sales = by("sale_key", SourceStar(shop).fact_sales())
    allocations = {
        sale_key: (row["discount"], row["shipping_cost"], row["margin"])
        for sale_key, row in sales.items()
    }
    assert allocations == {
        key("a"): (15, 3, 60),
        key("b"): (5, 3, 20),
        key("d"): (0, 0, 4),
    }


def test_warehouse_date_range_uses_utc_day_boundaries(make_shop):
    timestamps = [
        "2022-12-31T23:59:59.999999",
        "2023-01-01",
        "2027-12-31T23:59:59.999999",
        "2028-01-01",
    ]
    shop = make_shop(
        shop_orders=[
            {"order_id": timestamp, "order_date": timestamp} for timestamp in timestamps
        ],
        order_items=[{"order_id": timestamp} for timestamp in timestamps],
    )
    assert sorted(by("date_key", SourceStar(shop).fact_sales())) == [20230101, 20271231]


@pytest.mark.parametrize("small_table_bytes", [0, merging.SMALL_TABLE_BYTES])
@pytest.mark.parametrize("newest", ["2025-01-03T00:30", "2025-01-09"])
def test_last_sale_day_ignores_orders_excluded_from_fact_table(
    make_shop, monkeypatch, newest, small_table_bytes
):
    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", small_table_bytes)
    shop = make_shop(
        shop_orders=[
            {"order_id": "earlier", "order_date": "2025-01-01"},
            {"order_id": "sold", "order_date": "2025-01-02T23:59:59"},
            {"order_id": "no lines", "order_date": newest},
            {"order_id": "no product", "order_date": newest},
            {"order_id": "no customer", "order_date": newest, "customer_id": "unknown"},
            {"order_id": "too late", "order_date": "2028-01-01"},
        ],
        order_items=[
            *(
                {"order_id": order_id}
                for order_id in ("earlier", "sold", "no customer", "too late")
            ),
            {"order_id": "no product", "product_id": "unknown"},
        ],
    )
    assert SourceStar(shop).last_sale_day() == date(2025, 1, 2)


def test_date_dimension_uses_iso_weeks_and_calendar_years(make_shop):
    dates = by("date_key", SourceStar(make_shop()).dim_date())
    assert len(dates) == 1826
    assert list(dates[20230101].values()) == [
        20230101,
        date(2023, 1, 1),
        1,
        52,
        1,
        1,
        2023,
        True,
    ]
    assert list(dates[20241230].values()) == [
        20241230,
        date(2024, 12, 30),
        30,
        1,
        12,
        4,
        2024,
        False,
    ]


def test_email_lowercasing_is_locale_independent(spark, make_shop):
    # Synthetic email addresses.
    emails = ["ÉLIF@Example.test", " İΣΑΣ@example.test", "IAN@example.test"]
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        staged_df = stage_customers(
            make_shop(customers=[{"email": email} for email in emails])["customers"]
        )
        assert [row["email"] for row in rows(staged_df)] == [
            email.lower() for email in emails
        ]
        assert rows(stage_customers(staged_df)) == rows(staged_df)
    finally:
        locale_class.setDefault(original_locale)


def test_attribution_rules_select_different_event_windows(make_shop):
    shop = make_shop(
        calendar_events=[
            {
                "calendar_event_id": "always",
                "start_date": "2020-01-01",
                "end_date": "9999-12-31",
            },
            {
                "calendar_event_id": "month",
                "event_type": "ramadan",
                "start_date": "2025-03-01",
                "end_date": "2025-03-30",
            },
            {
                "calendar_event_id": "short",
                "start_date": "2025-03-17",
                "end_date": "2025-03-30",
            },
            {
                "calendar_event_id": "reversed",
                "start_date": "2025-03-18",
                "end_date": "2025-03-15",
            },
        ],
        shop_orders=[
            {"order_id": day, "order_date": day}
            for day in ("1969-12-31", "2025-03-16", "2025-03-17")
        ],
    )
    attributions = by(
        "order_id",
        calendar.attribute_orders(
            stage_table(shop, "shop_orders"), shop["calendar_events"]
        ),
    )
    assert {day: list(row.values())[2:] for day, row in attributions.items()} == {
        "1969-12-31": [0, None, None, None],
        "2025-03-16": [2, "month", "always", "month"],
        "2025-03-17": [3, "short", "always", "month"],
    }


def test_calendar_features_during_ramadan(make_shop):
    windows = [
        ("Ramadan", "2025-03-01", "2025-03-30"),
        ("Eid al-Fitr", "2025-03-31", "2025-04-02"),
        ("Eid al-Fitr", "2025-03-31", "2025-04-02"),
        ("Eid al-Adha", "2025-06-07", "2025-06-10"),
        ("Black Friday", "2026-11-27", "2026-11-27"),
    ]
    shop = make_shop(
        calendar_events=[
            {"event_name": name, "start_date": start, "end_date": end}
            for name, start, end in windows
        ]
    )
    features = by(
        "date",
        calendar.build_calendar_features(shop["calendar_events"], Period.year(2025)),
    )
    assert list(features[date(2025, 3, 15)].values())[1:] == [
        16,
        84,
        365,
        622,
        1,
        0,
        0,
        1,
        5,
        3,
        11,
    ]
    assert sum(row["in_pre_eid_window"] for row in features.values()) == 2 * 15


def test_trend_requires_16_days_and_does_not_scale_partial_baseline(make_shop):
    series = {
        "15": [10] * 15,
        "16": [10] * 16,
        "28": [10] * 28,
        "falling": [20] * 14 + [17] * 14,
    }
    shop = make_shop(
        **make_daily_sales(
            {
                name: units_by_date(JANUARY_START, units)
                for name, units in series.items()
            }
        )
    )
    trends = by(
        "category", compute_demand_trend(Demand.by("category", SourceStar(shop)))
    )
    assert {
        name: (row["trend_pct"], row["sales_drop"]) for name, row in trends.items()
    } == {
        "15": (None, False),
        "16": (600, False),
        "28": (0, False),
        "falling": (-15, True),
    }


def test_baseline_forecast_is_recursive_and_clamps_horizon(make_shop):
    sales = {
        "old": {JANUARY_START: 9},
        "steady": units_by_date(JANUARY_START, [4] * 10),
        "young": {date(2025, 1, 10): 8},
    }
    demand = Demand.by("category", SourceStar(make_shop(**make_daily_sales(sales))))

    def get_predictions(horizon: int) -> dict:
        forecast = rows(forecasts.baseline_forecast(demand, horizon).orderBy("step"))
        return {
            name: [row["prediction"] for row in forecast if row["category"] == name]
            for name in sales
        }

    assert get_predictions(2) == {"old": [0, 0], "steady": [4, 4], "young": [4, 3]}
    assert get_predictions(-1)["young"] == [4]
    assert get_predictions(999)["steady"] == [4] * 30


def test_error_metrics_skip_zero_actuals_only_in_mape(spark):
    samples = [("a", 0, 5), ("a", 10, 8), ("a", 20, 25)]
    scored_df = create_literal_df(
        spark, samples, "category string, units double, lag_7 double"
    )
    metrics = by("scope", forecasts.compute_error_metrics(scored_df, "lag_7"))["global"]
    assert [metrics["mape"], metrics["smape"], metrics["rmse"]] == pytest.approx(
        [0.225, 0.8148, 4.2426], abs=5e-5
    )


def test_model_promotion_tolerance_is_inclusive(spark):
    holdout = [
        ("within", 100, 80, 79.5),
        ("at", 100, 80, 79),
        ("beyond", 100, 80, 78),
        ("unsold", 0, 1, 1),
    ]
    scored_df = create_literal_df(
        spark, holdout, "category string, units double, old double, new double"
    )
    decisions = by("category", forecasts.decide_promotions(scored_df, "old", "new"))
    assert [decisions[name]["promoted"] for name, *_ in holdout] == [
        True,
        True,
        False,
        False,
    ]


def test_drift_requires_significance_and_large_effect_size(make_shop):
    baseline = [100 + day % 7 for day in range(200)]
    sales = {
        "steady": baseline,
        "slightly up": baseline[:150] + [units + 10 for units in baseline[150:]],
        "tripled": baseline[:150] + [units * 3 + 50 for units in baseline[150:]],
    }
    shop = make_shop(
        **make_daily_sales(
            {name: units_by_date(JANUARY_START, units) for name, units in sales.items()}
        )
    )
    scores = by(
        "product_id", score_drift_per_series(Demand.by("product_id", SourceStar(shop)))
    )
    actual = {
        name: (row["drift_score"], row["target_drift"], row["breached"])
        for name, row in scores.items()
    }
    assert actual == {
        "steady": (0, 0, False),
        "slightly up": (0, 0, False),
        "tripled": (1, 1, True),
    }


def _make_stock_and_forecast(spark, stock_levels: list[int]):
    stock_df = create_literal_df(
        spark,
        [*((str(n), n, Decimal(0)) for n in stock_levels), ("unsold", 5, Decimal(0))],
        "category string, stock_units long, stock_value decimal(20,2)",
    )
    return stock_df, create_literal_df(
        spark,
        [(str(n), 10) for n in stock_levels] * 30,
        "category string, prediction double",
    )


def test_stock_is_dormant_beyond_45_days_or_twice_the_lead_time(spark):
    stock_df, forecast_df = _make_stock_and_forecast(spark, [450, 451, 601])
    trend_df = create_literal_df(
        spark, [], "category string, trend_pct decimal(20,1), sales_drop boolean"
    )

    def get_dormant_categories(policy: StockPolicy) -> list[str]:
        return sorted(
            by(
                "category",
                stock.compute_stock_signals(
                    stock_df, trend_df, forecast_df, policy
                ).filter("dormant"),
            )
        )

    assert get_dormant_categories(StockPolicy()) == ["451", "601"]
    assert get_dormant_categories(StockPolicy(lead_time=30)) == ["601"]


def test_reorder_quantity_includes_lead_time_and_target_cover(spark):
    plan = by(
        "category",
        stock.build_restock_plan(
            *_make_stock_and_forecast(spark, [209, 210, 420, 600])
        ),
    )
    assert {name: list(row.values())[3:] for name, row in plan.items()} == {
        "209": [20.9, True, "red", 301],
        "210": [21.0, False, "orange", 300],
        "420": [42.0, False, "green", 90],
        "600": [60.0, False, "green", 0],
        "unsold": [None, None, None, None],
    }


def test_advisor_payload_includes_all_signals_and_preserves_nulls(spark, awkward_dir):
    (result,) = rows(stock_queries.advisor_payload(spark, awkward_dir))
    signals = query_duckdb_rows(
        f"{stock_sql.STOCK_SIGNALS} ORDER BY category NULLS LAST", awkward_dir
    )

    def parse_json(text: str):
        return json.loads(text, parse_int=float)

    expected = {"today": result["today"].isoformat(), "categories": signals}
    assert same(
        parse_json(result["payload"]), parse_json(json.dumps(expected, default=float))
    )
    assert result["n_categories"] == len(signals)
    assert "Écharpes" in result["payload"]


def test_advisor_payload_rejects_pii(spark):
    with pytest.raises(PersonalDataError):
        briefings.build_advisor_payload(
            create_literal_df(spark, [], "category string, customer_key string"),
            JANUARY_START,
        )


def test_flags_load_anomalies_but_ignores_single_failure(spark):
    loads = [(1000 + day % 3, 0) for day in range(100)]
    loads[2], loads[40], loads[45], loads[90] = (
        (5000, 0),
        (1000, 1),
        (1000, 60),
        (500, 0),
    )
    history_df = create_literal_df(
        spark,
        [
            (day, "shop_orders", "any", *load)
            for day, load in units_by_date(JANUARY_START, loads).items()
        ],
        "run_day date, table_name string, test string, n_rows long, failures long",
    )
    anomalies = rows(
        quality.detect_load_anomalies(history_df).filter("anomalous").orderBy("run_day")
    )
    actual = [
        (
            (row["run_day"] - JANUARY_START).days,
            row["unusual_volume"],
            row["unusual_failures"],
        )
        for row in anomalies
    ]
    assert actual == [(45, False, True), (90, True, False)]


def test_failed_run_does_not_advance_order_watermark(make_shop):
    run_specs = {
        "first": ("10.5", "success"),
        "failed": ("20", "failed"),
        "next": ("30", "success"),
        "twin": ("30", None),
    }
    shop = make_shop(
        ops_log=[
            {
                "run_id": run,
                "started_at": f"2025-01-01T00:00:{second}",
                "status": status,
            }
            for run, (second, status) in run_specs.items()
        ],
        shop_orders=[
            {"created_at": f"2025-01-01T00:00:{s}"}
            for s in ("10.499999", "10.5", "19.9", "29.999999", "30")
        ],
    )
    runs = by(
        "run_id", operations.new_orders_per_run(shop["ops_log"], shop["shop_orders"])
    )
    assert {run: row["new_orders"] for run, row in runs.items()} == {
        "first": 1,
        "failed": 2,
        "next": 3,
        "twin": 3,
    }
    assert runs["twin"]["since"] == parse_utc_timestamp("2025-01-01T00:00:10.5")


@pytest.mark.parametrize(
    ("now", "colour"),
    [("01T23:59", "green"), ("02T00:00", "orange"), ("03T00:00", "red")],
)
def test_freshness_status_changes_at_24_and_48_hours(make_shop, now, colour):
    log_df = make_shop(
        ops_log=[{"run_id": "r", "status": "success", "logged_at": "2025-06-01"}]
    )["ops_log"]
    assert (
        operations.run_health(log_df, parse_utc_timestamp(f"2025-06-{now}"))
        .first()
        .freshness
        == colour
    )


def test_source_freshness_ignores_future_dated_rows(make_shop):
    shop = make_shop(
        shop_orders=[{"created_at": "2025-01-01T12:00"}, {"created_at": "2035-01-01"}]
    )
    result = by(
        "table_name",
        audits.check_source_freshness(shop, parse_utc_timestamp("2025-01-03")),
    )["shop_orders"]
    assert (result["n_future_rows"], result["hours_behind"], result["freshness"]) == (
        1,
        36,
        "orange",
    )


def test_small_dataset_passes_smoke_checks_with_custom_criteria(make_shop):
    shop = make_shop(
        **make_daily_sales({"Robes": units_by_date(JANUARY_START, [1, 1])}),
        calendar_events=[
            {
                "event_type": "shop's birthday",
                "start_date": JANUARY_START,
                "end_date": JANUARY_START,
            }
        ],
    )
    criteria = audits.AcceptanceCriteria(
        row_floors=dict.fromkeys(audits.MIN_ROW_COUNTS, 1),
        windows=[("shop's birthday", 2025)],
        peak_days=Period.around(JANUARY_START, after=1),
    )
    assert {
        check["passed"]
        for check in rows(audits.smoke_checks(SourceStar(shop), criteria))
    } == {True}
