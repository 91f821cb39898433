"""Small shop datasets for tests. All people, addresses, questions and holiday dates are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.schemas import SCHEMAS

# Defaults for non-nullable columns that a test does not set.
_DEFAULT_VALUES = {
    "categories": {"category_name": "Robes", "created_at": "2023-01-01"},
    "calendar_events": {"event_name": "Sale", "event_type": "retail"},
    "customers": {
        "email": "someone@example.test",
        "first_name": "Some",
        "last_name": "One",
        "country": "France",
        "consent_marketing": False,
        "created_at": "2023-01-01",
        "updated_at": "2023-01-01",
    },
    "products": {
        "sku": "SKU",
        "product_name": "Robe",
        "category_id": "k1",
        "price_eur": 10,
        "cost_eur": 4,
        "created_at": "2023-01-01",
        "updated_at": "2023-01-01",
    },
    "inventory": {
        "product_id": "p1",
        "stock_quantity": 0,
        "reorder_threshold": 10,
        "last_updated": "2025-01-01",
    },
    "shop_orders": {
        "customer_id": "c1",
        "order_date": "2025-01-15",
        "total_amount": 10,
        "discount_amount": 0,
        "shipping_cost": 0,
        "payment_status": "paid",
        "order_status": "delivered",
        "created_at": "2025-01-15",
    },
    "order_items": {
        "order_id": "o1",
        "product_id": "p1",
        "quantity": 1,
        "unit_price": 10,
        "line_total": 10,
    },
    "shipments": {"order_id": "o1", "shipment_status": "delivered"},
    "marketing_events": {
        "source": "email",
        "event_type": "click",
        "event_timestamp": "2025-01-01",
    },
    "rag_conversations": {"conversation_timestamp": "2025-01-01"},
    "order_feed": {
        "received_at": "2026-03-15",
        "customer_id": "c1",
        "total_amount": 10,
    },
    "ops_log": {"kind": "run", "logged_at": "2025-06-01"},
}

BASE_TABLES = {
    "customers": [{"customer_id": "c1"}],
    "categories": [{"category_id": "k1"}],
    "products": [{"product_id": "p1"}],
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_feed_line(order_item_id: str | None, **overrides) -> dict:
    defaults = {"product_id": "p1", "quantity": 1, "unit_price": 10, "line_total": 10}
    return {"order_item_id": order_item_id, **defaults, **overrides}


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    if pa.types.is_timestamp(data_type):
        return value if isinstance(value, datetime) else parse_utc_timestamp(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    return str(value) if pa.types.is_string(data_type) else value


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write partial rows to Parquet using the table's schema and defaults. A missing id defaults to the row index."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        {schema.names[0]: index, **_DEFAULT_VALUES[table], **row}
        for index, row in enumerate(rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_coerce_value(row, pa.struct(schema)) for row in records], schema
        ),
        path,
    )


def write_shop(folder: Path, **tables: list[dict]) -> str:
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_daily_sales(
    units_by_product: dict[str, dict[date, int]],
) -> dict[str, list[dict]]:
    """Build orders and order lines for the given daily unit sales, with a category named after each product."""
    sales = [
        (product, day, n)
        for product, units in units_by_product.items()
        for day, n in units.items()
    ]
    return {
        "customers": BASE_TABLES["customers"],
        "categories": [
            {"category_id": name, "category_name": name} for name in units_by_product
        ],
        "products": [
            {"product_id": name, "sku": name, "category_id": name}
            for name in units_by_product
        ],
        "shop_orders": [
            {"order_id": day, "order_date": day}
            for day in sorted({day for _, day, _ in sales})
        ],
        "order_items": [
            {"order_id": day, "product_id": product, "quantity": n}
            for product, day, n in sales
        ],
    }


def units_by_date(start_date: date, units: list[int]) -> dict[date, int]:
    return {start_date + timedelta(offset): n for offset, n in enumerate(units)}


def make_seasonal_tables() -> dict[str, list[dict]]:
    """Generate two years of smooth demand with weekend and Ramadan peaks. Sandals end early and Kits start late."""
    rng = random.Random(7)
    ramadan_periods = [
        (date(2024, 3, 11), date(2024, 4, 9)),
        (date(2025, 3, 1), date(2025, 3, 30)),
    ]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(700)]

    def sample_units(base: int, day: date) -> int:
        uplift = 2 if any(start <= day <= end for start, end in ramadan_periods) else 1
        return max(
            1,
            round(
                base * uplift * (1.5 if day.weekday() >= 5 else 1) * rng.gauss(1, 0.1)
            ),
        )

    profiles = {
        "Robes": (30, days),
        "Oils": (12, days),
        "Sandals": (8, days[:600]),
        "Kits": (5, days[-3:]),
    }
    return {
        **make_daily_sales(
            {
                name: {d: sample_units(base, d) for d in span}
                for name, (base, span) in profiles.items()
            }
        ),
        "calendar_events": [
            {"event_type": "ramadan", "start_date": a, "end_date": b}
            for a, b in ramadan_periods
        ],
        "inventory": [
            {"product_id": "Robes", "stock_quantity": 100},
            {"product_id": "Oils", "stock_quantity": 5000},
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate random shop tables with ties, nulls, orphans, duplicates, boundary timestamps and invalid values."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_ts(start: str = "2025-09-01", days: int = 190) -> datetime:
        offset_micros = pick([0, 0, 1, 86_399_999_999, rng.randrange(86_400_000_000)])
        return parse_utc_timestamp(start) + timedelta(
            rng.randrange(days), microseconds=offset_micros
        )

    def random_amount() -> float:
        return pick([0, -5, 10, 10, 10, 19.99, 0.01, rng.randrange(100_000) / 100])

    def make_order() -> dict:
        return {
            "customer_id": pick(["c0", "c0", f"c{rng.randrange(43)}"]),
            "order_date": pick(
                [random_ts()] * 9
                + [random_ts("2019-06-01", 1310), random_ts("2028-01-01", 2)]
            ),
            "total_amount": random_amount(),
            "discount_amount": random_amount(),
            "shipping_cost": pick([0, 4.95, 7]),
            "payment_status": pick(["paid"] * 5 + ["PAID", "", "refunded"]),
            "order_status": pick(["delivered"] * 5 + ["lost", " shipped", "cancelled"]),
            "acquisition_channel": pick(
                [None, "direct", "", "tiktok", "TikTok ", "website", "\U0001f4f1"]
            ),
        }

    def make_line(order_item_id: str) -> dict:
        quantity = pick([1, 1, 1, 2, 3, 7, 0, -1])
        price = random_amount()
        return {
            "order_item_id": order_item_id,
            "product_id": pick(
                ["p0", f"p{rng.randrange(19)}", f"p{rng.randrange(19)}"]
            ),
            "quantity": quantity,
            "unit_price": price,
            "line_total": pick([quantity * price] * 3 + [random_amount()]),
        }

    def make_shipment(shipment_id: str | None) -> dict:
        return {
            "shipment_id": shipment_id,
            "tracking_number": pick([None, "", "T1", f"T{rng.randrange(999)}"]),
            "shipping_date": pick([None, "2026-01-05", "2026-01-05"]),
            "delivery_date": pick(
                [None, "2026-01-04", "2026-01-05", "2026-01-09", "2026-01-09"]
            ),
            "shipment_status": pick(["delivered", "pending", "Delivered", "livré"]),
        }

    def make_delivery(delivery_id: int) -> dict:
        fields = {
            name: abs(v) if isinstance(v, int) else v
            for name, v in make_order().items()
        }
        lines = [
            make_feed_line(f"l{rng.randrange(1380, 1600)}", quantity=pick([1, 2, 3]))
            for _ in range(pick([1, 2, 4]))
        ]
        fields |= {
            "order_id": f"o{pick([rng.randrange(500), rng.randrange(500, 560)])}",
            "order_lines": pick(
                [lines] * 8
                + [
                    None,
                    [],
                    [*lines, None],
                    [make_line("lx")],
                    [*lines, lines[0] | {"quantity": 9}],
                ]
            ),
            "shipment": pick(
                [
                    None,
                    make_shipment(f"s{rng.randrange(290, 330)}"),
                    make_shipment(pick([None, "s1", "s400"])),
                ]
            ),
        }
        return {
            "delivery_id": delivery_id,
            "received_at": parse_utc_timestamp("2026-03-15")
            + timedelta(minutes=10 * rng.randrange(9)),
            **{
                name: None if rng.random() < 0.05 else value
                for name, value in fields.items()
            },
        }

    def make_log_entry() -> dict:
        return {
            "kind": pick(["run", "run", "metric", "retrain", "RUN"]),
            "logged_at": pick(
                [
                    random_ts("2024-12-30", 4),
                    random_ts("2025-12-30", 4),
                    random_ts("2026-03-12", 3),
                ]
            ),
            "run_id": pick(
                [
                    None,
                    "r0",
                    f"r{rng.randrange(70)}",
                    f"r{rng.randrange(70)}",
                    f"R{rng.randrange(30)}",
                ]
            ),
            "dag_id": pick([None, "nightly", "hourly"]),
            "status": pick(
                [None, "success", "success", "failed", "SUCCESS", "running"]
            ),
            "rows_processed": pick([None, 0, rng.randrange(500)]),
            "started_at": pick(
                [None, random_ts(), random_ts(), random_ts("2025-10-01", 3)]
            ),
            "ended_at": pick([None, random_ts()]),
            "error_message": pick([None, "boom\n" * 500]),
            "model_version": pick([None, "v1", "v2"]),
            "drift_score": pick([None, 0, 0.3, 0.4999, 0.5]),
            "mape": pick([None, 0.1, 0.2, 0.2999, 0.3]),
            "rmse": pick([None, 2.5]),
            "breached": pick([None, True, False, False]),
            "new_mape": pick([None, 0.25, 0.4]),
            "promoted": pick([None, True, False]),
        }

    def make_calendar_event() -> dict:
        start = (
            random_ts("2025-08-01", 300).date()
            if rng.random() < 0.7
            else date(2025, 12, pick([20, 28]))
        )
        return {
            "event_name": pick(
                [
                    "Sale",
                    "sale ",
                    "Baseline",
                    "RAMADAN to Fitr",
                    "Blackthorn",
                    "Fête du FITR",
                    "Adha",
                ]
            ),
            "event_type": pick(
                [
                    "retail",
                    "ramadan",
                    "pre_eid_fitr",
                    "eid_fitr",
                    "eid_adha",
                    "nikah",
                    "Nikah",
                    "black_friday",
                ]
            ),
            "start_date": start,
            "end_date": start + timedelta(pick([0, 2, 2, 9, 9, 20, -3])),
        }

    # The last two names sort differently by code point and by UTF-16 code unit.
    category_names = [
        "Robes",
        "Robes",
        "robes",
        "",
        'Écharpes "d\'hiver"',
        "Unsold",
        "Ａ",
        "\U0001f381",
    ]
    deliveries = [make_delivery(delivery_id) for delivery_id in range(150)]
    return {
        "categories": [
            {"category_id": f"k{n}", "category_name": name}
            for n, name in enumerate(category_names)
        ],
        "calendar_events": [
            {"calendar_event_id": f"e{n}", **make_calendar_event()} for n in range(22)
        ],
        "customers": [
            {
                "customer_id": f"c{n}",
                "email": pick(
                    [
                        "ÉLO@example.test",
                        "élo@example.test",
                        " A@example.test",
                        f"u{n}@example.test",
                    ]
                ),
                "country": pick(["France", "france", "Maroc"]),
                "city": pick([None, " ", "Lyon"]),
                "consent_marketing": pick([True, False]),
                "acquisition_source": pick(
                    [None, "instagram", "tiktok", "TikTok", "affiliate", "ads"]
                ),
                "updated_at": random_ts("2021-03-15", 3),
            }
            for n in (*range(40), *range(50, 70))
        ],
        "products": [
            {
                "product_id": f"p{n}",
                "sku": f"SKU-{n % 9}",
                "category_id": f"k{5 if n >= 20 else [0, 1, 2, 3, 4, 6, 7, 0, 99][n % 9]}",
                "price_eur": random_amount(),
                "cost_eur": random_amount(),
                "seasonality_tag": pick([None, None, "eid"]),
            }
            for n in (*range(17), 20, 21)
        ],
        "inventory": [
            {
                "product_id": f"p{rng.randrange(23)}",
                "stock_quantity": pick([0, -3, 4, 11, 900]),
                "reorder_threshold": pick([0, 4, 10]),
            }
            for _ in range(30)
        ],
        "shop_orders": [
            {"order_id": f"o{n}", "created_at": random_ts(days=196), **make_order()}
            for n in range(500)
        ],
        "order_items": [
            {
                "order_id": pick(
                    ["o0", f"o{rng.randrange(520)}", f"o{rng.randrange(520)}"]
                ),
                **make_line(f"l{n}"),
            }
            for n in range(1400)
        ],
        "shipments": [
            {"order_id": f"o{rng.randrange(520)}", **make_shipment(f"s{n}")}
            for n in range(300)
        ],
        "marketing_events": [
            {
                "customer_id": pick([None, f"c{rng.randrange(45, 60)}"]),
                "event_timestamp": random_ts("2023-03-15", 3),
            }
            for _ in range(30)
        ],
        "rag_conversations": [
            {
                "customer_id": pick([None, f"c{rng.randrange(55, 75)}"]),
                "question": pick(
                    [None, "", "two\nlines", "مرحبا \U0001f44b", "long " * 3000]
                ),
                "conversation_timestamp": random_ts("2023-03-15", 3),
            }
            for _ in range(20)
        ],
        "order_feed": deliveries + rng.sample(deliveries, 20),
        "ops_log": [make_log_entry() for _ in range(400)],
    }
