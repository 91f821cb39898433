"""Data quality audits that list or count invalid rows and values in the source tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_money, total
from shelfcast.functions.dates import Period, hours_since
from shelfcast.functions.text import lower_case
from shelfcast.operators.frames import create_literal_df, to_long, union_all
from shelfcast.plans.operations import freshness
from shelfcast.plans.star import SourceStar, StarSchema
from shelfcast.sources.schemas import (
    ACCEPTED_STATUSES,
    CHILD_TABLES,
    WRITE_TIMESTAMP_COLUMNS,
    id_column,
)
from shelfcast.sources.shop import Shop

# Per table, the conditions under which a row violates a rule. A condition that evaluates to null is not a violation.
VIOLATION_CONDITIONS = {
    "products": {"negative_value": "least(price_eur, cost_eur) < 0"},
    "inventory": {"negative_value": "least(stock_quantity, reorder_threshold) < 0"},
    "shop_orders": {
        "negative_value": "least(total_amount, discount_amount, shipping_cost) < 0"
    },
    "order_items": {
        "negative_value": "least(unit_price, line_total) < 0",
        "bad_quantity": "quantity < 1",
        "line_total_mismatch": "line_total != quantity * unit_price",
    },
    "shipments": {"dates_reversed": "delivery_date < shipping_date"},
    "calendar_events": {"dates_reversed": "end_date < start_date"},
}

LINE_OUTCOMES = ("no_order", "no_customer", "no_product", "outside_dates", "kept")

# Minimum row counts for the source and gold tables of a loaded warehouse.
MIN_ROW_COUNTS = {
    "customers": 1000,
    "shop_orders": 5000,
    "calendar_events": 12,
    "fact_sales": 5000,
    "dim_product": 100,
    "dim_date": 365,
}


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Criteria that a loaded warehouse must meet.

    Tables must meet `MIN_ROW_COUNTS`, with per-table overrides in `row_floors`. The calendar must have
    exactly one window for each event type and year in `windows`. `peak_days` must have at least
    `peak_factor` times as many orders as `ordinary_days`.
    """

    row_floors: Mapping[str, int] = field(default_factory=dict)
    windows: Sequence[tuple[str, int]] = (
        ("ramadan", 2024),
        ("eid_fitr", 2025),
        ("eid_adha", 2026),
    )
    peak_days: Period = Period(date(2025, 3, 17), date(2025, 3, 30))
    ordinary_days: Period = Period(date(2025, 2, 1), date(2025, 2, 14))
    peak_factor: int = 2


def compute_null_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null rate of every column, in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = df.selectExpr(
            "count(*) AS n_rows", *(f"count(`{c}`) AS `{c}`" for c in df.columns)
        )
        return to_long(non_null_counts, ["n_rows"], df.columns, "bigint").withColumn(
            "table_name", F.lit(name)
        )

    return union_all(profile_table(name, df) for name, df in tables.items()).selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "n_rows - value AS n_nulls",
        "coalesce(try_divide(n_rows - value, n_rows), 0) AS null_share",
        "n_rows = value AS complete",
    )


def check_source_freshness(shop: Shop, now: datetime) -> DataFrame:
    """Report the time since each source last changed, to detect stalled replication even when refreshes succeed.

    Rows dated after `now` are counted separately, so that clock skew cannot make a table look fresh indefinitely.
    """

    def get_write_stats(table: str, column: str) -> DataFrame:
        written_at = F.col(column)
        return shop[table].select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(written_at > now).alias("n_future_rows"),
            F.max(F.when(written_at <= now, written_at)).alias("newest_at"),
        )

    write_stats = union_all(
        get_write_stats(table, column)
        for table, column in WRITE_TIMESTAMP_COLUMNS.items()
    )
    lag_hours = hours_since("newest_at", now)
    return write_stats.withColumns(
        {"hours_behind": lag_hours, "freshness": freshness(lag_hours)}
    )


def find_duplicate_keys(shop: Shop) -> DataFrame:
    """Return the natural key values that occur more than once. Nulls are ignored."""
    natural_keys = {
        "customer_email": ("customers", lower_case("email")),
        "product_sku": ("products", F.col("sku")),
        "inventory_product": ("inventory", F.col("product_id")),
        "order_product": (
            "order_items",
            F.concat("order_id", F.lit("|"), "product_id"),
        ),
        "tracking_number": ("shipments", F.col("tracking_number")),
        "feed_order": ("order_feed", F.col("order_id")),
    }
    key_values = union_all(
        shop[table].select(F.lit(check).alias("check_name"), value.alias("key_value"))
        for check, (table, value) in natural_keys.items()
    )
    grouped = key_values.filter("key_value IS NOT NULL").groupBy(
        "check_name", "key_value"
    )
    return grouped.agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def find_invalid_statuses(shop: Shop) -> DataFrame:
    """Return the statuses that are not among the accepted values, with a row count for each."""
    invalid_df = union_all(
        shop[table]
        .filter(~F.col(column).isin(*statuses))
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS value",
        )
        for (table, column), statuses in ACCEPTED_STATUSES.items()
    )
    return invalid_df.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def find_orphan_references(shop: Shop) -> DataFrame:
    """Return the rows whose foreign key has no matching parent. All child tables of a parent share one join."""

    def find_orphans(parent: str) -> DataFrame:
        key = id_column(parent)
        children = union_all(
            shop[child].selectExpr(
                f"'{child}' AS table_name",
                f"'{key}' AS column_name",
                f"{id_column(child)} AS row_id",
                key,
            )
            for child in CHILD_TABLES[parent]
        )
        orphans = children.filter(F.col(key).isNotNull()).join(
            shop[parent], key, "left_anti"
        )
        return orphans.selectExpr(
            "table_name", "column_name", "row_id", f"{key} AS missing_id"
        )

    return union_all(map(find_orphans, CHILD_TABLES))


def rule_violations(
    shop: Shop, rules: Mapping[str, Mapping[str, str]] = VIOLATION_CONDITIONS
) -> DataFrame:
    """Return one row per source row and violated rule, in one scan per table and without a shuffle."""

    def find_violations(table: str) -> DataFrame:
        violated_rules = ", ".join(
            f"if({condition}, '{rule}', NULL)"
            for rule, condition in rules[table].items()
        )
        return (
            shop[table]
            .filter(
                " OR ".join(f"({condition})" for condition in rules[table].values())
            )
            .selectExpr(
                f"'{table}' AS table_name",
                f"explode(array_compact(array({violated_rules}))) AS rule",
                f"{id_column(table)} AS row_id",
            )
        )

    return union_all(map(find_violations, rules))


def reconcile_lines(star: SourceStar) -> DataFrame:
    """Summarize order lines by outcome: kept in the sales fact, or dropped for the first applicable reason.

    Each order's lines are aggregated separately for known and unknown products. This takes one shuffle
    by order, which the join reuses, and counting distinct orders needs no further shuffle.
    """

    def aggregate_where(name: str, condition: str) -> Column:
        metrics = {
            "n": "count(*)",
            "units": "sum(quantity)",
            "revenue": "sum(line_total)",
        }
        aggregates = ", ".join(
            f"{metric} FILTER (WHERE {condition}) AS {alias}"
            for alias, metric in metrics.items()
        )
        return F.expr(f"struct({aggregates}) AS {name}")

    shop = star.shop
    line_totals = (
        shop["order_items"]
        .join(
            shop["products"].selectExpr("product_id", "true AS listed"),
            "product_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            aggregate_where("known", "listed"),
            aggregate_where("unknown", "listed IS NULL"),
        )
    )
    orders = (
        shop["shop_orders"]
        .join(
            shop["customers"].selectExpr("customer_id", "true AS has_customer"),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "has_order": F.lit(True),
                "in_period": star.period.has_instant("order_date"),
            }
        )
    )
    outcome = """CASE WHEN has_order IS NULL THEN 'no_order'
                      WHEN has_customer IS NULL THEN 'no_customer'
                      WHEN NOT has_product THEN 'no_product'
                      WHEN in_period THEN 'kept'
                      ELSE 'outside_dates' END"""
    classified_df = (
        line_totals.join(orders, "order_id", "left")
        .selectExpr(
            "*", "stack(2, true, known, false, `unknown`) AS (has_product, part)"
        )
        .filter("part.n > 0")
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(
            "outcome",
            "part.*",
            "has_product OR known.n = 0 OR outcome = 'no_product' AS counts_order",
        )
    )
    all_outcomes = create_literal_df(
        star.spark, [(name,) for name in LINE_OUTCOMES], "outcome string"
    )
    return (
        union_all([classified_df, all_outcomes])
        .groupBy("outcome")
        .agg(
            total("n").alias("n_lines"),
            F.count_if("counts_order").alias("n_orders"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
    )


def allocation_gaps(star: SourceStar) -> DataFrame:
    """Return the orders whose allocated discount and shipping may not reconcile with the order header."""
    return (
        star.order_sales()
        .filter("n_sales != n_lines OR revenue != total_amount")
        .selectExpr(
            "order_id",
            "n_lines",
            "n_sales",
            "total_amount",
            "revenue",
            "discount_amount",
            "discount AS allocated_discount",
            "shipping_cost",
            "shipping AS allocated_shipping",
        )
    )


def _check_at_least(name: str, observed: Column, required: Column | int) -> Column:
    return _build_check_result(name, observed, F.lit(required), observed >= required)


def _check_equals(name: str, observed: Column, required: int) -> Column:
    return _build_check_result(name, observed, F.lit(required), observed == required)


def _build_check_result(
    name: str, observed: Column, required: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        required.cast("long").alias("required"),
        passed.alias("passed"),
    )


def smoke_checks(
    star: StarSchema, criteria: AcceptanceCriteria = AcceptanceCriteria()
) -> DataFrame:
    """Run post-load acceptance checks, in one scan per table. A failing check does not stop the others."""
    shop = star.shop
    min_row_counts = {**MIN_ROW_COUNTS, **criteria.row_floors}

    def check_min_rows(table: str, name: str | None = None) -> Column:
        return _check_at_least(name or table, F.count("*"), min_row_counts[table])

    def check_single_window(event_type: str, year: int) -> Column:
        n_windows = F.count_if(
            (F.col("event_type") == event_type) & (F.year("start_date") == year)
        )
        return _check_equals(f"{event_type}_{year}", n_windows, 1)

    peak_orders = F.count_if(criteria.peak_days.has_instant("order_date"))
    baseline_orders = F.count_if(criteria.ordinary_days.has_instant("order_date"))
    uplift_check = _check_at_least(
        "uplift",
        peak_orders,
        F.greatest(baseline_orders, F.lit(1)) * criteria.peak_factor,
    )
    sales_checks = [
        _check_equals("negative_revenue", F.expr("count_if(revenue < 0)"), 0),
        _check_equals("orphan_sales", F.expr("count_if(customer_key IS NULL)"), 0),
    ]
    # A staging model keeps every row of its source, so one count covers both.
    checks_by_table = [
        (
            shop["customers"],
            [check_min_rows("customers"), check_min_rows("customers", "stg_customers")],
        ),
        (
            shop["shop_orders"],
            [
                check_min_rows("shop_orders", "orders"),
                check_min_rows("shop_orders", "stg_orders"),
                uplift_check,
            ],
        ),
        (
            shop["calendar_events"],
            [
                check_min_rows("calendar_events"),
                *(check_single_window(*window) for window in criteria.windows),
            ],
        ),
        (star.fact_sales(), [check_min_rows("fact_sales"), *sales_checks]),
        (star.dim_product(), [check_min_rows("dim_product")]),
        (star.dim_date(), [check_min_rows("dim_date")]),
    ]
    results = union_all(
        df.agg(F.array(*checks).alias("checks")) for df, checks in checks_by_table
    )
    return results.select(F.inline("checks"))
