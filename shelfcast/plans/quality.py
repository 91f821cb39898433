"""Declarative data tests for the warehouse and data quality monitoring for its daily loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import total
from shelfcast.functions.dates import to_utc_date
from shelfcast.operators.data_tests import (
    accepted_values,
    holds,
    not_null,
    relationship,
    unique,
)
from shelfcast.plans.staging import get_silver_name
from shelfcast.sources.schemas import ACCEPTED_STATUSES
from shelfcast.sources.shop import Shop

# Columns that must each be non-null and unique, by model.
_UNIQUE_KEYS = {
    "stg_categories": ("category_id", "category_name"),
    "stg_calendar_events": ("calendar_event_id",),
    "stg_customers": ("customer_id",),
    "stg_products": ("product_id", "sku"),
    "stg_orders": ("order_id",),
    "stg_order_items": ("order_item_id",),
    "stg_shipments": ("shipment_id",),
    "stg_marketing_events": ("event_id",),
    "stg_rag_conversations": ("conversation_id",),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_date": ("date_key", "date"),
    "dim_channel": ("channel_key", "channel_name"),
    "dim_calendar_event": ("calendar_event_key",),
    "fact_sales": ("sale_key",),
}

# Additional columns that must be non-null, by model.
_REQUIRED_COLUMNS = {
    "stg_customers": ("email",),
    "stg_orders": ("customer_id",),
    "stg_order_items": ("order_id", "product_id"),
    "fact_sales": ("order_id", "customer_key", "product_key", "date_key"),
}

WAREHOUSE_TESTS = (
    *(
        test(model, key)
        for model, keys in _UNIQUE_KEYS.items()
        for key in keys
        for test in (not_null, unique)
    ),
    *(
        not_null(model, column)
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        accepted_values(get_silver_name(table), column, statuses)
        for (table, column), statuses in ACCEPTED_STATUSES.items()
    ),
    relationship("fact_sales", "customer_key", "dim_customer"),
    relationship("fact_sales", "product_key", "dim_product"),
    relationship("fact_sales", "date_key", "dim_date"),
    holds("fact_sales", "revenue", "non_negative", "revenue >= 0"),
    not_null("fact_sales", "customer_key", name="no_orphan"),
)

# Tests run on every daily load, by table.
LOAD_TESTS = {
    "shop_orders": (
        "customer_exists",
        "payment_status_accepted",
        "order_status_accepted",
    ),
    "order_items": ("product_exists", "line_total_not_negative"),
    "shipments": ("shipment_status_accepted",),
}


def compute_suite_pass_rates(test_results: DataFrame) -> DataFrame:
    """Compute the pass rate per run and model from the stored warehouse test results.

    `newly_failed` counts the failing tests that passed on their previous run.
    """
    previous_failures = F.lag("failures").over(
        Window.partitionBy("model", "column_name", "test").orderBy("tested_at")
    )
    *counts, pass_rate = _pass_rate_aggregates()
    newly_failed = F.expr("int(count_if(failures > 0 AND before = 0)) AS newly_failed")
    by_model = test_results.withColumn("before", previous_failures).groupBy(
        "tested_at", "run_id", "model"
    )
    run_window = Window.partitionBy("tested_at", "run_id")
    run_pass_rate = F.sum("n_passed").over(run_window) / F.sum("n_tests").over(
        run_window
    )
    return by_model.agg(*counts, newly_failed, pass_rate).withColumn(
        "run_pass_rate", run_pass_rate
    )


def _pass_rate_aggregates() -> list[Column]:
    return [
        F.expr("int(count(*)) AS n_tests"),
        F.expr("int(count_if(failures = 0)) AS n_passed"),
        F.expr("sum(failures) AS failures"),
        F.expr("count_if(failures = 0) / count(*) AS pass_rate"),
    ]


def _is_invalid_status(table: str, column: str) -> Column:
    return ~F.col(column).isin(*ACCEPTED_STATUSES[table, column])


def run_load_tests(shop: Shop) -> DataFrame:
    """Return one row (run_day, table_name, test, n_rows, failures) per daily load and test.

    A load consists of the orders created on one UTC day, with their items and shipments. Intermediate
    columns named after a table hold its row count, and those named after a test hold its failure count.
    """
    order_counts = (
        shop["shop_orders"]
        .join(
            shop["customers"].selectExpr("customer_id", "true AS known"),
            "customer_id",
            "left",
        )
        .select(
            "order_id",
            to_utc_date("created_at").alias("run_day"),
            F.lit(1).alias("shop_orders"),
            F.isnull("known").cast("int").alias("customer_exists"),
            _is_invalid_status("shop_orders", "payment_status")
            .cast("int")
            .alias("payment_status_accepted"),
            _is_invalid_status("shop_orders", "order_status")
            .cast("int")
            .alias("order_status_accepted"),
        )
    )
    item_counts = (
        shop["order_items"]
        .join(
            shop["products"].selectExpr("product_id", "true AS known"),
            "product_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS order_items"),
            F.expr("count_if(known IS NULL) AS product_exists"),
            F.expr("count_if(line_total < 0) AS line_total_not_negative"),
        )
    )
    shipment_counts = (
        shop["shipments"]
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS shipments"),
            F.count_if(_is_invalid_status("shipments", "shipment_status")).alias(
                "shipment_status_accepted"
            ),
        )
    )
    table_tests = [
        (table, test) for table, tests in LOAD_TESTS.items() for test in tests
    ]
    stack_args = ", ".join(
        f"'{table}', '{test}', {table}, {test}" for table, test in table_tests
    )
    return (
        order_counts.join(item_counts, "order_id", "left")
        .join(shipment_counts, "order_id", "left")
        .groupBy("run_day")
        .agg(
            *(
                total(name).alias(name)
                for name in (*LOAD_TESTS, *(test for _, test in table_tests))
            )
        )
        .selectExpr(
            "run_day",
            f"stack({len(table_tests)}, {stack_args}) AS (table_name, test, n_rows, failures)",
        )
        .filter("n_rows > 0")
    )


def compute_load_pass_rates(history: DataFrame) -> DataFrame:
    """Compute the pass rate per load and table from stored `run_load_tests` results."""
    return history.groupBy("run_day", "table_name").agg(
        F.expr("max(n_rows) AS n_rows"), *_pass_rate_aggregates()
    )


def detect_load_anomalies(
    history: DataFrame,
    baseline_loads: int = 28,
    min_loads: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute z-scores for each load and table against the previous `baseline_loads` loads, and flag anomalies.

    Volume is anomalous when it is at least `threshold` standard deviations from the baseline mean, in
    either direction. Failures are anomalous when they exceed the expected count (baseline failure rate
    times row count) by as many standard deviations. The standard deviation is floored at that of a Poisson
    count, and at 1, so that a low-variance history does not trigger an alert on a single row. Loads with
    fewer than `min_loads` previous loads get null scores.
    """
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("run_day")
        .rowsBetween(-baseline_loads, -1)
    )
    failure_rate = F.try_divide(
        F.sum("failures").over(baseline_window), F.sum("n_rows").over(baseline_window)
    )
    load_stats = compute_load_pass_rates(history).select(
        "run_day",
        "table_name",
        F.count("*").over(baseline_window).cast("int").alias("n_earlier_loads"),
        "n_rows",
        F.avg("n_rows").over(baseline_window).alias("expected_n_rows"),
        F.stddev_samp("n_rows").over(baseline_window).alias("deviation_n_rows"),
        "failures",
        (F.col("n_rows") * failure_rate).alias("expected_failures"),
        F.stddev_samp("failures").over(baseline_window).alias("deviation_failures"),
    )

    def z_score(metric: str) -> Column:
        stddev = f"greatest(deviation_{metric}, sqrt(expected_{metric}), 1)"
        return F.expr(
            f"if(n_earlier_loads >= {min_loads}, ({metric} - expected_{metric}) / {stddev}, NULL)"
        )

    return (
        load_stats.withColumns(
            {"volume_score": z_score("n_rows"), "failure_score": z_score("failures")}
        )
        .selectExpr(
            "* EXCEPT (deviation_n_rows, deviation_failures)",
            f"coalesce(round(abs(volume_score), 9) >= {threshold}, false) AS unusual_volume",
            f"coalesce(round(failure_score, 9) >= {threshold}, false) AS unusual_failures",
        )
        .withColumn("anomalous", F.expr("unusual_volume OR unusual_failures"))
    )
