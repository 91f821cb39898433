"""DuckDB reference queries for validating the data quality tests and audits."""

from shelfcast.queries.shared_sql import DELIVERIES, LOADED, MODELS, SALES, utc_day
from shelfcast.sources.schemas import SOURCE_TABLES, WRITE_TIMESTAMP_COLUMNS

_PAYMENT_STATUSES = "('paid', 'pending', 'refunded')"
_ORDER_STATUSES = "('delivered', 'shipped', 'processing', 'cancelled', 'pending')"
_SHIPMENT_STATUSES = "('delivered', 'in_transit', 'pending', 'shipped')"

_UNIQUE_COLUMNS = """
    stg_categories.category_id stg_categories.category_name stg_calendar_events.calendar_event_id
    stg_customers.customer_id stg_products.product_id stg_products.sku stg_orders.order_id
    stg_order_items.order_item_id stg_shipments.shipment_id stg_marketing_events.event_id
    stg_rag_conversations.conversation_id dim_customer.customer_key dim_customer.customer_id
    dim_product.product_key dim_product.product_id dim_date.date_key dim_date.date dim_channel.channel_key
    dim_channel.channel_name dim_calendar_event.calendar_event_key fact_sales.sale_key
"""
_NOT_NULL_COLUMNS = f"""{_UNIQUE_COLUMNS}
    stg_customers.email stg_orders.customer_id stg_order_items.order_id stg_order_items.product_id
    fact_sales.order_id fact_sales.customer_key fact_sales.product_key fact_sales.date_key
"""


def _union_all(statements) -> str:
    return "\nUNION ALL ".join(statements)


# (model, column, test, failure condition) tuples. In each condition, `v` is a column value and `n` is its row count.
_TESTS = [
    (*qualified_column.split("."), test, failure_condition)
    for columns, test, failure_condition in (
        (_NOT_NULL_COLUMNS, "not_null", "v IS NULL"),
        (_UNIQUE_COLUMNS, "unique", "v IS NOT NULL AND n > 1"),
        (
            "stg_orders.payment_status",
            "accepted_values",
            f"v NOT IN {_PAYMENT_STATUSES}",
        ),
        ("stg_orders.order_status", "accepted_values", f"v NOT IN {_ORDER_STATUSES}"),
        (
            "stg_shipments.shipment_status",
            "accepted_values",
            f"v NOT IN {_SHIPMENT_STATUSES}",
        ),
        (
            "fact_sales.customer_key",
            "relationships",
            "v NOT IN (SELECT customer_key FROM dim_customer)",
        ),
        (
            "fact_sales.product_key",
            "relationships",
            "v NOT IN (SELECT product_key FROM dim_product)",
        ),
        (
            "fact_sales.date_key",
            "relationships",
            "v NOT IN (SELECT date_key FROM dim_date)",
        ),
        ("fact_sales.revenue", "non_negative", "v < 0"),
        ("fact_sales.customer_key", "no_orphan", "v IS NULL"),
    )
    for qualified_column in columns.split()
]


def _union_test_queries(select_exprs: str) -> str:
    return _union_all(
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, {select_exprs}"
        f" FROM (SELECT {column} AS v, count(*) AS n FROM {model} GROUP BY 1) WHERE {failure_condition}"
        for model, column, test, failure_condition in _TESTS
    )


_FAILURE_COUNT = "if(test IN ('unique', 'accepted_values'), count(*), coalesce(sum(n), 0))::BIGINT AS failures"
TEST_RESULTS = f"test_results AS ({_union_test_queries(_FAILURE_COUNT)})"

FAILING_VALUES = (
    f"WITH {MODELS} {_union_test_queries('v::VARCHAR AS value, n AS n_rows')}"
)

QUALITY_SUITE = f"""
WITH {MODELS}, {TEST_RESULTS} SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM test_results
"""

_MODEL_ROW_COUNTS = _union_all(
    f"SELECT '{m}' AS model, count(*) AS n_rows FROM {m}"
    for m in sorted({test[0] for test in _TESTS})
)
_TEST_METRICS = f"""{MODELS}
SELECT * FROM ({_union_test_queries(f"coalesce(sum(n), 0)::BIGINT AS failing_rows, {_FAILURE_COUNT}")})
JOIN ({_MODEL_ROW_COUNTS}) USING (model)"""

# Test suite results before the feed is loaded and after a full rebuild that includes it.
SUITE_AFTER_FEED = f"""
WITH {DELIVERIES}, {LOADED},
earlier AS (WITH {_TEST_METRICS}),
later AS (
    WITH shop_orders AS (FROM loaded_orders), order_items AS (FROM loaded_lines),
         shipments AS (FROM loaded_shipments), {_TEST_METRICS}
)
SELECT model, column_name, test, earlier.n_rows AS rows_before, earlier.failing_rows AS failing_rows_before,
       later.n_rows, later.failing_rows, later.failures, if(later.failures = 0, 'pass', 'fail') AS status
FROM earlier JOIN later USING (model, column_name, test)
"""

WAREHOUSE_SMOKE_CHECKS = f"""
WITH {MODELS},
floors(check_name, observed, required) AS (
    SELECT 'customers', count(*), 1000 FROM customers
    UNION ALL SELECT 'stg_customers', count(*), 1000 FROM stg_customers
    UNION ALL SELECT 'orders', count(*), 5000 FROM shop_orders
    UNION ALL SELECT 'stg_orders', count(*), 5000 FROM stg_orders
    UNION ALL SELECT 'calendar_events', count(*), 12 FROM calendar_events
    UNION ALL SELECT 'fact_sales', count(*), 5000 FROM fact_sales
    UNION ALL SELECT 'dim_product', count(*), 100 FROM dim_product
    UNION ALL SELECT 'dim_date', count(*), 365 FROM dim_date
    UNION ALL SELECT 'uplift', count(*) FILTER (order_day BETWEEN '2025-03-17' AND '2025-03-30'),
                     greatest(2, 2 * count(*) FILTER (order_day BETWEEN '2025-02-01' AND '2025-02-14'))
              FROM stg_orders
),
windows AS (SELECT event_type || '_' || year(start_date) AS label FROM calendar_events),
equalities(check_name, observed, required) AS (
    SELECT 'negative_revenue', count(*), 0 FROM fact_sales WHERE revenue < 0
    UNION ALL SELECT 'orphan_sales', count(*), 0 FROM fact_sales WHERE customer_key IS NULL
    UNION ALL SELECT wanted, (SELECT count(*) FROM windows WHERE label = wanted), 1
              FROM (VALUES ('ramadan_2024'), ('eid_fitr_2025'), ('eid_adha_2026')) t(wanted)
)
SELECT *, observed >= required AS passed FROM floors UNION ALL SELECT *, observed = required FROM equalities
"""

FEED_QUARANTINE = f"""
WITH {DELIVERIES}
SELECT delivery_id, received_at, order_id, list(DISTINCT reason ORDER BY reason) AS reasons
FROM order_feed JOIN faults USING (delivery_id) GROUP BY 1, 2, 3
"""

_NULL_COUNTS = _union_all(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,"
    f" count(*) FILTER ({column} IS NULL) AS n_nulls FROM {table}"
    for table, schema in SOURCE_TABLES.items()
    for column in schema.names
)
NULL_CHECKS = f"""
SELECT *, n_nulls / greatest(n_rows, 1) AS null_share, n_nulls = 0 AS complete FROM ({_NULL_COUNTS})
"""

_NOW = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"
_LATEST_TIMESTAMPS = _union_all(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,"
    f" count(*) FILTER ({column} > {_NOW}) AS n_future_rows,"
    f" max({column}) FILTER ({column} <= {_NOW}) AS newest_at FROM {table}"
    for table, column in WRITE_TIMESTAMP_COLUMNS.items()
)
SOURCE_FRESHNESS = f"""
SELECT *, (epoch_us({_NOW}) - epoch_us(newest_at)) / 3600e6 AS hours_behind,
       CASE WHEN hours_behind < 24 THEN 'green' WHEN hours_behind < 48 THEN 'orange'
            WHEN hours_behind >= 48 THEN 'red' END AS freshness
FROM ({_LATEST_TIMESTAMPS})
"""

DUPLICATE_KEYS = """
SELECT check_name, key_value, count(*) AS n_rows
FROM (SELECT 'customer_email', lower(email) FROM customers
      UNION ALL SELECT 'product_sku', sku FROM products
      UNION ALL SELECT 'inventory_product', product_id FROM inventory
      UNION ALL SELECT 'order_product', order_id || '|' || product_id FROM order_items
      UNION ALL SELECT 'tracking_number', tracking_number FROM shipments
      UNION ALL SELECT 'feed_order', order_id FROM order_feed) t(check_name, key_value)
WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

UNACCEPTED_STATUSES = _union_all(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS n_rows"
    f" FROM {table} WHERE {column} NOT IN {accepted_values} GROUP BY {column}"
    for table, column, accepted_values in (
        ("shop_orders", "payment_status", _PAYMENT_STATUSES),
        ("shop_orders", "order_status", _ORDER_STATUSES),
        ("shipments", "shipment_status", _SHIPMENT_STATUSES),
    )
)

ORPHAN_REFERENCES = _union_all(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, #1 AS row_id, {column} AS missing_id"
    f" FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"
    for child, column, parent in (
        ("products", "category_id", "categories"),
        ("inventory", "product_id", "products"),
        ("order_items", "product_id", "products"),
        ("order_items", "order_id", "shop_orders"),
        ("shipments", "order_id", "shop_orders"),
        ("shop_orders", "customer_id", "customers"),
        ("marketing_events", "customer_id", "customers"),
        ("rag_conversations", "customer_id", "customers"),
    )
)

RULE_VIOLATIONS = _union_all(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, #1 AS row_id FROM {table} WHERE {condition}"
    for table, rule, condition in (
        ("products", "negative_value", "price_eur < 0 OR cost_eur < 0"),
        ("inventory", "negative_value", "stock_quantity < 0 OR reorder_threshold < 0"),
        (
            "shop_orders",
            "negative_value",
            "total_amount < 0 OR discount_amount < 0 OR shipping_cost < 0",
        ),
        ("order_items", "negative_value", "unit_price < 0 OR line_total < 0"),
        ("order_items", "bad_quantity", "quantity < 1"),
        (
            "order_items",
            "line_total_mismatch",
            "line_total != quantity * unit_price::DECIMAL(20,2)",
        ),
        ("calendar_events", "dates_reversed", "end_date < start_date"),
        ("shipments", "dates_reversed", "delivery_date < shipping_date"),
    )
)

FACT_RECONCILIATION = f"""
WITH judged AS (
    SELECT l.*, CASE WHEN o.order_id IS NULL THEN 'no_order'
                     WHEN o.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer'
                     WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
                     WHEN year({utc_day("o.order_date")}) NOT BETWEEN 2023 AND 2027 THEN 'outside_dates'
                     ELSE 'kept' END AS outcome
    FROM order_items l LEFT JOIN shop_orders o ON o.order_id = l.order_id
)
SELECT outcome, count(order_item_id) AS n_lines, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0)::DECIMAL(20,2) AS revenue
FROM (VALUES ('no_order'), ('no_customer'), ('no_product'), ('outside_dates'), ('kept')) t(outcome)
LEFT JOIN judged USING (outcome) GROUP BY 1
"""

ALLOCATION_GAPS = f"""
WITH {SALES}
SELECT order_id, n_lines, count(*) AS n_sales, total_amount, sum(line_total)::DECIMAL(20,2) AS revenue,
       discount_amount, sum(discount) AS allocated_discount, shipping_cost, sum(shipping) AS allocated_shipping
FROM sales GROUP BY order_id, n_lines, total_amount, discount_amount, shipping_cost
HAVING count(*) != n_lines OR sum(line_total) != total_amount
"""

QUALITY_HISTORY = f"""
WITH verdicts(order_id, table_name, test, ok) AS (
    SELECT order_id, 'shop_orders', 1, customer_id IN (SELECT customer_id FROM customers) FROM shop_orders
    UNION ALL SELECT order_id, 'shop_orders', 2, payment_status IN {_PAYMENT_STATUSES} FROM shop_orders
    UNION ALL SELECT order_id, 'shop_orders', 3, order_status IN {_ORDER_STATUSES} FROM shop_orders
    UNION ALL SELECT order_id, 'order_items', 1, product_id IN (SELECT product_id FROM products)
              FROM order_items
    UNION ALL SELECT order_id, 'order_items', 2, line_total >= 0 FROM order_items
    UNION ALL SELECT order_id, 'shipments', 1, shipment_status IN {_SHIPMENT_STATUSES} FROM shipments
),
results AS (
    SELECT {utc_day("created_at")} AS run_day, table_name, test,
           count(*) AS n_rows, count(*) FILTER (NOT ok) AS failed
    FROM verdicts JOIN shop_orders USING (order_id) GROUP BY 1, 2, 3
)
SELECT run_day, table_name, n_rows, count(*)::INT AS n_tests, (count(*) FILTER (failed = 0))::INT AS n_passed,
       sum(failed)::BIGINT AS failures, avg((failed = 0)::INT) AS pass_rate
FROM results GROUP BY 1, 2, 3
"""

QUALITY_ANOMALIES = f"""
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_day) AS n FROM ({QUALITY_HISTORY})
),
compared AS (
    SELECT l.run_day, l.table_name, count(e.n)::INT AS n_earlier_loads,
           l.n_rows, avg(e.n_rows) AS expected_n_rows,
           l.failures, l.n_rows * sum(e.failures) / sum(e.n_rows) AS expected_failures,
           stddev_samp(e.n_rows) AS row_spread, stddev_samp(e.failures) AS failure_spread
    FROM loads l LEFT JOIN loads e ON e.table_name = l.table_name AND l.n - e.n BETWEEN 1 AND 28
    GROUP BY l.run_day, l.table_name, l.n_rows, l.failures
),
scored AS (
    SELECT * EXCLUDE (row_spread, failure_spread),
           if(n_earlier_loads < 7, NULL, (n_rows - expected_n_rows)
              / greatest(row_spread, sqrt(expected_n_rows), 1)) AS volume_score,
           if(n_earlier_loads < 7, NULL, (failures - expected_failures)
              / greatest(failure_spread, sqrt(expected_failures), 1)) AS failure_score
    FROM compared
)
SELECT *, coalesce(round(abs(volume_score), 9) >= 3, false) AS unusual_volume,
       coalesce(round(failure_score, 9) >= 3, false) AS unusual_failures,
       unusual_volume OR unusual_failures AS anomalous
FROM scored
"""


def _suite_as_of_sql(year: int) -> str:
    return f"""(
    WITH seen AS (SELECT * FROM main.shop_orders WHERE year({utc_day("created_at")}) <= {year}),
    shop_orders AS (SELECT * FROM seen),
    order_items AS (SELECT * FROM main.order_items SEMI JOIN seen USING (order_id)),
    shipments AS (SELECT * FROM main.shipments SEMI JOIN seen USING (order_id))
    SELECT '{year}' AS run_id, * FROM ({QUALITY_SUITE}))"""


SUITE_PASS_RATES = f"""
WITH history AS ({_union_all(map(_suite_as_of_sql, (2023, 2024, 2025)))} UNION ALL SELECT 'latest', * FROM ({QUALITY_SUITE})),
compared AS (
    SELECT *, lag(status) OVER (PARTITION BY model, column_name, test ORDER BY run_id) AS before,
           count(*) FILTER (status = 'pass') OVER (PARTITION BY run_id) / 58 AS whole_run
    FROM history
)
SELECT run_id, model, count(*)::INT AS n_tests, (count(*) FILTER (status = 'pass'))::INT AS n_passed,
       sum(failures)::BIGINT AS failures, (count(*) FILTER (status = 'fail' AND before = 'pass'))::INT AS newly_failed,
       n_passed / n_tests AS pass_rate, max(whole_run) AS run_pass_rate
FROM compared GROUP BY 1, 2
"""
