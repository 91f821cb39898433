"""DuckDB reference queries that validate the warehouse models and jobs."""

from shelfcast.queries import reports_sql
from shelfcast.queries.quality_sql import TEST_RESULTS
from shelfcast.queries.shared_sql import (
    DELIVERIES,
    FACT_OF_SALES,
    LOADED,
    LOADED_SALES,
    MODELS,
    SALES,
    top_priority_event_sql,
    utc_day,
)
from shelfcast.sources.schemas import SOURCE_TABLES

STG_CUSTOMERS = f"WITH {MODELS} SELECT * FROM stg_customers"
STG_ORDERS = f"WITH {MODELS} SELECT * FROM stg_orders"
STG_ORDER_ITEMS = "SELECT * FROM order_items"
STG_PRODUCTS = "SELECT * FROM products"
STG_INVENTORY = "SELECT * FROM inventory"
STG_SHIPMENTS = "SELECT * FROM shipments"
STG_MARKETING_EVENTS = "SELECT * FROM marketing_events"
STG_RAG_CONVERSATIONS = "SELECT * FROM rag_conversations"
DIM_CUSTOMER = f"WITH {MODELS} SELECT * FROM dim_customer"
DIM_PRODUCT = f"WITH {MODELS} SELECT * FROM dim_product"
DIM_CHANNEL = f"WITH {MODELS} SELECT * FROM dim_channel"
DIM_CALENDAR_EVENT = f"WITH {MODELS} SELECT * FROM dim_calendar_event"
FACT_SALES = f"WITH {MODELS} SELECT * FROM fact_sales"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in SOURCE_TABLES
)

_WINDOWS_OF_DAY = "FROM calendar_events WHERE order_day BETWEEN start_date AND end_date"
_BY_PRIORITY = top_priority_event_sql("order_day")

ORDER_EVENT_ATTRIBUTION = f"""
SELECT order_id, order_day, (SELECT count(*)::INT {_WINDOWS_OF_DAY}) AS n_windows,
       (SELECT calendar_event_id {_WINDOWS_OF_DAY}
        ORDER BY end_date - start_date, start_date DESC, md5(calendar_event_id) LIMIT 1) AS narrowest_event_id,
       (SELECT min(calendar_event_id) {_WINDOWS_OF_DAY}) AS first_event_id,
       (SELECT calendar_event_id {_BY_PRIORITY}) AS priority_event_id
FROM ({STG_ORDERS})
"""

_PUBLISHED = {
    **{f"stg_{table.removeprefix('shop_')}": "silver" for table in SOURCE_TABLES},
    **dict.fromkeys(
        [
            "dim_customer",
            "dim_product",
            "dim_date",
            "dim_channel",
            "dim_calendar_event",
        ],
        "gold",
    ),
    **dict.fromkeys(
        [
            "fact_sales",
            "v_daily_revenue",
            "v_sales_by_calendar_event",
            "v_top_products",
        ],
        "gold",
    ),
}
_MODEL_ROWS = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{model}' AS model, count(*) AS row_count FROM {model}"
    for model, layer in _PUBLISHED.items()
)

WAREHOUSE_REFRESH = f"""
WITH {MODELS}, {TEST_RESULTS},
v_daily_revenue AS ({reports_sql.V_DAILY_REVENUE}),
v_sales_by_calendar_event AS ({reports_sql.V_SALES_BY_CALENDAR_EVENT}),
v_top_products AS ({reports_sql.V_TOP_PRODUCTS}),
failing AS MATERIALIZED (SELECT model FROM test_results WHERE failures > 0)
SELECT m.*, (SELECT count(*)::INT FROM failing f WHERE f.model = m.model) AS failed_tests,
       if(EXISTS (SELECT 1 FROM failing), 'failed', 'success') AS run_status,
       (SELECT count(*) FROM shop_orders WHERE {utc_day("created_at")} >= '2026-03-14') AS new_orders
FROM ({_MODEL_ROWS}) m
"""

ORDER_CATCH_UP_LOAD = f"""
WITH {DELIVERIES}, {LOADED}
SELECT * EXCLUDE (delivery_id), if(delivery_id IS NULL, 'stored', 'feed') AS origin,
       (SELECT count(*) FROM loaded_lines l WHERE l.order_id = o.order_id) AS n_lines,
       (SELECT coalesce(sum(line_total), 0)::DECIMAL(20,2) FROM loaded_lines l
        WHERE l.order_id = o.order_id) AS lines_total,
       (SELECT count(*) FROM loaded_shipments s WHERE s.order_id = o.order_id) AS n_shipments
FROM loaded_orders o
"""

FACT_AFTER_FEED = f"WITH {DELIVERIES}, {LOADED}, {LOADED_SALES} {FACT_OF_SALES}"

FACT_INCREMENTAL_MERGE = f"""
SELECT n.sale_key, if(o.sale_key IS NULL, 'insert', 'update') AS change, n.order_id, n.date_key, n.quantity,
       n.revenue, n.discount, n.shipping_cost, n.margin
FROM ({FACT_AFTER_FEED}) n LEFT JOIN ({FACT_SALES}) o ON o.sale_key = n.sale_key
WHERE o.sale_key IS NULL OR o.shipping_cost != n.shipping_cost
"""

ORDER_LOOKUP = f"""
WITH {SALES},
stored(order_id, table_name, row_id, day, amount, status) AS (
    SELECT order_id, 'shop_orders', order_id, {utc_day("order_date")}, total_amount, order_status FROM shop_orders
    UNION ALL SELECT order_id, 'order_items', order_item_id, NULL, line_total, NULL FROM order_items
    UNION ALL SELECT order_id, 'shipments', shipment_id, shipping_date, NULL, shipment_status FROM shipments
    UNION ALL SELECT order_id, 'fact_sales', md5(order_item_id), date, line_total, NULL FROM sales
)
SELECT * REPLACE (coalesce(table_name, 'none') AS table_name)
FROM (SELECT DISTINCT order_id FROM order_feed WHERE order_id IS NOT NULL) LEFT JOIN stored USING (order_id)
"""

BOOTSTRAP_GOLD_LOAD = f"""
SELECT order_item_id, order_id, customer_id, product_id, order_day,
       CASE WHEN acquisition_source IN ('instagram', 'tiktok') THEN 'social'
            ELSE if(acquisition_source = 'affiliate', 'affiliate', 'direct') END AS segment,
       category_name AS category, coalesce(acquisition_channel, 'website') AS channel,
       (SELECT min(calendar_event_id) {_WINDOWS_OF_DAY}) AS calendar_event_id,
       quantity, line_total AS revenue, discount_amount AS discount, shipping_cost,
       (line_total - cost_eur::DECIMAL(20,2) * quantity)::DECIMAL(20,2) AS margin
FROM order_items
JOIN (SELECT *, {utc_day("order_date")} AS order_day FROM shop_orders) USING (order_id)
JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN categories USING (category_id)
"""

BRONZE_ORDER_MANIFEST = f"""
SELECT order_day, strftime(order_day, 'year=%Y/month=%m/day=%d') AS folder,
       (SELECT event_name {_BY_PRIORITY}) AS event, order_ids, len(order_ids) AS order_count
FROM (SELECT order_day, list(order_id ORDER BY order_id) AS order_ids FROM ({STG_ORDERS}) GROUP BY 1)
"""

CALENDAR_TOP_UP = """
WITH years AS (SELECT y::INT AS y, make_date(y, 11, 30) AS november_end FROM range(2022, 2028) t(y)),
fridays AS (SELECT y, november_end - ((isodow(november_end) + 2) % 7)::INT AS friday FROM years),
yearly(event_name, event_type, start_date, end_date) AS (
    SELECT 'Nikah Season ' || y, 'nikah', make_date(y, 6, 1), make_date(y, 8, 31) FROM years
    UNION ALL SELECT 'Summer Sale ' || y, 'retail', make_date(y, 7, 1), make_date(y, 7, 31) FROM years
    UNION ALL SELECT 'Black Friday ' || y, 'black_friday', friday, friday FROM fridays
)
SELECT event_name, event_type, start_date, end_date, 'stored' AS origin FROM calendar_events
UNION ALL SELECT *, 'added' FROM yearly WHERE event_name NOT IN (SELECT event_name FROM calendar_events)
"""


def _age_in_days(column: str) -> str:
    return f"DATE '2026-03-15' - {utc_day(column)}"


RETENTION_SWEEP = f"""
WITH activity(table_name, customer_id, expired) AS (
    SELECT 'shop_orders', customer_id, {_age_in_days("order_date")} > 1825 FROM shop_orders
    UNION ALL SELECT 'marketing_events', customer_id, {_age_in_days("event_timestamp")} > 1095 FROM marketing_events
    UNION ALL SELECT 'rag_conversations', customer_id, {_age_in_days("conversation_timestamp")} > 1095
              FROM rag_conversations
),
old_orders AS (SELECT order_id FROM shop_orders WHERE {_age_in_days("order_date")} > 1825),
judged AS (
    SELECT table_name, expired FROM activity
    UNION ALL SELECT 'order_items', order_id IN (FROM old_orders) FROM order_items
    UNION ALL SELECT 'shipments', order_id IN (FROM old_orders) FROM shipments
    UNION ALL SELECT 'customers', {_age_in_days("updated_at")} > 1825 AND NOT EXISTS (
                  SELECT 1 FROM activity a WHERE a.customer_id = c.customer_id AND NOT a.expired)
              FROM customers c
)
SELECT table_name, count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (expired) AS expired_rows
FROM (SELECT unnest(['customers', 'shop_orders', 'order_items', 'shipments', 'marketing_events',
                     'rag_conversations']) AS table_name)
LEFT JOIN judged USING (table_name) GROUP BY 1
"""

FACT_BY_MONTH = f"""
WITH {SALES}
SELECT strftime(date, '%Y-%m') AS month, min(date) AS first_day, max(date) AS last_day, count(*) AS n_sales,
       count(DISTINCT order_id) AS n_orders, sum(line_total)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (in_range) AS range_sales, sum(if(in_range, line_total, 0))::DECIMAL(20,2) AS range_revenue
FROM (SELECT *, date BETWEEN '2025-03-17' AND '2025-06-15' AS in_range FROM sales) GROUP BY 1
"""

MASKED_SILVER_PUBLISH = """
SELECT 'stg_customers' AS model, md5(customer_id) AS row_id, md5(customer_id) AS customer_id,
       ['email', 'first_name', 'last_name'] AS masked_columns
FROM customers
UNION ALL SELECT 'stg_orders', order_id, md5(customer_id), [] FROM shop_orders
UNION ALL SELECT 'stg_shipments', shipment_id, NULL, if(tracking_number IS NULL, [], ['tracking_number']) FROM shipments
UNION ALL SELECT 'stg_marketing_events', event_id, md5(customer_id), [] FROM marketing_events
UNION ALL SELECT 'stg_rag_conversations', conversation_id, md5(customer_id), if(question IS NULL, [], ['question'])
FROM rag_conversations
"""
