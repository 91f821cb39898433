"""Common table expressions shared by the DuckDB reference queries.

The reference queries implement each definition as directly as possible, regardless of performance, so that they
share no optimizations with the Spark plans they validate.
"""


def utc_day(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"


def divide_half_up(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for exact division of two amounts with up to two decimals, rounding half away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(({denominator}) * 100)::HUGEINT"
    scaled = f"sign({dividend}) * ((2 * abs({dividend}) * {10**places} + {divisor}) // (2 * {divisor}))"
    return (
        f"(({scaled})::DECIMAL(30,0) * {10**-places:.{places}f})::DECIMAL(20,{places})"
    )


def top_priority_event_sql(day: str) -> str:
    """Return the clauses after SELECT for a subquery that finds the highest-priority calendar event on `day`."""
    return f"""FROM calendar_events WHERE {day} BETWEEN start_date AND end_date
    AND event_type IN ('pre_eid_fitr', 'eid_fitr', 'eid_adha', 'ramadan', 'black_friday', 'nikah')
    ORDER BY CASE event_type WHEN 'pre_eid_fitr' THEN 1 WHEN 'black_friday' THEN 3 WHEN 'nikah' THEN 4
                             ELSE 2 END, start_date, calendar_event_id
    LIMIT 1"""


def _sales_cte(orders_table: str, lines_table: str) -> str:
    return f"""
sales AS (
    SELECT l.*, o.customer_id, o.date, o.total_amount, o.discount_amount, o.shipping_cost,
           coalesce(o.acquisition_channel, 'direct') AS channel,
           c.country, p.sku, p.product_name, p.seasonality_tag, k.category_name AS category,
           if(o.total_amount = 0, 0, o.discount_amount::DOUBLE * l.line_total / o.total_amount) AS discount,
           o.shipping_cost::DOUBLE / l.n_lines AS shipping,
           l.line_total - 0.6 * l.unit_price::DECIMAL(20,2) * l.quantity AS margin,
           (SELECT e.calendar_event_id FROM calendar_events e
            WHERE o.date BETWEEN e.start_date AND e.end_date
            ORDER BY e.end_date - e.start_date, e.start_date DESC, md5(e.calendar_event_id)
            LIMIT 1) AS calendar_event_id
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n_lines FROM {lines_table}) l
    JOIN (SELECT *, {utc_day("order_date")} AS date FROM {orders_table}) o ON o.order_id = l.order_id
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN products p ON p.product_id = l.product_id
    LEFT JOIN categories k ON k.category_id = p.category_id
    WHERE year(o.date) BETWEEN 2023 AND 2027
),
span AS (
    SELECT min(date) AS first_day, max(date) AS last_day, coalesce(max(date) + 1, DATE '2026-06-12') AS today
    FROM sales
)"""


SALES = _sales_cte("shop_orders", "order_items")
LOADED_SALES = _sales_cte("loaded_orders", "loaded_lines")

FACT_OF_SALES = """
SELECT md5(order_item_id) AS sale_key, order_id, md5(customer_id) AS customer_key,
       md5(product_id) AS product_key, strftime(date, '%Y%m%d')::INT AS date_key, md5(channel) AS channel_key,
       md5(calendar_event_id) AS calendar_event_key, quantity, line_total AS revenue, discount,
       shipping AS shipping_cost, margin::DECIMAL(24,3) AS margin
FROM sales
"""

DAYS = "days AS (SELECT DATE '2023-01-01' + n::INT AS date FROM range(1826) t(n))"

MODELS = f"""{SALES}, {DAYS},
stg_categories AS (SELECT * FROM categories),
stg_calendar_events AS (SELECT * FROM calendar_events),
stg_customers AS (SELECT * REPLACE (lower(email) AS email) FROM customers),
stg_products AS (SELECT * FROM products),
stg_inventory AS (SELECT * FROM inventory),
stg_orders AS (
    SELECT order_id, customer_id, order_date, {utc_day("order_date")} AS order_day, total_amount,
           discount_amount, shipping_cost, payment_status, order_status,
           coalesce(acquisition_channel, 'direct') AS acquisition_channel, created_at
    FROM shop_orders
),
stg_order_items AS (SELECT * FROM order_items),
stg_shipments AS (SELECT * FROM shipments),
stg_marketing_events AS (SELECT * FROM marketing_events),
stg_rag_conversations AS (SELECT * FROM rag_conversations),
dim_customer AS (
    SELECT md5(customer_id) AS customer_key, customer_id, country, city,
           if(consent_marketing, 'engaged', 'standard') AS segment, acquisition_source
    FROM customers
),
dim_product AS (
    SELECT md5(product_id) AS product_key, product_id, sku, product_name, category_name AS category,
           seasonality_tag
    FROM products LEFT JOIN categories USING (category_id)
),
dim_date AS (SELECT strftime(date, '%Y%m%d')::INT AS date_key, date FROM days),
dim_channel AS (
    SELECT DISTINCT md5(acquisition_channel) AS channel_key, acquisition_channel AS channel_name
    FROM stg_orders
),
dim_calendar_event AS (SELECT md5(calendar_event_id) AS calendar_event_key, * FROM calendar_events),
fact_sales AS ({FACT_OF_SALES})"""

EVENT_KINDS = """
event_kinds AS (
    SELECT *, CASE WHEN label LIKE '%ramadan%' THEN 'ramadan' WHEN label LIKE '%fitr%' THEN 'eid_fitr'
                   WHEN label LIKE '%adha%' THEN 'eid_adha' WHEN label LIKE '%nikah%' THEN 'nikah'
                   WHEN label LIKE '%black%' THEN 'black_friday' END AS kind
    FROM (SELECT *, lower(event_name || ' ' || event_type) AS label FROM calendar_events)
)"""

DELIVERIES = """
delivered_lines AS (
    SELECT DISTINCT delivery_id, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS position
    FROM order_feed
),
faults AS (
    SELECT delivery_id, 'bad_line' AS reason FROM delivered_lines
    WHERE NOT coalesce(line.order_item_id IS NOT NULL AND line.product_id IS NOT NULL AND line.quantity >= 1
                       AND line.unit_price >= 0 AND line.line_total >= 0, false)
    UNION SELECT delivery_id, 'bad_shipment' FROM order_feed
    WHERE shipment IS NOT NULL
      AND (shipment.shipment_id IS NULL OR shipment.delivery_date < shipment.shipping_date)
    UNION SELECT delivery_id, 'missing_field' FROM order_feed
    WHERE order_id IS NULL OR customer_id IS NULL OR total_amount IS NULL
    UNION SELECT delivery_id, 'negative_amount' FROM order_feed
    WHERE total_amount < 0 OR discount_amount < 0 OR shipping_cost < 0
    UNION SELECT delivery_id, 'unknown_customer' FROM order_feed
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
    UNION SELECT delivery_id, 'unknown_product' FROM delivered_lines
    WHERE line.product_id IS NOT NULL AND line.product_id NOT IN (SELECT product_id FROM products)
),
good_deliveries AS (
    SELECT DISTINCT * FROM order_feed WHERE delivery_id NOT IN (SELECT delivery_id FROM faults)
)"""

LOADED = """
added_orders AS (
    SELECT order_id, customer_id, coalesce(order_date, received_at) AS order_date, total_amount,
           coalesce(discount_amount, 0)::DECIMAL(10,2) AS discount_amount,
           coalesce(shipping_cost, 0)::DECIMAL(10,2) AS shipping_cost,
           coalesce(payment_status, 'pending') AS payment_status,
           coalesce(order_status, 'pending') AS order_status,
           acquisition_channel, received_at AS created_at, delivery_id
    FROM good_deliveries WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, delivery_id) = 1
),
loaded_orders AS (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM added_orders),
loaded_lines AS (
    SELECT * FROM order_items
    UNION ALL
    SELECT line.order_item_id, order_id, line.product_id, line.quantity, line.unit_price, line.line_total
    FROM good_deliveries JOIN delivered_lines USING (delivery_id)
    WHERE line.order_item_id NOT IN (SELECT order_item_id FROM order_items)
    QUALIFY row_number() OVER (PARTITION BY line.order_item_id ORDER BY received_at, delivery_id, position) = 1
),
loaded_shipments AS (
    SELECT shipment_id, order_id, shipment_status FROM shipments
    UNION ALL
    SELECT shipment.shipment_id, order_id, coalesce(shipment.shipment_status, 'pending') FROM good_deliveries
    WHERE shipment IS NOT NULL AND shipment.shipment_id NOT IN (SELECT shipment_id FROM shipments)
    QUALIFY row_number() OVER (PARTITION BY shipment.shipment_id ORDER BY received_at, delivery_id) = 1
)"""

RUNS = """
run_reports AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) AS n,
           count(*) OVER (PARTITION BY run_id) AS n_reports
    FROM ops_log WHERE kind = 'run' AND run_id IS NOT NULL
),
runs AS (
    SELECT a.run_id, a.dag_id, z.status, z.rows_processed, a.started_at, z.ended_at, a.error_message,
           a.logged_at AS run_at, a.log_id, a.n_reports
    FROM run_reports a JOIN run_reports z ON a.run_id = z.run_id AND a.n = 1 AND z.n = z.n_reports
)"""


def daily_series_ctes(key: str, from_own_first_sale: bool = False) -> str:
    """Return the CTEs `sold` (days with sales) and `panel` (all days, with lags). Requires `SALES` and `DAYS`."""
    start_column = "own_first_day" if from_own_first_sale else "first_day"
    return f"""
sold AS (SELECT {key}, date, sum(quantity)::BIGINT AS units FROM sales WHERE {key} IS NOT NULL GROUP BY ALL),
dense AS (
    SELECT k.{key}, d.date, coalesce(s.units, 0)::DOUBLE AS units
    FROM (SELECT {key}, min(date) AS own_first_day, (SELECT first_day FROM span) AS first_day
          FROM sold GROUP BY {key}) k
    JOIN days d ON d.date BETWEEN k.{start_column} AND (SELECT last_day FROM span)
    LEFT JOIN sold s ON s.{key} = k.{key} AND s.date = d.date
),
panel AS (
    SELECT *, lag(units, 7, 0) OVER w AS lag_7, lag(units, 14, 0) OVER w AS lag_14,
           lag(units, 30, 0) OVER w AS lag_30,
           if(count(*) OVER week = 7, sum(units) OVER week / 7, 0) AS rolling_7d,
           if(count(*) OVER month = 30, sum(units) OVER month / 30, 0) AS rolling_30d,
           row_number() OVER w - 1 AS earlier_days,
           (SELECT last_day FROM span) - date AS age
    FROM dense
    WINDOW w AS (PARTITION BY {key} ORDER BY date),
           week AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           month AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)"""


def weekly_forecast_cte(key: str, origins_sql: str) -> str:
    """Return the `forecast` CTE: 30 steps of the weekly baseline per (key, start, week) row of `origins_sql`."""
    prediction_sql = "greatest(0, 0.5 * if(len(week) = 7, week[1], 0) + 0.5 * (list_sum(week) / len(week)))"
    return f"""
steps({key}, start, week, step, prediction) AS (
    SELECT *, 0, NULL::DOUBLE FROM ({origins_sql})
    UNION ALL
    SELECT {key}, start, list_append(if(len(week) = 7, week[2:], week), {prediction_sql}), step + 1, {prediction_sql}
    FROM steps WHERE step < 30
),
forecast AS (SELECT {key}, step, start + (step - 1) AS forecast_date, prediction FROM steps WHERE step > 0)"""


def baseline_forecast_ctes(key: str) -> str:
    """Return the `forecast` CTE and all its dependencies, for use after WITH RECURSIVE."""
    origins_sql = f"SELECT {key}, max(date) + 1, list(units ORDER BY date) FROM panel WHERE age < 7 GROUP BY {key}"
    return f"{SALES}, {DAYS}, {daily_series_ctes(key, from_own_first_sale=True)}, {weekly_forecast_cte(key, origins_sql)}"


def upcoming_events_subquery(horizon_days: int) -> str:
    """Return a scalar subquery listing the events that start within `horizon_days`. Requires `SALES`."""
    return f"""(
    SELECT coalesce(list(struct_pack(event_name, event_type, days_until)
                         ORDER BY days_until, event_name, event_type), [])
    FROM (SELECT *, (start_date - (SELECT today FROM span))::INT AS days_until FROM calendar_events)
    WHERE days_until BETWEEN 0 AND {horizon_days}
)"""
