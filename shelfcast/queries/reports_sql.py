"""DuckDB reference queries for validating the sales and calendar reports."""

from shelfcast.queries.shared_sql import EVENT_KINDS, SALES, divide_half_up, utc_day

DAILY_REVENUE_OF_SALES = """
SELECT date, year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS week,
       sum(line_total)::DECIMAL(20,2) AS total_revenue, sum(discount) AS total_discount,
       sum(shipping) AS total_shipping, sum(margin)::DECIMAL(24,3) AS total_margin,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold
FROM sales GROUP BY date
"""

V_DAILY_REVENUE = f"WITH {SALES} {DAILY_REVENUE_OF_SALES}"

V_SALES_BY_CALENDAR_EVENT = f"""
WITH {SALES}
SELECT event_name, event_type, year(date)::INT AS year,
       sum(line_total)::DECIMAL(20,2) AS total_revenue, sum(discount) AS total_discount,
       sum(margin)::DECIMAL(24,3) AS total_margin, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_sold,
       round(avg(line_total / nullif(quantity, 0))::DECIMAL(30,9), 2)::DECIMAL(20,2) AS avg_unit_revenue
FROM sales JOIN calendar_events USING (calendar_event_id) GROUP BY 1, 2, 3
"""

V_TOP_PRODUCTS = f"""
WITH {SALES}
SELECT sku, product_name, category, seasonality_tag, sum(line_total)::DECIMAL(20,2) AS total_revenue,
       sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_id) AS order_count,
       rank() OVER (ORDER BY sum(line_total) DESC) AS revenue_rank
FROM sales GROUP BY 1, 2, 3, 4
"""

_REVENUE = "sum(line_total)::DECIMAL(20,2) AS revenue"
_RANK = "(rank() OVER (ORDER BY sum(line_total) DESC))::INT AS revenue_rank"

REVENUE_BY_EVENT = f"""
WITH {SALES}
SELECT coalesce(event_name, 'Baseline') AS event, {_REVENUE}, {_RANK}
FROM sales LEFT JOIN calendar_events USING (calendar_event_id) GROUP BY 1
"""

PERIOD_KPIS = f"""
WITH {SALES},
periods(period, start_date, end_date) AS (
    SELECT 'recent', today - 90, today FROM span
    UNION ALL SELECT 'year_2025', DATE '2025-01-01', DATE '2025-12-31'
    UNION ALL SELECT 'year_2027', DATE '2027-01-01', DATE '2027-12-31'
)
SELECT period, start_date, end_date, coalesce(sum(line_total), 0)::DECIMAL(20,2) AS revenue,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total) / count(DISTINCT order_id), 0)::DOUBLE AS aov
FROM periods LEFT JOIN sales ON date BETWEEN start_date AND end_date GROUP BY 1, 2, 3
"""

SQL_REVENUE_BY_DAY = f"""
WITH {SALES}
SELECT date, {_REVENUE}, sum(quantity)::BIGINT AS units FROM sales WHERE year(date) = 2025 GROUP BY 1
"""

TOP_CATEGORIES = f"""
WITH {SALES}
SELECT category, {_REVENUE}, sum(quantity)::BIGINT AS units, {_RANK}
FROM sales WHERE year(date) = 2025 GROUP BY 1
"""

TOP_CHANNELS = f"""
WITH {SALES} SELECT channel, {_REVENUE}, {_RANK} FROM sales WHERE year(date) = 2025 GROUP BY 1
"""


def snapshot_cte(condition: str) -> str:
    """Build the `snapshot` CTE with KPIs and rankings for sales matching `condition`. Requires the `SALES` CTEs."""
    return f"""
chosen AS (SELECT * FROM sales WHERE {condition}),
snapshot AS (
    SELECT round(exact_revenue)::DECIMAL(20,0) AS revenue, n_orders, units,
           {divide_half_up("exact_revenue", "greatest(n_orders, 1)", 1)} AS aov,
           (SELECT coalesce(list(c ORDER BY c.revenue DESC, c.category NULLS LAST), [])
            FROM (SELECT category, {_REVENUE}, sum(quantity)::BIGINT AS units FROM chosen GROUP BY 1) c
           ) AS top_categories,
           (SELECT coalesce(list(c ORDER BY c.revenue DESC, c.channel), [])
            FROM (SELECT channel, {_REVENUE} FROM chosen GROUP BY 1) c) AS top_channels
    FROM (SELECT coalesce(sum(line_total), 0) AS exact_revenue, count(DISTINCT order_id) AS n_orders,
                 coalesce(sum(quantity), 0)::BIGINT AS units FROM chosen)
)"""


EXECUTIVE_SNAPSHOT = f"""
WITH {SALES}, {snapshot_cte("date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'")}
SELECT DATE '2026-01-01' AS start_date, DATE '2026-03-31' AS end_date, * FROM snapshot
"""

EVENT_UPLIFT = f"""
WITH placed AS (SELECT {utc_day("order_date")} AS date FROM shop_orders),
windows AS (SELECT *, greatest(end_date - start_date + 1, 0)::INT AS n_days FROM calendar_events),
ordinary AS (
    SELECT date FROM (SELECT DATE '2000-01-01' + n::INT AS date FROM range(15000) t(n))
    WHERE NOT EXISTS (SELECT 1 FROM windows WHERE date BETWEEN start_date AND end_date)
),
baseline AS (
    SELECT calendar_event_id, date FROM windows JOIN ordinary ON date < start_date
    QUALIFY row_number() OVER (PARTITION BY calendar_event_id ORDER BY date DESC) <= n_days
),
counted AS (
    SELECT calendar_event_id, event_name, n_days,
           (SELECT count(*) FROM placed WHERE date BETWEEN w.start_date AND w.end_date) AS event_orders,
           (SELECT count(*) FROM placed JOIN baseline b USING (date)
            WHERE b.calendar_event_id = w.calendar_event_id) AS baseline_orders
    FROM windows w
)
SELECT *, event_orders / greatest(baseline_orders, 1) AS uplift,
       event_orders >= 2 * greatest(baseline_orders, 1) AS visible
FROM counted
"""

PRODUCT_CATEGORIES = """
SELECT category_name AS category, count(*) AS n_products FROM products JOIN categories USING (category_id) GROUP BY 1
"""

DATA_TODAY = f"WITH {SALES} SELECT today FROM span"

UPCOMING_EVENTS = f"""
WITH {SALES}
SELECT calendar_event_id, event_name, event_type, start_date, today, (start_date - today)::INT AS days_until
FROM calendar_events JOIN span ON start_date BETWEEN today AND today + 60
"""

EVENT_OVERLAYS = f"""
WITH {SALES}, {EVENT_KINDS}
SELECT calendar_event_id, event_name, kind, if(kind IN ('ramadan', 'nikah'), 'span', 'point') AS shape,
       start_date AS from_date, if(kind IN ('ramadan', 'nikah'), end_date, start_date) AS to_date
FROM event_kinds JOIN span ON end_date >= today - 90 AND start_date <= today + 29
WHERE kind IS NOT NULL
"""

# Exact reference results that the two approximate queries must match within tolerance.
EXACT_CALENDAR_PERIOD_KPIS = f"""
WITH {SALES}
SELECT period, {_REVENUE}, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM sales)
GROUP BY 1
"""

EXACT_MONTHLY_SALES_DRIFT = f"""
WITH {SALES},
measured AS (
    SELECT date_trunc('month', date)::DATE AS month,
           unnest(['quantity', 'unit_price', 'line_total']) AS column_name,
           unnest([quantity::DOUBLE, unit_price, line_total]) AS value
    FROM sales
),
sided AS (
    SELECT *, 1 AS current FROM measured
    UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, column_name, value, 0 FROM measured
),
gaps AS (
    SELECT *, abs(sum(current) OVER below / nullif(sum(current) OVER pair, 0)
                  - sum(1 - current) OVER below / nullif(sum(1 - current) OVER pair, 0)) AS gap
    FROM sided
    WINDOW pair AS (PARTITION BY month, column_name), below AS (PARTITION BY month, column_name ORDER BY value)
)
SELECT month, column_name, sum(1 - current)::BIGINT AS n_previous, sum(current)::BIGINT AS n_current,
       max(gap) AS ks_d
FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
"""
