"""DuckDB reference queries that validate the stock signals and briefings."""

from shelfcast.queries.demand_sql import (
    BASELINE_FORECAST,
    CATEGORY_HISTORY,
    DEMAND_TREND,
)
from shelfcast.queries.reports_sql import snapshot_cte
from shelfcast.queries.shared_sql import (
    SALES,
    baseline_forecast_ctes,
    divide_half_up,
    upcoming_events_subquery,
)

_DAYS_OF_COVER = """CASE WHEN forecast_units IS NOT NULL THEN
    round((stock_units / greatest(0.01, forecast_units / 30))::DECIMAL(30,9), 1)::DOUBLE END AS cover_days"""

STOCK_BY_CATEGORY = """
SELECT category_name AS category, count(DISTINCT product_id) AS n_products,
       coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
       coalesce(sum(stock_quantity * price_eur::DECIMAL(20,2)), 0)::DECIMAL(20,2) AS stock_value
FROM products LEFT JOIN inventory USING (product_id) LEFT JOIN categories USING (category_id) GROUP BY 1
"""

STOCK_SIGNALS = f"""
WITH stock AS (
    SELECT category_name AS category, sum(stock_quantity)::BIGINT AS stock_units,
           round(sum(stock_quantity * price_eur::DECIMAL(20,2)))::DECIMAL(20,0) AS stock_value
    FROM inventory JOIN products USING (product_id) LEFT JOIN categories USING (category_id) GROUP BY 1
),
expected AS (SELECT category, sum(prediction) AS forecast_units FROM ({BASELINE_FORECAST}) GROUP BY 1)
SELECT category, stock_units, stock_value, trend_pct, forecast_units, {_DAYS_OF_COVER},
       coalesce(cover_days > 45, false) AS dormant, coalesce(sales_drop, false) AS sales_drop
FROM stock LEFT JOIN expected USING (category) LEFT JOIN ({DEMAND_TREND}) USING (category)
"""

_DORMANT_VALUE = (
    "(SELECT coalesce(sum(stock_value), 0)::DECIMAL(20,0) FROM signals WHERE dormant)"
)

STOCK_SIGNAL_SUMMARY = f"""
WITH {SALES}, signals AS ({STOCK_SIGNALS})
SELECT today, 21 AS lead_time_days, {_DORMANT_VALUE} AS dormant_value,
       (SELECT coalesce(list(category ORDER BY category), []) FROM signals WHERE dormant) AS dormant_categories,
       (SELECT coalesce(list(category ORDER BY category), []) FROM signals WHERE sales_drop)
           AS falling_categories,
       {upcoming_events_subquery(60)} AS upcoming_events
FROM span
"""

FORECAST_SNAPSHOT = f"""
WITH {SALES},
history AS (
    SELECT category, sum(units) AS units, count(*) AS n_days
    FROM ({CATEGORY_HISTORY}) WHERE recency <= 30 GROUP BY 1
),
expected AS (
    SELECT category, sum(prediction) AS total, max(prediction) AS peak FROM ({BASELINE_FORECAST}) GROUP BY 1
)
SELECT category, (SELECT today FROM span) AS today, coalesce(units, 0)::BIGINT AS history_units,
       {divide_half_up("coalesce(units, 0)", "coalesce(n_days, 1)", 2)} AS history_daily_mean,
       coalesce(total, 0) AS forecast_units, coalesce(total, 0) / 30 AS forecast_daily_mean,
       coalesce(peak, 0) AS forecast_peak, {upcoming_events_subquery(30)} AS upcoming_events
FROM (SELECT DISTINCT category_name AS category FROM categories JOIN products USING (category_id))
LEFT JOIN history USING (category) LEFT JOIN expected USING (category)
"""

DATA_OVERVIEW = f"""
WITH {SALES}, signals AS ({STOCK_SIGNALS}), {snapshot_cte("date >= (SELECT today - 90 FROM span)")}
SELECT (SELECT today FROM span) AS today, *,
       (SELECT coalesce(list(s ORDER BY s.category NULLS LAST), []) FROM signals s) AS signals,
       {_DORMANT_VALUE} AS dormant_value, {upcoming_events_subquery(60)} AS upcoming_events
FROM snapshot
"""

PRODUCT_STOCK_COVER = f"""
WITH RECURSIVE {baseline_forecast_ctes("product_id")},
stock AS (
    SELECT product_id, sku, sum(stock_quantity)::BIGINT AS stock_units,
           max(reorder_threshold) AS reorder_threshold
    FROM inventory JOIN products USING (product_id) GROUP BY 1, 2
)
SELECT *, {_DAYS_OF_COVER}, coalesce(cover_days < 21, false) AS stockout_before_delivery,
       coalesce(cover_days > 45, false) AS dormant, stock_units < reorder_threshold AS below_threshold
FROM stock
LEFT JOIN (SELECT product_id, sum(prediction) AS forecast_units FROM forecast GROUP BY 1) USING (product_id)
"""
