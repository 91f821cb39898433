"""DuckDB reference queries for validating account deduplication, customer features and profiles."""

from shelfcast.queries.shared_sql import SALES, divide_half_up

_BEHAVIOUR_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "aov",
    "discount_rate",
    "tenure_days",
)

CUSTOMERS_CLEAN = """
WITH accounts AS (
    SELECT customer_id, lower(email) AS email, first_value(customer_id) OVER person AS kept_customer_id,
           customer_id = kept_customer_id AS kept, count(*) OVER person AS n_accounts
    FROM customers c
    WINDOW person AS (PARTITION BY lower(c.email), if(c.email = '', customer_id, '')
                      ORDER BY updated_at DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
moved AS (
    SELECT kept_customer_id AS owner, kind
    FROM (SELECT customer_id, 'order' AS kind FROM shop_orders
          UNION ALL SELECT customer_id, 'event' FROM marketing_events
          UNION ALL SELECT customer_id, 'conversation' FROM rag_conversations) JOIN accounts USING (customer_id)
)
SELECT accounts.*, count(*) FILTER (kind = 'order') AS n_orders,
       count(*) FILTER (kind = 'event') AS n_marketing_events,
       count(*) FILTER (kind = 'conversation') AS n_conversations
FROM accounts LEFT JOIN moved ON owner = customer_id GROUP BY ALL
"""

CUSTOMER_FEATURES = f"""
WITH {SALES},
totals AS (
    SELECT md5(customer_id) AS customer_key, count(DISTINCT order_id) AS frequency,
           sum(line_total)::DECIMAL(20,2) AS monetary, sum(quantity)::BIGINT AS units,
           sum(discount) AS total_discount, min(date) AS first_order, max(date) AS last_order
    FROM sales GROUP BY 1
)
SELECT *, ((SELECT today FROM span) - last_order)::INT AS recency_days,
       (last_order - first_order)::INT AS tenure_days, {divide_half_up("monetary", "frequency", 2)} AS aov,
       least(1, greatest(0, total_discount / if(monetary > 0, monetary, 1))) AS discount_rate
FROM totals
"""

_Z_SCORES = ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS z_{c}"
    for c in _BEHAVIOUR_FEATURES
)
CUSTOMER_FEATURES_SCALED = (
    f"SELECT customer_key, {_Z_SCORES} FROM ({CUSTOMER_FEATURES})"
)

ACQUISITION_PROFILES = f"""
SELECT CASE acquisition_source WHEN 'instagram' THEN 'social' WHEN 'tiktok' THEN 'social'
                               WHEN 'affiliate' THEN 'affiliate' ELSE 'direct' END AS acquisition_segment,
       if(consent_marketing, 'engaged', 'standard') AS consent_segment,
       count(*) AS n_customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       {", ".join(f"avg({c}) AS mean_{c}" for c in _BEHAVIOUR_FEATURES)}
FROM ({CUSTOMER_FEATURES}) JOIN customers ON customer_key = md5(customer_id) GROUP BY 1, 2
"""
