"""DuckDB reference queries for validating the pipeline run and production model reports."""

from shelfcast.queries.shared_sql import RUNS, SALES

RUN_COLUMNS = "run_id, dag_id, status, rows_processed, started_at, ended_at, error_message, run_at"

_RUNS_LATEST_FIRST = "FROM runs ORDER BY run_at DESC, log_id DESC"
_ORDER_BY_LATEST = "ORDER BY logged_at DESC, log_id DESC"
_LAST_PROMOTION = (
    f"FROM ops_log WHERE kind = 'retrain' AND promoted {_ORDER_BY_LATEST} LIMIT 1"
)

RUN_LOG_UPSERT = f"WITH {RUNS} SELECT {RUN_COLUMNS} FROM runs"

NEW_ORDERS_PER_RUN = f"""
WITH {RUNS},
spans AS (
    SELECT run_id, started_at,
           (SELECT max(s.started_at) FROM runs s
            WHERE s.status = 'success' AND s.started_at < r.started_at) AS since
    FROM runs r WHERE started_at IS NOT NULL
)
SELECT *, (SELECT count(*) FROM shop_orders
           WHERE created_at < started_at AND (since IS NULL OR created_at >= since)) AS new_orders
FROM spans
"""

RUN_HEALTH = f"""
WITH {RUNS},
figures AS (
    SELECT (SELECT count(*) FROM runs) AS n_runs,
           (SELECT run_id {_RUNS_LATEST_FIRST} LIMIT 1) AS last_run_id,
           (SELECT status {_RUNS_LATEST_FIRST} LIMIT 1) AS last_status,
           (SELECT coalesce(status = 'success', false) {_RUNS_LATEST_FIRST} LIMIT 1) AS last_succeeded,
           (SELECT avg(if(status = 'success', 100, 0)) FROM (SELECT status {_RUNS_LATEST_FIRST} LIMIT 50))
               AS success_rate_pct,
           (SELECT (epoch_us(TIMESTAMP '2026-03-16') - epoch_us(max(run_at))) / 3.6e9
            FROM runs WHERE status = 'success') AS hours_since_success
)
SELECT *, CASE WHEN hours_since_success < 24 THEN 'green' WHEN hours_since_success < 48 THEN 'orange'
               WHEN hours_since_success >= 48 THEN 'red' END AS freshness
FROM figures
"""

TRAINING_GATE = f"""
WITH {RUNS}, {SALES},
figures AS (
    SELECT if(EXISTS (FROM runs), (SELECT status {_RUNS_LATEST_FIRST} LIMIT 1), 'unknown') AS upstream_status,
           (SELECT count(*) FROM sales) AS n_sales, (SELECT new_mape::DOUBLE {_LAST_PROMOTION}) AS current_mape
)
SELECT *, upstream_status IS DISTINCT FROM 'failed' AND n_sales > 0 AS allowed FROM figures
"""

MODEL_HEALTH = f"""
WITH newest AS (SELECT * FROM ops_log WHERE kind = 'metric' {_ORDER_BY_LATEST} LIMIT 1)
SELECT model_version, epoch_us(logged_at) // 1000 AS measured_at_ms,
       drift_score::DOUBLE AS drift_score, mape::DOUBLE AS mape, rmse::DOUBLE AS rmse,
       if(drift_score >= 0.5, 'alert', if(drift_score >= 0.3, 'warning', 'ok')) AS drift_level,
       if(mape >= 0.3, 'alert', if(mape >= 0.2, 'warning', 'ok')) AS mape_level,
       if(breached OR drift_score >= 0.5 OR mape >= 0.3, 'trigger_retrain', 'no_action') AS action,
       (SELECT epoch_us(logged_at) // 1000 {_LAST_PROMOTION}) AS last_promotion_ms
FROM (SELECT 'metric' AS kind) LEFT JOIN newest USING (kind)
"""

RECENT_RETRAINS = f"""
SELECT (row_number() OVER ({_ORDER_BY_LATEST}))::INT AS position, log_id, logged_at AS occurred_at, model_version,
       current_mape, new_mape, promoted, reason
FROM ops_log WHERE kind = 'retrain' QUALIFY position <= 50
"""

METRIC_SERIES = f"""
WITH {RUNS},
points AS (
    SELECT unnest(['mape', 'drift_score', 'rmse']) AS metric, log_id, logged_at,
           unnest([mape::DOUBLE, drift_score, rmse]) AS value
    FROM ops_log WHERE kind = 'metric'
    UNION ALL SELECT 'rows_processed', log_id, run_at, rows_processed FROM runs
)
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY logged_at, log_id) AS position
FROM points
WHERE epoch_us(logged_at) BETWEEN epoch_us(TIMESTAMP '2025-01-01') AND epoch_us(TIMESTAMP '2026-01-01')
"""
