"""DuckDB reference queries for validating demand, demand features, the baseline forecast and drift."""

from shelfcast.queries.shared_sql import (
    DAYS,
    EVENT_KINDS,
    SALES,
    baseline_forecast_ctes,
    divide_half_up,
    top_priority_event_sql,
    daily_series_ctes,
    weekly_forecast_cte,
)

_CATEGORY_CTES = f"{SALES}, {DAYS}, {daily_series_ctes('category')}"
_PRODUCT_CTES = (
    f"{SALES}, {DAYS}, {daily_series_ctes('product_id', from_own_first_sale=True)}"
)

_MONITORED_FEATURES = ["lag_7", "lag_14", "lag_30", "rolling_7d", "rolling_30d"]
_CALENDAR_COLUMNS = """days_to_next_eid_fitr days_to_next_eid_adha days_to_ramadan_start days_to_black_friday in_ramadan
    in_pre_eid_window in_nikah_season is_weekend day_of_week month week_of_year""".split()

DAILY_DEMAND = f"WITH {SALES} SELECT date, category, sum(quantity)::DOUBLE AS units FROM sales GROUP BY 1, 2"

CATEGORY_HISTORY = f"""
WITH {_CATEGORY_CTES}
SELECT *, (row_number() OVER (PARTITION BY category ORDER BY date DESC))::INT AS recency
FROM sold QUALIFY recency <= 90
"""

DEMAND_TREND = f"""
WITH halves AS (
    SELECT category, count(*)::INT AS n_days, sum(if(recency <= 14, units, 0))::BIGINT AS recent_units,
           sum(if(recency > 14, units, 0))::BIGINT AS previous_units
    FROM ({CATEGORY_HISTORY}) WHERE recency <= 28 GROUP BY 1
)
SELECT *, CASE WHEN n_days >= 16 AND previous_units > 0
               THEN {divide_half_up("100 * (recent_units - previous_units)", "previous_units", 1)} END AS trend_pct,
       coalesce(trend_pct <= -15, false) AS sales_drop
FROM halves
"""


def _countdown_sql(event_kind: str) -> str:
    upcoming_events = (
        f"FROM event_kinds WHERE kind = '{event_kind}' AND start_date >= date"
    )
    return f"coalesce((SELECT min(start_date) {upcoming_events}) - date, 365)::INT"


def _event_flag_sql(condition: str) -> str:
    return f"(EXISTS (SELECT 1 FROM event_kinds WHERE {condition}))::INT"


CALENDAR_FEATURES = f"""
WITH {DAYS}, {EVENT_KINDS}
SELECT date, {_countdown_sql("eid_fitr")} AS days_to_next_eid_fitr, {_countdown_sql("eid_adha")} AS days_to_next_eid_adha,
       {_countdown_sql("ramadan")} AS days_to_ramadan_start, {_countdown_sql("black_friday")} AS days_to_black_friday,
       {_event_flag_sql("kind = 'ramadan' AND date BETWEEN start_date AND end_date")} AS in_ramadan,
       {_event_flag_sql("kind LIKE 'eid%' AND start_date - date BETWEEN 0 AND 14")} AS in_pre_eid_window,
       {_event_flag_sql("kind = 'nikah' AND date BETWEEN start_date AND end_date")} AS in_nikah_season,
       (isodow(date) > 5)::INT AS is_weekend, (isodow(date) - 1)::INT AS day_of_week,
       month(date)::INT AS month, weekofyear(date)::INT AS week_of_year
FROM days
"""

FEATURE_FRAME = f"""
WITH {_CATEGORY_CTES}
SELECT category, date, units, (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_code,
       {", ".join(_MONITORED_FEATURES + _CALENDAR_COLUMNS)}
FROM panel JOIN ({CALENDAR_FEATURES}) USING (date)
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT category, date, unnest({["units", *_MONITORED_FEATURES, *_CALENDAR_COLUMNS]}) AS name,
           unnest([units, {", ".join(_MONITORED_FEATURES + _CALENDAR_COLUMNS)}]::DOUBLE[]) AS value
    FROM ({FEATURE_FRAME})
),
pairs AS (
    SELECT unnest(['category', 'global']) AS scope, category, a.name AS column_a, b.name AS column_b,
           a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (category, date) WHERE a.name < b.name
)
SELECT scope, if(scope = 'category', category, NULL) AS category, column_a, column_b, count(*) AS n_rows,
       CASE WHEN count(DISTINCT x) = 1 OR count(DISTINCT y) = 1 THEN NULL
            WHEN abs(corr(x, y)) <= 1e-8 THEN 0 ELSE corr(x, y) END AS correlation
FROM pairs GROUP BY 1, 2, 3, 4
"""

PRODUCT_FEATURE_FRAME = (
    f"WITH {_PRODUCT_CTES} SELECT * EXCLUDE (earlier_days, age) FROM panel"
)

TRAINING_SUMMARY = f"""
WITH {_CATEGORY_CTES}
SELECT (SELECT first_day FROM span) AS first_date, (SELECT last_day FROM span) AS last_date,
       (SELECT last_day - 30 FROM span) AS split_date,
       coalesce(list(DISTINCT category ORDER BY category), []) AS categories, count(*) AS n_observations,
       count(*) FILTER (age >= 30) AS n_train_rows, count(*) FILTER (age < 30) AS n_validation_rows,
       coalesce(sum(units) FILTER (age >= 30), 0)::BIGINT AS train_units,
       coalesce(sum(units) FILTER (age < 30), 0)::BIGINT AS validation_units
FROM panel
"""

BASELINE_FORECAST = (
    f"WITH RECURSIVE {baseline_forecast_ctes('category')} SELECT * FROM forecast"
)

PRODUCT_BASELINE_FORECAST = f"""
WITH RECURSIVE {baseline_forecast_ctes("product_id")},
errors AS (
    SELECT product_id, pow(units - greatest(0, 0.5 * lag_7 + 0.5 * rolling_7d), 2) AS squared
    FROM panel WHERE age < 30 AND earlier_days >= 7
),
banded AS (
    SELECT f.*, coalesce(own, (SELECT sqrt(avg(squared)) FROM errors), 1) AS rmse
    FROM forecast f
    LEFT JOIN (SELECT product_id, sqrt(avg(squared)) AS own FROM errors GROUP BY 1) USING (product_id)
)
SELECT * EXCLUDE (rmse), greatest(0, prediction - 1.96 * rmse) AS lower_bound,
       prediction + 1.96 * rmse AS upper_bound, rmse
FROM banded
"""

_MONTH_START_ORIGINS = """
    SELECT o.category, o.date, list(h.units ORDER BY h.date)
    FROM panel o JOIN panel h ON h.category = o.category AND o.date - h.date BETWEEN 1 AND 7
    WHERE day(o.date) = 1 AND o.earlier_days >= 7 AND o.age >= 29 GROUP BY 1, 2"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE {_CATEGORY_CTES}, {weekly_forecast_cte("category", _MONTH_START_ORIGINS)}
SELECT f.category, step, count(*) AS n_origins, sum(units) AS actual_units, sum(prediction) AS predicted_units,
       avg(abs(units - prediction)) AS mae, sqrt(avg(pow(units - prediction, 2))) AS rmse
FROM forecast f JOIN panel p ON p.category = f.category AND p.date = f.forecast_date GROUP BY 1, 2
"""


def _mape_sql(prediction_col: str) -> str:
    return f"avg(abs((units - {prediction_col}) / nullif(units, 0)))"


_RMSE = "sqrt(avg(pow(units - lag_7, 2)))"

FORECAST_ERROR_METRICS = f"""
WITH {_CATEGORY_CTES}
SELECT if(category IS NULL, 'global', 'category') AS scope, category, count(*) AS n_rows,
       {_mape_sql("lag_7")} AS mape, avg(abs(units - lag_7) / ((abs(units) + abs(lag_7)) / 2 + 1e-9)) AS smape,
       {_RMSE} AS rmse
FROM panel WHERE age < 30 GROUP BY ROLLUP (category) HAVING count(*) > 0
"""

PROMOTION_GATE = f"""
WITH {_CATEGORY_CTES}
SELECT *, coalesce(new_mape <= 1.05 * current_mape + 1e-9, false) AS promoted,
       if(promoted, 'promoted', 'no-promotion') AS reason
FROM (SELECT category, {_mape_sql("rolling_7d")} AS current_mape, {_mape_sql("rolling_30d")} AS new_mape
      FROM panel WHERE age < 30 GROUP BY 1)
"""


def _drift_tests_cte(windowed_sql: str, columns: list[str]) -> str:
    """Return CTEs ending in `tests`, which has one KS test result per `subject` and column.

    `windowed_sql` must provide `subject` and `current` (1 for the current window, 0 for the reference window).
    """
    return f"""
samples AS (
    SELECT subject, current, unnest({columns}) AS column_name,
           unnest([{", ".join(columns)}]::DOUBLE[]) AS value
    FROM ({windowed_sql})
),
gaps AS (
    SELECT *, abs(sum(current) OVER below / nullif(sum(current) OVER sample, 0)
                  - sum(1 - current) OVER below / nullif(sum(1 - current) OVER sample, 0)) AS gap
    FROM samples
    WINDOW sample AS (PARTITION BY subject, column_name),
           below AS (PARTITION BY subject, column_name ORDER BY value)
),
distances AS (
    SELECT subject, column_name, sum(current)::BIGINT AS n_current, sum(1 - current)::BIGINT AS n_reference,
           avg(value) FILTER (current = 0) AS reference_mean, avg(value) FILTER (current = 1) AS current_mean,
           max(gap) AS ks_d, max(gap) * sqrt(sum(current) * sum(1 - current) / count(*)) AS statistic
    FROM gaps GROUP BY 1, 2
),
tests AS (
    SELECT *, if(statistic < 0.2, 1, 2 * list_sum(
                  [pow(-1, k - 1) * exp(-2 * k * k * statistic * statistic) FOR k IN range(1, 101)])) AS p_value,
           coalesce(p_value < 0.05 AND abs(current_mean - reference_mean) / (abs(reference_mean) + 1e-9) >= 0.3,
                    false) AS drifted,
           list_contains({_MONITORED_FEATURES}, column_name) AS monitored
    FROM distances
)"""


_DRIFT_SCORE_COLUMNS = """(count(*) FILTER (drifted AND monitored))::INT AS n_drifted,
       count(*) FILTER (drifted AND monitored) / 5 AS drift_score,
       (count(*) FILTER (drifted AND column_name = 'units'))::DOUBLE AS target_drift"""

_POOLED_WINDOWS = f"""SELECT *, 0 AS subject, (age < 30)::INT AS current
    FROM panel JOIN ({CALENDAR_FEATURES}) USING (date) WHERE age < 120"""

FEATURE_DRIFT = f"""
WITH {_CATEGORY_CTES}, {_drift_tests_cte(_POOLED_WINDOWS, ["units", *_MONITORED_FEATURES, *_CALENDAR_COLUMNS])}
SELECT column_name, reference_mean, current_mean, ks_d, p_value, coalesce(drifted, false) AS drifted,
       list_contains({_MONITORED_FEATURES}, column_name) AS monitored
FROM (SELECT unnest({["units", *_MONITORED_FEATURES, *_CALENDAR_COLUMNS]}) AS column_name) LEFT JOIN tests USING (column_name)
"""

_PER_PRODUCT_WINDOWS = "SELECT *, product_id AS subject, (age < 30)::INT AS current FROM panel WHERE age < 120"

PRODUCT_DRIFT_SCORES = f"""
WITH {_PRODUCT_CTES}, {_drift_tests_cte(_PER_PRODUCT_WINDOWS, ["units", *_MONITORED_FEATURES])}
SELECT subject AS product_id, n_current, n_reference, {_DRIFT_SCORE_COLUMNS}, drift_score >= 0.5 AS breached
FROM tests GROUP BY 1, 2, 3
"""

# Computes exact KS p-values with integer arithmetic by counting the lattice paths to each point:
# all paths (`total`) and those that stay below the observed KS distance (`short`).
EXACT_DRIFT_TESTS = f"""
WITH RECURSIVE {_PRODUCT_CTES}, {_drift_tests_cte(_PER_PRODUCT_WINDOWS, ["units", *_MONITORED_FEATURES])},
cases AS (SELECT *, n_current AS n, n_reference AS m, round(ks_d * n * m)::BIGINT AS gap FROM distances),
paths(n, m, gap, i, j, total, short) AS (
    SELECT DISTINCT n, m, gap, 0, 0, 1::HUGEINT, (gap > 0)::HUGEINT FROM cases WHERE gap IS NOT NULL
    UNION ALL
    SELECT n, m, gap, x, y, sum(total), if(abs(x * m - y * n) < gap, sum(short), 0)
    FROM (SELECT *, unnest([i + 1, i]) AS x, unnest([j, j + 1]) AS y FROM paths)
    WHERE x <= n AND y <= m GROUP BY 1, 2, 3, 4, 5
)
SELECT subject AS product_id, column_name, n_current, n_reference, ks_d, (total - short) / total AS p_value,
       abs(current_mean - reference_mean) / (abs(reference_mean) + 1e-9) AS mean_shift,
       coalesce(20 * (total - short) < total AND mean_shift >= 0.3, false) AS drifted
FROM cases LEFT JOIN (FROM paths WHERE i = n AND j = m) USING (n, m, gap)
"""

REGRESSION_REPORT = f"""
WITH {_CATEGORY_CTES},
windowed AS (
    SELECT *, if(age < 30, 'current', 'reference') AS window_name,
           units - avg(units) OVER (PARTITION BY age < 30) AS deviation
    FROM panel WHERE age < 120
)
SELECT window_name, count(*) AS n_rows, avg(lag_7 - units) AS mean_error, avg(abs(lag_7 - units)) AS mae,
       {_mape_sql("lag_7")} AS mape, {_RMSE} AS rmse,
       1 - sum(pow(lag_7 - units, 2)) / nullif(sum(deviation * deviation), 0) AS r2
FROM windowed GROUP BY 1
"""

MONITOR_BACKFILL = f"""
WITH {_CATEGORY_CTES},
checks AS (
    SELECT p.*, subject, (subject - date < 30)::INT AS current
    FROM (SELECT DISTINCT date AS subject FROM panel WHERE earlier_days >= 119)
    JOIN panel p ON date BETWEEN subject - 119 AND subject
),
{_drift_tests_cte("SELECT * FROM checks", ["units", *_MONITORED_FEATURES])}
SELECT subject AS as_of, * EXCLUDE (subject), drift_score >= 0.5 OR coalesce(mape >= 0.3, false) AS breached
FROM (SELECT subject, {_DRIFT_SCORE_COLUMNS} FROM tests GROUP BY 1)
JOIN (SELECT subject, {_mape_sql("lag_7")} AS mape, {_RMSE} AS rmse FROM checks WHERE current = 1 GROUP BY 1)
USING (subject)
"""

SALES_DRIFT_REPORT = f"""
WITH {SALES},
windowed AS (
    SELECT sales.*, 0 AS subject, (last_day - date < 30)::INT AS current
    FROM sales JOIN span ON last_day - date < 120
),
{_drift_tests_cte("SELECT * FROM windowed", ["quantity", "unit_price", "line_total"])},
shares AS (
    SELECT column_name, sum(current) / (SELECT nullif(sum(current), 0) FROM windowed) AS p,
           sum(1 - current) / (SELECT nullif(sum(1 - current), 0) FROM windowed) AS q
    FROM (SELECT current, unnest(['product_id', 'category', 'channel', 'country']) AS column_name,
                 unnest([product_id, category, channel, country]) AS value FROM windowed)
    GROUP BY column_name, value
),
measured AS (
    SELECT column_name, ks_d AS distance FROM tests
    UNION ALL
    SELECT column_name, sqrt(abs(sum(p * log2(if(p = 0, 1, p / ((p + q) / 2)))
                                     + q * log2(if(q = 0, 1, q / ((p + q) / 2)))) / 2))
    FROM shares GROUP BY 1
)
SELECT column_name, method, (SELECT count(*) FROM windowed WHERE current = 0) AS n_reference,
       (SELECT count(*) FROM windowed WHERE current = 1) AS n_current, distance
FROM (VALUES ('quantity', 'ks'), ('unit_price', 'ks'), ('line_total', 'ks'), ('product_id', 'js'),
             ('category', 'js'), ('channel', 'js'), ('country', 'js')) t(column_name, method)
LEFT JOIN measured USING (column_name)
"""

DEMAND_SEASONALITY = f"""
WITH {DAYS},
sold AS (SELECT * FROM ({DAILY_DEMAND}) WHERE category IS NOT NULL),
lives AS (SELECT category, min(date) AS first_sale, max(date) AS last_sale FROM sold GROUP BY 1),
grid AS (SELECT category, date FROM lives JOIN days ON date BETWEEN first_sale AND last_sale),
seasons AS (
    SELECT category, date, coalesce(units, 0) AS units,
           coalesce((SELECT event_type {top_priority_event_sql("date")}), 'ordinary') AS season
    FROM grid LEFT JOIN sold USING (category, date)
),
levels AS (
    SELECT category, 'season' AS factor, season AS level, units FROM seasons
    UNION ALL SELECT category, 'weekday', lower(strftime(date, '%a')), units FROM seasons WHERE season = 'ordinary'
),
usual AS (SELECT category, avg(units) AS usual_units FROM seasons WHERE season = 'ordinary' GROUP BY 1)
SELECT category, factor, level, count(*) AS n_days, avg(units) AS mean_units, max(units) AS peak_units,
       avg(units) / nullif(max(usual_units), 0) AS uplift
FROM levels LEFT JOIN usual USING (category) GROUP BY 1, 2, 3
"""
