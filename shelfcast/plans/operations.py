"""Health metrics for warehouse runs and the production model, derived from the operations log.

Log rows are ordered by logged_at, then log_id. A run may be reported several times: the first report
sets its timestamp, and the last report sets its current status.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import total
from shelfcast.functions.dates import hours_since
from shelfcast.operators.frames import to_long, union_all
from shelfcast.operators.ordering import with_row_number, with_running_totals
from shelfcast.plans.drift import Thresholds

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

FIRST_REPORT_COLUMNS = ("dag_id", "started_at", "error_message")
LAST_REPORT_COLUMNS = ("status", "rows_processed", "ended_at")
RUN_COLUMNS = (
    "run_id",
    "dag_id",
    "status",
    "rows_processed",
    "started_at",
    "ended_at",
    "error_message",
    "run_at",
)

WARNING_THRESHOLDS = Thresholds(drift=0.3, mape=0.20)
STALE_HOURS = {"red": 48, "orange": 24}

_LOG_ORDER = "struct(logged_at, log_id)"


def run_reports(log: DataFrame) -> DataFrame:
    return log.filter("kind = 'run' AND run_id IS NOT NULL")


def select_model_checks(log: DataFrame) -> DataFrame:
    return log.filter("kind = 'metric'")


def select_retrain_decisions(log: DataFrame) -> DataFrame:
    return log.filter("kind = 'retrain'")


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return one row per run with the columns of `runs` plus `last_report`, the sort key of its latest report."""
    derived_columns = (
        "logged_at AS run_at",
        "log_id",
        "1L AS n_reports",
        f"{_LOG_ORDER} AS last_report",
    )
    reports = run_reports(log).selectExpr(
        "run_id", *FIRST_REPORT_COLUMNS, *LAST_REPORT_COLUMNS, *derived_columns
    )
    return merge_run_summaries(reports)


def merge_run_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge `summarize_runs` results for any split of a log into the summaries for the full log."""
    first_columns = [*FIRST_REPORT_COLUMNS, "run_at", "log_id"]
    last_columns = [*LAST_REPORT_COLUMNS, "last_report"]
    return (
        partial_summaries.groupBy("run_id")
        .agg(
            F.expr(
                f"min_by(struct({', '.join(first_columns)}), struct(run_at, log_id)) AS opening"
            ),
            F.expr(
                f"max_by(struct({', '.join(last_columns)}), last_report) AS closing"
            ),
            total("n_reports").alias("n_reports"),
        )
        .selectExpr("run_id", "opening.*", "closing.*", "n_reports")
        .selectExpr(*RUN_COLUMNS, "log_id", "n_reports", "last_report")
    )


def runs(log: DataFrame) -> DataFrame:
    """Return one row per run with `RUN_COLUMNS`, its first `log_id` and `n_reports`."""
    return summarize_runs(log).drop("last_report")


def freshness(age_hours: Column) -> Column:
    """Map data age in hours to a freshness status colour, or null if the age is unknown."""
    stale_cases = (
        F.when(age_hours >= threshold, colour)
        for colour, threshold in STALE_HOURS.items()
    )
    return F.coalesce(*stale_cases, F.when(age_hours.isNotNull(), "green"))


def run_health(log: DataFrame, now: datetime, recent_runs: int = 50) -> DataFrame:
    """Return a single row with the latest run's status, the recent success rate and warehouse freshness."""
    history = runs(log).withColumn("succeeded", F.col("status").eqNullSafe(SUCCESS))
    recent_history = history.orderBy(F.desc("run_at"), F.desc("log_id")).limit(
        recent_runs
    )
    success_rate = recent_history.selectExpr(
        "try_divide(100 * count_if(succeeded), count(*))"
    ).scalar()
    summary = history.selectExpr(
        "count(*) AS n_runs",
        "max_by(struct(run_id, status, succeeded), struct(run_at, log_id)) AS newest",
        "max(run_at) FILTER (WHERE succeeded) AS last_success",
    )
    hours_since_success = hours_since("last_success", now)
    return summary.select(
        "n_runs",
        F.expr("newest.run_id AS last_run_id"),
        F.expr("newest.status AS last_status"),
        F.expr("newest.succeeded AS last_succeeded"),
        success_rate.alias("success_rate_pct"),
        hours_since_success.alias("hours_since_success"),
        freshness(hours_since_success).alias("freshness"),
    )


def evaluate_training_gate(log: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a single row indicating whether training is allowed, with the last promoted model's MAPE.

    Training is blocked if the latest run failed or there are no sales. An empty run history does not block it.
    """
    upstream_status = runs(log).selectExpr(
        "if(count(*) = 0, 'unknown', max_by(status, struct(run_at, log_id)))"
    )
    current_mape = (
        select_retrain_decisions(log)
        .filter("promoted")
        .selectExpr(f"double(max_by(new_mape, {_LOG_ORDER}))")
    )
    return (
        sales.selectExpr("count(*) AS n_sales")
        .select(
            upstream_status.scalar().alias("upstream_status"),
            "n_sales",
            current_mape.scalar().alias("current_mape"),
        )
        .withColumn(
            "allowed",
            ~F.col("upstream_status").eqNullSafe(FAILED) & (F.col("n_sales") > 0),
        )
    )


def _retrain_reasons(thresholds: Thresholds) -> Column:
    return F.array_compact(
        F.array(
            F.when(thresholds.drift_reached(), "drift"),
            F.when(F.col("breached"), "flagged"),
            F.when(thresholds.mape_reached(), "mape"),
        )
    )


def retrain_action(thresholds: Thresholds) -> Column:
    """Return the action for a model check, based on its `drift_score`, `mape` and `breached` columns."""
    return F.when(
        F.size(_retrain_reasons(thresholds)) > 0, "trigger_retrain"
    ).otherwise("no_action")


def retrain_requests(
    log: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one request per model check that was flagged or reaches a threshold. Also supports streaming input."""
    return (
        select_model_checks(log)
        .withColumn("reasons", _retrain_reasons(thresholds))
        .filter("size(reasons) > 0")
        .selectExpr(
            "log_id",
            "logged_at AS measured_at",
            "model_version",
            "drift_score",
            "mape",
            "reasons",
        )
    )


def model_health(log: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return a single row with the latest model check, its alert levels and action, and the last promotion time."""
    check_struct = "struct(model_version, logged_at, drift_score, mape, rmse, breached)"
    latest_check = (
        log.filter("kind IN ('metric', 'retrain')")
        .selectExpr(
            f"max_by({check_struct}, {_LOG_ORDER}) FILTER (WHERE kind = 'metric') AS newest",
            "max(logged_at) FILTER (WHERE kind = 'retrain' AND promoted) AS promoted_at",
        )
        .select("newest.*", "promoted_at")
    )

    def alert_level(is_alert: Column, is_warning: Column) -> Column:
        return F.when(is_alert, "alert").when(is_warning, "warning").otherwise("ok")

    return latest_check.select(
        "model_version",
        F.unix_millis("logged_at").alias("measured_at_ms"),
        *(
            F.col(metric).cast("double").alias(metric)
            for metric in ("drift_score", "mape", "rmse")
        ),
        alert_level(
            thresholds.drift_reached(), WARNING_THRESHOLDS.drift_reached()
        ).alias("drift_level"),
        alert_level(thresholds.mape_reached(), WARNING_THRESHOLDS.mape_reached()).alias(
            "mape_level"
        ),
        retrain_action(thresholds).alias("action"),
        F.unix_millis("promoted_at").alias("last_promotion_ms"),
    )


def get_recent_retrains(log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent retraining decisions, numbered from 1, newest first."""
    newest_first = [F.desc("logged_at"), F.desc("log_id")]
    return (
        select_retrain_decisions(log)
        .orderBy(newest_first)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(newest_first)).alias("position"),
            "log_id",
            F.col("logged_at").alias("occurred_at"),
            "model_version",
            "current_mape",
            "new_mape",
            "promoted",
            "reason",
        )
    )


def metric_series(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return time series of model error, drift and rows per run from `start` to `end`, numbered per metric."""
    id_columns = ["log_id", "logged_at"]
    points = union_all(
        [
            to_long(
                select_model_checks(log),
                id_columns,
                ["mape", "drift_score", "rmse"],
                "double",
            ),
            to_long(
                runs(log).withColumnRenamed("run_at", "logged_at"),
                id_columns,
                ["rows_processed"],
                "double",
            ),
        ]
    )
    points_in_range = points.filter(F.col("logged_at").between(start, end))
    series = points_in_range.selectExpr("column_name AS metric", *id_columns, "value")
    return with_row_number(series, ["metric"], ["logged_at", "log_id"])


def new_orders_per_run(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the orders created between the start of the previous successful run and the start of each run.

    Runs and orders are unioned into one timeline with a cumulative order count. Each run's result is the
    difference between two cumulative counts, which avoids a range join.
    """
    started_runs = runs(log).filter("started_at IS NOT NULL")

    # An order's exact timestamp matters only within a second in which a run starts. All others are truncated
    # to the second, so the timeline grows with elapsed time and run count rather than order volume.
    run_start_seconds = (
        run_reports(log)
        .selectExpr("unix_seconds(started_at) AS second", "true AS exact")
        .distinct()
    )
    order_times = orders.selectExpr(
        "created_at", "unix_seconds(created_at) AS second"
    ).join(run_start_seconds, "second", "left")
    events = union_all(
        [
            order_times.selectExpr(
                "if(exact, created_at, timestamp_seconds(second)) AS moment",
                "1 AS stored",
            ),
            started_runs.selectExpr("started_at AS moment", "run_id", "status"),
        ]
    )
    timeline = events.groupBy("moment").agg(
        F.expr("count(stored) AS stored"),
        F.expr("count(run_id) > 0 AS is_start"),
        F.expr(f"count_if(status = '{SUCCESS}') > 0 AS is_success"),
    )
    timeline = with_running_totals(
        timeline.withColumn("success", F.col("is_success").cast("int")),
        [],
        ["moment"],
        {"stored_so_far": "stored", "successes_so_far": "success"},
    )

    # The cumulative success count is the join key between each run start and the previous successful start.
    run_starts = timeline.filter("is_start").selectExpr(
        "moment AS started_at",
        "stored_so_far - stored AS before_start",
        "successes_so_far - success AS number",
    )
    successful_starts = timeline.filter("is_success").selectExpr(
        "moment AS since",
        "stored_so_far - stored AS before_since",
        "successes_so_far AS number",
    )
    return started_runs.join(
        run_starts.join(successful_starts, "number", "left"), "started_at"
    ).selectExpr(
        "run_id",
        "started_at",
        "since",
        "before_start - coalesce(before_since, 0) AS new_orders",
    )
