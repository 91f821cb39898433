"""Queries for demand, demand features, the baseline forecast and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import Period, utc_now
from shelfcast.jobs.training import log_decisions, snapshot_features
from shelfcast.jobs.warehouse import open_star
from shelfcast.operators.correlations import compute_correlations
from shelfcast.plans import calendar, demand, drift, forecasts, reports
from shelfcast.plans.demand import NUMERIC_FEATURES, Demand
from shelfcast.plans.star import WAREHOUSE_PERIOD, SourceStar
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.table import Table


def _load_category_demand(spark: SparkSession, source_dir: str) -> Demand:
    return Demand.by("category", open_star(spark, source_dir))


def _load_product_demand(spark: SparkSession, source_dir: str) -> Demand:
    return Demand.by("product_id", open_star(spark, source_dir))


def daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold per day and category."""
    daily_df = demand.aggregate_daily_units(open_star(spark, source_dir), "category")
    return daily_df.selectExpr("date", "category", "double(units) AS units")


def category_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest 90 days with sales for each category."""
    return demand.get_sales_history(_load_category_demand(spark, source_dir))


def demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the recent demand trend for each category, flagging sales drops."""
    return demand.compute_demand_trend(_load_category_demand(spark, source_dir))


def demand_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each category's daily demand uplift by season and by day of week."""
    return demand.compute_seasonality(
        _load_category_demand(spark, source_dir),
        open_star(spark, source_dir).dim_calendar_event(),
    )


def calendar_features(
    spark: SparkSession, source_dir: str, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Build the model's eleven calendar features for each date: days until events, event flags and date parts."""
    return calendar.build_calendar_features(
        open_star(spark, source_dir).dim_calendar_event(), period
    )


def feature_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save a snapshot of the training table: gap-filled daily demand per category with its 17 features."""
    features_df = demand.feature_frame(
        _load_category_demand(spark, source_dir),
        open_star(spark, source_dir).dim_calendar_event(),
    )
    return snapshot_features(
        features_df, new_scratch_path(spark, "features"), f"{utc_now():%Y%m%dT%H%M%S}"
    )


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations among demand and the model's 16 numeric features, per category and overall."""
    features_df = demand.build_numeric_features(
        _load_category_demand(spark, source_dir),
        open_star(spark, source_dir).dim_calendar_event(),
    )
    return compute_correlations(
        features_df, "category", [drift.TARGET, *NUMERIC_FEATURES]
    )


def product_feature_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily demand with lags and rolling means for each product, starting at its first sale."""
    return _load_product_demand(spark, source_dir).panel(from_own_first_sale=True)


def training_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the training data and its time-based train/validation split for the model card."""
    return demand.summarize_training_data(_load_category_demand(spark, source_dir))


def baseline_forecast(
    spark: SparkSession, source_dir: str, horizon: int = forecasts.MAX_HORIZON
) -> DataFrame:
    """Forecast up to 30 days of demand per category using the weekly baseline."""
    return forecasts.baseline_forecast(
        _load_category_demand(spark, source_dir), horizon
    )


def product_baseline_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 30 days of demand per product using the weekly baseline, with prediction intervals."""
    return forecasts.baseline_forecast_with_intervals(
        _load_product_demand(spark, source_dir)
    )


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the weekly baseline from the start of each past month, reporting error by category and horizon."""
    return forecasts.backtest(_load_category_demand(spark, source_dir))


def forecast_error_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute holdout error metrics for the seasonal naive (7-day lag) forecast, per category and overall."""
    metrics_df = forecasts.compute_error_metrics(
        forecasts.build_holdout_panel(_load_category_demand(spark, source_dir)), "lag_7"
    )
    return metrics_df.select("scope", "category", "n_rows", "mape", "smape", "rmse")


def promotion_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide and log, per category, whether to promote the 30-day mean forecast over the 7-day mean."""
    holdout_df = forecasts.build_holdout_panel(_load_category_demand(spark, source_dir))
    log_table = Table(spark, new_scratch_path(spark, "promotions"))
    log_decisions(
        log_table,
        forecasts.decide_promotions(
            holdout_df, current="rolling_7d", candidate="rolling_30d"
        ),
    )
    return log_table.read().drop("decided_at")


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the target and each numeric feature for drift, comparing the last 30 days with the preceding 90."""
    recent_demand = drift.select_monitored_demand(
        _load_category_demand(spark, source_dir)
    )
    features_df = demand.build_numeric_features(
        recent_demand, open_star(spark, source_dir).dim_calendar_event()
    )
    columns = [drift.TARGET, *NUMERIC_FEATURES]
    return drift.column_drift(
        drift.filter_to_drift_windows(features_df, recent_demand.period.last), columns
    ).select(
        "column_name",
        "reference_mean",
        "current_mean",
        "ks_d",
        "p_value",
        "drifted",
        "monitored",
    )


def product_drift_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score demand drift per product, to detect shifts that pooled monitoring misses."""
    return drift.score_drift_per_series(_load_product_demand(spark, source_dir))


def exact_drift_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test each product's demand, lags and rolling means for drift, with exact small-sample p-values."""
    return drift.run_exact_tests_per_series(_load_product_demand(spark, source_dir))


def sales_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the distributions of line-level sales between the last 30 days and the preceding 90."""
    star = SourceStar.open(spark, source_dir)
    monitored_period = Period.around(
        reports.data_today(star), before=drift.MONITORED_DAYS, after=-1
    )
    sales = star.sales(monitored_period, customer_columns=["country"])
    return drift.compute_distribution_distances(
        drift.filter_to_drift_windows(
            sales.withColumnRenamed("revenue", "line_total"), monitored_period.last
        ),
        numeric=["quantity", "unit_price", "line_total"],
        categorical=["product_id", "category", "channel", "country"],
    )


def regression_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute error metrics for the seasonal naive (7-day lag) forecast in the current and reference windows."""
    recent_demand = drift.select_monitored_demand(
        _load_category_demand(spark, source_dir)
    )
    return drift.window_errors(
        drift.filter_to_drift_windows(recent_demand.panel(), recent_demand.period.last),
        "lag_7",
    )


def monitor_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the daily drift and error checks for every past day, using the seasonal naive (7-day lag) forecast."""
    history = _load_category_demand(spark, source_dir)
    return drift.replay_drift_checks(history.panel(), history.period, "lag_7")
