"""Stock signal and briefing queries based on the baseline forecast, which requires no training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.warehouse import open_star
from shelfcast.plans import briefings, stock
from shelfcast.plans.demand import Demand, compute_demand_trend
from shelfcast.plans.forecasts import baseline_forecast
from shelfcast.plans.star import StarSchema


def _get_signals_and_today(star: StarSchema) -> tuple[DataFrame, date]:
    demand = Demand.by("category", star)
    stock_df = stock.aggregate_category_stock(star.shop, stocked_only=True)
    return (
        stock.compute_stock_signals(
            stock_df, compute_demand_trend(demand), baseline_forecast(demand)
        ),
        demand.today,
    )


def stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product count, units in stock and stock value at selling price for each category."""
    return stock.aggregate_category_stock(open_star(spark, source_dir).shop)


def stock_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days of cover per category, flagging dormant stock and sales drops."""
    signals_df, _ = _get_signals_and_today(open_star(spark, source_dir))
    return signals_df


def stock_signal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row with the dormant stock value, categories with falling sales and upcoming events."""
    star = open_star(spark, source_dir)
    signals_df, today = _get_signals_and_today(star)
    return briefings.summarize_signals(signals_df, star.dim_calendar_event(), today)


def forecast_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's recent sales, its 30-day forecast and the events within that horizon."""
    star = open_star(spark, source_dir)
    demand = Demand.by("category", star)
    return briefings.build_forecast_snapshot(star, demand, baseline_forecast(demand))


def data_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single-row business overview: 90-day metrics, rankings, stock signals and upcoming events."""
    star = open_star(spark, source_dir)
    return briefings.data_overview(star, *_get_signals_and_today(star))


def product_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days of cover for every stocked product, flagging stockout risk and dormant stock."""
    star = open_star(spark, source_dir)
    return stock.compute_product_cover(
        stock.aggregate_product_stock(star.shop),
        baseline_forecast(Demand.by("product_id", star)),
    )


def advisor_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stock signals as a single PII-free JSON document for an external advisor."""
    return briefings.build_advisor_payload(
        *_get_signals_and_today(open_star(spark, source_dir))
    )
