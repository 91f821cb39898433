"""Sales and calendar reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs.warehouse import Warehouse, open_star, run_sql
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans import calendar, reports, summaries
from shelfcast.plans.forecasts import MAX_HORIZON
from shelfcast.plans.reports import RECENT_DAYS
from shelfcast.plans.staging import stage_table
from shelfcast.plans.star import SourceStar
from shelfcast.sources.scratch import materialize_with_metrics, new_scratch_path
from shelfcast.sources.shop import Shop
from shelfcast.sources.table import Table

REPORT_YEAR = Period.year(2025)
REPORT_QUARTER = Period(date(2026, 1, 1), date(2026, 3, 31))

_REVENUE_BY_DAY = """
    SELECT date, sum(revenue) AS revenue, sum(quantity) AS units
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE date BETWEEN :start AND :end
    GROUP BY date
"""


def v_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue, discount, shipping, margin, orders and units by day."""
    return reports.daily_revenue(open_star(spark, source_dir))


def v_sales_by_calendar_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by calendar event and year."""
    return reports.sales_by_calendar_event(open_star(spark, source_dir))


def v_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sold products by revenue, with their unit and order counts."""
    return reports.top_products(open_star(spark, source_dir))


def revenue_by_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by calendar event, grouping non-event days into a baseline."""
    return reports.revenue_by_event(open_star(spark, source_dir))


def period_kpis(
    spark: SparkSession, source_dir: str, years: tuple[int, ...] = (2025, 2027)
) -> DataFrame:
    """Return revenue, orders, units and average order value for the last 90 days and for each of `years`."""
    totals_df = (
        open_star(spark, source_dir)
        .daily_totals()
        .select("date", "revenue", "n_orders", "units")
    )
    totals_df, last_sale = materialize_with_metrics(totals_df, day=F.max("date"))
    recent_period = Period.around(
        reports.get_report_date(last_sale["day"]), before=RECENT_DAYS
    )
    return reports.period_kpis(
        totals_df,
        {"recent": recent_period, **{f"year_{y}": Period.year(y) for y in years}},
    )


def sql_revenue_by_day(
    spark: SparkSession, source_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return daily revenue and units for a period, using a SQL query with named parameters."""
    star = open_star(spark, source_dir)
    parameters = {"start": period.first, "end": period.last}
    if isinstance(star, Warehouse):
        return star.sql(_REVENUE_BY_DAY, parameters)
    models = {
        "fact_sales": star.fact_sales(period, shipping=False),
        "dim_date": star.dim_date(),
    }
    return run_sql(spark, models, _REVENUE_BY_DAY, parameters)


def top_categories(
    spark: SparkSession, source_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Rank categories by revenue for a period."""
    return reports.top_categories(open_star(spark, source_dir), period)


def top_channels(
    spark: SparkSession, source_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Rank acquisition channels by revenue for a period."""
    return reports.top_channels(open_star(spark, source_dir), period)


def executive_snapshot(
    spark: SparkSession, source_dir: str, period: Period = REPORT_QUARTER
) -> DataFrame:
    """Return a period's KPIs and its category and channel rankings as a single nested record."""
    return reports.build_executive_snapshot(open_star(spark, source_dir), period)


def event_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each event window's order volume with a baseline of the same number of non-event days."""
    shop = Shop(spark, source_dir)
    return calendar.event_uplift(
        stage_table(shop, "shop_orders"), shop["calendar_events"]
    )


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the categories available for reports and forecasts, with their product counts."""
    return reports.count_products_by_category(open_star(spark, source_dir))


def data_today(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report date, defined as the day after the last sale."""
    return create_literal_df(
        spark, [(reports.data_today(open_star(spark, source_dir)),)], "today date"
    )


def upcoming_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return calendar events that start within 60 days of the report date (the day after the last sale)."""
    star = open_star(spark, source_dir)
    return calendar.upcoming_events(star.dim_calendar_event(), reports.data_today(star))


def event_overlays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the classified event windows to overlay on a chart of the last 90 days and the forecast horizon."""
    star = open_star(spark, source_dir)
    chart_range = Period.around(
        reports.data_today(star), before=RECENT_DAYS, after=MAX_HORIZON - 1
    )
    return calendar.build_event_overlays(star.dim_calendar_event(), chart_range)


def approx_period_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up stored daily summaries into order and approximate customer counts by month, year and all time."""
    summary_table = Table(
        spark, new_scratch_path(spark, "daily-summaries"), key=["date"]
    )
    summary_table.upsert(
        summaries.daily_summaries(open_star(spark, source_dir).order_sales())
    )
    return summaries.compute_period_kpis(summary_table.read())


def approx_monthly_sales_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate month-over-month drift (KS statistic) in quantity, unit price and line total, to within 0.004."""
    sales_df = (
        SourceStar.open(spark, source_dir)
        .sales()
        .withColumnRenamed("revenue", "line_total")
    )
    return summaries.compute_monthly_drift(
        sales_df, ["quantity", "unit_price", "line_total"]
    )
