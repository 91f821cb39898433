"""Event calendar: attribution of dates to event windows, and calendar features for forecasting.

Event windows overlap and the orders table is large. Windows are therefore exploded into days and
resolved once per day, so that orders need only an equi-join on the date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import collect_sorted_list, total
from shelfcast.functions.dates import Period, date_sequence, is_weekend
from shelfcast.functions.text import lower_case, surrogate_key
from shelfcast.operators.frames import create_date_range_df, union_all
from shelfcast.operators.ordering import with_running_totals

# Event types from highest to lowest priority. Other types are never selected as a day's priority event.
TYPE_PRIORITY = {
    "pre_eid_fitr": 1,
    "eid_fitr": 2,
    "eid_adha": 2,
    "ramadan": 2,
    "black_friday": 3,
    "nikah": 4,
}

# Maps keywords to event kinds. The first matching keyword takes precedence.
KIND_BY_KEYWORD = {
    "ramadan": "ramadan",
    "fitr": "eid_fitr",
    "adha": "eid_adha",
    "nikah": "nikah",
    "black": "black_friday",
}

# Countdown features (days until an event) and season flags (event in progress), mapped to their event kind.
COUNTDOWN_FEATURES = {
    "days_to_next_eid_fitr": "eid_fitr",
    "days_to_next_eid_adha": "eid_adha",
    "days_to_ramadan_start": "ramadan",
    "days_to_black_friday": "black_friday",
}
SEASON_FEATURES = {"in_ramadan": "ramadan", "in_nikah_season": "nikah"}
CALENDAR_FEATURES = (
    *COUNTDOWN_FEATURES,
    "in_ramadan",
    "in_pre_eid_window",
    "in_nikah_season",
    "is_weekend",
    "day_of_week",
    "month",
    "week_of_year",
)
DEFAULT_COUNTDOWN_DAYS = 365
PRE_EID_DAYS = 14


def _explode_window_days(start: Column, end: Column) -> Column:
    """Explode a window into one row per day, clipped to `start` and `end` to bound open-ended windows."""
    return F.explode(
        date_sequence(F.greatest("start_date", start), F.least("end_date", end))
    )


def events_by_day(calendar: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the window selected by each attribution rule, for every `date` from `start` to `end` that has one.

    - narrowest_event_id: the shortest window, then the latest start. Used by the sales fact.
    - first_event_id: the lowest id. Used by the initial warehouse load.
    - priority_event_id and _name: by `TYPE_PRIORITY`, then the earliest start. Used by manifests.
    """
    priority = F.coalesce(
        *(F.when(F.col("event_type") == kind, n) for kind, n in TYPE_PRIORITY.items())
    )
    windows = calendar.select(
        "*",
        priority.alias("priority"),
        surrogate_key("calendar_event_id").alias("event_key"),
        start.alias("first"),
        end.alias("last"),
    )
    by_duration = (
        "struct(datediff(end_date, start_date), -unix_date(start_date), event_key)"
    )
    by_priority = (
        "if(priority IS NULL, NULL, struct(priority, start_date, calendar_event_id))"
    )
    return (
        windows.withColumn("date", _explode_window_days(F.col("first"), F.col("last")))
        .groupBy("date")
        .agg(
            F.expr("int(count(*)) AS n_windows"),
            F.expr(f"min_by(calendar_event_id, {by_duration}) AS narrowest_event_id"),
            F.expr("min(calendar_event_id) AS first_event_id"),
            F.expr(f"min_by(calendar_event_id, {by_priority}) AS priority_event_id"),
            F.expr(f"min_by(event_name, {by_priority}) AS priority_event_name"),
        )
    )


def events_in_period(calendar: DataFrame, period: Period) -> DataFrame:
    return events_by_day(calendar, F.lit(period.first), F.lit(period.last))


def with_day_events(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the columns of `events_by_day` on `order_day`, covering the full date range of `df`."""
    start, end = (df.select(agg_fn("order_day")).scalar() for agg_fn in (F.min, F.max))
    events = events_by_day(calendar, start, end).withColumnRenamed("date", "order_day")
    return df.join(events, "order_day", "left")


def attribute_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each staged order with the event window selected by each of the three attribution rules."""
    return with_day_events(orders.select("order_id", "order_day"), calendar).selectExpr(
        "order_id",
        "order_day",
        "coalesce(n_windows, 0) AS n_windows",
        "narrowest_event_id",
        "first_event_id",
        "priority_event_id",
    )


def classify_events(calendar: DataFrame) -> DataFrame:
    """Return the windows whose name or type contains a known keyword, with the matching `kind`."""
    search_text = lower_case(F.concat_ws(" ", "event_name", "event_type"))
    kind = F.coalesce(
        *(
            F.when(search_text.contains(keyword), kind)
            for keyword, kind in KIND_BY_KEYWORD.items()
        )
    )
    return calendar.withColumn("kind", kind).filter("kind IS NOT NULL")


def build_calendar_features(calendar: DataFrame, period: Period) -> DataFrame:
    """Compute `CALENDAR_FEATURES` for each `date` in the period.

    An event is the next of its kind only on the days since the previous one started, so each event
    generates countdown rows for just those days. This avoids comparing every date with every window.
    """
    events = classify_events(calendar)
    start = F.lit(period.first)
    end = F.lit(period.last)
    previous_start = F.lag("start_date").over(
        Window.partitionBy("kind").orderBy("start_date")
    )
    countdown_dates = date_sequence(
        F.greatest(F.date_add("previous_start", 1), start), F.least("start_date", end)
    )
    countdowns = (
        events.withColumn("previous_start", previous_start)
        .withColumn("date", F.explode(countdown_dates))
        .selectExpr(
            "date", "kind AS awaited", "datediff(start_date, date) AS days_to_go"
        )
    )
    seasons = events.select(
        _explode_window_days(start, end).alias("date"), F.col("kind").alias("under_way")
    )

    def days_until(kind: str) -> Column:
        return F.expr(
            f"coalesce(min(days_to_go) FILTER (WHERE awaited = '{kind}'), {DEFAULT_COUNTDOWN_DAYS})"
        )

    def flag(condition: str) -> Column:
        return F.expr(f"max(if({condition}, 1, 0))")

    is_pre_eid = f"awaited IN ('eid_fitr', 'eid_adha') AND days_to_go <= {PRE_EID_DAYS}"
    return (
        union_all(
            [create_date_range_df(calendar.sparkSession, period), countdowns, seasons]
        )
        .groupBy("date")
        .agg(
            *(
                days_until(kind).alias(feature)
                for feature, kind in COUNTDOWN_FEATURES.items()
            ),
            *(
                flag(f"under_way = '{kind}'").alias(feature)
                for feature, kind in SEASON_FEATURES.items()
            ),
            flag(is_pre_eid).alias("in_pre_eid_window"),
            is_weekend("date").cast("int").alias("is_weekend"),
            F.weekday("date").alias("day_of_week"),
            F.month("date").alias("month"),
            F.weekofyear("date").alias("week_of_year"),
        )
        .select("date", *CALENDAR_FEATURES)
    )


def upcoming_events(calendar: DataFrame, today: date, days: int = 60) -> DataFrame:
    """Return the event windows that start between `today` and `days` days later."""
    return calendar.filter(
        Period.around(today, after=days).has_day("start_date")
    ).select(
        "calendar_event_id",
        "event_name",
        "event_type",
        "start_date",
        F.lit(today).alias("today"),
        F.datediff("start_date", F.lit(today)).alias("days_until"),
    )


def upcoming_event_list(calendar: DataFrame, today: date, days: int = 60) -> Column:
    """Return `upcoming_events` as an array, soonest first, in a scalar subquery for use in other reports."""
    entry = F.struct("event_name", "event_type", "days_until")
    entries = collect_sorted_list(entry, ["days_until", "event_name", "event_type"])
    return upcoming_events(calendar, today, days).select(entries).scalar()


def build_event_overlays(calendar: DataFrame, period: Period) -> DataFrame:
    """Return the classified windows that overlap a chart's period, with seasons as spans and holidays as points."""
    is_span = F.col("kind").isin(*SEASON_FEATURES.values())
    overlaps_period = (F.col("end_date") >= period.first) & (
        F.col("start_date") <= period.last
    )
    return classify_events(calendar.filter(overlaps_period)).select(
        "calendar_event_id",
        "event_name",
        "kind",
        F.when(is_span, "span").otherwise("point").alias("shape"),
        F.col("start_date").alias("from_date"),
        F.when(is_span, F.col("end_date"))
        .otherwise(F.col("start_date"))
        .alias("to_date"),
    )


def generate_recurring_events(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Generate the event windows that follow a yearly rule. Lunar holidays are loaded as data, never computed.

    Ids are derived from the event name, so they are deterministic across runs.
    """
    black_friday = "next_day(make_date(year, 11, 23), 'Friday')"
    windows = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(years))).alias("year")
    )
    windows = windows.selectExpr(f"""stack(3,
            'Nikah Season ' || year, 'nikah', make_date(year, 6, 1), make_date(year, 8, 31),
            'Summer Sale ' || year, 'retail', make_date(year, 7, 1), make_date(year, 7, 31),
            'Black Friday ' || year, 'black_friday', {black_friday}, {black_friday}
        ) AS (event_name, event_type, start_date, end_date)""")
    event_uuid = F.regexp_replace(
        F.md5("event_name"), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return windows.select(event_uuid.alias("calendar_event_id"), "*")


def event_uplift(
    orders: DataFrame, calendar: DataFrame, uplift_threshold: float = 2
) -> DataFrame:
    """Compare each window's staged order count with a baseline of equally many preceding non-event days.

    Non-event days (those outside every window) are indexed consecutively. The baseline of an n-day window
    is then the last n indexes before its start, regardless of how many other windows lie in between.
    """
    windows = calendar.withColumn(
        "n_days", F.expr("greatest(datediff(end_date, start_date) + 1, 0)")
    )
    window_days = F.explode(date_sequence(F.col("start_date"), F.col("end_date")))
    daily_df = (
        union_all(
            [
                orders.selectExpr("order_day AS date", "1 AS placed"),
                calendar.select(window_days.alias("date"), F.lit(1).alias("covered")),
            ]
        )
        .groupBy("date")
        .agg(
            F.count("placed").alias("n_orders"),
            F.expr("coalesce(max(covered), 0) AS covered"),
        )
    )
    daily_df = with_running_totals(
        daily_df, [], ["date"], {"covered_so_far": "covered"}
    )
    daily_df = daily_df.withColumn(
        "ordinary_so_far", F.expr("unix_date(date) - covered_so_far")
    )

    # Event days are keyed by date and non-event days by index, so one join handles both.
    start_indexes = daily_df.selectExpr("date AS start_date", "ordinary_so_far")
    order_counts = daily_df.selectExpr(
        "covered",
        "if(covered = 1, unix_date(date), ordinary_so_far) AS slot",
        "n_orders",
    )
    window_slots = (
        windows.join(start_indexes, "start_date", "left")
        .withColumn(
            "back",
            F.expr("explode_outer(if(n_days > 0, sequence(0, n_days - 1), NULL))"),
        )
        .selectExpr(
            "*",
            "stack(2, 1, bigint(unix_date(end_date) - back), 0, ordinary_so_far - back) AS (covered, slot)",
        )
    )
    return (
        window_slots.join(order_counts, ["covered", "slot"], "left")
        .groupBy("calendar_event_id", "event_name", "n_days")
        .agg(
            total("n_orders * covered").alias("event_orders"),
            total("n_orders * (1 - covered)").alias("baseline_orders"),
        )
        .withColumn("uplift", F.expr("event_orders / greatest(baseline_orders, 1)"))
        .withColumn("visible", F.col("uplift") >= uplift_threshold)
    )
