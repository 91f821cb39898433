"""Backfill and extend the event calendar with recurring annual events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.plans.calendar import generate_recurring_events
from shelfcast.sources.table import Table

YEARS_BACK = 4
YEARS_AHEAD = 1


def top_up_calendar(
    calendar: DataFrame, table_dir: str, current_year: int
) -> DataFrame:
    """Add missing annual events, matched by exact event name, then write and return the calendar.

    The `origin` column distinguishes rows added by this run from the input rows.
    """
    years = range(current_year - YEARS_BACK, current_year + YEARS_AHEAD + 1)
    missing_events = generate_recurring_events(calendar.sparkSession, years).join(
        calendar, "event_name", "left_anti"
    )
    existing_events = calendar.withColumn("origin", F.lit("stored"))
    target = Table(calendar.sparkSession, table_dir)
    target.replace(
        existing_events.unionByName(missing_events.withColumn("origin", F.lit("added")))
    )
    return target.read()
