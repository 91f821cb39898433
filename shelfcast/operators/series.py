"""Daily time series, stored as rows of (keys, date, units) with at most one row per key and day.

The length of a series is bounded by the number of calendar days, regardless of sales volume. Windows
and arrays over one series are therefore small, and best sellers do not cause data skew.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_sequence


def fill_gaps(
    daily_df: DataFrame,
    keys: Sequence[str],
    end: date | None = None,
    start: date | None = None,
) -> DataFrame:
    """Fill the missing dates in each series with 0 units.

    A series runs from `start` to `end`, which default to its own first and last date. Each row is exploded
    over the gap that follows it, which avoids a cross join of keys and dates.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    range_start = F.col("date")
    if start is not None:
        range_start = F.when(
            F.lag("date").over(window).isNull(), F.lit(start)
        ).otherwise(range_start)
    range_end = F.coalesce(
        F.date_sub(F.lead("date").over(window), 1), F.lit(end) if end else F.col("date")
    )
    ranges_df = daily_df.select(
        *keys,
        F.col("date").alias("sold_on"),
        "units",
        range_start.alias("begins"),
        range_end.alias("ends"),
    )
    day = F.explode(date_sequence(F.col("begins"), F.col("ends")))
    return ranges_df.withColumn("date", day).selectExpr(
        *keys, "date", "if(date = sold_on, units, 0) AS units"
    )


def with_lags_and_rolling_means(
    panel: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int],
    window_sizes: Sequence[int],
) -> DataFrame:
    """Add `lag_<n>` and `rolling_<n>d` to gap-free series of integer units, and cast `units` to double.

    Both features use only prior days, and are 0 until the series has enough history. Rolling means are
    computed from the difference of two cumulative sums, so their cost does not grow with the window size.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY date"
    cumulative_df = panel.selectExpr(
        "*", f"sum(units) OVER ({window} ROWS UNBOUNDED PRECEDING) - units AS earlier"
    )
    return cumulative_df.selectExpr(
        *keys,
        "date",
        "double(units) AS _units",
        *(f"double(lag(units, {n}, 0) OVER ({window})) AS lag_{n}" for n in lags),
        *(
            f"coalesce((earlier - lag(earlier, {n}) OVER ({window})) / {n}, 0) AS rolling_{n}d"
            for n in window_sizes
        ),
    ).withColumnRenamed("_units", "units")


def select_latest_days(
    daily_df: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return the latest `days` rows of each series, ranked by `recency` (1 is the most recent)."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("date"))
    return daily_df.withColumn("recency", F.row_number().over(latest_first)).filter(
        F.col("recency") <= days
    )


def collect_histories(
    daily_df: DataFrame, keys: Sequence[str], days: int, start: date | None = None
) -> DataFrame:
    """Return one row (`keys`, start, history) per series, with its units for the `days` days before `start`.

    The array is in chronological order with gaps filled with 0, and is shorter if the series began later.
    For each series, `start` defaults to the day after its last row.
    """
    default_start = F.date_add(F.max("date").over(Window.partitionBy(*keys)), 1)
    with_start_df = daily_df.withColumn(
        "start", default_start if start is None else F.lit(start)
    )
    recent_entry = f"if(datediff(start, date) BETWEEN 1 AND {days}, struct(date, double(units)), NULL)"
    collected_df = with_start_df.groupBy(*keys, "start").agg(
        F.min("date").alias("first_day"),
        F.expr(f"map_from_entries(collect_list({recent_entry})) AS sold"),
    )
    history_dates = date_sequence(
        F.greatest("first_day", F.date_sub("start", days)), F.date_sub("start", 1)
    )
    history = F.transform(
        history_dates, lambda day: F.coalesce(F.try_element_at("sold", day), F.lit(0.0))
    )
    return collected_df.select(
        *keys, "start", F.coalesce(history, F.array()).alias("history")
    )


def forecast_recursively(
    history: Column, steps: int, predict: Callable[[Column, Column], Column]
) -> Column:
    """Forecast the next `steps` values. `predict` receives the history plus prior predictions, and that array's size."""
    extended = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        history.cast("array<double>"),
        lambda acc, _: F.array_append(acc, predict(acc, F.size(acc))),
    )
    return F.slice(extended, -steps, steps)
