"""Daily JSON manifests of order ids in the raw layer, partitioned by year, month and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.operators.frames import repartition_by_keys
from shelfcast.plans.calendar import events_by_day
from shelfcast.plans.staging import stage_orders
from shelfcast.plans.star import WAREHOUSE_PERIOD

_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_SCHEMA = "date date, event string, order_ids array<string>, count bigint, year string, month string, day string"


def write_manifests(
    orders: DataFrame,
    calendar: DataFrame,
    manifest_dir: str,
    period: Period | None = None,
) -> None:
    """Write a manifest for each day with orders, optionally limited to `period`.

    Each day is a single record, so its ids must fit in one task: about 50 MB per million orders. Writing
    a day overwrites its whole partition. Other partitions are left unchanged.
    """
    if period:
        orders = orders.filter(period.has_instant("order_date"))
    order_dates = stage_orders(orders).selectExpr("order_day AS date", "order_id")
    min_date, max_date = (
        order_dates.select(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    manifests = (
        repartition_by_keys(order_dates, ["date"], (period or WAREHOUSE_PERIOD).days)
        .groupBy("date")
        .agg(
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.count("*").alias("count"),
        )
        .join(events_by_day(calendar, min_date, max_date), "date", "left")
        .selectExpr("date", "priority_event_name AS event", "order_ids", "count")
        .withColumns(
            {
                name: F.date_format("date", pattern)
                for name, pattern in _PARTITION_FORMATS.items()
            }
        )
    )
    writer = manifests.write.partitionBy(*_PARTITION_FORMATS).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.json(manifest_dir, mode="overwrite", ignoreNullFields=False)


def read_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Read the stored manifests, returning one row per day."""
    return spark.read.json(manifest_dir, _SCHEMA, mode="FAILFAST").selectExpr(
        "date AS order_day",
        "concat('year=', year, '/month=', month, '/day=', day) AS folder",
        "event",
        "order_ids",
        "count AS order_count",
    )
