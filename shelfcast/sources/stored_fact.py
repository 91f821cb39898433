"""The stored sales fact table, which is append-only between rebuilds.

A late-arriving order line changes the shipping allocation of every other line in its order. Instead of rewriting
those lines, one adjustment row is appended with the order's new line count and shipping share, which overrides the
stored shares on read. Only orders that gained lines after their first load have such a row, and a rebuild needs none.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_key, to_utc_date
from shelfcast.sources.indexed import read_days
from shelfcast.sources.table import Table

FACT_TABLE = "fact_sales"


class StoredFact(Table):
    """The `fact_sales` table, merged on read with the adjustments in `shares` (order_id, date_key, n_lines, share)."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/{FACT_TABLE}", key=["sale_key"], date_key="date_key"
        )
        self.shares = Table(spark, f"{folder}/_shipping_shares", date_key="date_key")

    def read_with_month(self, months: Collection[int] | None = None) -> DataFrame:
        """Read sales with each order's latest shipping share applied.

        Spark broadcasts the shares while they are small, and eliminates the join if a query does not use shipping cost.
        """
        sales = super().read_with_month(months)
        if not self.shares.exists():
            return sales
        latest_shares = (
            self.shares.read(months)
            .groupBy("order_id")
            .agg(F.expr("max_by(share, n_lines) AS share"))
        )
        joined_df = sales.join(latest_shares, "order_id", "left")
        return joined_df.withColumn(
            "shipping_cost", F.coalesce("share", "shipping_cost")
        ).select(sales.columns)

    def on_days_of(self, orders: DataFrame) -> DataFrame:
        """Read all sales on the order dates in `orders`, a superset of those orders' own sales."""
        (date_keys,) = orders.agg(
            F.collect_set(date_key(to_utc_date("order_date")))
        ).first()
        return read_days(self, date_keys)

    def replace(self, df: DataFrame, progress: dict | None = None) -> None:
        super().replace(df, progress)
        if self.shares.exists():
            self.shares.replace(self.shares.read(months=()))

    def replace_months(self, df: DataFrame, months: Collection[int]) -> None:
        super().replace_months(df, months)
        if self.shares.exists():
            self.shares.replace_months(self.shares.read(months=()), months)
