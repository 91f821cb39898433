"""Look up all stored records for a set of orders, for customer service or audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_from_key, to_utc_date
from shelfcast.jobs.catch_up import OrderStore
from shelfcast.operators.frames import union_all
from shelfcast.operators.merging import select_matching_rows
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_fact import StoredFact


def fetch_orders(
    store: OrderStore, fact: StoredFact, order_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the full rows of shop_orders, order_items, shipments and fact_sales that match `order_ids`.

    The store's index locates the date partitions of the first three tables. Sales are partitioned by order date.
    """
    matched_tables = store.fetch(order_ids)
    orders = materialize(matched_tables["shop_orders"])
    sales = fact.on_days_of(orders)
    return matched_tables | {
        "shop_orders": orders,
        "fact_sales": select_matching_rows(sales, orders, ["order_id"]).select(
            sales.columns
        ),
    }


def build_order_details(
    store: OrderStore, fact: StoredFact, order_ids: DataFrame
) -> DataFrame:
    """Return (order_id, table_name, row_id, day, amount, status) for each stored row of the requested orders.

    Each unmatched id yields one row with table_name 'none'. Duplicate and null ids are ignored.
    """
    columns_by_table = {
        "shop_orders": {
            "day": to_utc_date("order_date"),
            "amount": F.col("total_amount"),
            "status": F.col("order_status"),
        },
        "order_items": {"amount": F.col("line_total")},
        "shipments": {
            "day": F.col("shipping_date"),
            "status": F.col("shipment_status"),
        },
        "fact_sales": {"day": date_from_key("date_key"), "amount": F.col("revenue")},
    }

    def select_details(table: str, df: DataFrame) -> DataFrame:
        detail_columns = (
            column.alias(name) for name, column in columns_by_table[table].items()
        )
        return df.select(
            "order_id",
            F.lit(table).alias("table_name"),
            df[0].alias("row_id"),
            *detail_columns
        )

    matched_df = materialize(
        union_all(
            select_details(*entry)
            for entry in fetch_orders(store, fact, order_ids).items()
        )
    )
    unmatched_df = (
        order_ids.select("order_id")
        .dropna()
        .distinct()
        .join(matched_df, "order_id", "left_anti")
    )
    return union_all([matched_df, unmatched_df.withColumn("table_name", F.lit("none"))])
