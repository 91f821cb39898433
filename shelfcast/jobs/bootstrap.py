"""Initial load of the star schema, using actual product cost.

Unlike the scheduled refresh, it loads orders from any year, requires every product to have a category, segments
customers by how they were acquired, and repeats an order's full discount and shipping cost on each line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_key
from shelfcast.functions.text import surrogate_key
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.plans import dimensions
from shelfcast.plans.calendar import with_day_events
from shelfcast.plans.staging import stage_orders
from shelfcast.session import map_concurrently
from shelfcast.sources.shop import Shop

DEFAULT_CHANNEL = "website"


def bootstrap_warehouse(shop: Shop, warehouse: Warehouse) -> None:
    """Insert new dimension rows and then new sales, so that foreign keys always resolve."""
    orders = stage_orders(shop["shop_orders"], DEFAULT_CHANNEL)
    products = shop["products"].join(shop["categories"], "category_id", "left_semi")
    dim_dfs = {
        "dim_customer": dimensions.dim_customer(
            shop["customers"], dimensions.acquisition_segment()
        ),
        "dim_product": dimensions.dim_product(products, shop["categories"]),
        "dim_date": dimensions.dim_date(
            orders.selectExpr("order_day AS date").distinct()
        ),
        "dim_channel": dimensions.dim_channel(orders),
        "dim_calendar_event": dimensions.dim_calendar_event(shop["calendar_events"]),
    }
    map_concurrently(
        shop.spark,
        lambda name: warehouse.table(name).insert_new(dim_dfs[name]),
        dim_dfs,
    )

    order_headers = with_day_events(orders, shop["calendar_events"]).join(
        shop["customers"], "customer_id", "left_semi"
    )
    sales = (
        shop["order_items"].join(products, "product_id").join(order_headers, "order_id")
    )
    warehouse.table("fact_sales").insert_new(
        sales.select(
            surrogate_key("order_item_id").alias("sale_key"),
            "order_item_id",
            "order_id",
            surrogate_key("customer_id").alias("customer_key"),
            surrogate_key("product_id").alias("product_key"),
            date_key("order_day").alias("date_key"),
            surrogate_key("acquisition_channel").alias("channel_key"),
            surrogate_key("first_event_id").alias("calendar_event_key"),
            "quantity",
            F.col("line_total").alias("revenue"),
            F.col("discount_amount").alias("discount"),
            "shipping_cost",
            F.expr("CAST(line_total - cost_eur * quantity AS decimal(20,2)) AS margin"),
        )
    )


def read_bootstrapped_sales(warehouse: Warehouse) -> DataFrame:
    """Return the sales fact table joined to all of its dimensions."""
    return (
        warehouse.fact_sales()
        .join(warehouse.dim_customer(), "customer_key")
        .join(warehouse.dim_product(), "product_key")
        .join(warehouse.dim_date(), "date_key")
        .join(warehouse.dim_channel(), "channel_key")
        .join(warehouse.dim_calendar_event(), "calendar_event_key", "left")
        .selectExpr(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "date AS order_day",
            "segment",
            "category",
            "channel_name AS channel",
            "calendar_event_id",
            "quantity",
            "revenue",
            "discount",
            "shipping_cost",
            "margin",
        )
    )
