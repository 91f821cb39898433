"""Silver layer: one staging model per source table, with no rows filtered out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import to_utc_date
from shelfcast.functions.text import lower_case
from shelfcast.sources.schemas import SOURCE_TABLES
from shelfcast.sources.shop import Shop

DEFAULT_CHANNEL = "direct"


def stage_customers(customers: DataFrame) -> DataFrame:
    """Lowercase email addresses. Customers that end up with the same email are not deduplicated."""
    return customers.withColumn("email", lower_case("email"))


def stage_orders(
    orders: DataFrame, default_channel: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Add the UTC order date as `order_day` and fill null acquisition channels with `default_channel`."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        to_utc_date("order_date").alias("order_day"),
        "total_amount",
        "discount_amount",
        "shipping_cost",
        "payment_status",
        "order_status",
        F.coalesce("acquisition_channel", F.lit(default_channel)).alias(
            "acquisition_channel"
        ),
        "created_at",
    )


def get_silver_name(table: str) -> str:
    return f"stg_{table.removeprefix('shop_')}"


SOURCE_BY_MODEL = {get_silver_name(table): table for table in SOURCE_TABLES}
_STAGING_STEPS = {"customers": stage_customers, "shop_orders": stage_orders}


def stage_table(shop: Shop, table: str) -> DataFrame:
    """Build the silver model for a source table. Most tables pass through with their declared schema."""
    transform = _STAGING_STEPS.get(table)
    return transform(shop[table]) if transform else shop[table]


def build_silver_models(shop: Shop) -> dict[str, DataFrame]:
    return {model: stage_table(shop, table) for model, table in SOURCE_BY_MODEL.items()}
