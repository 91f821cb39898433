"""Validate order feed deliveries and normalize them into orders, order lines and shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_money
from shelfcast.operators.merging import first_per_key, select_new_rows
from shelfcast.sources.schemas import (
    COLUMN_DEFAULTS,
    ORDER_FEED_SCHEMA,
    ORDER_LINE_SCHEMA,
    SOURCE_TABLES,
)

ARRIVAL_ORDER = ["received_at", "delivery_id"]

_INVALID_LINE_CONDITION = " OR ".join(
    [
        *(f"line.{field} IS NULL" for field in ORDER_LINE_SCHEMA.names),
        "line.quantity < 1",
        "line.unit_price < 0",
        "line.line_total < 0",
    ]
)

# Maps each rejection reason to its SQL condition. A condition that evaluates to null is treated as false.
REJECTION_REASONS = {
    "bad_line": f"exists(order_lines, line -> {_INVALID_LINE_CONDITION})",
    "bad_shipment": (
        "shipment IS NOT NULL"
        " AND (shipment.shipment_id IS NULL OR shipment.delivery_date < shipment.shipping_date)"
    ),
    "missing_field": "order_id IS NULL OR customer_id IS NULL OR total_amount IS NULL",
    "negative_amount": "least(total_amount, discount_amount, shipping_cost) < 0",
    "unknown_customer": "array_contains(unknown_ids, 'customer_id')",
    "unknown_product": "array_contains(unknown_ids, 'product_id')",
}


def _find_unknown_ids(
    feed: DataFrame, id_expr: str, parent_df: DataFrame, key: str
) -> DataFrame:
    foreign_keys = feed.selectExpr("delivery_id", f"{id_expr} AS {key}").filter(
        f"{key} IS NOT NULL"
    )
    return select_new_rows(foreign_keys, parent_df, [key]).selectExpr(
        "delivery_id", f"'{key}' AS unknown_id"
    )


def validate_deliveries(
    feed: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate deliveries and add an array of rejection `reasons`, which is empty for valid ones.

    Only ID columns are joined to customers and products. Full rows are shuffled once, for deduplication.
    """
    unknown_ids = (
        _find_unknown_ids(feed, "customer_id", customers, "customer_id")
        .union(
            _find_unknown_ids(
                feed, "explode(order_lines.product_id)", products, "product_id"
            )
        )
        .groupBy("delivery_id")
        .agg(F.expr("collect_set(unknown_id) AS unknown_ids"))
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in REJECTION_REASONS.items()
    )
    return (
        feed.dropDuplicates(["delivery_id"])
        .join(unknown_ids, "delivery_id", "left")
        .selectExpr(
            *ORDER_FEED_SCHEMA.names,
            f"sort_array(array_compact(array({reason_exprs}))) AS reasons",
        )
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("size(reasons) > 0")


def select_accepted(validated: DataFrame) -> DataFrame:
    return with_defaults(validated.filter("size(reasons) = 0").drop("reasons"))


def with_defaults(deliveries: DataFrame) -> DataFrame:
    """Fill null delivery fields with the source database's column defaults."""
    fill_exprs = {
        field.name: F.coalesce(
            field.name, F.expr(COLUMN_DEFAULTS[field.name]).cast(field.dataType)
        )
        for field in ORDER_FEED_SCHEMA
        if field.name in COLUMN_DEFAULTS
    }
    shipment_status = F.coalesce(
        "shipment.shipment_status", F.expr(COLUMN_DEFAULTS["shipment_status"])
    )
    fill_exprs["shipment"] = F.col("shipment").withField(
        "shipment_status", shipment_status
    )
    fill_exprs["order_date"] = F.coalesce("order_date", "received_at")
    return deliveries.withColumns(fill_exprs)


def orders_of(deliveries: DataFrame) -> DataFrame:
    """Return the earliest received header for each order, with its `received_at` and `delivery_id`."""
    headers = deliveries.withColumn("created_at", F.col("received_at")).select(
        *SOURCE_TABLES["shop_orders"].names, *ARRIVAL_ORDER
    )
    return first_per_key(headers, ["order_id"], ARRIVAL_ORDER)


def lines_of(deliveries: DataFrame) -> DataFrame:
    """Return the earliest received record for each order line, with its `received_at`."""
    lines = deliveries.selectExpr(
        *ARRIVAL_ORDER, "order_id", "posexplode(order_lines) AS (position, line)"
    )
    lines = lines.selectExpr("* EXCEPT (line)", "line.*")
    deduplicated = first_per_key(lines, ["order_item_id"], [*ARRIVAL_ORDER, "position"])
    return deduplicated.select(*SOURCE_TABLES["order_items"].names, "received_at")


def shipments_of(deliveries: DataFrame) -> DataFrame:
    """Return the earliest received record for each shipment, with its `received_at`."""
    shipments = deliveries.filter("shipment IS NOT NULL").select(
        *ARRIVAL_ORDER, "order_id", "shipment.*"
    )
    deduplicated = first_per_key(shipments, ["shipment_id"], ARRIVAL_ORDER)
    return deduplicated.select(*SOURCE_TABLES["shipments"].names, "received_at")


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries, applying defaults and aggregating their order lines. No validation is performed."""
    sum_lines_lambda = (
        "(so_far, line) -> CAST(so_far + coalesce(line.line_total, 0) AS decimal(20,2))"
    )
    return with_defaults(deliveries).selectExpr(
        "* EXCEPT (order_lines, shipment)",
        "coalesce(array_size(order_lines), 0) AS n_lines",
        f"coalesce(aggregate(order_lines, CAST(0 AS decimal(20,2)), {sum_lines_lambda}), 0) AS lines_total",
        "shipment.shipment_status",
    )


def summarize_orders(
    orders: DataFrame, lines: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return loaded orders with their `origin`, line count, summed line totals and shipment count."""
    line_aggregates = lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"), sum_money("line_total").alias("lines_total")
    )
    shipment_counts = shipments.groupBy("order_id").agg(
        F.count("*").alias("n_shipments")
    )
    return (
        orders.join(line_aggregates, "order_id", "left")
        .join(shipment_counts, "order_id", "left")
        .selectExpr(
            *SOURCE_TABLES["shop_orders"].names,
            "if(delivery_id IS NULL, 'stored', 'feed') AS origin",
            *(
                f"coalesce({metric}, 0) AS {metric}"
                for metric in ("n_lines", "lines_total", "n_shipments")
            ),
        )
    )
