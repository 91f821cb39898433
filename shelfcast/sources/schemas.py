"""Declared schemas of the shop's tables. The first column of each is its primary key."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE_TABLES = {
    "categories": _columns(
        category_id=STRING, category_name=STRING, created_at=TIMESTAMP
    ),
    "calendar_events": _columns(
        calendar_event_id=STRING,
        event_name=STRING,
        event_type=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
    "customers": _columns(
        customer_id=STRING,
        email=STRING,
        first_name=STRING,
        last_name=STRING,
        country=STRING,
        city=STRING,
        consent_marketing=BOOLEAN,
        acquisition_source=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "products": _columns(
        product_id=STRING,
        sku=STRING,
        product_name=STRING,
        category_id=STRING,
        price_eur=MONEY,
        cost_eur=MONEY,
        seasonality_tag=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "inventory": _columns(
        inventory_id=STRING,
        product_id=STRING,
        stock_quantity=INTEGER,
        reorder_threshold=INTEGER,
        last_updated=TIMESTAMP,
    ),
    "shop_orders": _columns(
        order_id=STRING,
        customer_id=STRING,
        order_date=TIMESTAMP,
        total_amount=MONEY,
        discount_amount=MONEY,
        shipping_cost=MONEY,
        payment_status=STRING,
        order_status=STRING,
        acquisition_channel=STRING,
        created_at=TIMESTAMP,
    ),
    "order_items": _columns(
        order_item_id=STRING,
        order_id=STRING,
        product_id=STRING,
        quantity=INTEGER,
        unit_price=MONEY,
        line_total=MONEY,
    ),
    "shipments": _columns(
        shipment_id=STRING,
        order_id=STRING,
        carrier=STRING,
        tracking_number=STRING,
        shipping_date=DATE,
        delivery_date=DATE,
        shipment_status=STRING,
    ),
    "marketing_events": _columns(
        event_id=STRING,
        customer_id=STRING,
        source=STRING,
        campaign_name=STRING,
        event_type=STRING,
        event_timestamp=TIMESTAMP,
    ),
    "rag_conversations": _columns(
        conversation_id=STRING,
        customer_id=STRING,
        question=STRING,
        intent=STRING,
        conversation_timestamp=TIMESTAMP,
    ),
}

ORDER_LINE_SCHEMA = _columns(
    order_item_id=STRING,
    product_id=STRING,
    quantity=INTEGER,
    unit_price=MONEY,
    line_total=MONEY,
)

ORDER_FEED_SCHEMA = _columns(
    delivery_id=LONG,
    received_at=TIMESTAMP,
    order_id=STRING,
    customer_id=STRING,
    order_date=TIMESTAMP,
    total_amount=MONEY,
    discount_amount=MONEY,
    shipping_cost=MONEY,
    payment_status=STRING,
    order_status=STRING,
    acquisition_channel=STRING,
    order_lines=ArrayType(ORDER_LINE_SCHEMA),
    shipment=_columns(
        shipment_id=STRING,
        carrier=STRING,
        tracking_number=STRING,
        shipping_date=DATE,
        delivery_date=DATE,
        shipment_status=STRING,
    ),
)

OPS_LOG_SCHEMA = _columns(
    log_id=LONG,
    kind=STRING,
    logged_at=TIMESTAMP,
    run_id=STRING,
    dag_id=STRING,
    status=STRING,
    rows_processed=INTEGER,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    error_message=STRING,
    model_version=STRING,
    drift_score=DecimalType(6, 4),
    n_drifted=INTEGER,
    n_features=INTEGER,
    target_drift=DecimalType(6, 4),
    mape=DecimalType(8, 4),
    rmse=DecimalType(10, 4),
    report_path=STRING,
    breached=BOOLEAN,
    note=STRING,
    current_mape=DecimalType(8, 4),
    new_mape=DecimalType(8, 4),
    promoted=BOOLEAN,
    reason=STRING,
)

SCHEMAS = {**SOURCE_TABLES, "order_feed": ORDER_FEED_SCHEMA, "ops_log": OPS_LOG_SCHEMA}

# Default values that the shop's database applies to omitted columns, as SQL expressions.
COLUMN_DEFAULTS = {
    "country": "'France'",
    "consent_marketing": "false",
    "stock_quantity": "0",
    "reorder_threshold": "10",
    "discount_amount": "0",
    "shipping_cost": "0",
    "payment_status": "'pending'",
    "order_status": "'pending'",
    "shipment_status": "'pending'",
}

# Nullable columns by source table. An export must include every other column that has no default.
OPTIONAL_COLUMNS = {
    "customers": ("city", "acquisition_source"),
    "products": ("seasonality_tag",),
    "shop_orders": ("acquisition_channel",),
    "shipments": ("carrier", "tracking_number", "shipping_date", "delivery_date"),
    "marketing_events": ("customer_id", "campaign_name"),
    "rag_conversations": ("customer_id", "question", "intent"),
}

# Accepted status values by table and column.
ACCEPTED_STATUSES = {
    ("shop_orders", "payment_status"): ("paid", "pending", "refunded"),
    ("shop_orders", "order_status"): (
        "delivered",
        "shipped",
        "processing",
        "cancelled",
        "pending",
    ),
    ("shipments", "shipment_status"): ("delivered", "in_transit", "pending", "shipped"),
}

# Child tables by parent table. Each foreign key has the same name as the parent's primary key.
CHILD_TABLES = {
    "categories": ("products",),
    "products": ("inventory", "order_items"),
    "shop_orders": ("order_items", "shipments"),
    "customers": ("shop_orders", "marketing_events", "rag_conversations"),
}

# The last-modified timestamp column of each table that changes daily.
WRITE_TIMESTAMP_COLUMNS = {
    "customers": "updated_at",
    "products": "updated_at",
    "inventory": "last_updated",
    "shop_orders": "created_at",
    "marketing_events": "event_timestamp",
    "rag_conversations": "conversation_timestamp",
}


def id_column(table: str) -> str:
    return SCHEMAS[table].names[0]
