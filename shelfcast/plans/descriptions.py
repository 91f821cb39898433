"""Data dictionary for the warehouse's models and columns."""

MODEL_DESCRIPTIONS = {
    "stg_categories": "One row per product category.",
    "stg_calendar_events": "One row per window of the event calendar. Windows may overlap.",
    "stg_customers": "One row per customer account, with name and email.",
    "stg_products": "One row per article, with its price and cost.",
    "stg_inventory": "One row per stock record of a product.",
    "stg_orders": "One row per order, whatever its status.",
    "stg_order_items": "One row per order line, at the price paid.",
    "stg_shipments": "One row per parcel.",
    "stg_marketing_events": "One row per impression, click or conversion, anonymous ones included.",
    "stg_rag_conversations": "One row per question put to the shop's assistant.",
    "dim_customer": "One row per customer account, without name or email.",
    "dim_product": "One row per article, with the name of its category.",
    "dim_date": "One row per day of the warehouse's period.",
    "dim_channel": "One row per acquisition channel that an order names.",
    "dim_calendar_event": "One row per window of the event calendar.",
    "fact_sales": "One row per order line whose order, customer and product exist.",
    "v_daily_revenue": "The totals of each day with sales.",
    "v_sales_by_calendar_event": "The totals of each calendar event in each year.",
    "v_top_products": "The totals of each sold product, ranked by revenue.",
}

# Keyed by column name, or by "model.column" for a model-specific override.
_SILVER_COLUMN_DESCRIPTIONS = {
    "acquisition_channel": "The channel through which the order came; 'direct' if it named none.",
    "acquisition_source": "Where the customer first came from.",
    "calendar_event_id": "The id of a window in the event calendar.",
    "campaign_name": "The campaign that the contact belongs to.",
    "carrier": "The company that carries the parcel.",
    "category_id": "The id of a product category.",
    "category_name": "The name under which the category appears in reports.",
    "city": "The city in which the customer lives.",
    "consent_marketing": "Whether the customer accepts marketing messages.",
    "conversation_id": "The id of a question put to the shop's assistant.",
    "conversation_timestamp": "When the question was asked.",
    "cost_eur": "What one unit costs the shop, in euros.",
    "country": "The country in which the customer lives.",
    "created_at": "When the row was first stored.",
    "customer_id": "The id of a customer account.",
    "delivery_date": "The day on which the parcel arrived.",
    "discount_amount": "The discount on the whole order, in euros.",
    "email": "The customer's email address, in lower case.",
    "end_date": "The last day of the window.",
    "event_id": "The id of a marketing contact.",
    "event_name": "The name under which the window appears in reports.",
    "event_timestamp": "When the marketing contact took place.",
    "event_type": "The kind of occasion that the window stands for.",
    "stg_marketing_events.event_type": "Whether the contact was an impression, a click or a conversion.",
    "first_name": "The customer's first name.",
    "intent": "What the assistant took the question to be about.",
    "inventory_id": "The id of a stock record.",
    "last_name": "The customer's last name.",
    "last_updated": "When the stock was last counted or changed.",
    "line_total": "What the line was sold for before the order's discount, in euros.",
    "order_date": "When the order was placed.",
    "order_day": "The UTC day on which the order was placed.",
    "order_id": "The id of an order.",
    "order_item_id": "The id of an order line.",
    "order_status": "How far the order has been fulfilled.",
    "payment_status": "Whether the order is paid, awaits payment or was refunded.",
    "price_eur": "The selling price of one unit, in euros.",
    "product_id": "The id of a product.",
    "product_name": "The name under which the product is sold.",
    "quantity": "The number of units on the line.",
    "question": "What the visitor asked, in their own words.",
    "reorder_threshold": "The stock level below which the product should be reordered.",
    "seasonality_tag": "The season in which the product is expected to sell best.",
    "shipment_id": "The id of a parcel.",
    "shipment_status": "How far the parcel has travelled.",
    "shipping_cost": "The shipping charged on the whole order, in euros.",
    "shipping_date": "The day on which the parcel was sent.",
    "sku": "The product's article number.",
    "source": "The platform on which the marketing contact took place.",
    "start_date": "The first day of the window.",
    "stock_quantity": "The number of units now in stock.",
    "total_amount": "The order's total before discount, in euros.",
    "tracking_number": "The carrier's number for the parcel, which leads to its recipient.",
    "unit_price": "The price paid for one unit, in euros.",
    "updated_at": "When the row was last changed.",
}

_GOLD_COLUMN_DESCRIPTIONS = {
    "avg_unit_revenue": "The mean revenue per unit, with every sale weighing the same, in euros.",
    "calendar_event_key": "The hashed id of a calendar window; in the fact, the narrowest one on the day.",
    "category": "The name of the product's category, if it has one.",
    "channel_key": "The hashed name of an acquisition channel.",
    "channel_name": "An acquisition channel, exactly as orders name it.",
    "customer_key": "The hashed id of a customer account.",
    "date": "A UTC day.",
    "date_key": "A UTC day as the number YYYYMMDD.",
    "day": "The day of the month.",
    "discount": "The line's share of its order's discount, in proportion to revenue, in euros.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "margin": "Revenue minus an assumed cost of 60% of the price paid, in euros.",
    "month": "The month, from 1 to 12.",
    "order_count": "The number of distinct orders.",
    "product_key": "The hashed id of a product.",
    "quarter": "The quarter, from 1 to 4.",
    "revenue": "What the line was sold for before the order's discount, in euros.",
    "revenue_rank": "One plus the number of rows with higher revenue.",
    "sale_key": "The hashed id of an order line.",
    "segment": "'engaged' if the customer accepts marketing, else 'standard'.",
    "fact_sales.shipping_cost": "The line's equal share of its order's shipping, in euros.",
    "total_discount": "The sum of the sales' shares of discount, in euros.",
    "total_margin": "The sum of the sales' margins, in euros.",
    "total_revenue": "The sum of the sales' revenue, in euros.",
    "total_shipping": "The sum of the sales' shares of shipping, in euros.",
    "units_sold": "The sum of the sales' quantities.",
    "week": "The ISO week.",
    "year": "The calendar year.",
}

_COLUMN_DESCRIPTIONS = _SILVER_COLUMN_DESCRIPTIONS | _GOLD_COLUMN_DESCRIPTIONS

# Transformation logic for derived columns, keyed like the descriptions. Unlisted columns are copied unchanged.
_TRANSFORMATIONS = {
    "acquisition_channel": "The order's channel, or 'direct' if it is null.",
    "avg_unit_revenue": "Mean of revenue / quantity over the sales with a quantity, to two places.",
    "calendar_event_key": "MD5 of calendar_event_id.",
    "fact_sales.calendar_event_key": "MD5 of the id of the shortest window that holds the order's day.",
    "dim_product.category": "category_name, looked up by category_id.",
    "channel_key": "MD5 of the channel's name.",
    "channel_name": "The distinct values of the staged orders' acquisition_channel.",
    "customer_key": "MD5 of customer_id.",
    "date": "The day of date_key.",
    "dim_date.date": "Generated: every day of the warehouse's period.",
    "date_key": "10,000 * year + 100 * month + day.",
    "day": "Taken from the date.",
    "discount": "discount_amount * line_total / total_amount, or 0 if total_amount is 0.",
    "email": "Lower-cased.",
    "is_weekend": "Taken from the date.",
    "margin": "line_total - 0.6 * unit_price * quantity.",
    "month": "Taken from the date.",
    "order_count": "Count of distinct order_id.",
    "order_day": "The UTC day of order_date.",
    "product_key": "MD5 of product_id.",
    "quarter": "Taken from the date.",
    "revenue": "line_total, renamed.",
    "revenue_rank": "Rank by descending total_revenue; ties share a rank.",
    "sale_key": "MD5 of order_item_id.",
    "segment": "Chosen by consent_marketing.",
    "fact_sales.shipping_cost": "The order's shipping_cost divided by its number of lines.",
    "total_discount": "Sum of discount.",
    "total_margin": "Sum of margin.",
    "total_revenue": "Sum of revenue.",
    "total_shipping": "Sum of shipping_cost.",
    "units_sold": "Sum of quantity.",
    "week": "Taken from the date.",
    "year": "Taken from the date.",
}


def describe_column(model: str, column: str) -> str:
    """Return a column's description. Raises KeyError if missing, so undocumented columns are never published."""
    return _COLUMN_DESCRIPTIONS.get(f"{model}.{column}") or _COLUMN_DESCRIPTIONS[column]


def describe_transformation(model: str, column: str) -> str:
    return _TRANSFORMATIONS.get(f"{model}.{column}") or _TRANSFORMATIONS.get(
        column, "Copied unchanged."
    )
