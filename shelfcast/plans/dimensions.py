"""The five dimension tables of the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_key, is_weekend
from shelfcast.functions.text import surrogate_key

SOCIAL_SOURCES = ("instagram", "tiktok")


def consent_segment() -> Column:
    """Segment customers by marketing consent."""
    return F.when(F.col("consent_marketing"), "engaged").otherwise("standard")


def acquisition_segment() -> Column:
    """Segment customers by acquisition source."""
    source = F.col("acquisition_source")
    social_case = F.when(source.isin(*SOCIAL_SOURCES), "social")
    return social_case.when(source == "affiliate", "affiliate").otherwise("direct")


def dim_customer(customers: DataFrame, segment: Column | None = None) -> DataFrame:
    """Build the customer dimension, excluding names and emails. `segment` defaults to `consent_segment()`."""
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "country",
        "city",
        (consent_segment() if segment is None else segment).alias("segment"),
        "acquisition_source",
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `category` name by joining on `category_id`; null if there is no match."""
    return df.join(
        categories.selectExpr("category_id", "category_name AS category"),
        "category_id",
        "left",
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    return with_category(products, categories).select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "sku",
        "product_name",
        "category",
        "seasonality_tag",
    )


def dim_date(dates: DataFrame) -> DataFrame:
    return dates.select(date_key("date").alias("date_key"), "date", *date_parts())


def date_parts() -> list[Column]:
    """Return the date parts of the `date` column. `week` is the ISO week, while `year` is the calendar year."""
    return [
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        is_weekend("date").alias("is_weekend"),
    ]


def dim_channel(staged_orders: DataFrame) -> DataFrame:
    channels = staged_orders.selectExpr(
        "acquisition_channel AS channel_name"
    ).distinct()
    return channels.select(
        surrogate_key("channel_name").alias("channel_key"), "channel_name"
    )


def dim_calendar_event(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        surrogate_key("calendar_event_id").alias("calendar_event_key"), "*"
    )
