"""Star schema interface, its source-backed implementation, and the definition of a sale.

A sale is an order line whose order, customer and product exist and whose date falls within the warehouse
period. Order status is ignored: cancelled and refunded orders also count as demand. Revenue is before discount.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period, date_key, to_utc_date
from shelfcast.functions.text import surrogate_key
from shelfcast.operators.frames import create_date_range_df
from shelfcast.operators.merging import prefilter_by_keys
from shelfcast.operators.packed_text import pack_strings, unpack_strings
from shelfcast.operators.references import with_parent_count
from shelfcast.operators.skew import join_with_group_size
from shelfcast.plans import dimensions
from shelfcast.plans.calendar import events_in_period
from shelfcast.plans.staging import stage_orders
from shelfcast.sources.shop import Shop

WAREHOUSE_PERIOD = Period(date(2023, 1, 1), date(2027, 12, 31))

# Assumed cost of goods as a fraction of the price paid, used to compute margin in the fact table.
COST_RATIO = Decimal("0.6")
_MARGIN_EXPR = f"line_total - {COST_RATIO} * unit_price * quantity"
_DISCOUNT_EXPR = (
    "coalesce(try_divide(double(discount_amount * revenue), double(total_amount)), 0)"
)
_PACKED_KEYS = ("sale_key", "order_id", "customer_key", "product_key")


class StarSchema(Protocol):
    """Read interface for reports and models. `SourceStar` computes tables on demand; `Warehouse` persists them."""

    spark: SparkSession
    shop: Shop
    period: Period

    def dim_customer(self) -> DataFrame: ...

    def dim_product(self) -> DataFrame: ...

    def dim_date(self) -> DataFrame: ...

    def dim_channel(self) -> DataFrame: ...

    def dim_calendar_event(self) -> DataFrame: ...

    def fact_sales(
        self, period: Period | None = None, shipping: bool = True
    ) -> DataFrame:
        """Return one row per sale, with dimension keys, allocated discount and shipping, and margin.

        Only `period` is read. Disabling `shipping` avoids counting the lines per order in the source tables.
        """

    def sales(self, period: Period | None = None) -> DataFrame:
        """Return one row per sale, with `SALE_COLUMNS`."""

    def order_sales(self, period: Period | None = None) -> DataFrame:
        """Return one row per order with sales, with `ORDER_SALE_COLUMNS`.

        Each order has a single date, customer and channel, so a row count equals the distinct order count.
        """

    def group_order_sales(self, groups_df: DataFrame) -> DataFrame:
        """Return one row (product_group, order_id, revenue, units) per order and product group sold in it.

        `groups_df` is `dim_product` with an added product_group column.
        """

    def daily_totals(self) -> DataFrame:
        """Return one row per `date` with sales, with n_orders and `MEASURE_COLUMNS`, all additive across dates."""

    def last_sale_day(self) -> date | None: ...


SALE_COLUMNS = (
    "order_id",
    "date",
    "channel",
    "product_id",
    "sku",
    "product_name",
    "category",
    "seasonality_tag",
    "quantity",
    "revenue",
)
MEASURE_COLUMNS = (
    "units",
    "revenue",
    "discount",
    "shipping",
    "margin",
    "unit_revenue_sum",
    "unit_revenue_count",
)
ORDER_SALE_COLUMNS = ("order_id", "date", "customer_key", "channel", *MEASURE_COLUMNS)


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions over the quantity, revenue and margin of sales."""
    return [
        F.expr("sum(quantity) AS units"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("sum(margin) AS margin"),
        F.expr("sum(try_divide(revenue, quantity)) AS unit_revenue_sum"),
        F.expr("count_if(quantity != 0) AS unit_revenue_count"),
    ]


class SourceStar:
    """Star schema computed on demand from the source tables."""

    def __init__(self, shop: Shop, period: Period = WAREHOUSE_PERIOD):
        self.shop = shop
        self.spark = shop.spark
        self.period = period

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "SourceStar":
        return cls(Shop(spark, source_dir))

    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.shop["customers"])

    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.shop["products"], self.shop["categories"])

    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(create_date_range_df(self.spark, self.period))

    def dim_channel(self) -> DataFrame:
        return dimensions.dim_channel(stage_orders(self.shop["shop_orders"]))

    def dim_calendar_event(self) -> DataFrame:
        return dimensions.dim_calendar_event(self.shop["calendar_events"])

    def fact_sales(
        self, period: Period | None = None, shipping: bool = True
    ) -> DataFrame:
        """Build the sales fact. Shipping is split across all of an order's lines, counted before any are dropped."""
        lines = self._fact_lines()
        orders = self._fact_orders(period)
        if not shipping:
            return self._fact_of(lines.join(orders, "order_id"))
        lines_with_count = join_with_group_size(
            lines, orders, "order_id", "sale_key", "n_lines"
        )
        return self._fact_of(lines_with_count, "double(shipping_cost) / n_lines")

    def fact_with_shares(self, shares_df: DataFrame) -> DataFrame:
        """Build the sales fact from a subset of order lines, given the per-line shipping `share` of each order_id."""
        orders = self._fact_orders(None).join(
            pack_strings(shares_df.select("order_id", "share")), "order_id"
        )
        return self._fact_of(self._fact_lines().join(orders, "order_id"), "share")

    def _fact_lines(self) -> DataFrame:
        """Return all order lines with packed keys and product match counts, so only the orders join shuffles them."""
        lines = with_parent_count(
            self.shop["order_items"], self.shop["products"], "product_id", "n_products"
        )
        keys = surrogate_key("order_item_id").alias("sale_key"), surrogate_key(
            "product_id"
        ).alias("product_key")
        return pack_strings(
            lines.select(
                "order_id", *keys, "quantity", "unit_price", "line_total", "n_products"
            )
        )

    def _fact_orders(self, period: Period | None) -> DataFrame:
        """Return the orders in the period that have a matching customer, with packed keys."""
        orders = with_parent_count(
            self._placed_orders(period),
            self.shop["customers"],
            "customer_id",
            "n_customers",
        )
        keys = surrogate_key("customer_id").alias("customer_key"), surrogate_key(
            "channel"
        ).alias("channel_key")
        amounts = "total_amount", "discount_amount", "shipping_cost"
        return pack_strings(
            orders.filter("n_customers > 0").select(
                "order_id", *keys, "date", *amounts
            ),
            _PACKED_KEYS,
        )

    def _fact_of(
        self, joined_df: DataFrame, shipping_expr: str | None = None
    ) -> DataFrame:
        # Safe to broadcast: at most one row per day of the warehouse period.
        events = F.broadcast(
            events_in_period(self.shop["calendar_events"], self.period).select(
                "date", surrogate_key("narrowest_event_id").alias("calendar_event_key")
            )
        )
        # Match inner join semantics: a duplicate product duplicates its sales, which the fact's data tests report.
        sales_df = joined_df.withColumn(
            "product_key", F.explode(F.array_repeat("product_key", "n_products"))
        )
        return (
            unpack_strings(sales_df, _PACKED_KEYS)
            .join(events, "date", "left")
            .withColumn("revenue", F.col("line_total"))
            .select(
                "sale_key",
                "order_id",
                "customer_key",
                "product_key",
                date_key("date").alias("date_key"),
                "channel_key",
                "calendar_event_key",
                "quantity",
                "revenue",
                F.expr(f"{_DISCOUNT_EXPR} AS discount"),
                *(
                    [F.expr(f"{shipping_expr} AS shipping_cost")]
                    if shipping_expr
                    else []
                ),
                F.expr(f"{_MARGIN_EXPR} AS margin"),
            )
        )

    def sales(
        self, period: Period | None = None, customer_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per sale, adding unit_price (not in the stored fact) and any `customer_columns`."""
        lines = self.shop["order_items"].join(self.shop["products"], "product_id")
        return (
            dimensions.with_category(lines, self.shop["categories"])
            .join(self._selling_orders(period, customer_columns), "order_id")
            .withColumnRenamed("line_total", "revenue")
            .selectExpr(*SALE_COLUMNS, "unit_price", *customer_columns)
        )

    def order_sales(self, period: Period | None = None) -> DataFrame:
        """Return sales per order, adding n_lines, n_sales and the order columns, which the stored fact omits.

        Lines are pre-aggregated per order before the join to orders, which reduces the shuffle size and
        removes skew from bulk orders.
        """
        known_products = self.shop["products"].selectExpr("product_id", "true AS sold")
        order_totals = (
            self.shop["order_items"]
            .join(known_products, "product_id", "left")
            .selectExpr(
                "order_id",
                "sold",
                "if(sold, quantity, NULL) AS quantity",
                "if(sold, line_total, NULL) AS revenue",
                f"if(sold, {_MARGIN_EXPR}, NULL) AS margin",
            )
            .groupBy("order_id")
            .agg(
                F.expr("count(*) AS n_lines"),
                F.expr("count(sold) AS n_sales"),
                *line_aggregates(),
            )
        )
        return (
            order_totals.filter("n_sales > 0")
            .join(self._selling_orders(period), "order_id")
            .select(
                "*",
                surrogate_key("customer_id").alias("customer_key"),
                F.expr(f"{_DISCOUNT_EXPR} AS discount"),
                F.expr("double(shipping_cost * n_sales) / n_lines AS shipping"),
            )
        )

    def group_order_sales(self, groups_df: DataFrame) -> DataFrame:
        """Aggregate lines before the join to orders, so a bulk order has at most one row per product group."""
        lines = self.shop["order_items"].join(
            groups_df.select("product_id", "product_group"), "product_id"
        )
        totals_df = lines.groupBy("product_group", "order_id").agg(
            F.expr("sum(line_total) AS revenue"), F.expr("sum(quantity) AS units")
        )
        return totals_df.join(
            self._selling_orders(None).select("order_id"), "order_id"
        ).select(totals_df.columns)

    def daily_totals(self) -> DataFrame:
        sums = (F.expr(f"sum({measure}) AS {measure}") for measure in MEASURE_COLUMNS)
        return (
            self.order_sales()
            .groupBy("date")
            .agg(F.expr("count(*) AS n_orders"), *sums)
        )

    def last_sale_day(self) -> date | None:
        """Return the latest sale date from the last hour of orders, or from all orders if that hour has no sales.

        Checking the last hour first avoids shuffling most order lines.
        """
        orders = self.shop["shop_orders"].filter(self.period.has_instant("order_date"))
        lines = self.shop["order_items"]
        recent_df = orders.filter(
            F.col("order_date")
            >= orders.selectExpr("max(order_date) - INTERVAL 1 HOUR").scalar()
        )
        last_sale_date = self._last_sale_day_of(
            recent_df, prefilter_by_keys(lines, recent_df, ["order_id"])
        )
        return last_sale_date or self._last_sale_day_of(orders, lines)

    def _last_sale_day_of(self, orders: DataFrame, lines: DataFrame) -> date | None:
        sales = (
            lines.join(orders, "order_id")
            .join(self.shop["products"], "product_id")
            .join(self.shop["customers"], "customer_id")
        )
        return sales.select(to_utc_date(F.max("order_date"))).first()[0]

    def _placed_orders(self, period: Period | None) -> DataFrame:
        in_period = self.period.within(period or self.period).has_instant("order_date")
        orders = stage_orders(self.shop["shop_orders"].filter(in_period))
        return orders.withColumnsRenamed(
            {"order_day": "date", "acquisition_channel": "channel"}
        )

    def _selling_orders(
        self, period: Period | None, customer_columns: Sequence[str] = ()
    ) -> DataFrame:
        orders = self._placed_orders(period)
        customers = self.shop["customers"].select("customer_id", *customer_columns)
        # A semi join preserves the size estimate of the orders, so Spark can still broadcast them when small.
        return orders.join(
            customers, "customer_id", "inner" if customer_columns else "left_semi"
        )
