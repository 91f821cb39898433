"""Compare stock with forecast demand: days of cover, dormant stock and reorder quantities.

A forecast is any DataFrame with the join key and one `prediction` row per key and forecast day.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_money, total
from shelfcast.plans.dimensions import with_category
from shelfcast.sources.shop import Shop

# Lower bound on daily demand when computing days of cover, to avoid division by zero.
MIN_DAILY_DEMAND = 0.01


@dataclass(frozen=True)
class StockPolicy:
    """Stock thresholds, in days of cover.

    Cover below `lead_time` means a stockout before the next delivery; cover within a further
    `warning_margin` days means low stock. A reorder covers the lead time plus `cover_target` days.
    """

    lead_time: int = 21
    warning_margin: int = 21
    cover_target: int = 30
    min_dormant_cover: int = 45

    @property
    def dormant_cover(self) -> int:
        return max(self.min_dormant_cover, 2 * self.lead_time)


def aggregate_product_stock(shop: Shop) -> DataFrame:
    """Return every product with its stock_units and reorder_threshold, both null if it has no inventory rows."""
    stock = (
        shop["inventory"]
        .groupBy("product_id")
        .agg(
            F.sum("stock_quantity").alias("stock_units"),
            F.max("reorder_threshold").alias("reorder_threshold"),
        )
    )
    return shop["products"].join(stock, "product_id", "left")


def aggregate_category_stock(shop: Shop, stocked_only: bool = False) -> DataFrame:
    """Return the product count, stock units and stock value at selling price per category.

    If `stocked_only` is set, products without inventory rows are excluded.
    """
    products = aggregate_product_stock(shop)
    if stocked_only:
        products = products.filter("stock_units IS NOT NULL")
    return (
        with_category(products, shop["categories"])
        .groupBy("category")
        .agg(
            F.count("*").alias("n_products"),
            total("stock_units").alias("stock_units"),
            sum_money("stock_units * price_eur").alias("stock_value"),
        )
    )


def with_days_of_cover(
    stock: DataFrame, forecast: DataFrame, join_key: str
) -> DataFrame:
    """Add forecast_units, daily_demand and cover_days to `stock`; all are null for rows without a forecast."""
    forecast_demand = forecast.groupBy(join_key).agg(
        F.sum("prediction").alias("forecast_units"),
        F.avg("prediction").alias("daily_demand"),
    )
    cover_expr = f"round(stock_units / greatest(daily_demand, {MIN_DAILY_DEMAND}D), 1)"
    return stock.join(forecast_demand, join_key, "left").withColumn(
        "cover_days", F.expr(f"if(daily_demand IS NULL, NULL, {cover_expr})")
    )


def compute_stock_signals(
    stock: DataFrame,
    trend: DataFrame,
    forecast: DataFrame,
    policy: StockPolicy = StockPolicy(),
) -> DataFrame:
    """Compute days of cover for each row of `aggregate_category_stock`, flagging dormant stock and sales drops."""
    return (
        with_days_of_cover(stock, forecast, "category")
        .join(trend, "category", "left")
        .selectExpr(
            "category",
            "stock_units",
            "CAST(stock_value AS decimal(20,0)) AS stock_value",
            "trend_pct",
            "forecast_units",
            "cover_days",
            f"coalesce(cover_days > {policy.dormant_cover}, false) AS dormant",
            "coalesce(sales_drop, false) AS sales_drop",
        )
    )


def compute_product_cover(
    stock: DataFrame, forecast: DataFrame, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Compute days of cover for each row of `aggregate_product_stock` that has inventory."""
    return with_days_of_cover(
        stock.filter("stock_units IS NOT NULL"), forecast, "product_id"
    ).selectExpr(
        "product_id",
        "sku",
        "stock_units",
        "reorder_threshold",
        "forecast_units",
        "cover_days",
        f"coalesce(cover_days < {policy.lead_time}, false) AS stockout_before_delivery",
        f"coalesce(cover_days > {policy.dormant_cover}, false) AS dormant",
        "stock_units < reorder_threshold AS below_threshold",
    )


def build_restock_plan(
    stock: DataFrame, forecast: DataFrame, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Return a stock signal and reorder quantity for each non-null category of `aggregate_category_stock`."""
    signal_expr = f"""CASE WHEN cover_days < {policy.lead_time} THEN 'red'
                      WHEN cover_days < {policy.lead_time + policy.warning_margin} THEN 'orange'
                      WHEN cover_days IS NOT NULL THEN 'green' END"""
    shortfall_expr = (
        f"ceil(daily_demand * {policy.lead_time + policy.cover_target}) - stock_units"
    )
    return with_days_of_cover(
        stock.filter("category IS NOT NULL"), forecast, "category"
    ).selectExpr(
        "category",
        "stock_units",
        "forecast_units",
        "cover_days",
        f"cover_days < {policy.lead_time} AS stockout_before_delivery",
        f"{signal_expr} AS signal",
        f"if(daily_demand IS NULL, NULL, greatest({shortfall_expr}, 0)) AS reorder_units",
    )
