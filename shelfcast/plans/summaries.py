"""Approximate aggregates based on sketches, whose size does not grow with the number of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_money, total
from shelfcast.operators.distributions import ks_distance, value_counts
from shelfcast.operators.frames import to_long

# 2^16 HyperLogLog registers: at most 64 kB per day, with a standard error of 0.4%.
CUSTOMER_SKETCH_BITS = 16

# Each month's CDF has an error of at most 1/1000 + 1/1000, so the KS distance error is at most 0.004.
QUANTILES_PER_MONTH = 500
QUANTILE_ACCURACY = 1000


def daily_summaries(order_sales: DataFrame) -> DataFrame:
    """Aggregate order sales to one compact row per day, which can be rolled up over any date range.

    Order counts are additive because each order has a single date. Only the distinct customer count needs
    a sketch, since a customer can order on multiple days.
    """
    return order_sales.groupBy("date").agg(
        sum_money("revenue").alias("revenue"),
        total("units").alias("units"),
        F.count("*").alias("n_orders"),
        F.hll_sketch_agg("customer_key", CUSTOMER_SKETCH_BITS).alias("customers"),
    )


def compute_period_kpis(summaries: DataFrame) -> DataFrame:
    """Compute KPIs per month, per year and for all time. Filter `summaries` first for any other date range."""
    period = F.expr(
        "explode(array(date_format(date, 'yyyy-MM'), string(year(date)), 'all'))"
    )
    return (
        summaries.withColumn("period", period)
        .groupBy("period")
        .agg(
            sum_money("revenue").alias("revenue"),
            total("units").alias("units"),
            total("n_orders").alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def compute_monthly_drift(sales: DataFrame, columns: list[str]) -> DataFrame:
    """Estimate the month-over-month Kolmogorov-Smirnov (KS) distance for each numeric column.

    Each month is reduced to evenly spaced quantiles, which replace its raw sales in the exact KS computation.
    """
    probabilities = f"array({', '.join(f'{(i + 0.5) / QUANTILES_PER_MONTH}D' for i in range(QUANTILES_PER_MONTH))})"
    monthly_df = sales.groupBy(F.trunc("date", "month").alias("sold_in")).agg(
        F.count("*").alias("n_sales"),
        *(
            F.expr(
                f"percentile_approx(double({c}), {probabilities}, {QUANTILE_ACCURACY}) AS {c}"
            )
            for c in columns
        ),
    )
    stacked_df = monthly_df.selectExpr(
        "*",
        "stack(2, sold_in, true, add_months(sold_in, 1), false) AS (month, is_current)",
    )
    paired_df = stacked_df.selectExpr(
        "*",
        "max(if(is_current, NULL, n_sales)) OVER (PARTITION BY month) AS previous_sales",
        "max(if(is_current, n_sales, NULL)) OVER (PARTITION BY month) AS current_sales",
    ).filter("previous_sales > 0 AND current_sales > 0")
    group_keys = ["month", "previous_sales", "current_sales"]
    quantiles_df = to_long(
        paired_df, [*group_keys, "is_current"], columns, "array<double>"
    )
    counts_df = value_counts(
        quantiles_df.withColumn("value", F.explode("value")),
        [*group_keys, "column_name"],
    )
    return ks_distance(
        counts_df, [*group_keys, "column_name"], small_groups=True
    ).selectExpr(
        "month",
        "column_name",
        "previous_sales AS n_previous",
        "current_sales AS n_current",
        "ks_d",
    )
