"""Customer behaviour by hashed customer key: recency, frequency and monetary (RFM) features, and group profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import mean, sum_money
from shelfcast.operators.frames import to_long
from shelfcast.plans.dimensions import acquisition_segment
from shelfcast.plans.reports import get_report_date
from shelfcast.plans.star import StarSchema
from shelfcast.sources.scratch import materialize_with_metrics

BEHAVIOUR_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "aov",
    "discount_rate",
    "tenure_days",
)

# Limits the rank error of an approximate quantile to 1/10,000 of the customer count.
QUANTILE_ACCURACY = 10_000


def customer_features(star: StarSchema) -> DataFrame:
    """Return one row of features per buying customer. Recency is relative to the day after the latest overall sale."""
    totals = (
        star.order_sales()
        .groupBy("customer_key")
        .agg(
            F.expr("count(*) AS frequency"),
            sum_money("revenue").alias("monetary"),
            F.expr("sum(units) AS units"),
            F.expr("sum(discount) AS total_discount"),
            F.expr("min(date) AS first_order"),
            F.expr("max(date) AS last_order"),
        )
    )
    totals, latest_sale = materialize_with_metrics(totals, day=F.max("last_order"))
    discount_rate = "total_discount / if(monetary > 0, monetary, 1)"
    return totals.select(
        "*",
        F.datediff(F.lit(get_report_date(latest_sale["day"])), "last_order").alias(
            "recency_days"
        ),
        F.expr("datediff(last_order, first_order) AS tenure_days"),
        F.expr("CAST(monetary / frequency AS decimal(20,2)) AS aov"),
        F.expr(f"least(greatest({discount_rate}, 0), 1) AS discount_rate"),
    )


def profile_groups(features: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the size, share and feature means of each customer group. Assumes a small number of groups."""
    n_customers = F.count("*")
    return features.groupBy(*group_columns).agg(
        n_customers.alias("n_customers"),
        F.sum(n_customers).over(Window.partitionBy()).alias("total_customers"),
        (n_customers * 100 / F.sum(n_customers).over(Window.partitionBy())).alias(
            "share_pct"
        ),
        *(mean(feature).alias(f"mean_{feature}") for feature in BEHAVIOUR_FEATURES),
    )


def profile_by_acquisition(star: StarSchema) -> DataFrame:
    """Profile buying customers by acquisition segment and marketing consent."""
    segments = star.dim_customer().select(
        "customer_key",
        acquisition_segment().alias("acquisition_segment"),
        F.col("segment").alias("consent_segment"),
    )
    buyers = customer_features(star).join(segments, "customer_key")
    return profile_groups(buyers, ["acquisition_segment", "consent_segment"]).drop(
        "total_customers"
    )


def estimate_feature_quantiles(
    features: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of customer features, using one mergeable sketch per column."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = features.agg(
        F.count("*").alias("n_customers"),
        *(
            F.percentile_approx(
                F.col(c).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(c)
            for c in columns
        ),
    )
    cut_points = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "value"))
    return (
        to_long(
            quantiles_df.filter("n_customers > 0"),
            ["n_customers"],
            columns,
            "array<double>",
        )
        .select(
            "column_name", "n_customers", cut_points.alias("percentile", "cut_point")
        )
        .selectExpr(
            "column_name AS feature", "percentile", "n_customers", "cut_point AS value"
        )
    )
