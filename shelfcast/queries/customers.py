"""Queries for customer accounts, behavioural features and segments."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.customer_merge import merge_customers
from shelfcast.jobs.warehouse import open_star
from shelfcast.ml import segments
from shelfcast.operators.scaling import with_z_scores
from shelfcast.plans import customers
from shelfcast.plans.customers import BEHAVIOUR_FEATURES
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.shop import Shop

PERCENTILES = (20, 40, 50, 60, 80, 95, 99)


def customers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate accounts by email, and list each with its surviving account and post-merge child row counts."""
    return merge_customers(
        Shop(spark, source_dir), new_scratch_path(spark, "merged-customers")
    ).overview()


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recency, frequency, monetary (RFM) and related features per purchasing customer, keyed by hashed ID."""
    return customers.customer_features(open_star(spark, source_dir))


def customer_features_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the six behavioural features as z-scores, so that customers can be compared."""
    scaled = with_z_scores(
        customer_features(spark, source_dir).select(
            "customer_key", *BEHAVIOUR_FEATURES
        ),
        BEHAVIOUR_FEATURES,
    )
    return scaled.drop(*BEHAVIOUR_FEATURES)


def acquisition_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile purchasing customers by acquisition source and marketing consent."""
    return customers.profile_by_acquisition(open_star(spark, source_dir))


def approx_customer_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate quantiles of customer recency, frequency, spend and average order value."""
    columns = ["recency_days", "frequency", "monetary", "aov"]
    return customers.estimate_feature_quantiles(
        customer_features(spark, source_dir), columns, PERCENTILES
    )


def segment_customers(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Cluster customers into k behavioural segments, numbered by descending mean spend."""
    return segments.segment_customers(customer_features(spark, source_dir), k)


def segment_profiles(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Return the size, share of customers and feature means of each behavioural segment."""
    return segments.profile_segments(segment_customers(spark, source_dir, k))
