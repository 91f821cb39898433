"""Deduplicate customer accounts by email, merging duplicates into the most recently updated account."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import union_all
from shelfcast.plans.staging import stage_table
from shelfcast.session import map_concurrently
from shelfcast.sources.schemas import CHILD_TABLES
from shelfcast.sources.scratch import materialize, materialize_with_metrics
from shelfcast.sources.shop import Shop

# At two ids per row, this caps the broadcast of remapped accounts at about 50 MB.
MAX_BROADCAST_MOVES = 500_000
ACCOUNT_MAP = "customer_map"

_COUNT_OF_TABLE = {
    "shop_orders": "n_orders",
    "marketing_events": "n_marketing_events",
    "rag_conversations": "n_conversations",
}


class MergedCustomers(NamedTuple):
    """The output tables and the persisted mapping from each account to its surviving account."""

    shop: Shop
    accounts: DataFrame

    def overview(self) -> DataFrame:
        """Return the account mapping with the number of rows referencing each customer_id in each output table."""
        references = union_all(
            self.shop[table].selectExpr("customer_id", f"true AS {count_col}")
            for table, count_col in _COUNT_OF_TABLE.items()
        )
        counts = references.groupBy("customer_id").agg(
            *(F.count(name).alias(name) for name in _COUNT_OF_TABLE.values())
        )
        return self.accounts.join(counts, "customer_id", "left").fillna(
            0, list(_COUNT_OF_TABLE.values())
        )


def build_account_map(customers: DataFrame) -> DataFrame:
    """Return (customer_id, email, kept_customer_id, kept, n_accounts) for each staged account.

    Among accounts with an identical email, the most recently updated survives, with ties broken by lowest id. Empty
    emails never match. Groups are reduced by aggregation, so a placeholder shared by millions of accounts stays cheap.
    """
    sort_key = "struct(updated_at IS NULL, -unix_micros(updated_at), customer_id)"
    email_groups = (
        customers.filter("email != ''")
        .groupBy("email")
        .agg(
            F.expr(f"min({sort_key}).customer_id AS leader"),
            F.expr("count(*) AS members"),
        )
    )
    return customers.join(
        materialize(email_groups.filter("members > 1")), "email", "left"
    ).selectExpr(
        "customer_id",
        "email",
        "coalesce(leader, customer_id) AS kept_customer_id",
        "coalesce(leader = customer_id, true) AS kept",
        "coalesce(members, 1) AS n_accounts",
    )


def merge_customers(shop: Shop, target_dir: str) -> MergedCustomers:
    """Write the surviving accounts, the account mapping and the customer child tables to a new source directory.

    In child tables, each customer_id is remapped to its surviving account. Null and unknown ids are unchanged, and
    no rows are added or dropped. Nothing is overwritten, so an incorrect `target_dir` cannot damage the input.
    """
    spark = shop.spark
    merged_shop = Shop(shop.spark, target_dir)
    customers = stage_table(shop, "customers")
    build_account_map(customers).write.parquet(merged_shop.path(ACCOUNT_MAP))
    account_map = spark.read.parquet(merged_shop.path(ACCOUNT_MAP))
    id_mapping, metrics = materialize_with_metrics(
        account_map.filter("NOT kept").select("customer_id", "kept_customer_id"),
        n_moves=F.count("*"),
    )
    if metrics.get("n_moves", 0) <= MAX_BROADCAST_MOVES:
        id_mapping = F.broadcast(id_mapping)

    def remap_customer_ids(df: DataFrame) -> DataFrame:
        joined = df.join(id_mapping, "customer_id", "left")
        return joined.withColumn(
            "customer_id", F.coalesce("kept_customer_id", "customer_id")
        ).select(df.columns)

    tables = {
        table: remap_customer_ids(shop[table]) for table in CHILD_TABLES["customers"]
    }
    tables["customers"] = customers.join(id_mapping, "customer_id", "left_anti")
    map_concurrently(
        spark,
        lambda table: tables[table].write.parquet(merged_shop.path(table)),
        tables,
    )
    return MergedCustomers(merged_shop, account_map)
