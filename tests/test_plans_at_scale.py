"""Test physical plans with automatic broadcast joins disabled and with skewed join keys."""

import re

import pytest
from pyspark.sql import DataFrame

from shelfcast.functions.dates import Period
from shelfcast.jobs.warehouse import Warehouse
from shelfcast.operators import merging, ordering, skew
from shelfcast.plans import audits, drift, feed, reports
from shelfcast.plans.demand import Demand, aggregate_daily_units
from shelfcast.plans.star import SourceStar
from tests.comparing import QUERIES, assert_matches_sql, get_reference_sql
from tests.measuring import count_partitions_read

TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture(autouse=True)
def plain_join_settings(configure):
    """Use Spark's defaults instead of the recommended settings, since queries run in the caller's session."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )


@pytest.fixture
def star(spark, sample_dir) -> SourceStar:
    return SourceStar.open(spark, sample_dir)


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df: DataFrame, table: str) -> list[str]:
    return [
        line
        for line in plan(df).splitlines()
        if "FileScan" in line and f"/{table}" in line
    ]


def test_fact_sales_uses_no_range_join_or_python_udf(star):
    assert not re.search("NestedLoop|Cartesian|Python", plan(star.fact_sales()))


def test_fact_sales_line_count_reuses_salted_join_shuffle(star):
    fact_plan = plan(star.fact_sales())
    (window,) = (line for line in fact_plan.splitlines() if "Window" in line)
    assert re.search(r"windowspecdefinition\(order_id#\d+, salt#", window)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, salt#", fact_plan))
        == 2
    )


def test_daily_revenue_scans_order_items_once_and_prunes_columns(star):
    report_df = reports.daily_revenue(star)
    (items_scan,) = find_file_scans(report_df, "order_items")
    assert "order_item_id" not in items_scan
    assert (
        "ReadSchema: struct<customer_id:string>"
        in find_file_scans(report_df, "customers")[0]
    )
    assert "distinct" not in plan(report_df)


def test_date_filter_is_pushed_down_to_order_and_fact_scans(spark, star, tmp_path):
    year = Period.year(2025)
    revenue_by_day = QUERIES["sql_revenue_by_day"]
    bounds = [
        f"order_date#\\d+ {op} {day} 16:00:00"
        for op, day in [(">=", "2024-12-31"), ("<", "2025-12-31")]
    ]
    for report_df in (star.sales(year), revenue_by_day(spark, star.shop.folder, year)):
        (orders_scan,), (_,) = find_file_scans(
            report_df, "shop_orders"
        ), find_file_scans(report_df, "order_items")
        assert all(re.search(bound, orders_scan) for bound in bounds)
        assert "GreaterThanOrEqual(order_date,202" in orders_scan

    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(star.shop.folder)
    report_df = warehouse.sales(year)
    (fact_scan,) = find_file_scans(report_df, "fact_sales")
    assert (
        "GreaterThanOrEqual(date_key,20250101), LessThanOrEqual(date_key,20251231)"
        in fact_scan
    )
    assert "PartitionFilters: [year_month" in fact_scan
    assert {
        int(month)
        for month in re.findall(r"year_month=(\d+)", str(report_df.inputFiles()))
    } == set(year.months)
    assert count_partitions_read(
        revenue_by_day(spark, warehouse.folder, year), "fact_sales"
    ) == len(year.months)
    assert "Join" not in plan(reports.daily_revenue(warehouse))


def test_per_series_operations_share_one_shuffle(star):
    demand = Demand.by("product_id", star)
    assert plan(demand.panel(from_own_first_sale=True)).count("Exchange") == 1
    assert plan(drift.score_drift_per_series(demand)).count("Exchange") == 1


def test_full_delivery_rows_are_shuffled_once(star):
    shop = star.shop
    validation_plan = plan(
        feed.validate_deliveries(
            shop["order_feed"], shop["customers"], shop["products"]
        )
    )
    assert re.search(r"Join \[(\w+)#", validation_plan).group(1) == "delivery_id"
    assert validation_plan.count("Exchange hashpartitioning(delivery_id") == 2


def test_reconciliation_shuffles_each_side_once_by_order_id(star):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*order_id",
                plan(audits.reconcile_lines(star)),
            )
        )
        == 2
    )


def test_aqe_splits_skewed_key_in_select_matching_rows(spark, configure):
    configure(TINY_PARTITIONS)
    existing_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    matched_df = merging.select_matching_rows(
        existing_df, spark.range(10).selectExpr("id * 2 AS k"), ["k"]
    )

    assert len(matched_df.collect()) == 10_000 + 6
    assert "Join(skew=true)" in plan(matched_df)


@pytest.mark.parametrize("hot_column", ["product_id", "order_id"])
def test_aqe_splits_skewed_key_in_sales_join(
    spark, star, configure, tmp_path, hot_column
):
    configure(TINY_PARTITIONS)
    items_df = star.shop["order_items"]
    hot_key_expr = (
        f"explode(array_repeat('{items_df.first()[hot_column]}', 3)) AS {hot_column}"
    )
    skewed_df = items_df.unionByName(
        items_df.selectExpr(f"* EXCEPT ({hot_column})", hot_key_expr)
    )
    skewed_df.repartition(8).write.parquet(str(tmp_path / "lines"))
    shop = star.shop.replacing(order_items=spark.read.parquet(str(tmp_path / "lines")))

    skew_join_reports = [aggregate_daily_units(SourceStar(shop), "product_id")]
    if hot_column == "product_id":
        skew_join_reports.append(reports.aggregate_product_totals(SourceStar(shop)))
    else:
        # Product totals pre-aggregate each order to one row per product, so a skewed order needs no split.
        products_df = star.dim_product().selectExpr("*", "product_id AS product_group")
        max_count_df = (
            SourceStar(shop)
            .group_order_sales(products_df)
            .groupBy("order_id")
            .count()
            .selectExpr("max(count)")
        )
        assert max_count_df.first()[0] <= products_df.count() < items_df.count() / 50
    for report_df in skew_join_reports:
        report_df.collect()
        assert f"Join(skew=true) [{hot_column}" in plan(report_df)


def test_product_totals_preaggregate_and_exclude_names_before_order_shuffle(star):
    def find_exchanges(node) -> list:
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [node] * (node.nodeName() == "Exchange") + [
            match for child in children for match in find_exchanges(child)
        ]

    exchanges = find_exchanges(
        reports.aggregate_product_totals(star)
        ._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
    )
    with_order_id = [
        node for node in exchanges if "order_id" in node.output().toString()
    ]
    by_order_id = [
        node
        for node in with_order_id
        if "hashpartitioning(order_id" in node.simpleString(9)
    ]

    assert not any("product_name" in node.output().toString() for node in with_order_id)
    assert [
        node.child().nodeName()
        for node in by_order_id
        if "revenue" in node.output().toString()
    ] == ["HashAggregate"]


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "v_top_products",
        "metric_series",
        "new_orders_per_run",
        "sales_drift_report",
        "event_uplift",
        "run_log_upsert",
        "order_catch_up_load",
        "fact_incremental_merge",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
