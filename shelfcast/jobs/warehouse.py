"""The published warehouse: silver views over the sources, plus gold tables and the views built on them.

Each version stores its six gold tables in its own directory, and a single commit log entry makes it current.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import date
from functools import reduce
from operator import or_
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    Period,
    date_key,
    date_from_key,
    month_from_key,
    utc_now,
)
from shelfcast.jobs.catch_up import OrderStore
from shelfcast.jobs.run_log import run_table
from shelfcast.operators.frames import create_date_range_df, union_all
from shelfcast.operators.merging import prefilter_by_keys
from shelfcast.plans import dimensions, reports
from shelfcast.plans.governance import Roles, with_tags
from shelfcast.plans.staging import SOURCE_BY_MODEL, build_silver_models, stage_table
from shelfcast.plans.star import (
    MEASURE_COLUMNS,
    ORDER_SALE_COLUMNS,
    SALE_COLUMNS,
    WAREHOUSE_PERIOD,
    SourceStar,
    StarSchema,
    line_aggregates,
)
from shelfcast.session import map_concurrently
from shelfcast.sources.files import (
    CommitLog,
    OwnedFolder,
    qualify_path,
    list_subfolders,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.shop import Shop
from shelfcast.sources.stored_fact import FACT_TABLE, StoredFact
from shelfcast.sources.table import MONTH, Table

LAYERS = ("silver", "gold")
_STARS_DIR = "stars"
# Temp views are session-scoped, so threads reading different versions must register and resolve them under a lock.
_temp_view_lock = Lock()


class GoldTable(NamedTuple):
    plan: Callable[[SourceStar], DataFrame]
    key: str


GOLD_TABLES = {
    "fact_sales": GoldTable(SourceStar.fact_sales, "sale_key"),
    "dim_customer": GoldTable(SourceStar.dim_customer, "customer_key"),
    "dim_product": GoldTable(SourceStar.dim_product, "product_key"),
    "dim_date": GoldTable(SourceStar.dim_date, "date_key"),
    "dim_channel": GoldTable(SourceStar.dim_channel, "channel_key"),
    "dim_calendar_event": GoldTable(
        SourceStar.dim_calendar_event, "calendar_event_key"
    ),
}
GOLD_VIEWS = {
    "v_daily_revenue": reports.daily_revenue,
    "v_sales_by_calendar_event": reports.sales_by_calendar_event,
    "v_top_products": reports.top_products,
}


def _fact_aggregates() -> list[Column]:
    return [
        F.expr("sum(discount) AS discount"),
        F.expr("sum(shipping_cost) AS shipping"),
        *line_aggregates(),
    ]


class _LazyModels(Mapping):
    """A warehouse's views and tables by name, loaded on first access because some are expensive to open."""

    def __init__(self, warehouse: "Warehouse"):
        self._open = warehouse.model
        self._layers = {name: layer for layer, name in warehouse.contents()}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(self._layers[name], name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._layers)

    def __len__(self) -> int:
        return len(self._layers)


class Warehouse:
    """One version of a warehouse. Implements `StarSchema`, so every report and model can run on the stored tables.

    An instance is pinned to the version that was current when it was opened, or to the one it last published.
    It inherits that version's period and governance roles unless they are overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period | None = None,
        roles: Roles | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.monitoring_dir = f"{folder}/monitoring"
        self.runs = run_table(spark, f"{self.monitoring_dir}/runs")
        self.test_results = Table(spark, f"{self.monitoring_dir}/test_results")
        self._publications = CommitLog(spark, f"{folder}/_publication")
        self._publication = self._publications.latest()
        self.period = period or self._published_period()
        self.roles = roles or Roles(*(self._publication or {}).get("roles", ()))

    @property
    def version(self) -> int:
        """The published version number, starting at 1."""
        return self._published()["version"]

    @property
    def edition(self) -> str:
        """An ID that changes on every bulk overwrite of sales: each new version and each `rebuild_months` call."""
        return self._published()["edition"]

    @property
    def fact(self) -> StoredFact:
        return self.table(FACT_TABLE)

    def table(self, name: str, layer: str = "gold") -> Table:
        if name not in GOLD_TABLES:
            return Table(self.spark, f"{self.folder}/{layer}/{name}")
        return _open_gold_table(
            self.spark,
            f"{self.folder}/{(self._publication or {}).get('star', layer)}",
            name,
        )

    def rebuild(self, name: str, shop: Shop) -> Table:
        """Run a full refresh of a single gold table."""
        table = self.table(name)
        table.replace(GOLD_TABLES[name].plan(SourceStar(shop, self.period)))
        return table

    def rebuild_months(self, months: Collection[int], shop: Shop | None = None) -> None:
        """Overwrite only the given month partitions (YYYYMM) of the current fact table from the sources."""
        if latest_publication := self._publications.latest():
            self._record(latest_publication)
        shop = shop or self.shop
        in_months = reduce(
            or_,
            (Period.month(month).has_instant("order_date") for month in months),
            F.lit(False),
        )
        orders = shop["shop_orders"].filter(in_months)
        filtered_shop = shop.replacing(
            shop_orders=orders,
            order_items=prefilter_by_keys(shop["order_items"], orders, ["order_id"]),
        )
        self.fact.replace_months(
            SourceStar(filtered_shop, self.period).fact_sales(), months
        )

    def publish(self, source_dir: str, orders_dir: str | None = None) -> None:
        """Publish a new version of all gold tables and views, reading orders from an `OrderStore` if one is given.

        Publishing is atomic: even if it is interrupted, readers see either the complete old or complete new version.
        """
        draft = StarDraft(self, self._open_shop(source_dir, orders_dir))
        try:
            draft.write(GOLD_TABLES)
        except Exception:
            draft.folder.discard()
            raise
        self.make_current(draft, orders_dir)

    def make_current(self, draft: "StarDraft", orders_dir: str | None = None) -> None:
        """Atomically commit a complete draft as the next version."""
        if missing_tables := [
            name for name in GOLD_TABLES if not draft.table(name).exists()
        ]:
            raise ValueError(
                f"The draft at {draft.folder.path} lacks {', '.join(missing_tables)}"
            )
        self._record(
            {
                "version": (self._publications.latest() or {}).get("version", 0) + 1,
                "star": f"{_STARS_DIR}/{draft.folder.name}",
                "source_dir": qualify_path(self.spark, draft.star.shop.folder),
                "orders_dir": (
                    qualify_path(self.spark, str(orders_dir)) if orders_dir else None
                ),
                "period": [self.period.first.isoformat(), self.period.last.isoformat()],
                "roles": self.roles,
                "views": {"silver": list(SOURCE_BY_MODEL), "gold": list(GOLD_VIEWS)},
            }
        )

    def is_published(self) -> bool:
        return self._publication is not None

    def stale_stars(self) -> list[str]:
        """List the directories of old versions and aborted drafts. They can be deleted once no longer in use."""
        current_dir = (self._publications.latest() or {}).get("star")
        star_dirs = (
            f"{_STARS_DIR}/{name}"
            for name in list_subfolders(self.spark, f"{self.folder}/{_STARS_DIR}")
        )
        return [
            f"{self.folder}/{star_dir}"
            for star_dir in star_dirs
            if star_dir != current_dir
        ]

    @property
    def shop(self) -> Shop:
        """The source tables that the silver views read."""
        return self._open_shop(
            self._published()["source_dir"], self._published()["orders_dir"]
        )

    def contents(self) -> list[tuple[str, str]]:
        """List (layer, name) for every view and table, including user-added tables."""
        views = self._published()["views"]

        def list_tables(layer: str) -> list[str]:
            names = {
                *list_subfolders(self.spark, f"{self.folder}/{layer}"),
                *(GOLD_TABLES if layer == "gold" else ()),
            }
            return sorted(
                name
                for name in names
                if not name.startswith("_") and self.table(name, layer).exists()
            )

        return [
            (layer, name)
            for layer in LAYERS
            for name in (*list_tables(layer), *views[layer])
        ]

    def model(self, layer: str, name: str) -> DataFrame:
        """Return a view or table. Built-in models carry governance tags, which are preserved on export."""
        if layer == "silver" and name in SOURCE_BY_MODEL:
            return with_tags(
                stage_table(self.shop, SOURCE_BY_MODEL[name]), name, self.roles
            )
        if layer == "gold" and name in GOLD_VIEWS:
            return with_tags(GOLD_VIEWS[name](self), name, self.roles)
        if layer == "gold" and name in GOLD_TABLES:
            return with_tags(getattr(self, name)(), name, self.roles)
        return self.table(name, layer).read()

    def models(self) -> Mapping[str, DataFrame]:
        """Return a lazily loaded mapping of every view and table by name."""
        return _LazyModels(self)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL against this version's models, registered by name. Only the selected month partitions are read."""
        # Open the fact table before its dimensions, because streaming writes append to the dimensions first.
        star = _DatePrunedModels(self)
        contents = reversed(self.contents())
        referenced_models = {
            name: star.model(layer, name)
            for layer, name in contents
            if name in statement.lower()
        }
        return run_sql(self.spark, referenced_models, statement, parameters)

    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer").read()

    def dim_product(self) -> DataFrame:
        return self.table("dim_product").read()

    def dim_date(self) -> DataFrame:
        return self.table("dim_date").read()

    def dim_channel(self) -> DataFrame:
        return self.table("dim_channel").read()

    def dim_calendar_event(self) -> DataFrame:
        return self.table("dim_calendar_event").read()

    def fact_sales(
        self, period: Period | None = None, shipping: bool = True
    ) -> DataFrame:
        """Read the fact table. Files in month partitions outside `period` are neither listed nor opened."""
        fact_df = (
            self.fact.read(period.months).filter(period.has_date_key("date_key"))
            if period
            else self.fact.read()
        )
        return fact_df if shipping else fact_df.drop("shipping_cost")

    def sales(self, period: Period | None = None) -> DataFrame:
        enriched_df = self._with_day_and_channel(self.fact_sales(period)).join(
            self.dim_product(), "product_key"
        )
        return enriched_df.select(*SALE_COLUMNS)

    def order_sales(self, period: Period | None = None) -> DataFrame:
        by_order = self.fact_sales(period).groupBy(
            "order_id", "date_key", "customer_key", "channel_key"
        )
        return self._with_day_and_channel(by_order.agg(*_fact_aggregates())).select(
            *ORDER_SALE_COLUMNS
        )

    def group_order_sales(self, product_groups: DataFrame) -> DataFrame:
        sales = self.fact_sales().join(
            product_groups.select("product_key", "product_group"), "product_key"
        )
        return sales.groupBy("product_group", "order_id").agg(
            F.expr("sum(revenue) AS revenue"), F.expr("sum(quantity) AS units")
        )

    def daily_totals(self) -> DataFrame:
        """Aggregate sales by day. Amounts are summed map-side; only order IDs are shuffled, for the distinct count."""
        fact_df = self.fact_sales()
        distinct_orders = fact_df.select("date_key", "order_id").distinct()
        return (
            union_all([fact_df.drop("order_id"), distinct_orders])
            .groupBy("date_key")
            .agg(F.expr("count(order_id) AS n_orders"), *_fact_aggregates())
            .select(
                date_from_key("date_key").alias("date"), "n_orders", *MEASURE_COLUMNS
            )
        )

    def last_sale_day(self) -> date | None:
        return self.fact_sales().agg(F.max(date_from_key("date_key"))).first()[0]

    def _with_day_and_channel(self, df: DataFrame) -> DataFrame:
        # Grouping tells Spark the join key is unique, so it can eliminate the join when `channel` is unused.
        channels = (
            self.dim_channel()
            .groupBy("channel_key")
            .agg(F.min("channel_name").alias("channel"))
        )
        return df.withColumn("date", date_from_key("date_key")).join(
            channels, "channel_key", "left"
        )

    def _record(self, publication: dict) -> None:
        publication = publication | {"edition": uuid4().hex}
        self._publications.record(publication)
        self._publication = publication

    def _published(self) -> dict:
        if self._publication is None:
            raise FileNotFoundError(f"No warehouse has been published to {self.folder}")
        return self._publication

    def _published_period(self) -> Period:
        return (
            Period(*map(date.fromisoformat, self._publication["period"]))
            if self._publication
            else WAREHOUSE_PERIOD
        )

    def _open_shop(self, source_dir: str, orders_dir: str | None) -> Shop:
        shop = Shop(self.spark, source_dir)
        return OrderStore(self.spark, orders_dir).overlay(shop) if orders_dir else shop


class StarDraft:
    """The uncommitted next version of a warehouse's star schema, staged in a directory not visible to readers."""

    def __init__(self, warehouse: Warehouse, shop: Shop):
        self.star = SourceStar(shop, warehouse.period)
        self.folder = OwnedFolder(
            shop.spark, f"{warehouse.folder}/{_STARS_DIR}", f"{utc_now():%Y%m%dT%H%M%S}"
        )

    def table(self, name: str) -> Table:
        return _open_gold_table(self.star.spark, self.folder.path, name)

    def write(self, table_names: Iterable[str]) -> None:
        map_concurrently(
            self.star.spark,
            lambda name: self.table(name).replace(GOLD_TABLES[name].plan(self.star)),
            table_names,
        )


class _DatePrunedModels(Warehouse):
    """A warehouse version as exposed to SQL, structured so that any date predicate prunes fact table partitions.

    The fact table is partitioned by month, but analysts join it on `date_key`. Here every `dim_date` column is derived
    from that key, so Spark propagates predicates on them across the join. The fact table gets its key from a join with
    the period's dates on both day and month. The predicate is pushed down there and triggers dynamic partition pruning.
    """

    def __init__(self, warehouse: Warehouse):
        vars(self).update(vars(warehouse))

    def dim_date(self) -> DataFrame:
        date_keys = (
            super()
            .dim_date()
            .select("date_key", date_from_key("date_key").alias("date"))
        )
        return date_keys.select("*", *dimensions.date_parts())

    def fact_sales(
        self, period: Period | None = None, shipping: bool = True
    ) -> DataFrame:
        stored_df = self.fact.read_with_month()
        date_keys = create_date_range_df(
            self.spark, period or self._published_period()
        ).select(date_key("date").alias("date_key"))
        # One row per day in the period. It is the left side of the join, so the output `date_key` comes from it.
        fact_df = F.broadcast(
            date_keys.withColumn(MONTH, month_from_key("date_key"))
        ).join(stored_df, [MONTH, "date_key"])
        return fact_df.select(stored_df.columns).drop(
            MONTH, *([] if shipping else ["shipping_cost"])
        )


def _open_gold_table(spark: SparkSession, star_dir: str, name: str) -> Table:
    return (
        StoredFact(spark, star_dir)
        if name == FACT_TABLE
        else Table(spark, f"{star_dir}/{name}", [GOLD_TABLES[name].key])
    )


def open_star(spark: SparkSession, folder: str) -> StarSchema:
    """Open `folder` as a published warehouse, falling back to a star schema built from its source tables."""
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.is_published() else SourceStar.open(spark, folder)


def get_models_to_test(star: StarSchema) -> Mapping[str, DataFrame]:
    """Return the models for data tests: a warehouse's stored models, or otherwise models built from the sources."""
    if isinstance(star, Warehouse):
        return star.models()
    dimension_dfs = {
        name: table.plan(star)
        for name, table in GOLD_TABLES.items()
        if name != "fact_sales"
    }
    return (
        build_silver_models(star.shop)
        | dimension_dfs
        | {"fact_sales": materialize(star.fact_sales(shipping=False))}
    )


def run_sql(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the models as temp views and run SQL on them. `:name` parameters are bound, never interpolated."""
    with _temp_view_lock:
        for name, model in models.items():
            model.createOrReplaceTempView(name)
        return spark.sql(statement, args=dict(parameters or {}))
