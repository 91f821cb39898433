"""Status summary for one published version of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import Period
from shelfcast.jobs.warehouse import GOLD_TABLES, Warehouse
from shelfcast.operators.references import with_parent_count
from shelfcast.sources.stored_fact import FACT_TABLE

_STATUS_SQL = """
    SELECT :version AS version,
           (SELECT count(*) FROM dim_customer) AS n_customers,
           (SELECT count(*) FROM dim_product) AS n_products,
           (SELECT count(*) FROM dim_date) AS n_dates,
           (SELECT count(*) FROM dim_channel) AS n_channels,
           (SELECT count(*) FROM dim_calendar_event) AS n_events,
           (SELECT count(*) FROM fact_sales) AS n_sales,
           bigint(:n_orphans) AS n_orphans,
           (SELECT CAST(coalesce(sum(revenue), 0) AS decimal(20,2))
            FROM fact_sales JOIN dim_date USING (date_key) WHERE date BETWEEN :start AND :end) AS range_revenue
"""


def _find_orphan_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales with a non-null foreign key that has no matching dimension row."""
    sales = warehouse.fact_sales(shipping=False)
    is_orphan = F.lit(False)
    for name, (_, key) in GOLD_TABLES.items():
        if name != FACT_TABLE:
            sales = with_parent_count(
                sales, warehouse.table(name).read(), key, f"n_{name}"
            )
            is_orphan |= F.isnotnull(key) & (F.col(f"n_{name}") == 0)
    return sales.filter(is_orphan)


def get_star_status(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return one row with the version, row counts of the six tables, orphan sales count and revenue for `period`."""
    parameters = {
        "version": warehouse.version,
        "n_orphans": _find_orphan_sales(warehouse).count(),
    }
    return warehouse.sql(
        _STATUS_SQL, parameters | {"start": period.first, "end": period.last}
    )
