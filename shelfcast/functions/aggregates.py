"""Aggregate expressions for totals and ordered lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"
MARGIN_TOTAL_TYPE = "decimal(24,3)"


def total(expression: str, data_type: str = "bigint") -> Column:
    """Sum a SQL expression and cast the result to `data_type`. Returns 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({expression}), 0) AS {data_type})")


def sum_money(expression: str) -> Column:
    return total(expression, MONEY_TOTAL_TYPE)


def mean(column: str) -> Column:
    """Return the mean as a double. On a decimal column, `avg` would round it to a few decimal places."""
    return F.expr(f"try_divide(CAST(sum({column}) AS double), count({column}))")


def collect_sorted_list(
    item: Column, order_by: Sequence[str], where: str = "true"
) -> Column:
    """Collect `item` into an array sorted in ascending order by the SQL expressions in `order_by`.

    Intended for report rows that are already aggregated, such as one row per category.
    """
    sort_key = F.expr(f"struct({', '.join(order_by)})")
    entry = F.when(
        F.expr(where), F.struct(sort_key.alias("sort_key"), item.alias("item"))
    )
    return F.sort_array(F.collect_list(entry))["item"]
