"""Forecast error metrics, as aggregate expressions over an actual and a predicted column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_error(actual: str, predicted: str) -> Column:
    """Return the forecast bias, which is positive when the forecast is too high."""
    return F.expr(f"avg({predicted} - {actual})")


def mae(actual: str, predicted: str) -> Column:
    return F.expr(f"avg(abs({predicted} - {actual}))")


def rmse(actual: str, predicted: str) -> Column:
    return F.expr(f"sqrt(avg(pow({predicted} - {actual}, 2)))")


def mape(actual: str, predicted: str) -> Column:
    """Return the mean absolute percentage error as a ratio. Skips zero actuals; null if all are zero."""
    return F.expr(f"avg(abs(try_divide({predicted} - {actual}, {actual})))")


def smape(actual: str, predicted: str) -> Column:
    """Return the symmetric mean absolute percentage error as a ratio from 0 to 2."""
    return F.expr(
        f"avg(abs({predicted} - {actual}) / ((abs({actual}) + abs({predicted})) / 2 + 1e-9))"
    )


def r_squared(actual: str, predicted: str) -> Column:
    """Return the fraction of variance explained by the forecast, or null if the actuals are constant."""
    return F.expr(
        f"1 - try_divide(avg(pow({predicted} - {actual}, 2)), var_pop({actual}))"
    )
