"""Z-score standardization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize_with_metrics

# A standard deviation this small relative to the mean is floating-point noise in a constant column.
_NOISE_TOLERANCE = 1e-12


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `z_<column>`: the value minus the mean, divided by the population standard deviation.

    Nulls are treated as 0, and a constant column gets a z-score of 0 in every row.
    """
    values = {name: F.expr(f"coalesce(double({name}), 0)") for name in columns}
    materialized_df, stats = materialize_with_metrics(
        df,
        **{f"mean_{name}": F.avg(value) for name, value in values.items()},
        **{f"deviation_{name}": F.stddev_pop(value) for name, value in values.items()},
    )

    def z_score(name: str) -> Column:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"deviation_{name}"]
        if not stddev or stddev <= _NOISE_TOLERANCE * abs(mean):
            return F.lit(0.0)
        return (values[name] - mean) / stddev

    return materialized_df.withColumns({f"z_{name}": z_score(name) for name in columns})
