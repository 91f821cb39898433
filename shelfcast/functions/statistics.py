"""Expressions for statistical tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this statistic the series converges slowly, and the p-value is 1 to twelve decimal places.
_MIN_KS_STATISTIC = 0.2
# At or above _MIN_KS_STATISTIC, the truncated terms are smaller than 1e-30.
_SERIES_TERMS = 30


def kolmogorov_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Compute the asymptotic two-sided p-value of a Kolmogorov-Smirnov distance for sample sizes n and m."""
    statistic = distance * F.sqrt(F.try_divide(n.cast("double") * m, n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * F.exp(F.pow(k * statistic, 2.0) * -2),
    )
    return F.when(statistic < _MIN_KS_STATISTIC, 1.0).otherwise(series * 2)


def exact_kolmogorov_p_value(scaled_distance: Column, n: Column, m: Column) -> Column:
    """Compute the exact two-sided p-value of a Kolmogorov-Smirnov distance for sample sizes n and m.

    `scaled_distance` is the distance multiplied by n * m. Each assignment of values to the two samples is a lattice
    path from (0, 0) to (n, m), which hits the boundary at any point with |i * m - j * n| >= `scaled_distance`.
    One diagonal at a time, the probability that a path to each point has hit the boundary is computed from the
    point's two predecessors (Viehmann, 2021, arXiv:2102.08037). The recurrence avoids subtraction, so tiny
    probabilities keep their precision. It takes n * (n + m) steps and is only suitable for small samples.
    """

    def next_diagonal(probs: Column, step: Column) -> Column:
        def hit_probability(prob_prev_j: Column, i: Column) -> Column:
            j = step - i
            prob_prev_i = F.zeroifnull(F.get(probs, i - 1))
            return F.when(F.abs(i * m - j * n) >= scaled_distance, 1.0).otherwise(
                (i * prob_prev_i + j * prob_prev_j) / step
            )

        return F.transform(probs, hit_probability)

    initial = F.array_repeat((scaled_distance <= 0).cast("double"), (n + 1).cast("int"))
    return F.when(
        (n > 0) & (m > 0),
        F.element_at(
            F.aggregate(F.sequence(F.lit(1), n + m), initial, next_diagonal), -1
        ),
    )
