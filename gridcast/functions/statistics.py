"""Aggregates and ratios that return null when undefined, instead of raising an error or returning NaN."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 1000


def percentage(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator * 100.0, denominator)


def has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks for at least two distinct values. Exact, unlike comparing variance to zero."""
    return F.min(col_name) < F.max(col_name)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y) & corr.isNotNull(),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)),
    )


def approx_quantiles(col_name: str, percents: Sequence[int]) -> list[Column]:
    """Return percentile aggregates named ``p<percent>`` from one mergeable sketch, with at most 0.1% rank error."""
    quantiles = F.percentile_approx(
        col_name, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
