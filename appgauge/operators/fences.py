"""Outlier detection for alerts, using Tukey fences over a trailing window.

A series has one row per period, so its size depends on the time range rather than on traffic volume.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BASELINE_LENGTH = 5
IQR_MULTIPLIER = 3


def trailing_window(series_cols: Sequence[str], order: str, length: int) -> WindowSpec:
    """Return a window over the previous `length` rows of a series, regardless of time gaps."""
    return Window.partitionBy(*series_cols).orderBy(order).rowsBetween(-length, -1)


def sorted_baseline(window: WindowSpec, value: str = "value") -> Column:
    """Collect the non-null values in a bounded window frame into an ascending array."""
    return F.sort_array(F.collect_list(F.col(value).cast("double")).over(window))


def iqr_bounds(
    baseline: Column, length: int, multiplier: float | Column
) -> dict[str, Column]:
    """Return `lower_border` and `upper_border`, `multiplier` IQRs below Q1 and above Q3 of a sorted baseline.

    Both are null unless the baseline has exactly `length` values.
    """
    if length < 1:
        raise ValueError("A baseline needs at least one value.")
    q1, q3 = (_quantile(baseline, length, probability) for probability in (0.25, 0.75))
    is_complete = F.size(baseline) == length
    return {
        "lower_border": F.when(is_complete, q1 - multiplier * (q3 - q1)),
        "upper_border": F.when(is_complete, q3 + multiplier * (q3 - q1)),
    }


def with_iqr_bounds(
    points: DataFrame,
    window: WindowSpec,
    length: int = BASELINE_LENGTH,
    multiplier: float = IQR_MULTIPLIER,
    value: str = "value",
) -> DataFrame:
    """Add IQR bounds to each point, computed from the `length` values in `window`."""
    with_baseline = points.withColumn("baseline", sorted_baseline(window, value))
    return with_baseline.withColumns(
        iqr_bounds(F.col("baseline"), length, multiplier)
    ).drop("baseline")


def with_rolling_iqr_bounds(
    points: DataFrame,
    series_cols: Sequence[str],
    length: int = BASELINE_LENGTH,
    multiplier: float = IQR_MULTIPLIER,
    order: str = "period",
    value: str = "value",
) -> DataFrame:
    """Add IQR bounds computed from the previous `length` points of the same series."""
    return with_iqr_bounds(
        points, trailing_window(series_cols, order, length), length, multiplier, value
    )


def is_outlier(value: str = "value") -> Column:
    """Check whether a value is strictly outside its bounds. False if the value or the bounds are null."""
    out_of_bounds = (F.col(value) < F.col("lower_border")) | (
        F.col(value) > F.col("upper_border")
    )
    return F.coalesce(out_of_bounds, F.lit(False))


def _quantile(baseline: Column, length: int, probability: float) -> Column:
    """Compute a quantile of `length` sorted values using linear interpolation."""
    fraction, index = math.modf(probability * (length - 1))
    lower = F.get(baseline, int(index))
    return (
        lower + fraction * (F.get(baseline, int(index) + 1) - lower)
        if fraction
        else lower
    )
