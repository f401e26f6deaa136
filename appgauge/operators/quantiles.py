"""Exact quantiles of very large groups.

The built-in `percentile` holds all distinct values of a group in one task's memory. This module counts and
bins the values instead, uses cumulative bin counts to locate the target ranks, and sorts only the bins that
contain them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.workspace import materialize

BINS_PER_DOUBLING = 256


def value_counts(
    rows: DataFrame, group_cols: Sequence[str], value: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Materialize a histogram with the row count (`weight`) and any `extra_aggs` per group and `value`."""
    values_df = rows.withColumn(
        "value", F.col(value) if isinstance(value, str) else value
    )
    return materialize(
        values_df.groupBy(*group_cols, "value").agg(
            F.count("*").alias("weight"), *extra_aggs
        )
    )


def exact_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from a histogram, with one row per group and one column per entry of `quantiles`.

    The quantile q of n values is interpolated linearly at the zero-based position q * (n - 1). Null
    values are ignored, and groups with only nulls are omitted. Grouping keys must not be null.
    """
    value = F.col("value")
    binned = histogram.filter(value.isNotNull()).select(
        *group_cols,
        "value",
        "weight",
        F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * BINS_PER_DOUBLING).alias(
            "bin"
        )
    )
    positions = {
        name: (F.col("total") - 1) * quantile for name, quantile in quantiles.items()
    }
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*group_cols)
    target_bins = (
        binned.groupBy(*group_cols, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "first_rank",
            F.sum("weight").over(group_window.orderBy("bin")) - F.col("weight"),
        )
        .withColumn("total", F.sum("weight").over(group_window))
        .filter(reduce(or_, map(_contains_rank, target_ranks)))
        .select(*group_cols, "bin", "total", F.col("first_rank").alias("bin_rank"))
    )
    bin_window = Window.partitionBy(*group_cols, "bin").orderBy("value")
    ranked = binned.join(target_bins, [*group_cols, "bin"]).withColumn(
        "first_rank",
        F.col("bin_rank") + F.sum("weight").over(bin_window) - F.col("weight"),
    )
    return ranked.groupBy(*group_cols).agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("first_rank") <= rank) & (
        rank < F.col("first_rank") + F.col("weight")
    )


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
