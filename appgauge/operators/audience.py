"""Exact distinct user counts, computed alongside additive metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.counts import sum_if, sums


def count_users(
    rows: DataFrame,
    key_cols: Sequence[str],
    count_cols: Sequence[str],
    output_col: str = "active_users",
) -> DataFrame:
    """Count distinct users and sum `count_cols` for each key.

    Aggregating by key and user first spreads hot keys across partitions, and partial aggregation reduces
    a very active user to one row per executor before the shuffle.
    """
    per_user = rows.groupBy(*key_cols, "user_id").agg(*sums(*count_cols))
    return per_user.groupBy(*key_cols).agg(
        F.count("*").alias(output_col), *sums(*count_cols)
    )


def count_incremental_users(
    rows: DataFrame, key_cols: Sequence[str], step_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """For each key and step, sum `count_cols` and count as `active_users` the key's users first seen at that step.

    A cumulative sum of `active_users` over the steps gives an exact running distinct count. Grouping sets
    compute each user's first step and each step's sums in a single shuffle.
    """
    partial_aggs = (
        rows.withColumn("step_key", F.col(step_col))
        .groupingSets(
            [[*key_cols, "user_id"], [*key_cols, "step_key"]],
            *key_cols,
            "user_id",
            "step_key"
        )
        .agg(
            F.min(step_col).alias(step_col),
            (F.grouping("user_id") == 0).alias("is_user"),
            *sums(*count_cols)
        )
    )
    return partial_aggs.groupBy(*key_cols, step_col).agg(
        F.count_if("is_user").alias("active_users"),
        *(sum_if(~F.col("is_user"), name).alias(name) for name in count_cols)
    )
