"""Gap-based sessionization of events into user sessions or alert episodes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.counts import indicator, sums
from appgauge.functions.periods import shift_timestamp, slot_number


def build_partial_sessions(
    events: DataFrame,
    group_cols: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Pre-aggregate each group's events into tumbling windows of length `gap`, which cannot contain a longer gap.

    This is a plain aggregation, and reduces even the hottest key to at most one row per window.
    """
    return (
        events.groupBy(*group_cols, slot_number("ts", gap).alias("slot"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *sums(*sum_cols)
        )
        .drop("slot")
    )


def assign_span_ids(
    intervals: DataFrame,
    group_cols: Sequence[str],
    gap: timedelta,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add a `span` ID shared by a group's intervals that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "span", indicator(F.col(start_col) > shift_timestamp(prev_max_end, gap))
    )
    return flagged.withColumn("span", F.sum("span").over(window))


def merge_sessions(
    partial_sessions: DataFrame,
    group_cols: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge partial sessions into full ones. The output is valid input, so stored sessions can merge with new ones."""
    return (
        assign_span_ids(
            partial_sessions, group_cols, gap, "session_start", "session_end"
        )
        .groupBy(*group_cols, "span")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums(*sum_cols)
        )
        .drop("span")
    )
