"""Daily activity and exact distinct user counts for every combination of dimensions, with subtotals."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day
from appgauge.operators.audience import count_users
from appgauge.plans.segments.metrics import PROFILE
from appgauge.sizing import SHUFFLE_BYTES, compute_in_bounded_tasks
from appgauge.sources.events import ACTIVITY_COUNTS, read_events


def build_activity_cube(
    events: DataFrame, dimensions: Sequence[str] = PROFILE
) -> DataFrame:
    """Aggregate activity by day, grouping set (`slice`, e.g. 'gender+os' or 'all') and dimension values.

    `cube` with a distinct count would shuffle every user once per grouping set. Instead, repartition by
    day and user first, then expand the grouping sets within each partition.
    """
    grouping_sets = [
        F.struct(
            F.lit("+".join(group_cols) or "all").alias("slice"),
            *(
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        for size in range(len(dimensions) + 1)
        for group_cols in combinations(dimensions, size)
    ]
    expanded = (
        events.groupBy(utc_day().alias("event_date"), "user_id", *dimensions)
        .agg(*sums(*ACTIVITY_COUNTS))
        .repartition("event_date", "user_id")
        .select(
            "event_date", "user_id", F.inline(F.array(*grouping_sets)), *ACTIVITY_COUNTS
        )
    )
    return count_users(expanded, ["event_date", "slice", *dimensions], ACTIVITY_COUNTS)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily users, views, likes and messages for every combination of gender, age and operating system."""
    events = read_events(spark, data_dir)
    # Each shuffled row expands to one row per grouping set, so reduce the target shuffle size per task.
    return compute_in_bounded_tasks(
        build_activity_cube(events), events, shuffle_bytes=SHUFFLE_BYTES // 4
    )
