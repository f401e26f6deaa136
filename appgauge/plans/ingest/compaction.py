"""Deduplicate the logs and rewrite them partitioned by event date.

Both are written to `compacted/`, which is itself a valid input directory. Jobs that read it get partition pruning.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.functions.periods import utc_day
from appgauge.sinks.tables import PartitionedTable
from appgauge.sizing import LOG_SHUFFLE_BYTES, bounded_tasks
from appgauge.sources.logs import filter_date_range, read_table, rewrite_output_path
from appgauge.sources.schemas import (
    FEED_EVENT_FIELDS,
    MESSAGE_EVENT_FIELDS,
    TABLE_SCHEMAS,
)
from appgauge.workspace import resolve_output_dir

# Approximate maximum number of rows that a task sorts and writes as a single file.
ROWS_PER_TASK = 800_000
# A minute is skewed if its row count exceeds both of these fractions: of its day's rows and of ROWS_PER_TASK.
CROWDED_SHARE_OF_DAY = 0.01
CROWDED_SHARE_OF_TASK = 0.1
_MINUTES_PER_DAY = 24 * 60


def deduplicate_events(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per event, with its `event_date`, earliest arrival time and delivery count (`copies`).

    Duplicates share an event date, so a single shuffle both co-locates them and partitions the log by day, and a single
    sort both groups them and orders the day by time. The result can be written without repartitioning.
    """
    daily_stats = _collect_daily_stats(log)
    events = log.select(*fields, "arrived_at", F.lit(1).cast("long").alias("copies"))
    if skewed_minutes := [minute for stats in daily_stats for minute in stats.crowded]:
        # Only an aggregation combines rows before the shuffle, so a heavily duplicated event cannot overload one task.
        is_skewed = _minute_index().isin(skewed_minutes)
        pre_aggregated = (
            events.filter(is_skewed)
            .groupBy(*fields)
            .agg(F.min("arrived_at"), F.sum("copies"))
        )
        events = events.filter(~is_skewed).union(pre_aggregated)

    event_window = Window.partitionBy("event_date", *fields, "task").orderBy(
        F.asc_nulls_last("arrived_at")
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    events = _deal_by_day(events, fields, daily_stats).withColumn(
        "event_date", utc_day()
    )
    events = events.withColumns(
        {
            "copies": F.sum("copies").over(unbounded_window),
            "arrival": F.row_number().over(event_window),
        }
    )
    return events.filter(F.col("arrival") == 1).select(
        "event_date", *fields, "arrived_at", "copies"
    )


def feed_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Deduplicate the feed log and partition it by event date. If `day` is given, rewrite only that partition."""
    return _compact_log(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        "feed_actions",
        FEED_EVENT_FIELDS,
        day,
    )


def message_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Deduplicate the message log and partition it by event date. If `day` is given, rewrite only that partition."""
    return _compact_log(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        "message_actions",
        MESSAGE_EVENT_FIELDS,
        day,
    )


def _compact_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    fields: Sequence[str],
    day: date | None,
) -> DataFrame:
    log = read_table(spark, data_dir, name)
    schema = f"event_date date, {TABLE_SCHEMAS[name]}, copies bigint"
    path = rewrite_output_path(spark, data_dir, f"{output_dir}/compacted", name)
    table = PartitionedTable(spark, path, schema, "event_date", sort_by=("ts",))
    log = filter_date_range(log, day, day) if day else log
    with bounded_tasks(spark, log, shuffle_bytes=LOG_SHUFFLE_BYTES):
        if day:
            table.replace(deduplicate_events(log, fields), [day], regroup=False)
        else:
            table.overwrite(deduplicate_events(log, fields), regroup=False)
    return table.read()


def _minute_index() -> Column:
    """Return `ts` as minutes since the epoch. Rows with a null timestamp are partitioned with minute 0."""
    return F.coalesce(F.floor(F.unix_seconds("ts") / 60), F.lit(0))


def _collect_daily_stats(log: DataFrame) -> list[Row]:
    """Collect each UTC day's index (`day`), row count (`rows`) and skewed minutes (`crowded`). Reads only `ts`."""
    minute_counts = log.groupBy(_minute_index().alias("minute")).agg(
        F.count("*").alias("rows")
    )
    minute_counts = minute_counts.withColumn(
        "day", F.floor(F.col("minute") / _MINUTES_PER_DAY)
    )
    daily_total = F.sum("rows").over(Window.partitionBy("day"))
    skew_threshold = F.greatest(
        CROWDED_SHARE_OF_DAY * daily_total, F.lit(CROWDED_SHARE_OF_TASK * ROWS_PER_TASK)
    )
    by_day = minute_counts.withColumn(
        "crowded", F.when(F.col("rows") > skew_threshold, F.col("minute"))
    ).groupBy("day")
    return sorted(
        by_day.agg(
            F.sum("rows").alias("rows"), F.collect_list("crowded").alias("crowded")
        ).collect()
    )


def _deal_by_day(
    rows: DataFrame, fields: Sequence[str], days: Sequence[Row]
) -> DataFrame:
    """Repartition so each day gets dedicated partitions in proportion to its size and duplicates share one `task`."""
    partition_counts = [math.ceil(stats.rows / ROWS_PER_TASK) for stats in days]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    partition_ranges = pa.table(
        {
            "day": [stats.day for stats in days],
            "first_task": offsets,
            "lanes": partition_counts,
        }
    )
    lookup = rows.sparkSession.createDataFrame(
        partition_ranges, "day long, first_task long, lanes long"
    )
    rows = rows.join(
        F.broadcast(lookup),
        F.floor(_minute_index() / _MINUTES_PER_DAY) == F.col("day"),
        "left",
    )
    partition_id = F.col("first_task") + F.pmod(F.xxhash64(*fields), "lanes")
    return (
        rows.withColumn("task", partition_id.cast("int"))
        .drop(*lookup.columns)
        .repartitionById(max(num_partitions, 1), "task")
    )
