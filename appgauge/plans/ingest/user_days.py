"""Maintain a table of activity per user and day by incrementally merging newly arrived events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day, week_start
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.deliveries import pending_batches
from appgauge.workspace import materialize, resolve_output_dir, release

USER_DAY_SCHEMA = "day date, user_id bigint, views bigint, likes bigint, messages_sent bigint, last_arrived_at timestamp"


def merge_event_batches(
    events: DataFrame, table: SwitchedTable, batch_name: str
) -> None:
    """Merge events into the table in one batch per arrival week, rewriting only the affected day partitions.

    Each batch is recorded under `batch_name` and its week, so retrying with the same events is idempotent.
    """
    rows = events.withColumns(
        {"week": week_start(utc_day("arrived_at")), "day": utc_day()}
    ).withColumnsRenamed({"messages": "messages_sent", "arrived_at": "last_arrived_at"})
    increments = materialize(_sum_user_days(rows, "week").sortWithinPartitions("week"))
    for week, affected_days in sorted(
        increments.groupBy("week").agg(F.collect_set("day")).collect()
    ):
        batch = increments.filter(F.col("week") == week).drop("week")
        table.merge_once(
            f"{batch_name}_{week}", affected_days, partial(_merge_batch, batch)
        )
    release(increments)


def user_day_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge log files added since the last run into the user-day table, and return the table.

    If files were rewritten or removed, the day partitions they cover or used to cover are truncated and recomputed.
    """
    table = SwitchedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/user_days",
        USER_DAY_SCHEMA,
        "day",
    )
    for batch in pending_batches(data_dir, table):
        if batch.need_recount:
            table.merge_once(
                f"{batch.name}_emptied", batch.days, lambda stored: stored.limit(0)
            )
        merge_event_batches(
            batch.whole_days if batch.need_recount else batch.events, table, batch.name
        )
    return table.read()


def _merge_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return _sum_user_days(stored.unionByName(batch))


def _sum_user_days(rows: DataFrame, *extra_keys: str) -> DataFrame:
    return rows.groupBy(*extra_keys, "day", "user_id").agg(
        *sums("views", "likes", "messages_sent"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )
