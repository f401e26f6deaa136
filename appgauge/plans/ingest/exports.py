"""Ingest feed exports, quarantine rejected records, and backfill events missing from the log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.periods import slot_number, utc_day
from appgauge.operators.skew import broadcast_if_small
from appgauge.sinks.tables import PartitionedTable, store
from appgauge.sizing import LOG_SHUFFLE_BYTES, bounded_tasks
from appgauge.sources.exports import (
    FEED_LAYOUT,
    parse_exports,
    rejected_lines,
    valid_lines,
)
from appgauge.sources.logs import read_feed, read_table, rewrite_output_path
from appgauge.sources.schemas import FEED_EVENT_SCHEMA, FEED_EVENT_FIELDS, TABLE_SCHEMAS
from appgauge.workspace import materialize, resolve_output_dir


def find_missing_events(log: DataFrame, exported: DataFrame) -> DataFrame:
    """Return distinct exported events missing from the log, with their earliest `fetched_at` as `arrived_at`.

    Only log rows from minutes covered by an export are shuffled. A union and group-by replaces an anti join because
    grouping treats nulls as equal, and partial aggregation collapses duplicates before the shuffle.
    """
    exported = materialize(exported.select(*FEED_EVENT_FIELDS, "fetched_at"))
    minute = slot_number("ts", timedelta(minutes=1)).alias("minute")
    exported_minutes = broadcast_if_small(exported.select(minute).distinct())
    return (
        log.select(*FEED_EVENT_FIELDS, minute, F.lit(True).alias("is_logged"))
        .join(exported_minutes, "minute", "left_semi")
        .unionByName(exported, allowMissingColumns=True)
        .groupBy(*FEED_EVENT_FIELDS)
        .agg(
            F.min("fetched_at").alias("arrived_at"),
            F.count("is_logged").alias("logged_copies"),
        )
        .filter(F.col("logged_copies") == 0)
        .drop("logged_copies")
    )


def feed_tsv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feed exports into a typed table partitioned by event date, and quarantine malformed exports and lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    parsed = materialize(_parse_feed_exports(spark, data_dir))
    _quarantine(parsed, output_dir)
    schema = f"export_id bigint, line_no bigint, {FEED_EVENT_SCHEMA}, event_date date"
    table = PartitionedTable(spark, f"{output_dir}/exported_feed", schema, "event_date")
    table.overwrite(valid_lines(parsed).withColumn("event_date", utc_day()))
    return table.read().drop("event_date")


def feed_tsv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every rejected export and line with its rejection reason, so failed fetches can be retried."""
    return _quarantine(
        _parse_feed_exports(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def feed_export_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new feed log backfilled with missing events from the exports, and return its daily row counts.

    The new log is `merged/feed_actions.parquet`; its `from_export` column flags the inserted rows.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/merged"
    schema = f"{TABLE_SCHEMAS['feed_actions']}, from_export boolean, event_date date"
    table = PartitionedTable(
        spark,
        rewrite_output_path(spark, data_dir, job_dir, "feed_actions"),
        schema,
        "event_date",
    )

    log = read_feed(spark, data_dir).select(*FEED_EVENT_FIELDS, "arrived_at")
    exports = read_table(spark, data_dir, "feed_exports")
    existing = log.withColumns({"from_export": F.lit(False), "event_date": utc_day()})
    with bounded_tasks(spark, log, exports, shuffle_bytes=LOG_SHUFFLE_BYTES):
        inserted = find_missing_events(
            log, valid_lines(parse_exports(exports, FEED_LAYOUT))
        )
        inserted = inserted.withColumns(
            {"from_export": F.lit(True), "event_date": utc_day()}
        )
        # The log is already in arrival order, so it is written without a shuffle; only the new rows are rebalanced.
        table.overwrite(
            existing.unionByName(inserted.hint("rebalance", "event_date")),
            regroup=False,
        )
    by_day = table.read().groupBy(F.col("event_date").alias("day"))
    daily_counts = by_day.agg(
        F.count_if(~F.col("from_export")).alias("existing_rows"),
        F.count_if("from_export").alias("inserted_rows"),
        F.count("*").alias("total_rows"),
    )
    return store(daily_counts, f"{job_dir}/daily_counts")


def _parse_feed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_exports(read_table(spark, data_dir, "feed_exports"), FEED_LAYOUT)


def _quarantine(parsed: DataFrame, output_dir: str) -> DataFrame:
    return store(rejected_lines(parsed), f"{output_dir}/quarantine/feed_exports")
