"""Streaming message ingestion: parse exports and deduplicate redelivered messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.periods import utc_day
from appgauge.operators.skew import broadcast_if_small
from appgauge.sources.exports import (
    MESSAGE_LAYOUT,
    parse_exports,
    rejected_lines,
    valid_lines,
)
from appgauge.sources.logs import stream_table
from appgauge.sources.schemas import MESSAGE_EVENT_SCHEMA, MESSAGE_EVENT_FIELDS
from appgauge.streaming.journal import BatchPartitionedTable
from appgauge.streaming.runner import run_streams
from appgauge.streaming.tally import HORIZON, Tally, Touched
from appgauge.workspace import resolve_output_dir


def stream_message_tsv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest message exports as they land, matching columns by header name, and quarantine invalid lines."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/exported_messages"
    parsed = parse_exports(
        stream_table(spark, data_dir, "message_exports"), MESSAGE_LAYOUT
    )
    tables = {
        "messages": valid_lines(parsed).drop("fetched_at"),
        "quarantine": rejected_lines(parsed),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{job_dir}/{name}")
        for name, df in tables.items()
    }
    run_streams(spark, job_dir, writers, every)
    return spark.read.schema(tables["messages"].schema).parquet(f"{job_dir}/messages")


def stream_message_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: timedelta = HORIZON,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate messages, including those that the transport redelivers days later.

    The state store tracks messages within the `horizon`. Older ones are looked up in the output table's day partition.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/clean_messages"
    output_table = BatchPartitionedTable(
        spark, f"{job_dir}/messages", f"{MESSAGE_EVENT_SCHEMA}, day date"
    )
    counter = Tally(["day", *MESSAGE_EVENT_FIELDS], ["copies"], horizon)

    def write_new_messages(updates: Touched) -> None:
        new_messages = updates.live.filter(
            F.col("copies") == F.col("total.copies")
        ).select(*counter.key)
        if updates.late_days:
            late_messages = updates.late.select(*counter.key)
            join_keys = ["user_id", "ts"]
            existing_messages = output_table.read(
                updates.late_days, F.col("batch_id") < updates.batch_id
            )
            candidate_duplicates = existing_messages.join(
                broadcast_if_small(late_messages.select(*join_keys)),
                join_keys,
                "left_semi",
            )
            new_messages = new_messages.union(
                late_messages.subtract(candidate_duplicates.select(*counter.key))
            )
        output_table.add(new_messages, updates.batch_id)

    messages = stream_table(spark, data_dir, "message_actions").withColumns(
        {"day": utc_day(), "copies": F.lit(1)}
    )
    counter.follow(
        counter.stamped(messages, F.col("ts")),
        messages,
        job_dir,
        write_new_messages,
        every,
    )
    return output_table.read().drop("day")
