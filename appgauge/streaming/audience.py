"""Streaming approximate active user counts per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import bucket_start, utc_day
from appgauge.plans.sketches.reach import user_sketch
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.events import app_events
from appgauge.sources.logs import stream_logs
from appgauge.streaming.runner import for_each_batch
from appgauge.workspace import materialize_with_metrics, resolve_output_dir

WINDOWS_SCHEMA = "product string, window_start timestamp, events bigint, approx_users bigint, users binary, day date"


def compute_partial_windows(events: DataFrame) -> DataFrame:
    """Pre-aggregate `events` and a `users` HLL sketch per 15-minute bucket, and assign each to its four one-hour windows."""
    buckets = events.groupBy("product", bucket_start().alias("period")).agg(
        F.count("*").alias("events"), user_sketch().alias("users")
    )
    partials = buckets.withColumn(
        "window_start", F.window("period", "1 hour", "15 minutes")["start"]
    )
    return partials.withColumn("day", utc_day("window_start")).drop("period")


def merge_windows(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per product and window, and estimate `approx_users`. The result can be merged again."""
    windows = partials.groupBy("day", "product", "window_start")
    merged = windows.agg(*sums("events"), F.hll_union_agg("users").alias("users"))
    return merged.withColumn("approx_users", F.hll_sketch_estimate("users"))


def stream_approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Estimate each product's distinct users over a one-hour sliding window.

    Each window stores a bounded-size HLL sketch alongside its counts. Each micro-batch is merged exactly once into the
    affected day partitions, so executors hold no state between batches and late rows are always counted.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_audience"
    table = SwitchedTable(spark, f"{job_dir}/windows", WINDOWS_SCHEMA, "day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partials, metrics = materialize_with_metrics(
            compute_partial_windows(batch), days=F.collect_set("day")
        )

        def merge_partials(existing: DataFrame) -> DataFrame:
            return merge_windows(partials.unionByName(existing.drop("approx_users")))

        table.merge_once(f"batch-{batch_id}", metrics["days"], merge_partials)

    for_each_batch(
        app_events(*stream_logs(spark, data_dir)).select("product", "ts", "user_id"),
        job_dir,
        process_batch,
        every,
    )
    return table.read().drop("users", "day")
