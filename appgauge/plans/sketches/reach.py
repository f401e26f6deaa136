"""Approximate distinct user counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import month_start, utc_day, week_start
from appgauge.operators.reshape import by_dimension
from appgauge.sinks.switched import SwitchedTable
from appgauge.sinks.tables import store
from appgauge.sources.deliveries import pending_batches
from appgauge.sources.events import message_sides
from appgauge.sources.logs import read_messages
from appgauge.sources.schemas import ATTRIBUTES
from appgauge.workspace import resolve_output_dir

# 2^14 registers: at most 16 KB and a standard error of 0.8%. Small sets take a few bytes per member.
HLL_LG_CONFIG_K = 14
DAILY_SKETCH_SCHEMA = (
    "day date, dimension string, dimension_value string, events bigint, users binary"
)


def user_sketch(user_id: Column | str = "user_id") -> Column:
    """Aggregate user ids into an HLL sketch, ignoring nulls."""
    return F.hll_sketch_agg(user_id, HLL_LG_CONFIG_K)


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of `users` per day and segment."""
    user_days = events.groupBy(utc_day().alias("day"), "user_id", *ATTRIBUTES).agg(
        *sums("events")
    )
    return (
        by_dimension(user_days, ATTRIBUTES, ["day", "user_id", "events"])
        .dropna(subset="dimension_value")
        .groupBy("day", "dimension", "dimension_value")
        .agg(*sums("events"), user_sketch().alias("users"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_audience_sketches` into daily, weekly and monthly event counts and user estimates per segment."""
    grains = [
        F.col("day"),
        week_start("day").alias("week"),
        month_start("day").alias("month"),
    ]
    return (
        sketches.unpivot(
            ["dimension", "dimension_value", "events", "users"],
            grains,
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "dimension", "dimension_value")
        .agg(
            *sums("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_segment_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an audience sketch per day and segment, then estimate daily, weekly and monthly reach from them.

    Later runs are incremental: they rebuild only the days affected by new, changed or removed log files.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/segment_reach"
    sketch_table = SwitchedTable(
        spark, f"{job_dir}/daily_sketches", DAILY_SKETCH_SCHEMA, "day"
    )
    for batch in pending_batches(data_dir, sketch_table):
        sketch_table.replace(daily_audience_sketches(batch.whole_days), batch.days)
    return store(estimate_reach(sketch_table.read()), f"{job_dir}/reach")


def approx_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and estimate distinct contacts per user and day, with one shuffle and bounded memory per user."""

    def approx_distinct_peers(flag_col: str) -> Column:
        return F.hll_sketch_estimate(
            user_sketch(F.when(F.col(flag_col) == 1, F.col("peer_id")))
        )

    return (
        message_sides(read_messages(spark, data_dir))
        .groupBy(utc_day().alias("event_date"), "user_id")
        .agg(
            *sums("messages_sent", "messages_received"),
            approx_distinct_peers("messages_sent").alias("approx_users_sent"),
            approx_distinct_peers("messages_received").alias("approx_users_received"),
        )
    )
