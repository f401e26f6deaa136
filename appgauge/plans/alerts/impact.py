"""Measure each reported incident's impact on activity against the same interval on preceding days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL, DAY, HOUR
from appgauge.functions.periods import bucket_start, shift_timestamp
from appgauge.operators.calendar import explode_periods
from appgauge.operators.skew import broadcast_if_small
from appgauge.sources.events import read_events
from appgauge.sources.logs import read_table
from appgauge.workspace import materialize

BASELINE_DAYS = 5
_INTERVAL_KEY = ["product", "start", "end"]


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incident's event and user counts with their medians over the same interval on the prior five days.

    Incidents with no end time are assumed to last one bucket. The medians are null unless the product's log goes
    back to the earliest baseline interval. Overlapping incidents are each counted in full.
    """
    events = read_events(spark, data_dir)
    ended_at = F.coalesce("ended_at", shift_timestamp("started_at", BUCKET_INTERVAL))
    log_ranges = events.groupBy("product").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    shifted_intervals = (
        F.struct(
            shift_timestamp("started_at", -days * DAY).alias("start"),
            shift_timestamp(ended_at, -days * DAY).alias("end"),
        )
        for days in range(BASELINE_DAYS + 1)
    )
    intervals = materialize(
        read_table(spark, data_dir, "incidents")
        .select(
            "incident_id",
            "product",
            "started_at",
            F.inline(F.array(*shifted_intervals)),
        )
        .join(F.broadcast(log_ranges), "product", "left")
    )
    # Bin the range join by hour, so each event is compared only with intervals that overlap its hour.
    distinct_intervals = (
        intervals.select(*_INTERVAL_KEY, "first_ts", "last_ts").dropna().distinct()
    )
    hourly_bins = explode_periods(
        distinct_intervals,
        F.greatest("start", "first_ts"),
        F.least("end", "last_ts"),
        HOUR,
    )
    interval_counts = (
        events.withColumn("period", bucket_start("ts", HOUR))
        .join(
            broadcast_if_small(hourly_bins.select(*_INTERVAL_KEY, "period")),
            ["product", "period"],
        )
        .filter((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")))
        .groupBy(*_INTERVAL_KEY)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )

    is_baseline = F.col("start") < F.col("started_at")
    has_full_baseline = F.min("first_ts") <= F.min("start")
    actual, baseline = {}, {}
    for name in ("events", "users"):
        actual[name] = F.max(F.when(~is_baseline, F.zeroifnull(name)))
        baseline[name] = F.when(
            has_full_baseline,
            F.median(F.when(is_baseline, F.zeroifnull(name))).cast("long"),
        )
    return (
        intervals.join(interval_counts, _INTERVAL_KEY, "left")
        .groupBy("incident_id", "product")
        .agg(
            actual["events"].alias("events"),
            actual["users"].alias("active_users"),
            *(baseline[name].alias(f"usual_{name}") for name in baseline),
            *(
                (actual[name] - baseline[name]).alias(f"excess_{name}")
                for name in baseline
            ),
        )
    )
