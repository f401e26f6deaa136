"""As-of matching: for each event of one kind, a probe, the nearest event of another, a target, under the same key.

No pairs are formed. Copies are merged first, and a key's instants are then sorted in slices of time, so
a very busy key is spread over the calendar. Keys must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.clock import HOUR
from appgauge.functions.periods import shift_timestamp, slot_number

SLICE_INTERVAL = 6 * HOUR


def distinct_timestamps(
    events: DataFrame, key: Sequence[str], is_probe: Column, is_target: Column
) -> DataFrame:
    """One row per key and `ts` that holds a probe or a target, with the flags `is_probe` and `is_target`."""
    return (
        events.filter(is_probe | is_target)
        .groupBy(*key, "ts")
        .agg(
            F.bool_or(is_probe).alias("is_probe"),
            F.bool_or(is_target).alias("is_target"),
        )
    )


def asof_match_forward(
    instants: DataFrame, key: Sequence[str], within: timedelta, strict: bool = False
) -> DataFrame:
    """The probes, each with `matched_ts`: the first target from its `ts` on and at most `within` later, or null.

    With `strict`, a target at the same instant does not count. Targets that lie within reach of the slice
    before theirs are lent to it, so each slice needs nothing from the others.
    """
    width = max(SLICE_INTERVAL, 2 * within)
    own = slot_number("ts", width)
    reached_from = slot_number(shift_timestamp("ts", -within), width)
    slices = F.when(
        F.col("is_target") & (reached_from < own), F.array(own, reached_from)
    ).otherwise(F.array(own))
    # Sorting from late to early makes the frame a running one, which takes linear time.
    later = (
        Window.partitionBy(*key, "slice")
        .orderBy(F.unix_micros("ts").desc())
        .rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    return (
        instants.withColumn("slice", F.explode(slices))
        .withColumn(
            "matched_ts", F.min(F.when(F.col("is_target"), F.col("ts"))).over(later)
        )
        .filter(F.col("is_probe") & (F.col("slice") == own))
        .withColumn(
            "matched_ts",
            F.when(
                F.col("matched_ts") <= shift_timestamp("ts", within),
                F.col("matched_ts"),
            ),
        )
        .drop("slice", "is_probe", "is_target")
    )


def asof_match_backward(instants: DataFrame, key: Sequence[str]) -> DataFrame:
    """The probes, each with `matched_ts`: the last target at or before its `ts`, however long ago, or null.

    Only one summary row per slice meets the others of its key, to serve the probes that find nothing in
    their own slice.
    """
    # Both uses of `sliced` share its shuffle only while they are the same plan, hence the explicit null filter.
    sliced = instants.withColumn("slice", slot_number("ts", SLICE_INTERVAL))
    for name in (*key, "slice"):
        sliced = sliced.filter(F.col(name).isNotNull())
    sliced = sliced.repartition(*key, "slice")
    probe_ts, target_ts = (
        F.when(F.col(flag), F.col("ts")) for flag in ("is_probe", "is_target")
    )

    in_slice = Window.partitionBy(*key, "slice").orderBy("ts")
    probes = sliced.withColumn("matched_ts", F.max(target_ts).over(in_slice)).filter(
        "is_probe"
    )

    earlier_slices = (
        Window.partitionBy(*key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_with_probe = F.coalesce(
        F.min(probe_ts) < F.min(target_ts), F.count(probe_ts) > 0
    )
    carried = (
        sliced.groupBy(*key, "slice")
        .agg(
            F.max(target_ts).alias("last_target"),
            starts_with_probe.alias("starts_with_probe"),
        )
        .withColumn("carried_ts", F.max("last_target").over(earlier_slices))
        .filter(F.col("starts_with_probe") & F.col("carried_ts").isNotNull())
        .select(*key, "slice", "carried_ts")
    )
    return (
        probes.join(carried, [*key, "slice"], "left")
        .withColumn("matched_ts", F.coalesce("matched_ts", "carried_ts"))
        .drop("slice", "is_probe", "is_target", "carried_ts")
    )
