"""Data quality checks for invalid and late-arriving log rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL, DAY, LOAD_DELAY, REPORT_DELAY
from appgauge.functions.counts import alias_columns, sums
from appgauge.functions.periods import (
    bucket_start,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from appgauge.operators.quantiles import exact_quantiles, value_counts
from appgauge.sinks.tables import store
from appgauge.sources.checks import validate_table_schemas
from appgauge.sources.events import FEED, MESSENGER, read_events
from appgauge.sources.logs import read_logs
from appgauge.workspace import resolve_output_dir


def validation_rules() -> dict[str, Column]:
    """Return predicates matching rows that reports would silently drop or miscount. They never evaluate to null."""
    return {
        "missing_target": F.coalesce("post_id", "receiver_id").isNull(),
        "missing_profile": F.isnull("gender") | F.isnull("age") | F.isnull("os"),
        "unknown_action": (F.col("product") == FEED)
        & _is_null_or_not_in("action", "view", "like"),
        "unknown_source": _is_null_or_not_in("source", "ads", "organic"),
        "ahead_of_arrival": F.col("ts") > F.col("arrived_at"),
    }


def event_log_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid rows per day and rule, and quarantine them with the names of the rules they violate."""
    validate_table_schemas(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    feed, messages = read_logs(spark, data_dir)
    events = feed.withColumn("product", F.lit(FEED)).unionByName(
        messages.withColumn("product", F.lit(MESSENGER)), allowMissingColumns=True
    )
    rules = validation_rules()
    violated_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    invalid_rows = events.filter(F.greatest(*rules.values())).withColumn(
        "broken_rules", violated_rules
    )
    violation_counts = (
        store(invalid_rows.hint("rebalance"), f"{output_dir}/quarantine/log_rows")
        .groupBy("product", utc_day().alias("day"))
        .agg(
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            ),
            F.count("*").alias("faulty_rows"),
        )
    )
    daily_counts = (
        events.groupBy("product", utc_day().alias("day"))
        .agg(F.count("*").alias("total_rows"))
        .join(violation_counts, ["product", "day"], "left")
        .fillna(0)
        .withColumn("clean_rows", F.col("total_rows") - F.col("faulty_rows"))
        .drop("faulty_rows")
    )
    return store(daily_counts, f"{output_dir}/log_validation")


def arrival_lags(events: DataFrame) -> DataFrame:
    """Count rows that missed each scheduled job's deadline and compute exact lag quantiles, per product and day."""
    deadlines = {
        "missed_poll": shift_timestamp(bucket_start(), BUCKET_INTERVAL),
        "missed_report": shift_timestamp(bucket_start("ts", DAY), REPORT_DELAY),
        "missed_load": shift_timestamp(bucket_start("ts", DAY), LOAD_DELAY),
    }
    late_counts = {
        name: F.count_if(F.col("arrived_at") >= deadline)
        for name, deadline in deadlines.items()
    }
    group_keys = ["product", "day"]
    lags = value_counts(
        events.withColumn("day", utc_day()),
        group_keys,
        seconds_between("ts", "arrived_at"),
        *alias_columns(late_counts),
    )
    daily_counts = lags.groupBy(*group_keys).agg(
        F.sum("weight").alias("events"), *sums(*late_counts)
    )
    return daily_counts.join(
        exact_quantiles(
            lags, group_keys, {"median_lag": 0.5, "p99_lag": 0.99, "max_lag": 1.0}
        ),
        group_keys,
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count the events that arrive too late for the poll, the reports and the segment load."""
    return arrival_lags(read_events(spark, data_dir))


def _is_null_or_not_in(column: str, *allowed_values: str) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*allowed_values)
