"""User lifecycle metrics: acquisition, retention and churn.

Each job first aggregates the logs to each user's active days or weeks. The size of the per-user window
partitions is therefore bounded by the date range, regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.functions.counts import sum_if
from appgauge.functions.periods import utc_day, week_start
from appgauge.functions.ratios import ratio
from appgauge.operators.calendar import build_date_spine
from appgauge.sources.events import PRODUCTS, read_events
from appgauge.workspace import materialize

WHOLE_APP = "App"
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users and stickiness for each product and the whole app.

    Each active day starts an interval that ends at the user's next active day, capped at 28 days. Counting
    these non-overlapping intervals gives exact distinct counts without exploding each user into 28 windows.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    active_days = (
        read_events(spark, data_dir)
        .select("user_id", "product", utc_day().alias("day"))
        .distinct()
        .repartition("user_id")
        .withColumn("product", F.explode(F.array("product", F.lit(WHOLE_APP))))
        .distinct()
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("user_id", "product").orderBy("day")
    )
    interval_counts = materialize(
        active_days.withColumn(
            "length",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)),
        )
        .groupBy("product", "day", "length")
        .count()
    )
    user_counts = (
        interval_counts.withColumn(
            "idle_days", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy("product", F.date_add("day", "idle_days").alias("day"))
        .agg(
            *(
                sum_if(F.col("idle_days") < days, "count").alias(name)
                for name, days in ROLLING_WINDOW_DAYS.items()
            )
        )
    )
    date_spine = build_date_spine(interval_counts, "day").select(
        F.explode(F.lit([*PRODUCTS, WHOLE_APP])).alias("product"), "day"
    )
    return (
        date_spine.join(user_counts, ["product", "day"], "left")
        .fillna(0)
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for cohorts defined by first active day and first-touch source."""
    first_touch_window = Window.partitionBy("user_id").orderBy(
        "ts", F.asc_nulls_last("source")
    )
    cohort_day = F.first("day").over(first_touch_window)
    active_days = (
        read_events(spark, data_dir)
        .groupBy("user_id", utc_day().alias("day"), "source")
        .agg(F.min("ts").alias("ts"))
        .select(
            "user_id",
            cohort_day.alias("cohort_day"),
            F.first("source").over(first_touch_window).alias("source"),
            F.datediff("day", cohort_day).alias("day_offset"),
        )
        .distinct()
    )
    # Every cohort member is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day", "source"))
    return (
        active_days.groupBy("cohort_day", "source", "day_offset")
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returned users per product and week, plus those churned since the previous week."""
    days_since_active_week = F.datediff(
        "week",
        F.lag("week").over(Window.partitionBy("product", "user_id").orderBy("week")),
    )
    weekly_counts = (
        read_events(spark, data_dir)
        .select("product", "user_id", week_start(utc_day()).alias("week"))
        .distinct()
        .withColumn("absence", days_since_active_week)
        .groupBy("product", "week")
        .agg(
            F.count_if(F.isnull("absence")).alias("new_users"),
            F.count_if(F.col("absence") == 7).alias("retained_users"),
            F.count_if(F.col("absence") > 7).alias("returned_users"),
        )
    )
    count_cols = ("new_users", "retained_users", "returned_users")
    days_to_next = F.datediff(
        F.lead("week").over(Window.partitionBy("product").orderBy("week")), "week"
    )
    gap_filled_counts = (
        weekly_counts.withColumn("days_to_next", F.coalesce(days_to_next, F.lit(7)))
        .withColumn(
            "days_on",
            F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 7, F.lit(7))),
        )
        .select(
            "product",
            F.date_add("week", "days_on").alias("week_start"),
            *(
                F.when(F.col("days_on") == 0, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )
    prev_week_users = F.lag(sum(map(F.col, count_cols)), 1, 0).over(
        Window.partitionBy("product").orderBy("week_start")
    )
    return gap_filled_counts.withColumn(
        "lost_users", prev_week_users - F.col("retained_users")
    )
