"""Metrics by market (country and acquisition source). Null dimension values form their own group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.functions.counts import count_distinct_small_ints, sum_if, sums
from appgauge.functions.periods import month_start, utc_day, week_start
from appgauge.functions.ratios import ratio, round_half_even
from appgauge.operators.audience import count_incremental_users
from appgauge.operators.reshape import by_dimension, by_metric
from appgauge.plans.reports.activity import ACTIVITY_DIMENSIONS
from appgauge.sources.events import ACTIVITY_COUNTS, feed_events, read_events
from appgauge.sources.logs import read_feed

MARKET_KEY = ("country", "source")
COMPARED_SOURCES = ("ads", "organic")


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active users, active days and activity totals by acquisition source."""
    user_activity = (
        read_events(spark, data_dir)
        .groupBy(month_start(utc_day()).alias("month"), "source", "user_id")
        .agg(
            count_distinct_small_ints(F.dayofmonth(utc_day())).alias("user_days"),
            *sums(*ACTIVITY_COUNTS),
        )
    )
    return (
        user_activity.groupBy("month", "source")
        .agg(F.count("*").alias("active_users"), *sums("user_days", *ACTIVITY_COUNTS))
        .withColumns(
            {
                "days_per_user": ratio("user_days", "active_users"),
                "ctr": ratio("likes", "views"),
            }
        )
    )


def audience_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed audience shares by country and by source.

    As in the app report, a user counts once per distinct combination of `ACTIVITY_DIMENSIONS`.
    """
    entries = (
        read_feed(spark, data_dir)
        .select(utc_day().alias("day"), "user_id", *ACTIVITY_DIMENSIONS)
        .distinct()
    )
    total_entries = F.sum("entries").over(Window.partitionBy("day", "dimension"))
    return (
        by_dimension(entries, MARKET_KEY, ["day"])
        .groupBy("day", "dimension", "dimension_value")
        .agg(F.count("*").alias("entries"))
        .withColumn("share", round_half_even(ratio("entries", total_entries), 4))
    )


def per_user_ratios_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views per viewer, likes per liker and messages per sender, by day and market."""
    user_cols = {"views": "viewers", "likes": "likers", "messages": "senders"}
    return (
        read_events(spark, data_dir)
        .groupBy(utc_day().alias("day"), *MARKET_KEY, "user_id")
        .agg(*sums(*user_cols))
        .groupBy("day", *MARKET_KEY)
        .agg(
            *sums(*user_cols),
            *(
                F.count_if(F.col(metric) > 0).alias(users)
                for metric, users in user_cols.items()
            ),
        )
        .withColumns(
            {
                f"{metric}_per_user": round_half_even(ratio(metric, users), 2)
                for metric, users in user_cols.items()
            }
        )
    )


def source_ctr_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean per-user CTR between ad-acquired and organic users for each week using Welch's t-test."""
    user_ctrs = (
        feed_events(read_feed(spark, data_dir))
        .filter(F.col("source").isin(*COMPARED_SOURCES))
        .groupBy(week_start(utc_day()).alias("week_start"), "source", "user_id")
        .agg(ratio(F.sum("likes"), F.sum("views")).alias("rate"))
        .dropna(subset="rate")
    )
    ads_ctr, organic_ctr = (
        F.when(F.col("source") == source, F.col("rate")) for source in COMPARED_SOURCES
    )
    standard_error = F.sqrt(_variance_of_mean(ads_ctr) + _variance_of_mean(organic_ctr))
    return user_ctrs.groupBy("week_start").agg(
        F.count(ads_ctr).alias("ads_users"),
        F.count(organic_ctr).alias("organic_users"),
        F.avg(ads_ctr).alias("ads_ctr"),
        F.avg(organic_ctr).alias("organic_ctr"),
        ratio(F.avg(ads_ctr) - F.avg(organic_ctr), standard_error).alias("t_statistic"),
    )


def week_over_week_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four week-to-date metrics with the same weekdays a week earlier, per market and day with events."""
    events = read_events(spark, data_dir).withColumns(
        {"day": utc_day(), "week": week_start(utc_day())}
    )
    # Each daily increment counts toward week-to-date totals through Sunday, and previous-week totals seven days later.
    contributions = (
        count_incremental_users(events, ["week", *MARKET_KEY], "day", ACTIVITY_COUNTS)
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), 6 - F.weekday("day"))))
        .withColumn("weeks_on", F.explode(F.lit([0, 1])))
        .withColumn("offset", F.col("days_on") + 7 * F.col("weeks_on"))
        .withColumn("day", F.date_add("day", "offset"))
    )
    totals = (
        by_metric(
            contributions,
            ["active_users", *ACTIVITY_COUNTS],
            ["day", *MARKET_KEY, "offset"],
        )
        .groupBy("day", *MARKET_KEY, "metric")
        .agg(
            sum_if(F.col("offset") < 7, "value").alias("this_week"),
            sum_if(F.col("offset") >= 7, "value").alias("previous_week"),
            F.bool_or(F.col("offset") == 0).alias("is_logged"),
        )
    )
    return (
        totals.withColumn(
            "is_logged", F.bool_or("is_logged").over(Window.partitionBy("day"))
        )
        .filter("is_logged")
        .drop("is_logged")
        .withColumn(
            "change_pct",
            ratio(100 * (F.col("this_week") - F.col("previous_week")), "previous_week"),
        )
    )


def _variance_of_mean(rate: Column) -> Column:
    # Merging partial variances of identical values can leave floating-point error that would inflate the t-statistic.
    has_variance = (F.min(rate) < F.max(rate)).cast("int")
    return ratio(F.var_samp(rate) * has_variance, F.count(rate))
