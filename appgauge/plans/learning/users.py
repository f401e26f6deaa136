"""User models: churn prediction and behavioural clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE, WEEK, start_of_week
from appgauge.functions.counts import sum_if, sums
from appgauge.functions.periods import utc_day
from appgauge.plans.learning.classifier import (
    MAX_ITERATIONS,
    feature_vector,
    convergence_columns,
    train_and_score,
)
from appgauge.sinks.tables import store
from appgauge.sources.events import ACTIVITY_COUNTS, app_events, read_events
from appgauge.sources.logs import filter_date_range, read_logs
from appgauge.workspace import materialize, materialize_with_count, resolve_output_dir

OBSERVATION_DAYS = 14


def build_churn_examples(
    feed: DataFrame, messages: DataFrame, week_start: date, training_weeks: int
) -> DataFrame:
    """Return one row per user and week, with the prior 14 days' activity and a `churned` label (inactive all week).

    `weeks_back` is 0 for the week beginning on `week_start`. Users with no activity in those 14 days are excluded.
    """
    first_day = week_start - training_weeks * WEEK - OBSERVATION_DAYS * DAY
    events = app_events(
        *(
            filter_date_range(log, first_day, week_start + WEEK - DAY)
            for log in (feed, messages)
        )
    )
    days_before = F.datediff(F.lit(week_start), "day") - 7 * F.col("weeks_back")
    is_observed = days_before.between(1, OBSERVATION_DAYS)
    return (
        events.groupBy("user_id", utc_day().alias("day"))
        .agg(*sums("events", "messages"))
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(training_weeks)))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            F.count_if(is_observed).alias("active_days"),
            F.count_if(days_before.between(1, 7)).alias("recent_days"),
            F.min(F.when(is_observed, days_before)).alias("last_seen"),
            F.max(F.when(is_observed, days_before)).alias("first_seen"),
            sum_if(is_observed, "events").alias("events"),
            sum_if(is_observed, "messages").alias("messages"),
            (F.count_if(days_before.between(-6, 0)) == 0).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )


def churn_features() -> list[Column]:
    """Return frequency, recency and volume features, plus estimated missed visits at the user's usual visit rate."""
    active_days = F.col("active_days")
    last_seen = F.col("last_seen")
    missed_visits = (
        (last_seen - 1) * active_days / (F.col("first_seen") - last_seen + 2)
    )
    log_features = map(F.log1p, ("active_days", "last_seen", "events", "messages"))
    return [
        active_days,
        F.col("recent_days"),
        last_seen,
        F.col("first_seen"),
        missed_visits,
        *log_features,
    ]


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict each recently active user's probability of churning in the run date's week.

    `training_weeks` limits the training set to one labelled example per user for each of that many prior weeks.
    """
    examples = materialize(
        build_churn_examples(
            *read_logs(spark, data_dir), start_of_week(run_date), training_weeks
        )
    )
    return train_and_score(
        examples.filter(F.col("weeks_back") > 0),
        examples.filter(F.col("weeks_back") == 0),
        churn_features(),
        label="churned",
        keep=["user_id", "active_days"],
        job_dir=f"{resolve_output_dir(spark, output_dir)}/churn_prediction",
    )


def user_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 5,
) -> DataFrame:
    """Cluster users with k-means on their log-transformed views, likes, messages and active days.

    Write the cluster assignments, and each cluster's size and centroid on the log scale.
    """
    users, user_count = materialize_with_count(
        read_events(spark, data_dir)
        .groupBy("user_id")
        .agg(*sums(*ACTIVITY_COUNTS), F.count_distinct(utc_day()).alias("active_days"))
    )
    log_features = {
        f"log_{name}": F.log1p(name) for name in (*ACTIVITY_COUNTS, "active_days")
    }
    if user_count:
        user_features = users.select("*", feature_vector(list(log_features.values())))
        model = KMeans(
            k=clusters,
            seed=1,
            maxIter=MAX_ITERATIONS,
            tol=0.01,
            predictionCol="cluster",
        ).fit(user_features)
        assignments = model.transform(user_features).drop("features")
        iterations = model.summary.numIter
    else:
        assignments = users.withColumn("cluster", F.lit(0))
        iterations = 0
    job_dir = f"{resolve_output_dir(spark, output_dir)}/behaviour_clusters"
    assignments = store(assignments, f"{job_dir}/members")
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("users"),
        *(F.avg(feature).alias(name) for name, feature in log_features.items()),
    )
    store(centroids.withColumns(convergence_columns(iterations)), f"{job_dir}/centres")
    return assignments
