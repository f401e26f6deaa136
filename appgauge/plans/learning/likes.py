"""Predict the probability that a viewed post is liked, giving an expected click-through rate for any audience."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DEFAULT_RUN_DATE, start_of_day, start_of_week
from appgauge.functions.counts import indicator
from appgauge.operators.skew import HotKeys
from appgauge.plans.learning.classifier import train_and_score
from appgauge.sources.events import is_like, is_view
from appgauge.sources.logs import read_feed
from appgauge.workspace import materialize, materialize_with_metrics, resolve_output_dir

# Smooth each like rate with this many views at the overall rate, so sparse or missing history has little or no effect.
PRIOR_VIEWS = 20
MAX_AGE_BAND = 14


def viewed_pairs(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per viewed (user, post) pair, with the viewer's `audience` and the `liked` label.

    `is_past` marks pairs first viewed before `cutoff`; these rows ignore all events at or after the cutoff.
    """
    is_before_cutoff = F.col("ts") < cutoff
    is_past = F.count_if(is_view() & is_before_cutoff) > 0
    age_band = F.least(
        F.greatest(F.floor(F.col("age") / 5), F.lit(0)), F.lit(MAX_AGE_BAND)
    )
    audience = F.when(is_view(), 2 * age_band + indicator(F.col("source") == "ads"))
    return (
        feed.dropna(subset="post_id")
        .groupBy("user_id", "post_id")
        .agg(
            is_past.alias("is_past"),
            (
                F.when(is_past, F.count_if(is_like() & is_before_cutoff)).otherwise(
                    F.count_if(is_like())
                )
                > 0
            ).alias("liked"),
            F.coalesce(
                F.max(F.when(is_before_cutoff, audience)), F.max(audience)
            ).alias("audience"),
        )
        .dropna(subset="audience")
    )


def like_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict the like probability for each (user, post) pair first viewed in the run date's week or later.

    The features are the historical like rates of the user, the post and the audience (age band and source).
    """
    pairs, metrics = materialize_with_metrics(
        viewed_pairs(read_feed(spark, data_dir), start_of_day(start_of_week(run_date))),
        size=F.count("*"),
        rate=(F.count_if(F.col("is_past") & F.col("liked")) + 1)
        / (F.count_if("is_past") + 2),
    )
    # Safe to broadcast: there are at most 30 audiences.
    examples = pairs.join(
        F.broadcast(_count_past_engagement(pairs, "audience")), "audience", "left"
    )
    for key in ("user_id", "post_id"):
        examples = HotKeys.find(pairs, key, metrics["size"]).join(
            examples, _count_past_engagement(pairs, key), "left"
        )
    log_odds = {
        f"{key}_odds": _log_odds(key, metrics["rate"])
        for key in ("user_id", "post_id", "audience")
    }
    examples = materialize(
        examples.withColumns(log_odds).select(
            "user_id", "post_id", "is_past", "liked", *log_odds
        )
    )
    return train_and_score(
        examples.filter("is_past"),
        examples.filter(~F.col("is_past")),
        features=list(map(F.col, log_odds)),
        label="liked",
        keep=["user_id", "post_id"],
        job_dir=f"{resolve_output_dir(spark, output_dir)}/like_prediction",
    )


def _count_past_engagement(pairs: DataFrame, key: str) -> DataFrame:
    past_by_key = pairs.filter("is_past").groupBy(key)
    return past_by_key.agg(
        F.count("*").alias(f"{key}_views"), F.count_if("liked").alias(f"{key}_likes")
    )


def _log_odds(key: str, overall_rate: float) -> Column:
    """Return a key's smoothed past like rate as log odds. Training pairs use leave-one-out to avoid label leakage."""
    views = F.zeroifnull(f"{key}_views") - indicator(F.col("is_past")) + PRIOR_VIEWS
    likes = (
        F.zeroifnull(f"{key}_likes")
        - indicator(F.col("is_past") & F.col("liked"))
        + PRIOR_VIEWS * overall_rate
    )
    return F.log(likes / (views - likes))
