"""Recommend posts to each user from time-weighted popularity rankings.

Posts stay relevant for only a few days, so the strongest signal is when a user last engaged. Each day has a
ranking of the posts liked on or after it, weighted by the distribution of gaps between consecutive likes. A user
gets the top posts they have not liked from the ranking for the day of their latest like, and the all-time
ranking fills any remaining slots. This avoids a cross join of users and posts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import DAY
from appgauge.functions.periods import slot_number
from appgauge.functions.ratios import ratio
from appgauge.operators.calendar import explode_range
from appgauge.operators.ranking import distributed_row_number, top_n_per_group
from appgauge.operators.skew import HotKeys, broadcast_if_small
from appgauge.sinks.tables import store
from appgauge.sources.events import is_like
from appgauge.sources.logs import read_feed
from appgauge.workspace import materialize, materialize_with_metrics, resolve_output_dir

# Daily ranking IDs are days since the epoch; this sentinel is far outside that range.
ALL_TIME_RANKING_ID = 1 << 40
TIE_BINS = 256


def liked_pairs(feed: DataFrame) -> DataFrame:
    """Return one row per liked (user, post) pair, with the `ts` of the first like."""
    return (
        feed.filter(is_like())
        .dropna(subset="post_id")
        .groupBy("user_id", "post_id")
        .agg(F.min("ts").alias("ts"))
    )


def hold_out_latest(pairs: DataFrame) -> DataFrame:
    """Return the latest liked pair for each user who has at least two."""
    last_two = top_n_per_group(
        pairs, ["user_id"], [F.desc("ts"), F.desc("post_id")], 2
    ).groupBy("user_id")
    return last_two.agg(
        F.when(F.count("*") == 2, F.min_by("post_id", "place")).alias("post_id")
    ).dropna()


def fit_gap_weights(pairs: DataFrame) -> dict[int, int]:
    """Map each gap in days between a user's consecutive likes to the integer percentage of likes with that gap.

    Integer percentages leave at most 100 gaps with nonzero weight, and their sums do not depend on order.
    """
    daily_likes = pairs.groupBy("user_id", slot_number("ts", DAY).alias("day")).count()
    gap = F.col("day") - F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_counts = (
        daily_likes.withColumn("gap", gap)
        .groupBy("gap")
        .agg(F.count("*"), F.sum(F.col("count") - 1))
        .collect()
    )
    likes_by_gap = {gap: user_days for gap, user_days, _ in gap_counts if gap} | {
        0: 1 + sum(row[2] for row in gap_counts)
    }
    percentages = {
        gap: 100 * count // sum(likes_by_gap.values())
        for gap, count in likes_by_gap.items()
    }
    return {0: 1} | {gap: weight for gap, weight in percentages.items() if weight}


def build_post_rankings(pairs: DataFrame, gap_weights: Mapping[int, int]) -> DataFrame:
    """Rank posts by all-time likes and, per day, by gap-weighted likes. `chart` is the ranking ID, `place` the rank."""
    day = F.col("day")
    ranking_weights = [
        (F.lit(ALL_TIME_RANKING_ID), 1),
        *((day - gap, weight) for gap, weight in gap_weights.items()),
    ]
    weights_array = F.array(
        *(
            F.struct(ranking_id.alias("chart"), F.lit(weight).alias("weight"))
            for ranking_id, weight in ranking_weights
        )
    )
    scores, id_bounds = materialize_with_metrics(
        pairs.groupBy("post_id", slot_number("ts", DAY).alias("day"))
        .count()
        .select("post_id", "count", F.inline(weights_array))
        .groupBy("chart", "post_id")
        .agg(F.sum(F.col("count") * F.col("weight")).alias("score")),
        least=F.zeroifnull(F.min("post_id")),
        greatest=F.zeroifnull(F.max("post_id")),
    )
    id_bin = F.floor(
        (F.col("post_id") - float(id_bounds["least"]))
        / ((id_bounds["greatest"] - id_bounds["least"] + 1) / TIE_BINS)
    )
    return distributed_row_number(scores, ["chart"], "score", id_bin, "post_id").drop(
        "score"
    )


def recommend(
    pairs: DataFrame, rankings: DataFrame, places: int, personal: bool = True
) -> DataFrame:
    """Return each user's top `places` posts not yet liked. If `personal` is false, use only the all-time ranking.

    A user who liked k posts needs only the first `places` + k entries of a ranking, so the result is exact.
    """
    users = pairs.groupBy("user_id").agg(
        (F.count("*") + places).alias("depth"),
        slot_number(F.max("ts"), DAY).alias("chart"),
    )
    ranking_ids = F.array(F.lit(ALL_TIME_RANKING_ID))
    if personal:
        users = users.join(
            broadcast_if_small(
                rankings.groupBy("chart").agg(F.count("*").alias("length"))
            ),
            "chart",
        )
        has_enough_posts = F.col("length") >= F.col("depth")
        ranking_ids = F.when(has_enough_posts, F.array("chart")).otherwise(
            F.array("chart", F.lit(ALL_TIME_RANKING_ID))
        )
    users = users.select("user_id", "depth", F.explode(ranking_ids).alias("chart"))
    lookup_keys = explode_range(
        users, "place", F.lit(1), F.col("depth"), spread=True
    ).select("user_id", _ranking_entry_key())
    # The join key is skewed: all users look up the same few top entries.
    ranked_posts = HotKeys.find(lookup_keys, "entry").join(
        lookup_keys, rankings.select("*", _ranking_entry_key())
    )
    candidates = (
        ranked_posts.join(pairs, ["user_id", "post_id"], "left_anti")
        .groupBy("user_id", "post_id")
        .agg(
            F.min("chart").alias("chart"),
            F.min_by("place", "chart").alias("chart_place"),
        )
    )
    top_posts = top_n_per_group(
        candidates, ["user_id"], ["chart", "chart_place"], places
    )
    return top_posts.select("user_id", "place", "post_id")


def hit_rate(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one row with the number of held-out pairs, the number that were recommended, and the hit rate."""
    joined = held_out.join(recommendations, ["user_id", "post_id"], "left")
    counts = joined.agg(F.count("*").alias("held_out"), F.count("place").alias("hits"))
    return counts.withColumn("hit_rate", ratio("hits", "held_out"))


def post_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Write recommendations trained with each user's latest like held out, plus model and popularity hit rates."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/post_recommendations"
    pairs = materialize(liked_pairs(read_feed(spark, data_dir)))
    held_out = materialize(hold_out_latest(pairs))
    train_pairs = materialize(pairs.join(held_out, ["user_id", "post_id"], "left_anti"))
    rankings = materialize(
        build_post_rankings(train_pairs, fit_gap_weights(train_pairs))
    )
    recommendations = store(
        recommend(train_pairs, rankings, places), f"{job_dir}/recommendations"
    )
    model_metrics, baseline_metrics = (
        hit_rate(df, held_out).select(F.lit(method).alias("method"), "*")
        for method, df in (
            ("model", recommendations),
            ("popularity", recommend(train_pairs, rankings, places, personal=False)),
        )
    )
    store(model_metrics.union(baseline_metrics), f"{job_dir}/quality")
    return recommendations


def _ranking_entry_key() -> Column:
    return F.concat_ws(":", "chart", "place").alias("entry")
