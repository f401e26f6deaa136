"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from appgauge.operators import skew
from appgauge.operators.asof import (
    distinct_timestamps,
    asof_match_backward,
    asof_match_forward,
)
from appgauge.operators.calendar import explode_range
from appgauge.operators.quantiles import exact_quantiles, value_counts
from appgauge.operators.ranking import distributed_row_number
from appgauge.operators.skew import HotKeys
from tests.support import assert_results_equal, values


@pytest.fixture(scope="module")
def marks():
    """Return (key, epoch seconds, is_probe) tuples. Timestamps fall on half-hour boundaries, so ties are common."""
    rng = random.Random(0)
    keys = [int(rng.expovariate(0.5)) for _ in range(900)]
    return [(key, 1800 * rng.randrange(-150, 150), rng.random() < 0.6) for key in keys]


@pytest.fixture(scope="module")
def instants(spark, marks):
    events_df = spark.createDataFrame(marks, "key int, ts bigint, probe boolean")
    events_df = events_df.withColumn("ts", F.timestamp_seconds("ts"))
    return distinct_timestamps(events_df, ["key"], F.col("probe"), ~F.col("probe"))


def collect_matches(df):
    return set(
        values(df.select("key", F.unix_seconds("ts"), F.unix_seconds("matched_ts")))
    )


def reference_matches(marks, select_match, is_valid_gap):
    return {
        (
            key,
            ts,
            select_match(
                (
                    t
                    for k, t, probe in marks
                    if k == key and not probe and is_valid_gap(t - ts)
                ),
                default=None,
            ),
        )
        for key, ts, is_probe in marks
        if is_probe
    }


def test_backward_asof_matches_across_multiple_time_buckets(marks, instants):
    assert collect_matches(asof_match_backward(instants, ["key"])) == reference_matches(
        marks, max, lambda gap: gap <= 0
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("within", [1800, 86400])
def test_forward_asof_matches_across_time_bucket_boundary(
    marks, instants, within, strict
):
    expected = reference_matches(marks, min, lambda gap: int(strict) <= gap <= within)
    assert (
        collect_matches(
            asof_match_forward(instants, ["key"], timedelta(seconds=within), strict)
        )
        == expected
    )


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(3001),
        "narrow": 1e9 + rng.random(1000),
        "tied": rng.integers(-1, 2, 500).astype(float),
        "pair": np.array([-1e12, 3.0]),
        "single": np.array([5.0]),
    }
    rows = [
        (name, value)
        for name, group in groups.items()
        for value in [*group.tolist(), None]
    ]
    probabilities = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    histogram_df = value_counts(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    actual = {
        name: quantiles
        for name, *quantiles in values(
            exact_quantiles(histogram_df, ["name"], probabilities)
        )
    }
    assert actual == {
        name: pytest.approx(np.quantile(group, list(probabilities.values())), rel=1e-14)
        for name, group in groups.items()
    }


def test_distributed_row_number_matches_window_function(spark):
    df = spark.range(-300, 300).select(
        "id", F.pmod("id", F.lit(2)).alias("group"), (F.hash("id") % 5).alias("score")
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY group ORDER BY score DESC, id)"
    ).cast("long")
    assert_results_equal(
        distributed_row_number(df, ["group"], "score", F.floor(F.col("id") / 64), "id"),
        df.withColumn("place", row_number),
    )


def test_salting_spreads_hot_key_and_preserves_join_results(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END")
    )
    lookup_df = spark.range(1500).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("next")
    )
    hot_keys = HotKeys.find(skewed_df, "key")
    (max_group_size,) = (
        hot_keys.split(skewed_df)
        .groupBy(*hot_keys.join_key)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_group_size < 150
    for how in ("inner", "left"):
        assert_results_equal(
            hot_keys.join(skewed_df, lookup_df, how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_explode_range_spans_blocks_and_drops_empty_ranges(spark):
    bounds_df = spark.sql(
        "SELECT * FROM VALUES (-3, 25000), (7, 7), (8, 7), (NULL, 1) AS bounds(first, last)"
    )
    actual = values(
        explode_range(bounds_df, "n", F.col("first"), F.col("last")), "first", "n"
    )
    assert actual == [*((-3, n) for n in range(-3, 25001)), (7, 7)]
