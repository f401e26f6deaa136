"""Tests that sketch estimates stay within their error bounds and the accompanying counts are exact."""

import math

import pytest
from pyspark.sql import functions as F

from appgauge.plans.messenger.sql import MESSENGER_USER_DAY_SQL
from appgauge.plans.sketches.distributions import (
    approx_dwell_quantiles,
    approx_heavy_hitters,
    heavy_hitters,
)
from appgauge.plans.sketches.reach import (
    approx_contacts,
    approx_segment_reach,
    user_sketch,
)
from appgauge.plans.sketches.sql import (
    EXACT_SEGMENT_REACH_SQL,
    ROWS_PER_ID_SQL,
    SORTED_DWELLS_SQL,
)
from appgauge.streaming.audience import stream_approx_active_users
from appgauge.streaming.sql import EXACT_HOURLY_USERS_SQL
from tests.support import (
    assert_estimates_within_tolerance,
    list_data_files,
    append_input_files,
    run_sql,
    values,
    view,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        pytest.param(approx_contacts, MESSENGER_USER_DAY_SQL, id="contacts"),
        pytest.param(approx_segment_reach, EXACT_SEGMENT_REACH_SQL, id="reach"),
        pytest.param(stream_approx_active_users, EXACT_HOURLY_USERS_SQL, id="live"),
    ],
)
def test_distinct_user_estimates_are_within_tolerance(spark, data_dir, job, exact_sql):
    assert_estimates_within_tolerance(
        job(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_hll_sketch_of_million_users_meets_size_and_error_bounds(spark):
    sketch_df = spark.range(1_000_000).agg(user_sketch("id").alias("sketch"))
    size, estimate = sketch_df.select(
        F.length("sketch"), F.hll_sketch_estimate("sketch")
    ).first()
    assert size < 17_000 and estimate == pytest.approx(1_000_000, rel=0.03)


def test_dwell_quantile_rank_error_is_within_half_percent(spark, data_dir):
    estimates = values(approx_dwell_quantiles(spark, data_dir))
    exact = values(run_sql(data_dir, SORTED_DWELLS_SQL))
    assert [row[:3] for row in estimates] == [
        (day, os, len(dwell_times)) for day, os, dwell_times in exact
    ]
    for (_, _, count, *quantiles), (_, _, dwell_times) in zip(estimates, exact):
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert dwell_times[min_rank - 1] <= quantile <= dwell_times[max_rank - 1]


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    estimates = {
        row[:3]: row[3] for row in values(approx_heavy_hitters(spark, data_dir))
    }
    exact = {row[:3]: row[3] for row in values(run_sql(data_dir, ROWS_PER_ID_SQL))}
    assert {key for key, count in exact.items() if count >= 0.01 * key[2]} <= set(
        estimates
    )
    assert all(
        exact[key] >= 0.005 * key[2] >= abs(count - exact[key])
        for key, count in estimates.items()
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(1_000_000, numPartitions=12).selectExpr(
        "'post' AS role",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS id",
    )
    assert values(heavy_hitters(ids_df, 0.01), "id", "approx_rows") == [
        (-1, pytest.approx(10_000, abs=500))
    ]


def test_new_files_rebuild_only_affected_daily_sketches(spark, inbox, output):
    approx_segment_reach(
        spark,
        append_input_files(inbox, feed_actions=[view(1, "2024-01-24"), view(1)]),
        output,
    )
    unaffected_files = list_data_files(
        f"{output}/segment_reach/daily_sketches/_sides/day=2024-01-24"
    )
    data_dir = append_input_files(inbox, feed_actions=[view(1), view(2)])
    assert_estimates_within_tolerance(
        approx_segment_reach(spark, data_dir, output),
        run_sql(data_dir, EXACT_SEGMENT_REACH_SQL),
    )
    assert unaffected_files and unaffected_files <= list_data_files(output)
