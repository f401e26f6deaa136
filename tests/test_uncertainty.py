"""Tests comparing click-through rate confidence intervals with a naive user-level bootstrap."""

from datetime import date

import numpy as np
import pytest

from appgauge.plans.reports import uncertainty
from appgauge.plans.reports.uncertainty import ctr_confidence_intervals
from tests.support import append_input_files, like, to_records, run_sql, values, view

USERS_SQL = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (action = 'view'), count(*) FILTER (action = 'like')
FROM feed_actions WHERE action IN ('view', 'like') GROUP BY day, user_id
"""


@pytest.mark.parametrize("kinds_per_lane", [uncertainty.KINDS_PER_LANE, 7])
def test_interval_bounds_approximate_naive_bootstrap_percentiles(
    spark, sample_dir, monkeypatch, kinds_per_lane
):
    monkeypatch.setattr(uncertainty, "KINDS_PER_LANE", kinds_per_lane)
    user_day_counts = values(run_sql(sample_dir, USERS_SQL))
    intervals = to_records(ctr_confidence_intervals(spark, sample_dir))
    assert len(intervals) == len({day for day, *_ in user_day_counts})
    for row in intervals:
        views, likes = np.array(
            [counts for day, *counts in user_day_counts if day == row["day"]]
        ).T
        resample_indices = np.random.default_rng(0).integers(
            len(views), size=(8000, len(views))
        )
        bootstrap_ctrs = likes[resample_indices].sum(axis=1) / views[
            resample_indices
        ].sum(axis=1)
        assert (row["users"], row["views"], row["ctr"]) == (
            len(views),
            views.sum(),
            likes.sum() / views.sum(),
        )
        assert (
            0.01 <= np.mean(bootstrap_ctrs <= row["ctr_low"]) <= 0.05
            and 0.01 <= np.mean(bootstrap_ctrs >= row["ctr_high"]) <= 0.05
        )


def test_intervals_ignore_row_order_and_exclude_resamples_and_days_without_views(
    spark, tmp_path
):
    base_events = [
        make_event(user_id)
        for user_id in range(60)
        for make_event in [view] * (1 + user_id % 7) + [like] * (user_id % 3)
    ]
    rows = [
        *base_events,
        view(1, "2024-01-02"),
        like(2, "2024-01-02"),
        like(1, "2024-01-03"),
        view(3, action="View"),
    ]
    forward_dir, reversed_dir = (
        append_input_files(tmp_path / str(step), feed_actions=rows[::step])
        for step in (1, -1)
    )
    intervals = values(ctr_confidence_intervals(spark, forward_dir))
    assert (
        intervals == values(ctr_confidence_intervals(spark, reversed_dir))
        and len(intervals) == 2
    )
    assert intervals[0] == (date(2024, 1, 2), 2, 1, 1, 1.0, 0.0, 1.0)


def test_empty_feed_returns_no_intervals(spark, empty_dir):
    assert ctr_confidence_intervals(spark, empty_dir).isEmpty()
