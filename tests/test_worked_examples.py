"""Job tests on small inputs with hand-calculated results, covering boundaries, ties and nulls."""

from datetime import date

import pytest
from pytest import approx

from appgauge.catalog import JOBS
from tests.support import (
    SEGMENT_COUNT_COLUMNS,
    at,
    append_input_files,
    like,
    message,
    minutes,
    values,
    view,
)

START = at("2024-01-25 09:00")
DAY = date(2024, 1, 25)


@pytest.fixture
def run(spark, inbox):
    def run_job(job_name, feed=(), messages=(), **tables):
        return JOBS[job_name](
            spark,
            append_input_files(
                inbox, feed_actions=feed, message_actions=messages, **tables
            ),
        )

    return run_job


def bucket_start(bucket_index):
    return START + minutes(15 * bucket_index)


def january_timestamp(day, time="12:00"):
    return at(f"2024-01-{day:02d} {time}")


def make_messages_per_bucket(counts, **fields):
    return [
        message(1, 2, bucket_start(bucket_index), **fields)
        for bucket_index, count in enumerate(counts)
        for _ in range(count)
    ]


def make_incident(incident_id, started_at, ended_at=None, product="Messages"):
    return {
        "incident_id": incident_id,
        "product": product,
        "started_at": started_at,
        "ended_at": ended_at,
    }


def test_feed_bucket_includes_start_and_excludes_end(run):
    first_bucket_events = [
        view(1, START, post_id=None),
        view(1, START),
        like(2, "2024-01-25 09:14:59"),
        view(3, START, action="View"),
    ]
    buckets_df = run("feed_buckets", [*first_bucket_events, like(1, bucket_start(1))])
    assert values(buckets_df) == [
        (START, "09:00", 2, 1, 3, 50.0),
        (bucket_start(1), "09:15", 0, 1, 1, None),
    ]


def test_message_bucket_counts_duplicates_null_receivers_and_self_messages(run):
    messages = [
        message(1, None, START),
        message(1, 1, START),
        message(1, 1, START),
        message(2, 3, bucket_start(2)),
    ]
    assert values(run("message_buckets", [], messages)) == [
        (START, "09:00", 1, 3),
        (bucket_start(2), "09:30", 1, 1),
    ]


def test_empty_bucket_is_zero_filled_and_can_trigger_alert(run):
    points_df = run(
        "gap_filled_alerts", [], make_messages_per_bucket([2, 2, 2, 2, 2, 0, 2])
    )
    assert values(points_df.filter("product = 'Messages'").drop("product")) == [
        ("Active_users", bucket_start(5), 0, 1, 1, True, True),
        ("Messages", bucket_start(5), 0, 2, 2, True, True),
    ]
    assert (
        values(points_df.filter("product = 'Feednews'"), "is_anomaly", "is_empty")
        == [(False, True)] * 7 * 4
    )


def test_segment_alerts_skip_empty_buckets_and_null_segments(run):
    messages = make_messages_per_bucket(
        [1, 1, 0, 1, 1, 1, 4], os="Android", country=None, source=None
    )
    alerts_df = run(
        "segment_metric_alerts", [], messages + make_messages_per_bucket([1] * 7)
    )
    assert values(alerts_df) == [
        ("Messages", "os", "Android", "events", bucket_start(6), 4, 1, 1)
    ]


def test_seasonal_baseline_requires_all_five_preceding_days(run):
    noon_counts = {10: 1, 11: 2, 12: 2, 13: 3, 14: 9, 15: 7}
    evening_counts = {9: 1, 10: 1, 11: 1, 13: 1, 14: 1, 15: 30}
    timestamps = [
        january_timestamp(day) for day in noon_counts for _ in range(noon_counts[day])
    ]
    timestamps += [
        january_timestamp(day, "20:00")
        for day in evening_counts
        for _ in range(evening_counts[day])
    ]
    alerts_df = run("seasonal_alerts", [], [message(1, 2, ts) for ts in timestamps])
    assert values(alerts_df) == [
        ("Messages", "Messages", january_timestamp(15), 7, -1, 6)
    ]


def test_alert_episodes_split_on_gaps_over_30_minutes(run):
    episodes_df = run(
        "alert_episodes",
        [],
        make_messages_per_bucket([2, 2, 2, 2, 2, 9, 2, 1, 2, 2, 5]),
    )
    assert values(episodes_df) == [
        ("Messages", bucket_start(5), bucket_start(7), 2, 1, 1),
        ("Messages", bucket_start(10), bucket_start(10), 1, 0, 1),
    ]


def test_root_cause_breaks_ties_by_smallest_value_with_nulls_last(run):
    spike_messages = [
        message(1, 2, bucket_start(5), os=os, country=country)
        for os, country in [("b", None), ("a", "Peru")] * 2
    ]
    causes_df = run(
        "alert_root_cause", [], make_messages_per_bucket([1] * 6) + spike_messages
    )
    assert values(causes_df, "dimension", "direction", "dimension_value", "excess") == [
        ("country", "up", "Peru", 2),
        ("os", "up", "a", 2),
        ("source", "up", "organic", 4),
    ]


def test_alert_is_true_positive_only_if_bucket_overlaps_incident(run):
    incidents = [
        make_incident(1, bucket_start(4), bucket_start(5)),
        make_incident(2, bucket_start(4) + minutes(1)),
        make_incident(3, bucket_start(5), product="Feednews"),
    ]
    backtest_df = run(
        "alert_threshold_backtest",
        [],
        make_messages_per_bucket([1, 2, 2, 3, 3, 6]),
        incidents=incidents,
    )
    assert backtest_df.count() == 54
    assert values(
        backtest_df.filter("metric = 'Messages' AND baseline_length = 5").drop(
            "product", "metric"
        )
    ) == [
        (5, 2, 1, 1, 1, 1),
        (5, 3, 1, 0, 0, 0),
        (5, 5, 1, 0, 0, 0),
    ]


def test_incident_impact_uses_five_day_median_when_history_is_sufficient(run):
    senders_by_day = {10: [1, 2, 2], 11: [1, 2, 3, 3], 13: [1], 14: [1, 2, 2], 15: [1]}
    messages = [
        message(user_id, 9, january_timestamp(day))
        for day in senders_by_day
        for user_id in senders_by_day[day]
    ]
    incidents = [
        make_incident(1, january_timestamp(15)),
        make_incident(2, january_timestamp(14), january_timestamp(15)),
        make_incident(3, january_timestamp(15), january_timestamp(15)),
    ]
    incidents.append(make_incident(4, january_timestamp(15), product="messages"))
    impact_df = run(
        "incident_impact",
        [],
        [*messages, message(5, 9, january_timestamp(15, "12:15"))],
        incidents=incidents,
    )
    assert values(impact_df.drop("product")) == [
        (1, 1, 1, 3, 2, -2, -1),
        (2, 3, 2, None, None, None, None),
        (3, 0, 0, 0, 0, 0, 0),
        (4, 0, 0, None, None, None, None),
    ]


def test_user_outlier_baseline_uses_previous_five_active_days(run):
    days = (1, 3, 4, 9, 10, 20)
    counts_by_user = {
        1: (1, 2, 2, 3, 3, 7),
        2: (1, 2, 2, 3, 3, 6),
        3: (0, 1, 1, 1, 1, 50),
    }
    feed = [
        view(user_id, january_timestamp(day))
        for user_id in counts_by_user
        for day, count in zip(days, counts_by_user[user_id])
        for _ in range(count)
    ]
    assert values(run("user_activity_outliers", feed)) == [
        ("Feednews", 1, date(2024, 1, 20), 7, 6)
    ]


def test_daily_kpis_count_user_profiles_without_double_counting_messages(run):
    feed = [
        view(1),
        view(1),
        view(1),
        like(1),
        view(1, os="Android"),
        like(2, post_id=None),
    ]
    kpis_df = run(
        "app_kpis_by_day", feed, [message(1, 2), message(1, None), message(7, 1)]
    )
    assert values(kpis_df) == [
        (DAY, 3, 4, 1, approx(0.165), 2, 1, 2, approx(2 / 3), 0.25)
    ]


def test_monthly_activity_counts_distinct_users_and_user_days(run):
    feed = [
        view(1, "2024-01-01"),
        like(1, "2024-01-31 23:59:59"),
        view(2),
        like(1, "2024-02-01", source=None),
    ]
    assert values(run("monthly_activity", feed, [message(2, 1)])) == [
        (date(2024, 1, 1), "organic", 2, 3, 2, 1, 1, 1.5, 0.5),
        (date(2024, 2, 1), None, 1, 1, 0, 1, 0, 1, None),
    ]


def test_audience_shares_count_user_profiles_ignoring_age(run):
    shares_df = run(
        "audience_shares",
        [view(1), like(1, age=21), view(1, os="Android"), view(2, country=None)],
    )
    assert values(shares_df.drop("day")) == [
        ("country", "Russia", 2, 0.6667),
        ("country", None, 1, 0.3333),
        ("source", "organic", 3, 1),
    ]


def test_week_over_week_compares_only_matching_weekdays(run):
    feed = [
        view(2, january_timestamp(16)),
        view(3, january_timestamp(17)),
        *(view(1, january_timestamp(day)) for day in (15, 22, 23, 23)),
    ]
    changes_df = run(
        "week_over_week_by_segment", feed, [message(1, 2, january_timestamp(22))]
    ).filter("day = '2024-01-23'")
    assert values(changes_df, "metric", "this_week", "previous_week", "change_pct") == [
        ("active_users", 1, 2, -50),
        ("likes", 0, 0, None),
        ("messages", 1, 0, None),
        ("views", 3, 2, 50),
    ]


def test_per_user_ratios_use_separate_denominators_and_round_half_to_even(run):
    ratios_df = run(
        "per_user_ratios_by_market",
        [*map(view, range(8)), view(0, post_id=None)],
        [message(9, 1)] * 2,
    )
    assert values(ratios_df) == [
        (DAY, "Russia", "organic", 9, 0, 2, 8, 0, 1, 1.12, None, 2)
    ]


def test_row_arriving_exactly_at_deadline_is_late(run):
    arrival_times = [
        "2024-01-25 11:59",
        "2024-01-25 12:14:59",
        "2024-01-25 12:15",
        "2024-01-26 11:00",
        "2024-01-26 12:00",
    ]
    report_df = run(
        "arrival_lag_report",
        [view(1, arrived_at=arrived_at) for arrived_at in arrival_times],
    )
    assert values(report_df) == [
        ("Feednews", DAY, 5, 3, 2, 1, 900, approx(82_800 + 0.96 * 3600), 86_400)
    ]


def test_each_user_has_exactly_one_engagement_category(run):
    engagement_df = run(
        "engagement_split",
        [view(1), view(2, action="share")],
        [message(2, None), message(3, 1), message(3, 4)],
    )
    assert values(engagement_df) == [(DAY, 1, 1, 1, 1, 50)]


def test_users_expire_from_rolling_windows_after_7_and_28_days(run):
    active_users_df = run(
        "rolling_active_users",
        [view(1, january_timestamp(1))],
        [message(2, 1, january_timestamp(29))],
    )
    metrics_by_day = {
        day.day: metrics
        for day, *metrics in values(
            active_users_df.filter("product = 'App'").drop("product")
        )
    }
    assert active_users_df.count() == 3 * 29
    assert [metrics_by_day[day] for day in (1, 7, 8, 28, 29)] == [
        [1, 1, 1, 1],
        [0, 1, 1, 0],
        [0, 0, 1, 0],
        [0, 0, 1, 0],
        [1, 1, 1, 1],
    ]


def test_quartiles_are_interpolated_and_heavy_user_threshold_is_exclusive(run):
    view_counts = (1, 1, 2, 2, 3, 8)
    like_counts = (1, 1, 2, 2, 5)
    feed = [
        make_event(user_id)
        for make_event, counts in ((view, view_counts), (like, like_counts))
        for user_id, n in enumerate(counts)
        for _ in range(n)
    ]
    assert values(run("user_activity_quartiles", feed).drop("day")) == [
        ("likes", 5, 2.2, 1, 2, 2, 5, 0),
        ("views", 6, approx(17 / 6), 1.25, 2, 2.75, 8, 1),
    ]


def test_cohort_source_is_minimum_source_at_first_event_time(run):
    feed = [
        view(1, source=None),
        view(1),
        view(2, source="ads"),
        view(1, january_timestamp(27)),
    ]
    cohorts_df = run("retention_cohorts", feed, [message(1, 2, source="ads")])
    assert values(cohorts_df) == [(DAY, "ads", 0, 2, 2, 1), (DAY, "ads", 2, 1, 2, 0.5)]


def test_users_churn_in_inactive_week_and_reactivate_on_return(run):
    feed = [
        view(1, january_timestamp(7)),
        view(2, january_timestamp(7)),
        view(1, january_timestamp(8)),
        view(2, january_timestamp(22)),
        view(3, january_timestamp(28)),
    ]
    weekly_flow = values(run("weekly_audience_flow", feed).drop("product"))
    assert [(week.day, *counts) for week, *counts in weekly_flow] == [
        (1, 2, 0, 0, 0),
        (8, 0, 1, 0, 1),
        (15, 0, 0, 0, 1),
        (22, 1, 0, 1, 0),
    ]


def test_sessions_span_midnight_and_split_on_gaps_over_30_minutes(run):
    timestamps = [
        january_timestamp(24, "23:45"),
        january_timestamp(25, "00:15"),
        january_timestamp(25, "00:45:01"),
    ]
    sessions_df = run(
        "user_sessions",
        [view(1, timestamps[0]), like(1, timestamps[2])],
        [message(1, 2, timestamps[1])],
    )
    assert values(sessions_df) == [
        (1, timestamps[0], timestamps[1], 2, 1, 0, 1),
        (1, timestamps[2], timestamps[2], 1, 0, 1, 0),
    ]


@pytest.mark.parametrize("rows_per_lane", [100_000, 5])
def test_funnel_enforces_step_order_and_allows_ties_with_or_without_skew_handling(
    run, monkeypatch, capsys, rows_per_lane
):
    monkeypatch.setattr("appgauge.operators.skew.ROWS_PER_LANE", rows_per_lane)
    feed = [
        view(1, START),
        like(1, START),
        like(2, START),
        view(2, bucket_start(1)),
        view(3, START),
        like(3, bucket_start(1)),
    ]
    feed += [
        view(4, bucket_start(10) - minutes(1)),
        *(like(4, bucket_start(bucket_index)) for bucket_index in range(40)),
    ]
    messages = [message(user_id, 9, START) for user_id in (1, 3, 4)] + [
        message(4, 9, bucket_start(11)),
        message(3, 9, january_timestamp(26)),
    ]
    funnel_df = run("feed_to_messenger_funnel", feed, messages)
    assert values(funnel_df) == [(DAY, 4, 3, 2, (0 + 960) / 2)]
    funnel_df.explain()
    assert ("lane#" in capsys.readouterr().out) == (rows_per_lane == 5)


def test_posts_with_equal_views_rank_by_likes_and_then_by_id(run):
    feed = [
        *(
            view(1, post_id=post_id)
            for post_id in [*range(1, 13), 12, None, None, None]
        ),
        like(2, post_id=11),
        like(2, post_id=50),
    ]
    top_posts = values(run("top_posts_daily", feed).drop("day"))
    assert top_posts == [
        (1, 12, 2, 0, 1, 0),
        (2, 11, 1, 1, 1, 1),
        *((post_id + 2, post_id, 1, 0, 1, 0) for post_id in range(1, 9)),
    ]


def test_cube_subtotal_counts_distinct_users_and_is_separate_from_null_group(run):
    cube_df = run("segment_cube", [view(1), like(1, os=None)], [message(2, 1)]).drop(
        "event_date"
    )
    assert cube_df.count() == 12
    assert values(cube_df.filter("slice IN ('all', 'os')")) == [
        ("all", None, None, None, 2, 1, 1, 1),
        ("os", None, None, "iOS", 2, 1, 0, 1),
        ("os", None, None, None, 1, 0, 1, 0),
    ]


def test_reconciliation_assigns_first_matching_status_per_day(run):
    dimensions_by_day = {
        1: "gender age os",
        3: "gender age os gender age os",
        4: "gender age",
        5: "gender age os os",
    }
    counts = dict.fromkeys(SEGMENT_COUNT_COLUMNS, 2)
    history = [
        {
            "event_date": date(2024, 1, day),
            "dimension": dimension,
            "dimension_value": "1",
            **counts,
        }
        for day in dimensions_by_day
        for dimension in dimensions_by_day[day].split()
    ]
    assert [
        row[1:]
        for row in values(run("segment_table_reconciliation", segment_history=history))
    ] == [
        (3, 0, True, "ok"),
        (0, 0, False, "missing"),
        (6, 3, True, "repeated"),
        (2, 0, False, "unbalanced"),
        (4, 1, False, "repeated"),
    ]


def test_self_message_counts_as_sent_and_received_and_null_receiver_as_sent_only(run):
    messages = [
        message(1, 1),
        message(1, 2),
        message(1, 2, os="Android"),
        message(1, None),
    ]
    assert values(run("messenger_user_day", [], messages)) == [
        (DAY, 1, 4, 2, 1, 1),
        (DAY, 2, 0, 0, 2, 1),
    ]


def test_sender_with_two_profiles_is_counted_in_both(run):
    messages = [
        message(1, 9),
        message(1, 9),
        message(2, 9),
        message(1, 9, os=None),
        message(1, None),
    ]
    assert values(run("received_by_sender_profile", [], messages)) == [
        (DAY, 9, 0, 20, "iOS", 3, 2),
        (DAY, 9, 0, 20, None, 1, 1),
    ]


def test_contact_pair_is_mutual_only_with_messages_in_both_directions(run):
    messages = [
        message(2, 1, january_timestamp(3)),
        message(2, 1),
        message(1, 2),
        message(3, 1),
        message(3, 3),
        message(3, None),
    ]
    assert values(run("contact_pairs", [], messages)) == [
        (1, 2, 1, 2, True, 2, january_timestamp(3), january_timestamp(25)),
        (1, 3, 0, 1, False, 1, january_timestamp(25), january_timestamp(25)),
    ]


def test_reply_must_be_strictly_later_and_within_24_hours(run):
    initial_messages = [
        message(1, 2),
        message(1, 2),
        message(1, 2, january_timestamp(25, "13:00")),
        message(3, 4),
        message(4, 3),
    ]
    replies = [
        message(2, 1, january_timestamp(26)),
        message(4, 3, january_timestamp(26, "12:00:01")),
    ]
    assert values(run("message_reply_times", [], initial_messages + replies)) == [
        (DAY, 4, 2, 0.5, 84_600),
        (date(2024, 1, 26), 2, 0, 0, None),
    ]


def test_post_lifecycle_uses_discrete_percentiles_and_exclusive_first_day_cutoff(
    spark, inbox
):
    first_view_at = at("2024-01-20 10:30")
    views = [
        view(age_minutes % 2, first_view_at + minutes(age_minutes))
        for age_minutes in (0, 0, 1, 20, 45, 50, 1439, 1440, 1441, 3000, 9000)
    ]
    other_events = [
        like(7),
        like(7, post_id=2),
        view(8, post_id=None),
        view(8, post_id=3, action="View"),
    ]
    assert values(
        JOBS["post_lifecycle"](
            spark, append_input_files(inbox, feed_actions=views + other_events)
        )
    ) == [
        (
            1,
            11,
            1,
            2,
            1,
            1 / 11,
            first_view_at,
            first_view_at + minutes(9000),
            7,
            50 * 60,
            3000 * 60,
        ),
        (2, 0, 1, 0, 1, None, None, None, 0, None, None),
    ]
