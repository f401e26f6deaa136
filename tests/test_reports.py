"""Tests for report metrics, text and attachments, using hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from appgauge.plans.reports.activity import user_day_activity
from appgauge.plans.reports.comparison import week_over_week_export, week_over_week_pct
from appgauge.plans.reports.distortions import (
    automated_account_impact,
    feed_report_revisions,
)
from appgauge.plans.reports.feed import feed_daily_report, feed_weekly_trend
from appgauge.plans.reports.kpis import (
    app_daily_report,
    app_kpis_by_week,
    localized_app_report,
)
from appgauge.plans.reports.markets import source_ctr_comparison
from appgauge.sinks.outbox import Outbox
from tests.support import (
    at,
    list_data_files,
    append_input_files,
    like,
    message,
    to_records,
    values,
    view,
)


@pytest.fixture
def five_users(inbox):
    activity = {1: (8, 1, 3), 2: (2, 1, 0), 3: (4, 0, 0), 4: (0, 1, 1), 5: (0, 0, 2)}
    feed, messages = [], []
    for user_id, (views, likes, messages_sent) in activity.items():
        feed += [view(user_id)] * views + [like(user_id)] * likes
        messages += [message(user_id, 9)] * messages_sent
    return append_input_files(inbox, feed_actions=feed, message_actions=messages)


def test_feed_report_publishes_metrics_once_across_reruns(spark, five_users, output):
    feed_daily_report(spark, five_users, output)
    (report,) = to_records(feed_daily_report(spark, five_users, output))
    assert report["text"].splitlines() == [
        "Feed report for 2024-01-25",
        "DAU: 4",
        "Views: 14",
        "Likes: 3",
        "CTR: 0.214",
        "Trend attached: 2024-01-19 to 2024-01-25",
    ]
    assert values(Outbox(spark, output).read()) == [
        ("reports", "feed_report", at("2024-01-25"), "feed_report", report["text"])
    ]


def test_rerun_overwrites_weekly_trend(spark, awkward_dir, output):
    assert feed_weekly_trend(spark, awkward_dir, output).count() == 7
    feed_weekly_trend(spark, awkward_dir, output, days=2)
    stored_df = spark.read.parquet(f"{output}/attachments/feed_trend/2024-01-25")
    assert values(stored_df, "day") == [(date(2024, 1, 24),), (date(2024, 1, 25),)]


def test_row_arriving_at_report_cutoff_counts_as_revision(spark, inbox):
    append_input_files(
        inbox,
        feed_actions=[
            view(1, arrived_at="2024-01-26 10:59:59"),
            like(2, arrived_at="2024-01-26 11:00"),
        ],
    )
    revisions_df = feed_report_revisions(spark, str(inbox))
    assert values(revisions_df, "reported_dau", "dau", "reported_ctr", "ctr") == [
        (1, 2, 0.0, 1.0)
    ]


def test_automated_account_threshold_is_twenty_active_hours(spark, inbox):
    feed = [
        view(hours, at("2024-01-25") + timedelta(hours=hour))
        for hours in (19, 20)
        for hour in range(hours)
    ]
    impact_df = automated_account_impact(
        spark, append_input_files(inbox, feed_actions=feed * 2)
    )
    assert values(impact_df, "dau", "human_dau", "views", "human_views") == [
        (2, 1, 78, 38)
    ]


def test_user_ctr_rounds_half_to_even(spark, five_users):
    assert values(user_day_activity(spark, five_users), "user_id", "ctr") == [
        (1, 0.12),
        (2, 0.5),
        (3, 0.0),
        (4, None),
    ]


def test_app_report_uses_latest_available_date(spark, five_users):
    report_df = app_daily_report(
        spark, five_users, run_date=date(2024, 1, 30), home_country="Chile"
    )
    assert values(report_df.drop("text")) == [
        (
            date(2024, 1, 25),
            4,
            14,
            3,
            20.67,
            4.67,
            1.0,
            4,
            1.0,
            0.0,
            100.0,
            0.0,
            50.0,
            50.0,
        )
    ]


def test_app_report_formats_thousands_separators_and_undefined_metrics(spark, inbox):
    append_input_files(inbox, feed_actions=[like(user_id) for user_id in range(1234)])
    ((text,),) = values(app_daily_report(spark, str(inbox)), "text")
    assert len(text.splitlines()) == 1 + 13
    assert {"DAU: 1,234", "Likes: 1,234", "Mean CTR: n/a", "From Russia: 100%"} <= set(
        text.splitlines()
    )


@pytest.mark.parametrize(
    ("latest", "weekdays"), [("2024-01-25", 4), ("2024-01-01", 1), ("2021-01-03", 7)]
)
def test_week_over_week_compares_same_weekdays(spark, inbox, latest, weekdays):
    day_offsets = [offset for offset in range(15) for _ in range(offset + 1)]
    append_input_files(
        inbox,
        feed_actions=[
            view(1, at(latest) - timedelta(days=offset)) for offset in day_offsets
        ],
    )
    comparison_df = week_over_week_export(
        spark, str(inbox), run_date=at(latest).date() + timedelta(days=1)
    )
    views = sum(range(1, weekdays + 1))
    assert values(comparison_df, "period_label", "active_users", "views") == [
        ("Difference", 0, -7 * weekdays),
        ("Previous_week", weekdays, views + 7 * weekdays),
        ("This_week", weekdays, views),
    ]


def test_week_over_week_limits_lookback_to_15_days_even_with_stale_data(spark, inbox):
    append_input_files(
        inbox, feed_actions=[view(1, f"2024-01-{day}") for day in (10, 11, 17, 18)]
    )
    comparison_df = week_over_week_export(spark, str(inbox))
    assert values(comparison_df, "period_label", "views") == [
        ("Difference", 1),
        ("Previous_week", 1),
        ("This_week", 2),
    ]


def test_week_over_week_exports_single_ordered_csv_without_previous_week(
    spark, five_users, output
):
    week_over_week_export(spark, five_users, output)
    week_over_week_export(spark, five_users, output)
    folder = dict(values(Outbox(spark, output).links(), "attachment", "folder"))[
        "table"
    ]
    (file,) = list_data_files(folder.removeprefix("file:"))
    rows = [line.split(",")[:3] for line in file.read_text().splitlines()]
    assert rows == [
        ["period_label", "active_users", "views"],
        ["Previous_week", "", ""],
        ["This_week", "4", "14"],
        ["Difference", "", ""],
    ]
    assert values(week_over_week_pct(spark, five_users), "change_pct") == [(None,)] * 8


def test_weekly_kpis_use_iso_week_year(spark, inbox):
    append_input_files(
        inbox,
        feed_actions=[
            view(1, day) for day in ("2020-12-31", "2021-01-03", "2024-12-30")
        ],
    )
    weekly_df = app_kpis_by_week(spark, str(inbox))
    assert values(weekly_df, "iso_year", "iso_week", "days_present") == [
        (2020, 53, 2),
        (2025, 1, 1),
    ]


def test_t_statistic_is_null_when_ctr_variance_is_zero(spark, inbox):
    feed = []
    for user_id in range(200):
        source, views = ("ads", 10) if user_id % 2 else ("organic", 3)
        feed += [like(user_id, source=source), *[view(user_id, source=source)] * views]
    assert values(
        source_ctr_comparison(spark, append_input_files(inbox, feed_actions=feed)),
        "t_statistic",
    ) == [(None,)]


def test_localized_report_is_published_alongside_default_report(spark, inbox, output):
    append_input_files(
        inbox,
        feed_actions=[
            *[view(1)] * 1200,
            view(2, source="ads"),
            like(2, source="ads"),
            view(3),
        ],
    )
    app_daily_report(spark, str(inbox), output, heading="{day} at a glance")
    for _ in range(2):
        lines = values(
            localized_app_report(spark, str(inbox), output), "line_no", "line", "value"
        )
    assert lines[1] == (2, "Просмотры: 1,202", 1202) and lines[3] == (
        4,
        "CTR: 33.33%",
        pytest.approx(100 / 3),
    )
    (_, default_text), (key, localized_text) = values(
        Outbox(spark, output).read(), "message_key", "text"
    )
    assert (
        default_text.startswith("2024-01-25 at a glance\nDAU: 3\n")
        and key == "app_report_ru"
    )
    assert localized_text.splitlines() == [
        "Отчёт по приложению за 2024-01-25",
        *(line for _, line, _ in lines),
    ]
    with pytest.raises(ValueError, match="13 labels"):
        localized_app_report(spark, str(inbox), output, labels=["one"])
