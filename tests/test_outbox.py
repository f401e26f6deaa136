"""Tests that a rerun replaces a message and its attachments atomically, keeping the previous version on failure."""

import pytest

from appgauge.plans.reports.comparison import week_over_week_export
from appgauge.plans.reports.feed import feed_daily_report
from appgauge.sinks.outbox import Outbox
from appgauge.sinks.switched import SwitchedTable
from tests.support import (
    list_data_files,
    append_input_files,
    stopping_at,
    unreadable,
    values,
    view,
)


def read_outbox_contents(spark, output):
    """Return the message texts and a mapping of attachment file paths to their contents."""
    outbox = Outbox(spark, output)
    folders = {
        folder.removeprefix("file:") for (folder,) in values(outbox.links(), "folder")
    }
    return values(outbox.read(), "text"), {
        file: file.read_bytes()
        for folder in folders
        for file in list_data_files(folder)
    }


@pytest.mark.parametrize("report", [feed_daily_report, week_over_week_export])
def test_rerun_failure_at_any_step_preserves_previous_report(
    spark, inbox, output, report
):
    report(
        spark,
        append_input_files(inbox, feed_actions=[view(1), view(1, "2024-01-18")]),
        output,
    )
    texts, attachments = published = read_outbox_contents(spark, output)
    data_dir = append_input_files(inbox, feed_actions=[view(2)])

    with unreadable(list_data_files(inbox)), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        report(spark, data_dir, output)
    assert read_outbox_contents(spark, output) == published
    for failure_point in (
        (Outbox, "attach"),
        (SwitchedTable, "_write"),
        (SwitchedTable, "_switch"),
    ):
        with stopping_at(*failure_point):
            report(spark, data_dir, output)
        assert read_outbox_contents(spark, output) == published

    report(spark, data_dir, output)
    new_texts, new_attachments = read_outbox_contents(spark, output)
    assert len(new_texts) == 1 and new_texts != texts
    assert (
        len(new_attachments) == len(attachments) > 0
        and not new_attachments.keys() & attachments.keys()
    )
    assert {file: file.read_bytes() for file in attachments} == attachments


def test_feed_report_mentions_charts_only_when_attached(spark, inbox, output):
    def publish_and_inspect(**options):
        feed_daily_report(spark, str(inbox), output, **options)
        outbox = Outbox(spark, output)
        return "attached" in outbox.read().first().text, values(
            outbox.attachment_sizes(), "attachment", "points"
        )

    append_input_files(inbox, feed_actions=[view(1), view(1, "2024-01-20")])
    assert publish_and_inspect(with_charts=False) == (False, [])
    assert publish_and_inspect() == (
        True,
        [("CTR", 2), ("DAU", 2), ("Likes", 2), ("Views", 2)],
    )
