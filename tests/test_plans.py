"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest

from appgauge.catalog import JOBS
from appgauge.plans.ingest.compaction import feed_log_compaction
from appgauge.plans.reports.feed import feed_report
from appgauge.sources.logs import read_feed


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


def test_feed_report_scan_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, awkward_dir, output, final_plan
):
    feed_log_compaction(spark, awkward_dir, output)
    plan = final_plan(
        feed_report(read_feed(spark, f"{output}/compacted"), date(2024, 1, 26))
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-01-25", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)
    assert "ReadSchema: struct<ts:timestamp,user_id:bigint,action:string>" in plan
