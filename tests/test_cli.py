"""Tests for the command-line interface and the scheduled run."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from appgauge import cli
from appgauge.catalog import JOBS
from appgauge.plans.schedule import SCHEDULED_JOBS, scheduled_run_outbox
from appgauge.plans.sql import SCHEDULED_RUN_OUTBOX_SQL
from appgauge.sources.logs import read_logs
from appgauge.sources.schemas import SchemaError
from tests.support import at, values


@pytest.fixture
def run(spark, awkward_dir, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    common_args = [
        "--input",
        awkward_dir,
        "--output",
        output,
        "--clock",
        "2024-01-26T14:20+03:00",
    ]
    return lambda *args: cli.main([*common_args, *args])


def test_job_without_output_tables_is_saved_under_job_name(spark, run, output):
    run("top_posts_daily", "user_profile_history", "--set", "places=1")
    assert set(values(spark.read.parquet(f"{output}/top_posts_daily"), "place")) == {
        (1,)
    }
    assert Path(output, "user_profile_history").exists()


def test_schema_mismatch_fails_before_any_write(
    spark, run, awkward_dir, inbox, output, capsys
):
    feed, messages = read_logs(spark, awkward_dir)
    feed.write.parquet(f"{inbox}/feed_actions.parquet")
    messages.drop("os").withColumn("age", F.lit("old")).write.parquet(
        f"{inbox}/message_actions.parquet"
    )
    with pytest.raises(SchemaError):
        scheduled_run_outbox(spark, str(inbox), output)
    with pytest.raises(SystemExit):
        run("feed_daily_report", "--input", str(inbox))
    assert (
        "age should be int but is string; os should be string but is missing"
        in capsys.readouterr().err
    )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "args",
    [
        ["nonsense"],
        ["feed_buckets", "--set", "days=2"],
        ["metric_alerts", "--set", "factor=x"],
    ],
)
def test_rejects_invalid_arguments(run, args):
    with pytest.raises(SystemExit, match="2"):
        run(*args)


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name for name in (*JOBS, *SCHEDULED_JOBS) if f"`{name}`" not in readme
    ] == []
