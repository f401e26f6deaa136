"""Tests for export ingestion, extracts, compaction and incremental merges."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from appgauge.plans.ingest.compaction import feed_log_compaction
from appgauge.plans.ingest.exports import (
    feed_export_merge,
    feed_tsv_ingest,
    find_missing_events,
)
from appgauge.plans.ingest.extract import feed_user_day_extract, query_logs
from appgauge.plans.ingest.profiles import get_profile_table, user_profile_upsert
from appgauge.plans.ingest.quality import event_log_validation
from appgauge.plans.ingest.sql import (
    USER_DAY_INCREMENTAL_MERGE_SQL,
    USER_PROFILE_UPSERT_SQL,
)
from appgauge.plans.ingest.user_days import user_day_incremental_merge
from appgauge.plans.reports.feed import feed_daily_report
from appgauge.sinks.delimited import read_tsv, write_tsv
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.exports import FEED_LAYOUT, parse_exports, valid_lines
from appgauge.sources.logs import LOGS, read_feed, read_table
from tests.awkward import FEED_HEADER, generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    at,
    list_data_files,
    append_input_files,
    like,
    message,
    run_sql,
    stopping_at,
    values,
    view,
)


def make_export(export_id, *lines, fetched_at="2024-01-27"):
    body = "\n".join(["\t".join(FEED_HEADER), *lines, ""])
    return {"export_id": export_id, "fetched_at": at(fetched_at), "body": body}


def make_export_line(time="2024-01-25 12:00:00", user_id="1", age="20"):
    return "\t".join([time, user_id, "1", "view", "0", age, "iOS", "Russia", "organic"])


def get_rows_arrived_between(start, end):
    tables = generate_edge_case_tables()
    return {
        log: [row for row in tables[log] if at(start) <= row["arrived_at"] < at(end)]
        for log in LOGS
    }


def test_malformed_lines_are_quarantined_with_first_error(spark, inbox, output):
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        "cut\toff": "field_count",
        make_export_line(time="2023-02-29 12:00:00", user_id="x"): "bad_time",
        make_export_line(time="\\N"): "bad_time",
        make_export_line(user_id="\\N"): "bad_number",
        make_export_line(user_id="+1"): "bad_number",
        make_export_line(age="2147483648"): "bad_number",
    }
    exports = [
        make_export(
            1,
            make_export_line(age="\\N"),
            "",
            make_export_line(user_id="-007"),
            *malformed_lines,
        ),
        {**make_export(2), "body": None},
    ]
    append_input_files(inbox, feed_exports=exports)
    feed_tsv_ingest(spark, str(inbox), output)
    rerun = feed_tsv_ingest(spark, str(inbox), output)
    assert values(rerun, "line_no", "user_id", "age") == [(2, 1, None), (4, -7, 20)]
    quarantine = spark.read.parquet(f"{output}/quarantine/feed_exports")
    assert dict(values(quarantine, "raw_line", "reason")) == {
        **malformed_lines,
        None: "bad_header",
    }


def test_missing_event_is_inserted_once_with_earliest_fetch_time(spark, inbox, output):
    lines = [make_export_line(age="\\N"), make_export_line(user_id="2")]
    exports = [make_export(1, *lines), make_export(2, *lines, fetched_at="2024-01-26")]
    data_dir = append_input_files(
        inbox, feed_actions=[view(1, age=None)] * 2, feed_exports=exports
    )
    assert values(feed_export_merge(spark, data_dir, output)) == [
        (date(2024, 1, 25), 2, 1, 3)
    ]

    merged = read_feed(spark, f"{output}/merged")
    assert values(merged.filter("user_id = 2"), "arrived_at") == [(at("2024-01-26"),)]
    exported = valid_lines(
        parse_exports(read_table(spark, data_dir, "feed_exports"), FEED_LAYOUT)
    )
    assert find_missing_events(merged, exported).isEmpty()


TRICKY_CHARACTERS = st.sampled_from(' \t\n\r\0\\"#&Ntn0,\ufeff\u00e9')
TEXTS = st.none() | st.text(
    TRICKY_CHARACTERS | st.characters(codec="utf-8"), max_size=5
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=40, max_size=80))
@example(texts=[None, "", " ", "\\N", '""', '"', "\\", "\\\\n", "\r\n", "text", "\x1f"])
def test_tsv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    text_df = spark.tvf.explode(F.lit(texts).cast("array<string>")).toDF("text")
    for df in (
        text_df,
        text_df.select(
            "text", F.length("text").alias("n"), F.reverse("text").alias("back")
        ),
    ):
        path = str(tmp_path_factory.mktemp("tsv") / "rows")
        write_tsv(df, path)
        assert values(read_tsv(spark, path, df.schema)) == values(df)


def test_types_are_inferred_when_no_schema_is_declared(spark, tmp_path):
    tmp_path.joinpath("answer.tsv").write_text(
        "time\tviews\tos\n2024-01-25 12:00:00\t3\t\\N\n"
    )
    assert values(read_tsv(spark, str(tmp_path))) == [(at("2024-01-25 12:00"), 3, None)]


def test_extract_supports_custom_queries(spark, awkward_dir, output):
    query = "SELECT * FROM {message_actions}"
    extracted = feed_user_day_extract(
        spark, awkward_dir, output, query=query, name="messages"
    )
    assert_results_equal(extracted, read_table(spark, awkward_dir, "message_actions"))
    assert all(
        file.read_text().startswith("ts\tuser_id\t") for file in list_data_files(output)
    )
    query = "SELECT DISTINCT user_id FROM {feed_actions} WHERE user_id = :id"
    user_df = query_logs(spark, awkward_dir, query, {"id": 3})
    assert values(user_df) == [(3,)]


def test_invalid_rows_are_quarantined_with_all_rule_violations(spark, inbox, output):
    append_input_files(
        inbox,
        feed_actions=[view(1), view(2, action="View", age=None)],
        message_actions=[
            message(3, 1),
            message(4, None, source=None, arrived_at="2024-01-25 11:59"),
        ],
    )
    event_log_validation(spark, str(inbox), output)
    assert values(
        spark.read.parquet(f"{output}/quarantine/log_rows"), "user_id", "broken_rules"
    ) == [
        (2, ["missing_profile", "unknown_action"]),
        (4, ["missing_target", "unknown_source", "ahead_of_arrival"]),
    ]


@pytest.mark.parametrize(
    ("job", "folder"),
    [(feed_log_compaction, "compacted"), (feed_export_merge, "merged")],
)
def test_rejects_output_path_that_overwrites_input(spark, output, job, folder):
    data_dir = append_input_files(Path(output, folder), feed_actions=[view(1)])
    files_before = list_data_files(output)
    with pytest.raises(ValueError, match="input"):
        job(spark, f"{data_dir}/", output)
    assert list_data_files(output) == files_before


def test_user_day_merge_recovers_from_failure_and_includes_new_rows(
    spark, inbox, output
):
    data_dir = append_input_files(
        inbox, **get_rows_arrived_between("2024-01-15", "2024-01-23 00:30")
    )
    user_day_incremental_merge(spark, data_dir, output)
    append_input_files(
        inbox, **get_rows_arrived_between("2024-01-23 00:30", "2024-01-24")
    )
    with stopping_at(SwitchedTable, "record"):
        user_day_incremental_merge(spark, data_dir, output)
    append_input_files(inbox, **get_rows_arrived_between("2024-01-24", "2024-03-01"))

    assert_results_equal(
        user_day_incremental_merge(spark, data_dir, output),
        run_sql(data_dir, USER_DAY_INCREMENTAL_MERGE_SQL),
    )
    files_before = list_data_files(output)
    user_day_incremental_merge(spark, data_dir, output)
    assert list_data_files(output) == files_before


def test_profile_upsert_catches_up_after_missed_runs_and_is_idempotent(
    spark, inbox, output
):
    append_input_files(
        inbox, **get_rows_arrived_between("2023-01-01", "2024-01-03 00:30")
    )
    user_profile_upsert(spark, str(inbox), output, run_date=date(2024, 1, 3))
    data_dir = append_input_files(
        inbox, **get_rows_arrived_between("2024-01-03 00:30", "2024-03-01")
    )
    for _ in range(2):
        assert_results_equal(
            user_profile_upsert(spark, data_dir, output),
            run_sql(data_dir, USER_PROFILE_UPSERT_SQL),
        )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            user_day_incremental_merge, USER_DAY_INCREMENTAL_MERGE_SQL, id="user days"
        ),
        pytest.param(user_profile_upsert, USER_PROFILE_UPSERT_SQL, id="profiles"),
    ],
)
def test_matches_full_run_with_tied_late_and_backdated_arrivals_and_renamed_files(
    spark, tmp_path, output, job, sql
):
    inbox = tmp_path / "in put+%20"
    job(spark, append_input_files(inbox, feed_actions=[view(1)]), output)
    append_input_files(
        inbox,
        feed_actions=[view(2), like(1, "2024-01-02")],
        message_actions=[message(3, 1, "2024-01-25 11:59")],
    )
    assert_results_equal(job(spark, str(inbox), output), run_sql(str(inbox), sql))

    first_file = min(list_data_files(inbox / "feed_actions.parquet"))
    first_file.rename(first_file.with_name("part-compacted.parquet"))
    assert_results_equal(job(spark, str(inbox), output), run_sql(str(inbox), sql))


def test_upsert_does_not_rewrite_profile_files_until_compaction(
    spark, inbox, output, monkeypatch
):
    def list_current_files():
        return set(get_profile_table(spark, output).read().inputFiles())

    user_profile_upsert(
        spark,
        append_input_files(inbox, feed_actions=[view(user) for user in range(40)]),
        output,
    )
    files_before = list_current_files()
    user_profile_upsert(
        spark,
        append_input_files(inbox, feed_actions=[view(1, "2024-01-27", age=21)]),
        output,
    )
    assert (
        files_before < list_current_files()
        and len(list_current_files() - files_before) == 1
    )

    monkeypatch.setattr("appgauge.sinks.switched.MOST_APPENDS", 1)
    profiles = user_profile_upsert(
        spark,
        append_input_files(inbox, feed_actions=[view(1, "2024-01-26", age=99)]),
        output,
    )
    assert len(files_before - list_current_files()) == 1 and values(
        profiles, "age"
    ) == [(20,)] * 39 + [(21,)]
