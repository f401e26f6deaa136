"""Tests for input file tracking: state size, selective reads and handling of changed files."""

import os
import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from appgauge.plans.ingest.sql import USER_DAY_INCREMENTAL_MERGE_SQL
from appgauge.plans.ingest.user_days import user_day_incremental_merge
from appgauge.plans.schedule import scheduled_run_outbox
from appgauge.plans.sketches.reach import approx_segment_reach
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources import files, logs
from appgauge.sources.checks import validate_table_schemas
from appgauge.sources.files import FileChoice, FileStateStore, list_files
from appgauge.sources.schemas import SchemaError
from appgauge.streaming.alerts import stream_metric_alerts
from appgauge.streaming.closing import stream_closed_message_buckets
from tests.support import (
    assert_results_equal,
    at,
    list_data_files,
    append_input_files,
    message,
    run_sql,
    stopping_at,
    unreadable,
    values,
    view,
)


def compact(log_dir: Path) -> None:
    """Compact a test log's data files into a single Parquet file."""
    part_files = sorted(list_data_files(log_dir))
    pq.write_table(
        pa.concat_tables(map(pq.read_table, part_files)),
        log_dir / "part-compacted.parquet",
    )
    for part_file in part_files:
        part_file.unlink()


def test_batch_memory_and_state_size_do_not_grow_with_file_count(spark, tmp_path):
    def measure_next_batch(file_count):
        inbox = tmp_path / f"input_{file_count}"
        output = str(tmp_path / f"output_{file_count}")
        data_dir = append_input_files(inbox, message_actions=[message(1, 2)])
        (first_file,) = list_data_files(inbox / "message_actions.parquet")
        for index in range(1, file_count):
            first_file.with_name(f"part-{index:04d}.parquet").hardlink_to(first_file)
        stream_closed_message_buckets(spark, data_dir, output)
        append_input_files(inbox, message_actions=[message(1, 2, "2024-01-25 13:00")])
        tracemalloc.start()
        buckets_df = stream_closed_message_buckets(spark, data_dir, output)
        _, peak_memory = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert values(buckets_df, "hm", "messages") == [("12:00", file_count)]
        job_dir = Path(output, "closed_message_buckets")
        return (
            peak_memory,
            (job_dir / "state/1.json").stat().st_size,
            len(pq.read_table(job_dir / "ledger/1")),
        )

    (baseline_memory, *baseline_state_sizes), (peak_memory, *state_sizes) = (
        measure_next_batch(10),
        measure_next_batch(10_000),
    )
    assert (
        state_sizes == baseline_state_sizes and peak_memory < baseline_memory + 100_000
    )


def test_file_state_store_keeps_latest_entries_in_fixed_number_of_directories(
    spark, output, monkeypatch
):
    monkeypatch.setattr(files, "STEPS_PER_SNAPSHOT", 2)
    state_store = FileStateStore(spark, output, "size int")
    expected = {}
    for step, (name, size) in enumerate(
        [("a", 1), ("b", 1), ("c", 1), ("a", 2), ("b", None), ("d", 1), ("c", 2)]
    ):
        entries_df = (
            spark.range(1)
            .select(*(F.lit(value) for value in ("log", name, size)))
            .toDF("log", "name", "size")
        )
        for _ in range(1 + (step == 4)):
            state_store.record(step, entries_df, is_kept=F.isnotnull("size"))
        expected[name] = size
    del expected["b"]
    assert (
        dict(values(state_store.through(6), "name", "size")) == expected
        and len(os.listdir(output)) == 4
    )


def test_reads_only_selected_files_when_path_pattern_matches_others(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(files, "_PATH_SLOTS", 1)
    for user_id in range(3):
        append_input_files(inbox, feed_actions=[view(user_id)])
    selected_files = FileChoice.of(
        list_files(spark, str(inbox), ["feed_actions"]).filter(
            "name != '/part-0001.parquet'"
        )
    )
    assert values(selected_files.rows(str(inbox), "feed_actions"), "user_id") == [
        (0,),
        (2,),
    ]


def test_selected_file_scan_uses_predicate_pushdown_and_column_pruning(
    spark, inbox, capsys
):
    data_dir = append_input_files(inbox, feed_actions=[view(1)])
    selected_files = FileChoice.of(list_files(spark, data_dir, ["feed_actions"]))
    selected_files.rows(data_dir, "feed_actions", F.col("user_id") > 7).select(
        "action"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(user_id,7)" in plan
        and "ReadSchema: struct<user_id:bigint,action:string>" in plan
    )


def test_file_older_than_max_age_does_not_hold_back_watermark(
    spark, inbox, output, request
):
    spark.conf.set(logs.MAX_FILE_AGE_SETTING, "7")
    request.addfinalizer(lambda: spark.conf.unset(logs.MAX_FILE_AGE_SETTING))
    stream_closed_message_buckets(
        spark, append_input_files(inbox, message_actions=[message(1, 2)]), output
    )
    append_input_files(inbox, message_actions=[message(2, 1)])
    os.utime(
        max(list_data_files(inbox / "message_actions.parquet")),
        (0, time.time() - 30 * 86_400),
    )
    data_dir = append_input_files(
        inbox, message_actions=[message(1, 2, "2024-01-25 13:00")]
    )
    assert values(
        stream_closed_message_buckets(spark, data_dir, output), "hm", "messages"
    ) == [("12:00", 1)]


def test_backlog_in_one_log_holds_back_watermark_despite_new_files_in_another(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(logs, "BATCH_BYTES", 1)
    append_input_files(
        inbox,
        feed_actions=[view(1)],
        message_actions=[message(1, 2, "2024-01-25 15:00")],
    )
    append_input_files(inbox, feed_actions=[view(2)])
    for file in list_data_files(inbox / "feed_actions.parquet"):
        os.utime(file, (0, time.time() - 30 * 86_400))
    stream_metric_alerts(spark, str(inbox), output)
    assert values(
        spark.read.parquet(f"{output}/live_alerts/buckets"), "product", "views"
    ) == [("Feednews", 2)]


def test_incremental_merge_recovers_when_log_is_compacted_before_retry(
    spark, inbox, output
):
    user_day_incremental_merge(
        spark, append_input_files(inbox, feed_actions=[view(1)]), output
    )
    append_input_files(
        inbox,
        feed_actions=[view(1), view(2, "2024-01-02")],
        message_actions=[message(3, 1, "2024-01-03")],
    )
    with stopping_at(SwitchedTable, "merge_once", call=2):
        user_day_incremental_merge(spark, str(inbox), output)
    compact(inbox / "feed_actions.parquet")
    with stopping_at(SwitchedTable, "merge_once", call=2):
        user_day_incremental_merge(spark, str(inbox), output)
    merged_df = user_day_incremental_merge(spark, str(inbox), output)
    assert_results_equal(merged_df, run_sql(str(inbox), USER_DAY_INCREMENTAL_MERGE_SQL))


@pytest.mark.parametrize("job", [user_day_incremental_merge, approx_segment_reach])
def test_deleting_only_file_for_day_clears_it_without_reading_unaffected_days(
    spark, inbox, output, job
):
    append_input_files(inbox, feed_actions=[view(1, "2024-01-02")])
    unaffected_files = list_data_files(inbox)
    append_input_files(inbox, feed_actions=[view(2)])
    job(
        spark,
        append_input_files(inbox, feed_actions=[view(3), view(3, "2024-01-10")]),
        output,
    )
    max(list_data_files(inbox / "feed_actions.parquet")).unlink()
    with unreadable(unaffected_files):
        result_df = job(spark, str(inbox), output)
    assert_results_equal(result_df, job(spark, str(inbox)))


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        (
            lambda table: table.drop_columns("action"),
            "action should be string but is missing",
        ),
        (
            lambda table: table.drop_columns("arrived_at"),
            "arrived_at should be timestamp but is missing",
        ),
        (
            lambda table: table.drop_columns("age").append_column("age", [["old"]]),
            "age should be int but is string",
        ),
    ],
)
def test_schema_error_names_invalid_file_before_any_output_is_written(
    spark, tmp_path, spoil, fault
):
    inbox = tmp_path / "in put"
    for user_id in range(3):
        append_input_files(inbox, feed_actions=[view(user_id)])
    # Inject a synthetic schema error into one file.
    invalid_file = inbox / "feed_actions.parquet/part-0001.parquet"
    pq.write_table(spoil(pq.read_table(invalid_file)), invalid_file)
    with pytest.raises(SchemaError, match=f"{invalid_file}: {fault}"):
        scheduled_run_outbox(spark, str(inbox), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("job", "column"),
    [(user_day_incremental_merge, "action"), (approx_segment_reach, "os")],
)
def test_incremental_job_rejects_invalid_file_until_schema_is_fixed(
    spark, inbox, output, job, column
):
    job(spark, append_input_files(inbox, feed_actions=[view(1)]), output)
    data_dir = append_input_files(inbox, feed_actions=[view(1), view(2, os="Android")])
    # Inject a synthetic schema error into one file.
    invalid_file = inbox / "feed_actions.parquet/part-0001.parquet"
    valid_table = pq.read_table(invalid_file)
    pq.write_table(valid_table.drop_columns(column), invalid_file)
    with pytest.raises(
        Exception, match=f"{invalid_file}: {column} should be string but is missing"
    ):
        job(spark, data_dir, output)
    pq.write_table(valid_table, invalid_file)
    assert_results_equal(job(spark, data_dir, output), job(spark, data_dir))


def test_schema_validation_reads_only_footers_of_valid_files_and_accepts_extreme_values(
    spark, inbox
):
    append_input_files(inbox, feed_actions=[view(1, action=None)])
    (file,) = list_data_files(inbox / "feed_actions.parquet")
    content = file.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    # Zero out the row data so that any attempt to read it fails.
    file.write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    validate_table_schemas(
        spark,
        append_input_files(
            inbox,
            feed_actions=[
                view(2**63 - 1, at("9999-12-30"), age=2**31 - 1, os="\U0010ffff")
            ],
        ),
    )
