"""Tests that interrupted table writes lose no data and that scratch space uses shared cluster storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from appgauge.sinks.switched import SwitchedTable
from appgauge.sinks.tables import PartitionedTable
from appgauge.workspace import materialize, scratch_space, get_checkpoint_dir
from tests.support import list_data_files, stopping_at, values

SCHEMA = "shard int, key string, total bigint"
FIRST_ROWS = "(1, 'a', 1), (1, 'b', 2), (2, 'c', 3)"


@pytest.fixture
def table(spark, output):
    table = SwitchedTable(spark, output, SCHEMA, "shard")
    table.replace(rows(spark, FIRST_ROWS))
    return table


def rows(spark, values_sql):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(shard, key, total)")


def totals(stored):
    return dict(values(stored, "key", "total"))


def add_ten(stored):
    return stored.withColumn("total", stored.total + 10)


def test_create_if_absent_preserves_existing_table(spark, table, tmp_path):
    table.create_if_absent()
    assert table.read().count() == 3
    new_table = SwitchedTable(spark, str(tmp_path / "new"), table.schema, "shard")
    assert new_table.read().isEmpty()
    new_table.create_if_absent()
    assert new_table.read().isEmpty() and new_table.read().dtypes == table.read().dtypes


def test_partitioned_table_stays_plain_parquet_when_partitions_are_replaced_or_cleared(
    spark, output
):
    table = PartitionedTable(spark, output, SCHEMA, "shard")
    table.overwrite(rows(spark, f"{FIRST_ROWS}, (3, 'd', 4)"))
    table.replace(rows(spark, "(1, 'a', 7)"), [1, 3])
    with pytest.raises(ValueError, match="plain table"):
        SwitchedTable(spark, output, SCHEMA, "shard").create_if_absent()
    assert values(spark.read.parquet(output), "key", "total") == [("a", 7), ("c", 3)]


def test_upsert_writes_only_affected_partitions_once_each(spark, table):
    files_before = list_data_files(table.path)
    snapshot_df = table.read()
    table.upsert(rows(spark, "(1, 'a', 7), (3, 'd', 8)"), ["key"])
    assert values(table.read(), "key", "total") == [
        ("a", 7),
        ("b", 2),
        ("c", 3),
        ("d", 8),
    ]
    assert sorted(
        file.parent.parent.name for file in list_data_files(table.path) - files_before
    ) == ["shard=1", "shard=3"]
    assert totals(snapshot_df) == {"a": 1, "b": 2, "c": 3}


def test_interrupted_upsert_is_not_visible_and_loses_no_data(spark, table):
    with stopping_at(SwitchedTable, "_switch"):
        table.upsert(rows(spark, "(1, 'a', 7), (3, 'x', 0)"), ["key"])
    assert totals(table.read()) == {"a": 1, "b": 2, "c": 3}
    table.upsert(rows(spark, "(2, 'c', 9)"), ["key"])
    table.append(rows(spark, "(1, 'd', 4), (3, 'e', 5)"))
    assert values(table.read(), "key", "total") == [
        ("a", 1),
        ("b", 2),
        ("c", 9),
        ("d", 4),
        ("e", 5),
    ]


def test_clearing_partition_discards_uncommitted_append(spark, table):
    with stopping_at(SwitchedTable, "_switch"):
        table.append(rows(spark, "(3, 'x', 0)"))
    table.rewrite([3], lambda stored: stored.limit(0))
    table.append(rows(spark, "(3, 'e', 5)"))
    assert totals(table.read([3])) == {"e": 5}


def test_truncated_manifest_falls_back_to_previous_version(table):
    table.rewrite([1, 2], add_ten)
    manifest_path = Path(table.path, "_current/0.json")
    manifest_path.write_bytes(manifest_path.read_bytes()[:20])
    assert totals(table.read()) == {"a": 1, "b": 2, "c": 3}


@pytest.mark.parametrize(("step", "is_applied"), [("_switch", False), ("record", True)])
def test_interrupted_merge_is_applied_exactly_once(table, step, is_applied):
    with stopping_at(SwitchedTable, step):
        table.merge_once("first", [1], add_ten)
    assert table.has_applied("first") == is_applied
    for change_id in ("first", "first", "second", "first"):
        table.merge_once(change_id, [1], add_ten)
    assert values(table.read(), "key", "total") == [("a", 21), ("b", 22), ("c", 3)]


def test_partition_replacement_is_atomic_for_concurrent_sql_readers(spark, table):
    def make_version_df(version):
        return spark.range(3000).selectExpr(
            "1 AS shard", "string(id) AS key", f"{version} AS total"
        )

    def read_partition_stats():
        (row,) = spark.sql(
            "SELECT count(*), min(total), max(total) FROM switched WHERE shard = 1"
        ).collect()
        return tuple(row)

    table.replace(make_version_df(0))
    table.register("switched")
    with ThreadPoolExecutor(1) as pool:
        for version in (1, 2, 3):
            write_future, observed_stats = (
                pool.submit(table.replace, make_version_df(version)),
                set(),
            )
            while not write_future.done():
                observed_stats.add(read_partition_stats())
            write_future.result()
            assert (
                observed_stats
                <= {(3000, version - 1, version - 1), (3000, version, version)}
                and read_partition_stats()[1] == version
            )


def test_catalog_resyncs_after_interrupted_write_and_rejects_duplicate_table_name(
    spark, table, tmp_path
):
    table.register("lagging")
    with stopping_at(SwitchedTable, "_announce", call=2):
        table.rewrite([1], add_ten)
    assert totals(spark.table("lagging")) == {"a": 1, "b": 2, "c": 3}
    table.rewrite([2], lambda stored: stored.limit(0))
    assert totals(spark.table("lagging")) == totals(table.read()) == {"a": 11, "b": 12}
    with pytest.raises(ValueError, match="already has a table"):
        SwitchedTable(spark, str(tmp_path / "other"), SCHEMA, "shard").register(
            "lagging"
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_space_cleans_up_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == materialize(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
