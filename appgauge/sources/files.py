"""Log file listings as DataFrames, so that jobs can compare and select files without collecting them to the driver.

Spark's readers still list a log's directory to plan a scan. This module keeps no extra copy of that list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.folders import Folder
from appgauge.functions.counts import alias_columns
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import broadcast_if_count_small
from appgauge.sources.guards import read_with_column_checks
from appgauge.sources.logs import table_path
from appgauge.sources.schemas import TABLE_SCHEMAS

FILE_KEY_COLUMNS = ["log", "name"]
STEPS_PER_SNAPSHOT = 16
_PATH_SLOTS = 4096


def relative_file_path(log: Column, path: Column | str) -> Column:
    """Return a file's path relative to its log directory, or an empty string if the log is a single file."""
    return F.regexp_replace(
        path,
        F.format_string(r"^.*/%1$s\.parquet(?=/)|^.*/%1$s\.parquet$", log),
        F.lit(""),
    )


def file_metadata_columns() -> dict[str, Column]:
    """Return columns for the source file's `path`, `size` and `modified` time in epoch milliseconds."""
    modified = F.unix_millis("_metadata.file_modification_time")
    return {
        "path": F.col("_metadata.file_path"),
        "size": F.col("_metadata.file_size"),
        "modified": modified,
    }


def list_files(spark: SparkSession, data_dir: str, logs: Sequence[str]) -> DataFrame:
    """List the `log`, `name` and `file_metadata_columns` of every file in these logs, without opening any."""

    def list_log_files(log: str) -> DataFrame:
        files = spark.read.load(table_path(data_dir, log), "binaryFile")
        return files.select(
            F.lit(log).alias("log"), *alias_columns(file_metadata_columns())
        )

    return reduce(DataFrame.union, map(list_log_files, logs)).withColumn(
        "name", relative_file_path(F.col("log"), "path")
    )


@dataclass(frozen=True)
class FileChoice:
    """A subset of a materialized file listing, with bounded-size statistics that let a scan prune nearly all other files.

    The statistics are the range of the files' modification times and the hash buckets of their paths.
    """

    files: DataFrame
    count: int
    earliest: int | None
    latest: int | None
    slots: Sequence[int]

    @staticmethod
    def outline(is_selected: Column) -> Column:
        """Build an aggregate over a file listing that computes `count`, `earliest`, `latest` and `slots`."""
        modified = F.when(is_selected, F.col("modified"))
        bucket = F.when(is_selected, _path_hash_bucket("path"))
        stats = {
            "earliest": F.min(modified),
            "latest": F.max(modified),
            "slots": F.collect_set(bucket),
        }
        return F.struct(F.count_if(is_selected).alias("files"), *alias_columns(stats))

    @classmethod
    def of(cls, files: DataFrame) -> "FileChoice":
        """Select every file in the given listing."""
        return cls(files, *files.agg(cls.outline(F.lit(True))).first()[0])

    def rows(
        self, data_dir: str, log: str, predicate: Column | bool = True
    ) -> DataFrame:
        """Read one log's rows from exactly the selected files, each with its source file's `path`.

        `predicate` is pushed down to the scan. Using a column missing from a file raises an error naming that file.
        """

        def read_pruned(schema: StructType) -> DataFrame:
            df = self.files.sparkSession.read.schema(schema).parquet(
                table_path(data_dir, log)
            )
            df = df.withColumns(file_metadata_columns()).filter(F.lit(predicate))
            if not self.count:
                return df.limit(0)
            buckets = F.split(F.lit(" ".join(map(str, self.slots))), " ").cast(
                "array<int>"
            )
            in_range = F.col("modified").between(self.earliest, self.latest)
            return df.filter(
                in_range & F.array_contains(buckets, _path_hash_bucket("path"))
            )

        paths = broadcast_if_count_small(self.files.select("path"), self.count)
        return (
            read_with_column_checks(TABLE_SCHEMAS[log], read_pruned)
            .drop("size", "modified")
            .join(paths, "path", "left_semi")
        )


class FileStateStore:
    """A job's per-file state: the most recently recorded values of the columns declared in `facts`.

    Each step writes a delta to one of a fixed ring of directories. Every `STEPS_PER_SNAPSHOT`-th step compacts earlier
    entries into a snapshot, so a read scans a bounded number of directories. A retried step overwrites its own output.
    """

    def __init__(self, spark: SparkSession, path: str, facts: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(
            f"log string, name string, {facts}, step bigint"
        )

    def folder(self, step: int) -> Folder:
        """Return the directory that stores a step's entries."""
        return Folder(self._spark, f"{self._path}/{step % (2 * STEPS_PER_SNAPSHOT)}")

    def through(self, step: int) -> DataFrame:
        """Return each file's latest entry up to and including this step, with the `step` that wrote it."""
        if step < 0:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = (
            self.folder(i).path
            for i in range(step - step % STEPS_PER_SNAPSHOT, step + 1)
        )
        return _get_latest_entries(
            self._spark.read.schema(self._schema).parquet(*paths)
        )

    def record(self, step: int, entries: DataFrame, is_kept: Column) -> None:
        """Write a step's entries. A snapshot drops earlier entries that do not satisfy `is_kept`."""
        entries = entries.withColumn("step", F.lit(step)).to(self._schema)
        if step and step % STEPS_PER_SNAPSHOT == 0:
            entries = _get_latest_entries(
                self.through(step - 1).filter(is_kept).union(entries)
            )
        entries.hint("rebalance").write.parquet(self.folder(step).path, "overwrite")


def _path_hash_bucket(path: str) -> Column:
    return F.pmod(F.hash(path), F.lit(_PATH_SLOTS))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return first_per_group(entries, FILE_KEY_COLUMNS, [F.desc("step")])
