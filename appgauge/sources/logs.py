"""Readers for the input tables, each stored under `data_dir` as a Parquet file or directory `<table>.parquet`.

Batch jobs also accept `catalog:<database>` as `data_dir`, and then read the tables from Spark's catalog.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, as_utc, start_of_day
from appgauge.folders import Folder
from appgauge.sources.guards import read_with_column_checks
from appgauge.sources.schemas import TABLE_SCHEMAS

LOGS = ("feed_actions", "message_actions")
# Streams process a backlog in micro-batches of this size, so that an interruption does not lose all progress.
BATCH_BYTES = 256 << 30
MAX_FILE_AGE_SETTING = "spark.appgauge.streams.oldestFileDays"
_DAYS_IN_A_MILLENNIUM = 365_000


def input_database(data_dir: str) -> str | None:
    """Return the database of a `catalog:<database>` input, or None if the input is a directory."""
    scheme, _, database = str(data_dir).partition(":")
    return database if scheme == "catalog" else None


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    if input_database(data_dir):
        raise ValueError(
            "This job works on the files of the logs, so its input must be a folder."
        )
    return f"{data_dir}/{table}.parquet"


def rewrite_output_path(
    spark: SparkSession, data_dir: str, new_dir: str, table: str
) -> str:
    """Return the output path for a rewritten input table. Raise `ValueError` if it would overwrite the source."""
    source, target = (
        Folder(spark, table_path(folder, table)) for folder in (data_dir, new_dir)
    )
    if source.uri() == target.uri():
        raise ValueError(
            f"{target.path} is this job's input. Choose another output folder."
        )
    return target.path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the catalog, or from Parquet with its declared schema."""
    if database := input_database(data_dir):
        return spark.table(f"{database}.{table}")
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log: one row per view or like."""
    return read_table(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log: one row per message, with the sender's attributes."""
    return read_table(spark, data_dir, "message_actions")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def get_max_file_age(spark: SparkSession) -> timedelta:
    """Return `maxFileAge`: streams neither track nor ingest files modified this long before the newest file read.

    It is effectively unlimited unless set on the session, because moved or restored files keep their modification time.
    """
    return DAY * int(
        spark.conf.get(MAX_FILE_AGE_SETTING, None) or _DAYS_IN_A_MILLENNIUM
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream. The query fails if it uses a column missing from a file."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=f"{get_max_file_age(spark).days}d"
    )
    path = table_path(data_dir, table)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    source_path = (
        path if Folder(spark, path).exists() else f"{data_dir}/{{{table}.parquet}}"
    )
    return read_with_column_checks(
        TABLE_SCHEMAS[table], lambda schema: reader.schema(schema).parquet(source_path)
    )


def stream_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log as streams."""
    feed, messages = (stream_table(spark, data_dir, log) for log in LOGS)
    return feed, messages


def filter_time_range(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to `start <= ts < end`, pruning partitions if the log is partitioned by `event_date`."""
    start, end = as_utc(start), as_utc(end)
    if "event_date" in log.columns:
        log = log.filter(
            F.col("event_date").between(
                start.date(), (end - datetime.resolution).date()
            )
        )
    return log.filter((F.col("ts") >= start) & (F.col("ts") < end))


def filter_date_range(log: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to the UTC days from `first` through `last`, inclusive."""
    return filter_time_range(log, start_of_day(first), start_of_day(last + DAY))


def days_before(log: DataFrame, run_date: date, days: int = 1) -> DataFrame:
    """Filter to the last `days` complete UTC days before the run date."""
    return filter_date_range(log, run_date - days * DAY, run_date - DAY)
