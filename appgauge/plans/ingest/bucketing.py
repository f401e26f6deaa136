"""Load both logs into catalog tables bucketed by user, so downstream user-day jobs avoid shuffling events."""

import hashlib
import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.folders import Folder
from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day
from appgauge.operators.skew import broadcast_if_count_small, broadcast_if_small
from appgauge.session import side_by_side
from appgauge.sinks.catalog import register_table
from appgauge.sources.by_user import (
    BUCKETED_TABLES,
    HEAVY_USER_TABLES,
    USER_COLUMN,
    read_user_logs,
)
from appgauge.sources.events import message_sides
from appgauge.sources.logs import filter_date_range, input_database, read_logs
from appgauge.sources.schemas import ATTRIBUTES_SCHEMA, ATTRIBUTES
from appgauge.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    release,
)

LEAST_BUCKETS, ROWS_PER_BUCKET = 8, 5_000_000
ROWS_PER_WRITER = 1_000_000
# A user is heavy (a skewed key) on a day when their row count exceeds the average bucket size divided by this value.
MAX_USER_SHARE_DIVISOR = 8

_USER_DAY_KEY = ["event_date", "user_id"]
_SCHEMAS = [
    f"ts timestamp, {USER_COLUMN} bigint, {log_columns}, {ATTRIBUTES_SCHEMA}, arrived_at timestamp, event_date date"
    for log_columns in (
        "post_id bigint, action string",
        "peer_id bigint, messages_sent int, messages_received int",
    )
]
_COMMON_SELECT = f"{', '.join(ATTRIBUTES)}, arrived_at, event_date FROM {{}}"
_VIEWS = {
    "feed_actions": f"ts, {USER_COLUMN} AS user_id, post_id, action, {_COMMON_SELECT}",
    "message_actions": f"ts, {USER_COLUMN} AS user_id, peer_id AS receiver_id, {_COMMON_SELECT} WHERE messages_sent = 1",
}


def log_bucketing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    day: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load both logs, or a single `day` of them, into a database that jobs can read as `catalog:<database>`.

    Views expose the logs under their usual names. Returns daily counts of stored rows and heavy users; there are
    fewer than `MAX_USER_SHARE_DIVISOR` heavy users per bucket. The first load fixes the number of `buckets`, derived
    by default from its busiest day. The default database name is derived from the output path. Wait for a load to
    complete before reading the days it writes.
    """
    folder = Folder(spark, f"{resolve_output_dir(spark, output_dir)}/logs_by_user")
    database = (
        database or f"logs_{hashlib.sha256(folder.uri().encode()).hexdigest()[:12]}"
    )
    if (input_database(data_dir) or "").lower() == database.lower():
        raise ValueError(f"{database} is this job's input. Choose another database.")
    logs = (
        filter_date_range(log, day, day) if day else log
        for log in read_logs(spark, data_dir)
    )
    feed, messages = (log.withColumn("event_date", utc_day()) for log in logs)
    sources = feed, message_sides(messages)

    heavy_users, buckets, num_writers = _plan_bucketing(
        *sources, folder.get_json("_buckets.json") or buckets
    )
    _register_tables(spark, database, folder, buckets)
    # Write one file per day and bucket. Round-robin assignment balances the tasks, which hash partitioning would not.
    file_index = F.unix_date("event_date").cast("long") * buckets + F.pmod(
        F.hash("user_id"), F.lit(buckets)
    )
    partition_id = F.pmod(file_index, F.lit(num_writers)).cast("int")
    inserts = []
    for df, bucketed_table, heavy_user_table in zip(
        sources, BUCKETED_TABLES, HEAVY_USER_TABLES
    ):
        regular_rows = df.join(heavy_users, _USER_DAY_KEY, "left_anti").repartitionById(
            num_writers, partition_id
        )
        heavy_user_rows = df.join(heavy_users, _USER_DAY_KEY, "left_semi").hint(
            "rebalance", "event_date"
        )
        inserts += [
            partial(
                _insert_overwrite, regular_rows, f"{database}.{bucketed_table}", day
            )
        ]
        inserts += [
            partial(
                _insert_overwrite,
                heavy_user_rows,
                f"{database}.{heavy_user_table}",
                day,
            )
        ]
    side_by_side(spark, inserts)
    return _daily_counts(spark, database, day)


def _plan_bucketing(
    feed: DataFrame, sides: DataFrame, buckets: int | None
) -> tuple[DataFrame, int, int]:
    """Return the skewed user-days to exclude from bucketing, the bucket count and the write task count."""
    user_counts = materialize(
        feed.select(*_USER_DAY_KEY)
        .union(sides.select(*_USER_DAY_KEY))
        .groupBy(*_USER_DAY_KEY)
        .count()
    )
    daily_totals = user_counts.groupBy("event_date").agg(F.sum("count").alias("rows"))
    daily_totals, metrics = materialize_with_metrics(
        daily_totals, days=F.count("*"), busiest=F.max("rows"), total=F.sum("rows")
    )
    buckets = buckets or max(
        math.ceil((metrics["busiest"] or 0) / ROWS_PER_BUCKET), LEAST_BUCKETS
    )
    num_writers = max(
        min(
            math.ceil((metrics["total"] or 0) / ROWS_PER_WRITER),
            metrics["days"] * buckets,
        ),
        buckets,
    )
    counts_with_totals = user_counts.join(
        broadcast_if_count_small(daily_totals, metrics["days"]), "event_date"
    )
    is_heavy = F.col("count") * buckets * MAX_USER_SHARE_DIVISOR > F.col("rows")
    heavy_users = broadcast_if_small(
        counts_with_totals.filter(is_heavy).select(*_USER_DAY_KEY)
    )
    release(user_counts, daily_totals)
    return heavy_users, buckets, num_writers


def _register_tables(
    spark: SparkSession, database: str, folder: Folder, buckets: int
) -> None:
    """Register the four tables, recover any existing partitions, and create the two views that union them."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
        {"path": folder.uri()},
    )
    folder.put_json("_buckets.json", buckets)
    partitioning = (
        "OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (event_date)"
    )
    layouts = {
        BUCKETED_TABLES: f"{partitioning} CLUSTERED BY ({USER_COLUMN}) INTO {buckets} BUCKETS",
        HEAVY_USER_TABLES: partitioning,
    }
    for table_names, layout in layouts.items():
        for name, schema in zip(table_names, _SCHEMAS):
            if register_table(
                spark, f"{database}.{name}", f"{folder.path}/{name}", schema, layout
            ) and folder.has(name):
                spark.catalog.recoverPartitions(f"{database}.{name}")
    for (view, query), *table_names in zip(
        _VIEWS.items(), BUCKETED_TABLES, HEAVY_USER_TABLES
    ):
        union_query = " UNION ALL ".join(
            "SELECT " + query.format(f"{database}.{name}") for name in table_names
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{view} AS {union_query}")


def _insert_overwrite(rows: DataFrame, table: str, day: date | None) -> None:
    """Overwrite the whole table, or the partition for `day`, even if `rows` is empty."""
    spark = rows.sparkSession
    partition_spec = f"PARTITION (event_date = '{day}')" if day else ""
    columns = [
        name for name in spark.table(table).columns if not day or name != "event_date"
    ]
    rows = rows.withColumnRenamed("user_id", USER_COLUMN).select(*columns)
    spark.sql(
        f"INSERT OVERWRITE {table} {partition_spec} SELECT * FROM {{rows}}", rows=rows
    )


def _daily_counts(spark: SparkSession, database: str, day: date | None) -> DataFrame:
    def union_with_counters(feed: DataFrame, sides: DataFrame) -> DataFrame:
        return feed.withColumn("feed_rows", F.lit(1)).unionByName(
            sides, allowMissingColumns=True
        )

    count_columns = ["feed_rows", "messages_sent", "messages_received"]
    bucketed, heavy_users = (
        union_with_counters(logs.feed, logs.sides)
        for logs in read_user_logs(spark, f"catalog:{database}")
    )
    heavy_users = heavy_users.groupBy(*_USER_DAY_KEY).agg(
        *sums(*count_columns), F.count("*").alias("heavy_rows")
    )
    combined = bucketed.select("event_date", *count_columns).unionByName(
        heavy_users, allowMissingColumns=True
    )
    daily_counts = combined.groupBy("event_date").agg(
        *sums(*count_columns, "heavy_rows"), F.count("user_id").alias("heavy_users")
    )
    return (
        daily_counts.filter(F.col("event_date") == day) if day else daily_counts
    ).fillna(0)
