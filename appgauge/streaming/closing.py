"""Streaming aggregation into time buckets that are closed exactly once.

The stream's watermark is its maximum `arrived_at`. A bucket closes when the watermark reaches its end plus a grace
period. Rows that arrive from then on, or whose file lands only after their bucket closed, go to a late-rows table.

A backlog is read in batches of bounded size, in which one log or file may run ahead of another. The watermark is
therefore capped at the earliest arrival in the pending files, so batch boundaries do not affect the results.

When the logs are delivered independently, `max_lag` holds the watermark at the slowest log, but never more than
`max_lag` behind the fastest. A log within that lag loses no rows, and an idle log delays buckets by that much.
The lag is rounded up to whole buckets.

Processed and pending files are tracked in a file state table, so a batch's progress record is only a few numbers.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL
from appgauge.folders import Folder
from appgauge.functions.counts import indicator, sums
from appgauge.functions.periods import (
    bucket_start,
    shift_timestamp,
    slot_number,
    slot_start,
    utc_day,
)
from appgauge.plans.alerts.metrics import BUCKET_COUNTS, select_message_buckets
from appgauge.sources.events import FEED, MESSENGER, PRODUCTS, is_like, is_view
from appgauge.sources.files import (
    FILE_KEY_COLUMNS,
    FileChoice,
    FileStateStore,
    file_metadata_columns,
    relative_file_path,
    list_files,
)
from appgauge.sources.logs import LOGS, get_max_file_age, stream_table
from appgauge.streaming.journal import BatchPartitionedTable
from appgauge.streaming.runner import for_each_batch
from appgauge.workspace import materialize, materialize_with_metrics, resolve_output_dir

GRACE = timedelta(minutes=10)
NO_LAG = timedelta(0)

_COUNTS_SCHEMA = "events bigint, views bigint, likes bigint, messages bigint"
BUCKETS_SCHEMA = (
    f"product string, period timestamp, active_users bigint, {_COUNTS_SCHEMA}, day date"
)
_OPEN_BUCKET_USERS_SCHEMA = (
    f"product string, period timestamp, user_id bigint, {_COUNTS_SCHEMA}"
)
# `first_arrival` is null for a file with no pending rows.
_FILE_STATE_SCHEMA = "modified bigint, first_arrival bigint"
_LOG_BY_PRODUCT = dict(zip(PRODUCTS, LOGS))
# The index of a bucket roughly 250,000 years ago.
_MIN_BUCKET_SENTINEL = -(1 << 33)


@dataclass(frozen=True)
class ClosedBucketBatch:
    """The buckets closed by one batch, from `start` up to `end`. `buckets` contains only the non-empty ones.

    Batches that close buckets are numbered from 0, and each can pass a small state table to the next.
    """

    buckets: DataFrame
    batch_id: int
    start: Column
    end: Column
    number: int
    state_dir: str

    def carried(self, schema: str) -> DataFrame:
        """Load the state saved by the previous batch that closed buckets."""
        spark = self.buckets.sparkSession
        if not self.number:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            f"{self.state_dir}/carried_{(self.number - 1) % 2}"
        )

    def carry(self, state: DataFrame) -> None:
        """Save state for the next batch that closes buckets. The previous state is preserved in case of a replay."""
        state.write.parquet(f"{self.state_dir}/carried_{self.number % 2}", "overwrite")


@dataclass(frozen=True)
class _StreamProgress:
    """Stream progress after a batch. A time is stored as the index of the first bucket still open at that time.

    `last_arrivals` maps each product to the latest arrival time read. `newest_files` maps each log to the modification
    time of the newest file read, in milliseconds. `closings` counts the batches that have closed buckets.
    """

    batch_id: int = -1
    last_arrivals: dict[str, int] = field(default_factory=dict)
    first_open: int = _MIN_BUCKET_SENTINEL
    newest_files: dict[str, int] = field(default_factory=dict)
    closings: int = 0


def close_buckets(
    spark: SparkSession,
    data_dir: str,
    job_dir: str,
    products: Sequence[str],
    grace: timedelta,
    every: str | None,
    on_close: Callable[[ClosedBucketBatch], None] | None = None,
    max_lag: timedelta = NO_LAG,
) -> DataFrame:
    """Stream the products' logs and return their closed buckets. `on_close` must be idempotent.

    Writes the `buckets` and `late_rows` tables under `job_dir`. State consists of the file state table and the per-user
    counts of open buckets. Batches alternate between two locations, so a replay finds the previous counts intact.
    """
    if max_lag < NO_LAG:
        raise ValueError("The lag must not be negative.")
    log_streams = (
        stream_table(spark, data_dir, _LOG_BY_PRODUCT[product]).withColumns(
            {
                "product": F.lit(product),
                "log": F.lit(_LOG_BY_PRODUCT[product]),
                **file_metadata_columns(),
            }
        )
        for product in products
    )
    stream = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), log_streams
    )
    buckets = BatchPartitionedTable(spark, f"{job_dir}/buckets", BUCKETS_SCHEMA)
    state_folder = Folder(spark, f"{job_dir}/state")
    late_rows = BatchPartitionedTable(
        spark, f"{job_dir}/late_rows", f"{stream.schema.toNullable().toDDL()}, day date"
    )
    file_state = FileStateStore(spark, f"{job_dir}/ledger", _FILE_STATE_SCHEMA)
    first_open_at_arrival = slot_number(
        shift_timestamp("arrived_at", -grace), BUCKET_INTERVAL
    )
    view_condition, like_condition = (
        (is_view(), is_like()) if FEED in products else (F.lit(False), F.lit(False))
    )
    count_conditions = {
        "events": F.lit(True),
        "views": view_condition,
        "likes": like_condition,
        "messages": F.col("product") == MESSENGER,
    }
    indicator_columns = [
        indicator(condition).alias(name) for name, condition in count_conditions.items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current_slot = batch_id % 2
        previous_slot = (batch_id - 1) % 2
        previous = (
            _StreamProgress(**state_folder.get_json(f"{previous_slot}.json"))
            if batch_id
            else _StreamProgress()
        )
        is_late = slot_number("ts", BUCKET_INTERVAL) < F.greatest(
            first_open_at_arrival, F.lit(previous.first_open)
        )
        current = _StreamProgress(**state_folder.get_json(f"{current_slot}.json") or {})
        if current.batch_id != batch_id:
            current = _advance_progress(
                previous,
                batch,
                file_state,
                data_dir,
                products,
                first_open_at_arrival,
                max_lag,
            )
            state_folder.put_json(f"{current_slot}.json", asdict(current))
        late_rows.add(
            batch.filter(is_late).withColumn("day", utc_day("arrived_at")),
            batch_id,
            regroup=False,
        )

        user_counts = batch.filter(~is_late).select(
            "product", bucket_start().alias("period"), "user_id", *indicator_columns
        )
        if batch_id:
            user_counts = user_counts.unionByName(
                spark.read.schema(_OPEN_BUCKET_USERS_SCHEMA).parquet(
                    f"{state_folder.path}/open_{previous_slot}"
                )
            )
        user_counts = materialize(
            user_counts.groupBy("product", "period", "user_id").agg(
                *sums(*BUCKET_COUNTS)
            )
        )
        start, end = (
            slot_start(F.lit(progress.first_open), BUCKET_INTERVAL)
            for progress in (previous, current)
        )
        user_counts.filter(F.col("period") >= end).write.parquet(
            f"{state_folder.path}/open_{current_slot}", "overwrite"
        )
        if current.first_open > previous.first_open:
            closed_groups = user_counts.filter(F.col("period") < end).groupBy(
                "product", "period", utc_day("period").alias("day")
            )
            write_metrics = buckets.add(
                closed_groups.agg(
                    F.count("*").alias("active_users"), *sums(*BUCKET_COUNTS)
                ),
                batch_id,
            )
            if on_close:
                closed_buckets = buckets.read_batch(batch_id, write_metrics["days"])
                on_close(
                    ClosedBucketBatch(
                        closed_buckets,
                        batch_id,
                        start,
                        end,
                        previous.closings,
                        state_folder.path,
                    )
                )

    for_each_batch(stream, job_dir, process_batch, every)
    return buckets.read()


def stream_closed_message_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace: timedelta = GRACE,
    every: str | None = None,
) -> DataFrame:
    """Write each 15-minute messenger bucket exactly once, after it closes, and route late rows to a separate table."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/closed_message_buckets"
    return select_message_buckets(
        close_buckets(spark, data_dir, job_dir, [MESSENGER], grace, every)
    )


def _advance_progress(
    previous: _StreamProgress,
    batch: DataFrame,
    file_state: FileStateStore,
    data_dir: str,
    products: Sequence[str],
    first_open_at_arrival: Column,
    max_lag: timedelta,
) -> _StreamProgress:
    """Advance the watermark for a batch and record its files in `file_state`. Each pending file is scanned only once."""
    batch_id = previous.batch_id + 1
    logs = [_LOG_BY_PRODUCT[product] for product in products]
    max_exprs = {
        product: _max_for_log(_LOG_BY_PRODUCT[product], "last") for product in products
    }
    max_exprs |= {log: _max_for_log(log, "modified") for log in logs}
    batch_files = batch.groupBy("log", "path", "modified").agg(
        F.max(first_open_at_arrival).alias("last")
    )
    batch_files, batch_metrics = materialize_with_metrics(
        batch_files.withColumn("name", relative_file_path(F.col("log"), "path")),
        **max_exprs,
    )
    last_arrivals = {
        name: _null_safe_max(
            previous.last_arrivals.get(name, _MIN_BUCKET_SENTINEL), batch_metrics[name]
        )
        for name in products
    }
    newest_files = {
        log: _null_safe_max(previous.newest_files.get(log, 0), batch_metrics[log])
        for log in logs
    }

    latest_modified = F.coalesce(
        *(
            F.when(F.col("log") == log, modified)
            for log, modified in newest_files.items()
        )
    )
    is_recent = F.col("modified") >= latest_modified - get_max_file_age(
        batch.sparkSession
    ) // timedelta(milliseconds=1)
    candidate_files = (
        list_files(batch.sparkSession, data_dir, logs)
        .filter(is_recent)
        .join(batch_files, FILE_KEY_COLUMNS, "left_anti")
    )
    tracked_files = file_state.through(batch_id - 1).drop("modified")
    is_untracked = F.isnull("step")
    pending_files, pending_metrics = materialize_with_metrics(
        candidate_files.join(tracked_files, FILE_KEY_COLUMNS, "left").filter(
            is_untracked | F.isnotnull("first_arrival")
        ),
        unknown=FileChoice.outline(is_untracked),
        first=F.min("first_arrival"),
    )
    entries, first_arrivals = batch_files.select(
        *FILE_KEY_COLUMNS, "modified", F.lit(None).alias("first_arrival")
    ), [pending_metrics["first"]]
    if (
        untracked := FileChoice(
            pending_files.filter(is_untracked), *pending_metrics["unknown"]
        )
    ).count:
        rows = reduce(
            DataFrame.union,
            (
                untracked.rows(data_dir, log).select("path", "arrived_at")
                for log in logs
            ),
        )
        first_arrival_by_file = rows.groupBy("path").agg(
            F.min(first_open_at_arrival).alias("first_arrival")
        )
        scanned_files = (
            untracked.files.drop("first_arrival")
            .join(first_arrival_by_file, "path", "left")
            .select(*entries.columns)
        )
        scanned_files, pending_metrics = materialize_with_metrics(
            scanned_files, first=F.min("first_arrival")
        )
        entries, first_arrivals = entries.union(scanned_files), [
            *first_arrivals,
            pending_metrics["first"],
        ]
    file_state.record(batch_id, entries, is_kept=is_recent)

    watermark = max(
        min(last_arrivals.values()),
        max(last_arrivals.values()) - math.ceil(max_lag / BUCKET_INTERVAL),
    )
    first_open = max(
        previous.first_open,
        min(bucket for bucket in (watermark, *first_arrivals) if bucket is not None),
    )
    closings = previous.closings + (first_open > previous.first_open)
    return _StreamProgress(batch_id, last_arrivals, first_open, newest_files, closings)


def _max_for_log(log: str, column: str) -> Column:
    return F.max(F.when(F.col("log") == log, F.col(column)))


def _null_safe_max(current: int, observed: int | None) -> int:
    return current if observed is None else max(current, observed)
