"""Track which log files a table has ingested, so that an incremental job processes each exactly once.

Row timestamps cannot serve as a watermark: arrival times tie, one log lags the other, and files can land long after
their events. Instead, a ledger inside the table records each file's version and event dates, and Spark diffs it
against the current file listing.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.clock import DAY
from appgauge.functions.periods import day_start, shift_timestamp, utc_day
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.events import app_events
from appgauge.sources.files import (
    FILE_KEY_COLUMNS,
    FileChoice,
    FileStateStore,
    list_files,
)
from appgauge.sources.logs import LOGS
from appgauge.workspace import materialize, materialize_with_metrics, release

# A deleted file is recorded as a tombstone with a null size.
_FILE_METADATA_SCHEMA = "size bigint, modified bigint, days array<date>"
_BATCH_ID_RANGE = range(1 << 24)


@dataclass(frozen=True)
class FileBatch:
    """An incremental batch: all current `files`, the `new_files` since the previous batch, and the affected `days`.

    If files were also deleted or modified, for example by compaction, appending the new rows is not enough. `days`
    then includes the dates the old files covered, and `need_recount` marks those days for a full recompute.
    """

    data_dir: str
    number: int
    files: DataFrame
    new_files: FileChoice
    days: list[date]
    need_recount: bool

    @property
    def name(self) -> str:
        """The name under which the table records this batch."""
        return _batch_name(self.number)

    @property
    def replaces_days(self) -> bool:
        """Whether the affected days must be overwritten rather than updated incrementally."""
        return self.need_recount or self.number == 1

    @property
    def events(self) -> DataFrame:
        """The events in the new files."""
        return app_events(*map(self.new_rows, LOGS))

    @property
    def whole_days(self) -> DataFrame:
        """All events on the affected days, from both existing and new files."""
        return app_events(*map(self.rows_of_days, LOGS))

    def new_rows(self, log: str) -> DataFrame:
        """Read the rows in one log's new files."""
        return self.new_files.rows(self.data_dir, log).drop("path")

    def rows_of_days(self, log: str) -> DataFrame:
        """Read one log's rows for the affected days, scanning only the files that cover those days."""
        if self.number == 1 or not self.days:
            return self.new_rows(log)
        first, last = (day_start(F.lit(day)) for day in (self.days[0], self.days[-1]))
        in_range = (F.col("ts") >= first) & (F.col("ts") < shift_timestamp(last, DAY))
        return self._files_of_days.rows(
            self.data_dir, log, in_range & utc_day().isin(self.days)
        ).drop("path")

    @cached_property
    def _files_of_days(self) -> FileChoice:
        return FileChoice.of(
            self.files.filter(F.arrays_overlap("days", F.lit(self.days)))
        )


def pending_batches(
    data_dir: str, table: SwitchedTable, logs: Sequence[str] = LOGS
) -> Iterator[FileBatch]:
    """Yield any interrupted batch, then a new batch if files have changed since.

    A batch is written to the ledger before it is yielded, so a retry gets the same files. It is marked as applied
    when the caller requests the next one. If files were deleted or modified before the retry, the interrupted batch
    is abandoned and the next one recomputes its days.
    """
    ledger = FileStateStore(table.spark, f"{table.path}/_ledger", _FILE_METADATA_SCHEMA)
    first_pending = bisect_left(
        _BATCH_ID_RANGE,
        True,
        lo=1,
        key=lambda number: not table.has_applied(_batch_name(number)),
    )
    abandoned = []
    for number in count(first_pending):
        manifest = ledger.folder(number - 1).get_json(f"_{_batch_name(number)}.json")
        diff = _LedgerDiff(data_dir, logs, ledger, number, is_entered=bool(manifest))
        batch = diff.resume(**manifest) if manifest else diff.begin(abandoned)
        if manifest and diff.are_lost:
            abandoned.append(batch)
        elif batch:
            # Abandoned batches can be marked as applied now that a batch in the ledger covers their days.
            while abandoned:
                table.record(abandoned.pop(0).name)
            yield batch
            table.record(batch.name)
        release(*diff.stored)
        if not manifest:
            return


class _LedgerDiff:
    """A diff of the current file listing against the ledger. `is_entered` means batch `number` is already recorded."""

    def __init__(
        self,
        data_dir: str,
        logs: Sequence[str],
        ledger: FileStateStore,
        number: int,
        is_entered: bool,
    ):
        self._data_dir = data_dir
        self._logs = logs
        self._ledger = ledger
        self._number = number
        version = F.struct("size", "modified")
        is_present = F.isnotnull("path")
        step = number - 1
        is_unchanged = is_present & version.eqNullSafe(F.col("known"))
        is_new = (
            is_unchanged & (F.col("step") == step)
            if is_entered
            else is_present & ~is_unchanged
        )
        entries = ledger.through(step if is_entered else step - 1).dropna(subset="size")
        known_files = entries.select(
            *FILE_KEY_COLUMNS, version.alias("known"), "days", "step"
        )
        files, metrics = materialize_with_metrics(
            list_files(known_files.sparkSession, data_dir, logs).join(
                known_files, FILE_KEY_COLUMNS, "full"
            ),
            new=FileChoice.outline(is_new),
            lost=F.count_if(F.isnotnull("known") & ~is_unchanged),
        )
        self.stored = [files]
        self.are_lost = metrics["lost"] > 0
        self._unchanged = files.filter(is_unchanged)
        self._changed = files.filter(~is_unchanged)
        self._new = FileChoice(files.filter(is_new), *metrics["new"])

    def resume(self, days: Sequence[str], need_recount: bool) -> FileBatch:
        """Rebuild the batch from the manifest that `begin` wrote."""
        days = [date.fromisoformat(day) for day in days]
        return FileBatch(
            self._data_dir, self._number, self._unchanged, self._new, days, need_recount
        )

    def begin(self, abandoned: Sequence[FileBatch]) -> FileBatch | None:
        """Find the affected days and record a new batch in the ledger. Return None if nothing has changed."""
        need_recount = self.are_lost or bool(abandoned)
        if not self._new.count and not need_recount:
            return None
        log_dfs = (
            self._new.rows(self._data_dir, log).select("path", utc_day().alias("day"))
            for log in self._logs
        )
        file_days = (
            reduce(DataFrame.union, log_dfs)
            .distinct()
            .groupBy("path")
            .agg(F.collect_list("day").alias("days"))
        )
        changes = materialize(
            self._changed.withColumnRenamed("days", "days_before").join(
                file_days, "path", "left"
            )
        )
        self.stored.append(changes)
        affected_days = changes.select(
            F.explode(F.flatten(F.array_compact(F.array("days", "days_before"))))
        ).distinct()
        days = sorted(
            {day for (day,) in affected_days.collect()}.union(
                *(batch.days for batch in abandoned)
            )
        )

        self._ledger.record(self._number - 1, changes, is_kept=F.isnotnull("size"))
        manifest = {"days": list(map(str, days)), "need_recount": need_recount}
        self._ledger.folder(self._number - 1).put_json(
            f"_{_batch_name(self._number)}.json", manifest
        )
        files = self._unchanged.unionByName(
            changes.dropna(subset="path"), allowMissingColumns=True
        )
        return FileBatch(
            self._data_dir, self._number, files, self._new, days, need_recount
        )


def _batch_name(number: int) -> str:
    return f"delivery-{number}"
