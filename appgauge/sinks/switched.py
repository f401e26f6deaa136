"""Tables with blue-green partition swaps, so that readers never see a partially replaced partition.

Each partition has two directories, or sides. An update reads the active side and writes the idle one, so it needs no
backup, and a failure before the swap leaves the table unchanged. The previous side stays readable until the
partition's next update, which lets in-flight queries finish.

SQL readers use the catalog, where each partition is swapped with `SET LOCATION`. Because the catalog may not outlive
the session, the active sides are also recorded in a manifest in the table directory. Jobs read that manifest.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from appgauge.folders import Folder
from appgauge.sinks.catalog import register_table
from appgauge.sinks.tables import Table
from appgauge.workspace import materialize_with_metrics, release

MOST_APPENDS = 24

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Manifest:
    """The active side of each partition as of version `number`, and the id of the `change` that it applied.

    `name` is the table's catalog name, and `unannounced` lists the partitions not yet synced to the catalog.
    """

    number: int = 0
    sides: dict[str, int] = field(default_factory=dict)
    change: str | None = None
    name: str | None = None
    unannounced: list[str] = field(default_factory=list)


class SwitchedTable(Table):
    """A table that is safe to read during updates. All partitions of a swap become visible to `read` atomically."""

    def create_if_absent(self) -> None:
        """Create an empty table if none exists."""
        if not (manifest := self._note()).number:
            self._put(manifest)

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog. Later updates by any job also sync their partitions there."""
        is_new = register_table(
            self.spark,
            name,
            self.path,
            self.schema,
            f"PARTITIONED BY ({self.partition_by})",
        )
        manifest = self._note()
        if is_new or name != manifest.name:
            manifest = self._put(
                replace(manifest, name=name, unannounced=list(manifest.sides))
            )
        self._announce(manifest)

    def locations(self, partitions: Iterable | None = None) -> dict[str, str]:
        """Map each stored partition value, as a string, to its active directory. Limited to `partitions` if given."""
        sides = self._note().sides
        values = sides if partitions is None else map(str, partitions)
        return {
            value: self._side(value, sides[value]) for value in values if value in sides
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition reads as empty."""
        return self._read(
            f"{self.path}/_sides", list(self.locations(partitions).values())
        )

    def days(self) -> list[date]:
        """List the partition dates of a date-partitioned table."""
        return sorted(map(date.fromisoformat, self._note().sides))

    def append(self, rows: DataFrame) -> None:
        """Append files to the active sides. Unlike other updates, this is not atomic, and a retry adds duplicates."""
        manifest = self._settled()
        written = self._write(rows, manifest, is_idle=False)
        if new_partitions := written - manifest.sides.keys():
            self._switch(manifest, dict.fromkeys(new_partitions, 0))

    def replace(
        self, rows: DataFrame, partitions: Iterable = (), change: str | None = None
    ) -> None:
        """Replace every partition present in `rows`. Listed `partitions` that receive no rows are truncated."""
        manifest = self._settled()
        written = self._write(rows, manifest, is_idle=True)
        # An interrupted append may have left rows in a partition that is not in the manifest yet.
        unwritten = set(map(str, partitions)) - written
        to_truncate = {
            value
            for value in unwritten
            if self._folder.has(f"_sides/{self.partition_by}={value}")
        }
        for value in to_truncate:
            self._write_empty(self._side(value, 1 - manifest.sides.get(value, 0)))
        self._switch(
            manifest,
            {
                value: 1 - manifest.sides.get(value, 0)
                for value in written | to_truncate
            },
            change,
        )

    def rewrite(self, partitions: Sequence, change: Transform) -> None:
        """Replace the given partitions with the result of applying `change` to their existing rows."""
        if partitions:
            self.replace(change(self.read(partitions)), partitions)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must not be null."""
        rows, metrics = materialize_with_metrics(
            rows.to(self._columns), partitions=F.collect_set(self.partition_by)
        )
        self.rewrite(
            metrics["partitions"],
            lambda target: target.join(rows, list(key), "left_anti").unionByName(rows),
        )
        release(rows)

    def compact(self, partitions: Iterable, merge_changes: Transform) -> None:
        """Compact a changelog table by rewriting the partitions that have more than `MOST_APPENDS` appends."""

        def count_appends(path: str) -> int:
            # Spark's part file names contain a per-write id after the task number.
            return len(
                {
                    name.split("-")[2]
                    for name in Folder(self.spark, path).names()
                    if name.startswith("part-")
                }
            )

        to_compact = [
            value
            for value, path in self.locations(partitions).items()
            if count_appends(path) > MOST_APPENDS
        ]
        self.rewrite(to_compact, merge_changes)

    def merge_once(self, change: str, partitions: Sequence, merge: Transform) -> None:
        """Like `rewrite`, but with `change` as an idempotency key that is committed atomically with the swap."""
        if not self.has_applied(change):
            self.replace(merge(self.read(partitions)), partitions, change)
            self.record(change)

    def forget_once(self, change: str, partitions: Sequence) -> None:
        """Purge superseded rows from the idle sides of existing partitions, with `change` as an idempotency key."""
        if not self.has_applied(change):
            manifest = self._settled()
            # Dynamic overwrite replaces only the directories that receive rows, so write a null row to each idle side.
            values = F.lit(list(map(str, partitions))).cast(
                ArrayType(self._columns[self.partition_by].dataType)
            )
            placeholders = self.spark.range(1, numPartitions=1).select(
                F.explode(values).alias(self.partition_by)
            )
            self._write(
                placeholders.unionByName(self._no_rows(), allowMissingColumns=True),
                manifest,
                is_idle=True,
            )
            self._switch(manifest, {}, change)
            self.record(change)

    def record(self, change: str) -> None:
        """Mark the given change id as applied."""
        self._folder.mark(f"_applied/{change}")

    def has_applied(self, change: str) -> bool:
        """Return whether the given change id has been applied."""
        return self._folder.has(f"_applied/{change}") or self._note().change == change

    def _side(self, value: str, side: int) -> str:
        # The underscore hides both sides from direct reads of the table root, which would otherwise include stale rows.
        return f"{self.path}/_sides/{self.partition_by}={value}/side={side}"

    def _write(self, rows: DataFrame, note: _Manifest, is_idle: bool) -> set[str]:
        """Overwrite the idle sides if `is_idle`, otherwise append to the active ones. Return the partitions written."""
        partition_type = self._columns[self.partition_by].dataType.simpleString()
        side_one_sql = ", ".join(
            f"CAST('{value}' AS {partition_type})"
            for value, side in note.sides.items()
            if side
        )
        active = F.expr(
            f"int({self.partition_by} IN ({side_one_sql}))" if side_one_sql else "0"
        )
        observation = Observation()
        values = F.collect_set(self.partition_by).cast("array<string>").alias("values")
        df = (
            self._regrouped(rows)
            .observe(observation, values)
            .withColumn("side", 1 - active if is_idle else active)
        )
        writer = self._writer(df, "side").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.path}/_sides", "overwrite" if is_idle else "append")
        return set(observation.get["values"])

    def _switch(
        self, note: _Manifest, sides: dict[str, int], change: str | None = None
    ) -> None:
        unsynced = sorted({*note.unannounced, *sides}) if note.name else []
        self._announce(
            self._put(
                replace(
                    note, sides=note.sides | sides, change=change, unannounced=unsynced
                )
            )
        )

    def _settled(self) -> _Manifest:
        """Complete any interrupted swap so that nothing points to an idle side, and return the manifest."""
        manifest = self._note()
        if manifest.change:
            self.record(manifest.change)
        return self._announce(manifest)

    def _announce(self, note: _Manifest) -> _Manifest:
        if not note.unannounced or not self.spark.catalog.tableExists(note.name):
            return note
        register_table(
            self.spark,
            note.name,
            self.path,
            self.schema,
            f"PARTITIONED BY ({self.partition_by})",
        )
        for value in note.unannounced:
            partition_spec = f"PARTITION ({self.partition_by} = '{value}')"
            sql_args = {
                "name": note.name,
                "path": Folder(self.spark, self._side(value, note.sides[value])).uri(),
            }
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_spec} LOCATION :path",
                sql_args,
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {partition_spec} SET LOCATION :path",
                sql_args,
            )
        return self._put(replace(note, unannounced=[]))

    def _note(self) -> _Manifest:
        manifests = (
            _Manifest(**self._folder.get_json(f"_current/{slot}.json") or {})
            for slot in (0, 1)
        )
        return max(manifests, key=lambda note: note.number)

    def _put(self, note: _Manifest) -> _Manifest:
        """Write the next manifest, alternating between two files so a partial write leaves the last one in effect."""
        if not note.number and any(
            name.startswith(f"{self.partition_by}=") for name in self._folder.names()
        ):
            raise ValueError(
                f"{self.path} holds a plain table, which would be lost from view. Load it into a new one."
            )
        note = replace(note, number=note.number + 1)
        self._folder.put_json(f"_current/{note.number % 2}.json", asdict(note))
        return note
