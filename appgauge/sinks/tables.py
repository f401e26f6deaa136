"""Result tables stored as plain Parquet directories that any reader can use."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.folders import Folder


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table with `rows` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """Base class for tables partitioned by `partition_by`, a non-null date or small integer column.

    An update reads and writes only the affected partitions. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: tuple[str, ...] = ()

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _no_rows(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._columns
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _read(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*self._columns.names)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition gets one file and a large one is split across tasks."""
        return rows.to(self._columns).hint("rebalance", self.partition_by)

    def _writer(self, rows: DataFrame, *extra_partition_cols: str) -> DataFrameWriter:
        partition_cols = [self.partition_by, *extra_partition_cols]
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        return rows.write.partitionBy(*partition_cols)

    def _write_empty(self, partition_dir: str) -> None:
        self._no_rows().drop(self.partition_by).write.parquet(
            partition_dir, "overwrite"
        )


class PartitionedTable(Table):
    """A Hive-style partitioned table, for write-once data or input to another job.

    Readers may see a partial update. Use `SwitchedTable` for tables that are read during updates.
    """

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition reads as empty."""
        if partitions is None:
            return self._read(self.path, [self.path] if self._folder.exists() else [])
        return self._read(
            self.path, [f"{self.path}/{name}" for name in self._stored(partitions)]
        )

    def days(self) -> list[date]:
        """List the partition dates of a date-partitioned table."""
        prefix = f"{self.partition_by}="
        partition_dirs = [
            name for name in self._folder.names() if name.startswith(prefix)
        ]
        return [
            date.fromisoformat(name.removeprefix(prefix)) for name in partition_dirs
        ]

    def overwrite(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the whole table. Disable `regroup` to skip the shuffle if rows are nearly in partition order."""
        writer = self._writer(
            self._regrouped(rows) if regroup else rows.to(self._columns)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite"
        )

    def replace(
        self, rows: DataFrame, partitions: Iterable = (), regroup: bool = True
    ) -> None:
        """Replace every partition present in `rows`. Listed `partitions` that receive no rows are truncated."""
        files_before = {
            name: self._folder.names(name) for name in self._stored(partitions)
        }
        writer = self._writer(
            self._regrouped(rows) if regroup else rows.to(self._columns)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )
        for name, files in files_before.items():
            if self._folder.names(name) == files:
                self._write_empty(f"{self.path}/{name}")

    def _stored(self, partitions: Iterable) -> list[str]:
        partition_dirs = (f"{self.partition_by}={value}" for value in partitions)
        return [name for name in partition_dirs if self._folder.has(name)]
