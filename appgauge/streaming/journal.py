"""A table with idempotent, exactly-once micro-batch writes."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import alias_columns
from appgauge.sinks.tables import PartitionedTable


class BatchPartitionedTable:
    """A table partitioned by day and `batch_id`. A replayed batch overwrites only its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str = "day"):
        self._table = PartitionedTable(spark, path, f"{schema}, batch_id bigint", day)

    def add(
        self, rows: DataFrame, batch_id: int, regroup: bool = True, **metrics: Column
    ) -> dict:
        """Write a batch's rows. Return the `days` written and any additional `metrics`.

        Disable `regroup` to avoid a shuffle if the rows are already roughly partitioned by day.
        """
        day = self._table.partition_by
        if regroup:
            rows = rows.hint("rebalance", day)
        observation = Observation()
        (
            rows.observe(
                observation, F.collect_set(day).alias("days"), *alias_columns(metrics)
            )
            .withColumn("batch_id", F.lit(batch_id))
            .write.partitionBy(day, "batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._table.path, "overwrite")
        )
        return observation.get

    def days(self) -> list[date]:
        """Return the days that have rows."""
        return self._table.days()

    def read_batch(self, batch_id: int, days: Sequence[date]) -> DataFrame:
        """Read one batch's rows for the given `days` without listing other batches' partitions."""
        table = self._table
        if not days:
            return self.read([])
        partition_paths = (
            f"{table.path}/{table.partition_by}={day}/batch_id={batch_id}"
            for day in days
        )
        return (
            table.spark.read.schema(table.schema)
            .option("basePath", table.path)
            .parquet(*partition_paths)
            .drop("batch_id")
        )

    def read(
        self, days: Iterable[date] | None = None, batch_filter: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by `days` and by a predicate on `batch_id`."""
        rows = self._table.read(days)
        return (rows if batch_filter is None else rows.filter(batch_filter)).drop(
            "batch_id"
        )
