"""Date spines and range expansion for filling gaps in time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL
from appgauge.functions.periods import slot_number, slot_start

BLOCK_SIZE = 10_000


def explode_range(
    rows: DataFrame, output_col: str, start: Column, end: Column, spread: bool = False
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, dropping rows with an empty range.

    The range is generated in blocks, so a long range never has to fit in one array. With `spread`, the
    blocks are repartitioned first to distribute the work across tasks.
    """
    start, end = start.cast("long"), end.cast("long")
    blocks = rows.filter(start <= end).withColumn(
        "block_start", F.explode(F.sequence(start, end, F.lit(BLOCK_SIZE)))
    )
    if spread:
        blocks = blocks.repartition(*blocks.columns)
    block_values = F.sequence(
        "block_start", F.least(F.col("block_start") + (BLOCK_SIZE - 1), end)
    )
    return blocks.withColumn(output_col, F.explode(block_values)).drop("block_start")


def explode_periods(
    rows: DataFrame, start: Column, end: Column, interval: timedelta = BUCKET_INTERVAL
) -> DataFrame:
    """Explode each row into one row per `period`, from the period containing `start` to the one containing `end`."""
    slots = explode_range(
        rows, "slot", slot_number(start, interval), slot_number(end, interval)
    )
    return slots.withColumn("period", slot_start(F.col("slot"), interval)).drop("slot")


def build_date_spine(rows: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum of `date_col`, inclusive."""
    return rows.agg(
        F.sequence(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))).alias(
            "numbers"
        )
    ).select(F.explode(F.transform("numbers", F.date_from_unix_date)).alias(date_col))
