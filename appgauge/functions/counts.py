"""Aggregates with small, fixed-size state that support partial aggregation before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def count_distinct_small_ints(value: Column) -> Column:
    """Compute an exact distinct count of integers from 0 to 63, such as days of the month, using a 64-bit bitmap."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value))
    ).cast("long")
