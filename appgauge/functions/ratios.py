"""Safe division and rounding expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on division by zero so that averages ignore undefined ratios."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `ratio` as a percentage."""
    return ratio(numerator, denominator) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double by scaling it, rounding to the nearest integer (ties to even) and scaling back.

    `bround` uses the decimal representation of the double instead, so it differs on values such as 0.545.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale
