"""Expressions that format metric values for display in messages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "n/a"


def number_label(value: Column | str, digits: int = 2) -> Column:
    """Format a number with at most `digits` decimal places."""
    return F.coalesce(_format_number(value, digits), F.lit(UNDEFINED))


def grouped_label(value: Column | str) -> Column:
    """Format a number as an integer with thousands separators."""
    return F.coalesce(F.format_number(value, 0), F.lit(UNDEFINED))


def percent_label(value: Column | str) -> Column:
    """Format a percentage with at most two decimal places and a `%` suffix."""
    return F.coalesce(F.concat(_format_number(value, 2), F.lit("%")), F.lit(UNDEFINED))


def format_labelled_lines(title: Column, metrics: Mapping[str, Column]) -> Column:
    """Format a title followed by one `label: value` line per metric."""
    return F.concat_ws(
        "\n",
        title,
        *(F.concat(F.lit(f"{label}: "), value) for label, value in metrics.items()),
    )


def _format_number(value: Column | str, digits: int) -> Column:
    return F.call_function("format_number", value, F.lit("0." + "#" * digits))
