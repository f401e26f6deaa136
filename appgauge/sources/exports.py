"""Parse TSV exports from the source database into typed rows.

An export's `body` is a header line followed by one event per line. There is no quoting, escaping or
trimming, and `\\N` is the null marker. Malformed input never fails the parse: an invalid line is
tagged with a rejection reason instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from appgauge.sources.schemas import (
    FEED_EVENT_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    SOURCE_COLUMN_NAMES,
)

NULL_FIELD = "\\N"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
INTEGER_PATTERN = r"\A-?\d+\z"
LINES_PER_BLOCK = 1000


@dataclass(frozen=True)
class ExportLayout:
    """The schema and header rules for one type of export.

    `required` columns must be in the header. With `fixed_header`, the header must list exactly the declared
    columns, in order.
    """

    schema: str
    required: tuple[str, ...] = ()
    fixed_header: bool = False


FEED_LAYOUT = ExportLayout(FEED_EVENT_SCHEMA, fixed_header=True)
MESSAGE_LAYOUT = ExportLayout(
    MESSAGE_EVENT_SCHEMA, required=("ts", "user_id", "receiver_id")
)


def parse_exports(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse exports into one row per non-empty event line. A rejected export yields only its first line.

    Rows have `export_id`, `fetched_at`, `line_no`, `raw_line`, the layout's typed columns and `reason`,
    which is null for a valid line and otherwise 'bad_header', 'field_count', 'bad_time' or 'bad_number'.
    """
    schema = StructType.fromDDL(layout.schema)
    lines = _split_lines(exports, layout, schema.names)
    raw_values = {
        name: F.get("fields", F.col(f"{name}_position")) for name in schema.names
    }
    integer_parse_errors = [
        F.col(field.name).isNull() & (raw_values[field.name] != NULL_FIELD)
        for field in schema
        if isinstance(field.dataType, IntegralType)
    ]
    reason = (
        F.when(~F.col("accepted"), "bad_header")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("ts").isNull(), "bad_time")
        .when(
            reduce(or_, integer_parse_errors, F.col("user_id").isNull()), "bad_number"
        )
    )
    typed_columns = {
        field.name: _parse_field(raw_values[field.name], field.dataType)
        for field in schema
    }
    parsed = _with_columns_once(
        _with_columns_once(lines, typed_columns), {"reason": reason}
    )
    return parsed.select(
        "export_id", "fetched_at", "line_no", *schema.names, "reason", "raw_line"
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "raw_line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected exports and lines, with their rejection reason and raw text."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "export_id", "line_no", "reason", "raw_line"
    )


def _header_names(columns: Sequence[str]) -> list[str]:
    return [SOURCE_COLUMN_NAMES.get(column, column) for column in columns]


def _split_lines(
    exports: DataFrame, layout: ExportLayout, columns: Sequence[str]
) -> DataFrame:
    """Parse each header once, then split every line into `fields`, with each column's index in `<column>_position`."""
    header = F.col("header")
    names = _header_names(columns)
    if layout.fixed_header:
        is_valid_header = header == F.lit(names)
    else:
        missing_columns = F.array_except(F.lit(_header_names(layout.required)), header)
        is_valid_header = (F.size(missing_columns) == 0) & (
            F.size(F.array_distinct(header)) == F.size(header)
        )
    positions = {
        f"{column}_position": (F.array_position(header, name) - 1).cast("int")
        for column, name in zip(columns, names)
    }

    first_line = F.substring_index("body", "\n", 1)
    body_lines = F.when(F.col("accepted"), F.split("body", "\n")).otherwise(
        F.array(first_line)
    )
    lines = (
        exports.withColumn("header", F.split(first_line, "\t"))
        .withColumns(
            {
                "accepted": F.coalesce(is_valid_header, F.lit(False)),
                "width": F.size(header),
                **positions,
            }
        )
        .select("*", F.posexplode(body_lines).alias("index", "raw_line"))
        .filter(~F.col("accepted") | ((F.col("index") > 0) & (F.col("raw_line") != "")))
        .withColumn("line_no", F.col("index").cast("long") + 1)
    )
    # Parsing a line costs far more than shuffling it, so rebalance large exports across partitions in blocks first.
    lines = lines.withColumn("block", F.floor(F.col("index") / LINES_PER_BLOCK)).hint(
        "rebalance", "export_id", "block"
    )
    return _with_columns_once(lines, {"fields": F.split("raw_line", "\t")})


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    """Parse a field strictly as `data_type`, returning null for the null marker or a malformed value."""
    if isinstance(data_type, TimestampType):
        return F.when(
            raw_value.rlike(TIME_PATTERN),
            F.concat(raw_value, F.lit("Z")).try_cast(data_type),
        )
    if isinstance(data_type, IntegralType):
        return F.when(raw_value.rlike(INTEGER_PATTERN), raw_value.try_cast(data_type))
    return F.nullif(raw_value, F.lit(NULL_FIELD))


def _with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator, so that downstream filters reuse their values instead of re-evaluating them."""
    return rows.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))
