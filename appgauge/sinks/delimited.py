"""Lossless reading and writing of TSV files with a header.

Nulls are written as `\\N` and empty strings as `""`. Within strings, backslashes and characters that would break
a line or field are backslash-escaped. Each row is therefore one line, so large files can be split and
read in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
# Prepended to whitespace-only strings so their lines are not skipped as blank. Unescapes to an empty string.
WHITESPACE_PREFIX = "\\&"

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write `rows` as a directory of TSV files, overwriting any previous export."""
    _map_string_columns(rows, _escape).write.mode("overwrite").options(
        **_TSV_OPTIONS, extension="tsv"
    ).csv(path)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read TSV files, failing on any schema mismatch. Without a schema, types are inferred in an extra pass."""
    rows = spark.read.options(**_TSV_OPTIONS, enforceSchema=False, mode="FAILFAST").csv(
        path, schema, inferSchema=True
    )
    return _map_string_columns(rows, _unescape)


def _map_string_columns(
    rows: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: convert(F.col(f"`{name}`"))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def _escape(text: Column) -> Column:
    escaped = _replace_all(text, {"\\": "\\\\", **ESCAPES})
    return F.when(
        text.rlike(r"\A[\x00-\x20]+\z"), F.concat(F.lit(WHITESPACE_PREFIX), escaped)
    ).otherwise(escaped)


def _unescape(text: Column) -> Column:
    replacements = {
        WHITESPACE_PREFIX: "",
        **{escape: character for character, escape in ESCAPES.items()},
    }
    parts = F.transform(
        F.split(text, r"\\\\"), lambda part: _replace_all(part, replacements)
    )
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
