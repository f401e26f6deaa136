"""Fail a streaming or incremental job on a file with a missing column, no matter when that file lands.

Spark would read the column as nulls, and the job would silently undercount. Each column therefore gets a sentinel
default, and the scan fails when it reads that sentinel. This needs no extra pass over the data, and unused columns
are still pruned.

Sentinels are randomly generated per process, so a restart resolves any collision with a real value.
"""

import re
import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from appgauge.sources.schemas import SchemaError

# One SQL literal per column type. The numbers are large negatives and the timestamp is millennia in the future.
_MISSING_COLUMN_SENTINELS = {
    "int": f"{-(1 << 30) - secrets.randbits(29)}",
    "bigint": f"{-(1 << 62) - secrets.randbits(61)}L",
    "string": f"'{secrets.token_hex(16)}'",
    "timestamp": f"TIMESTAMP '{datetime(7000, 1, 1) + timedelta(microseconds=secrets.randbits(56))}Z'",
}
_MISSING_COLUMN_ERROR_PATTERN = re.compile(r"\S+: \w+ should be \w+ but is missing")


def read_with_column_checks(
    schema: str, read_fn: Callable[[StructType], DataFrame]
) -> DataFrame:
    """Call `read_fn` with this schema, adding checks that fail the query if it uses a column missing from a file."""
    sentinel_schema = StructType()
    for field in StructType.fromDDL(schema):
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                    field.dataType.simpleString()
                ]
            },
        )
    return read_fn(sentinel_schema).withColumns(
        {field.name: _raise_if_missing(field) for field in sentinel_schema}
    )


@contextmanager
def reporting_absent_columns() -> Iterator[None]:
    """Re-raise a stream's missing-column failure as a `SchemaError` that names the file and the column."""
    try:
        yield
    except StreamingQueryException as error:
        if match := _MISSING_COLUMN_ERROR_PATTERN.search(str(error)):
            raise SchemaError(match.group()) from error
        raise


def _raise_if_missing(field: StructField) -> Column:
    value = F.col(field.name)
    data_type = field.dataType.simpleString()
    message = F.concat(
        "_metadata.file_path",
        F.lit(f": {field.name} should be {data_type} but is missing"),
    )
    return F.when(
        value == F.expr(_MISSING_COLUMN_SENTINELS[data_type]), F.raise_error(message)
    ).otherwise(value)
