"""Validate every input file against its declared schema before a job writes anything.

Spark reads a column that is missing from a file as nulls, and schema merging also hides the problem. Each column
is therefore given an out-of-range sentinel as its default, and the table is filtered for that value. The footer
statistics of a valid file rule out the sentinel, so tasks read rows only from invalid files. A column without
statistics, such as an INT96 timestamp, has to be scanned.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from appgauge.sources.logs import LOGS, input_database, read_table, table_path
from appgauge.sources.schemas import TABLE_SCHEMAS, require_columns

# The sentinel default for each column type, as a SQL literal.
_MISSING_COLUMN_SENTINELS = {
    "int": "2147483647",
    "bigint": "9223372036854775807L",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-12-30'",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
}


def validate_table_schemas(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOGS
) -> None:
    """Raise `SchemaError` with the file's path if any file lacks a declared column or has an incompatible type."""
    for table in tables:
        if input_database(data_dir):
            require_columns(table, read_table(spark, data_dir, table).schema)
            continue
        for file in _find_suspect_files(
            spark, table_path(data_dir, table), StructType.fromDDL(TABLE_SCHEMAS[table])
        ):
            require_columns(table, spark.read.parquet(file).schema, file)
        # An empty table yields no sentinels, so check its schema directly.
        require_columns(table, spark.read.parquet(table_path(data_dir, table)).schema)


def _find_suspect_files(
    spark: SparkSession, path: str, expected_schema: StructType
) -> Iterator[str]:
    """Lazily yield files that return a sentinel (which could also be a real value) or have an incompatible type."""

    def scan_for_sentinels(fields: list[StructField]) -> DataFrame:
        sentinels = {
            field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            for field in fields
        }
        schema = [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]}
            )
            for f in fields
        ]
        has_sentinel = " OR ".join(
            f"{name} = {sentinel}" for name, sentinel in sentinels.items()
        )
        return (
            spark.read.schema(StructType(schema))
            .parquet(path)
            .filter(has_sentinel)
            .select("_metadata.file_path")
        )

    # Check timestamps separately, so that their missing statistics do not force a scan of the other columns.
    type_sets = ({"timestamp"}, _MISSING_COLUMN_SENTINELS.keys() - {"timestamp"})
    groups = (
        [field for field in expected_schema if field.dataType.simpleString() in types]
        for types in type_sets
    )
    files = reduce(DataFrame.union, map(scan_for_sentinels, filter(None, groups)))
    last_path = ""
    try:
        while (
            last_path := files.filter(files.file_path > last_path)
            .agg({"file_path": "min"})
            .first()[0]
        ):
            yield unquote(last_path)
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" in error.java_exception.toString():
            yield unquote(error.java_exception.getMessageParameters()["path"])
        raise
