"""Register job output directories in the Spark catalog so that SQL can query them by name."""

from pyspark.sql import SparkSession

from appgauge.folders import Folder


def register_table(
    spark: SparkSession, name: str, path: str, schema: str, table_clauses: str
) -> bool:
    """Register `name` as an external Parquet table at `path`, and return whether it was newly created.

    `table_clauses` holds the partitioning, bucketing and options DDL. Raises `ValueError` if a table with this name
    already exists at another location.
    """
    location = Folder(spark, path).uri()
    if not spark.catalog.tableExists(name):
        statement = f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet {table_clauses} LOCATION :path"
        spark.sql(statement, {"name": name, "path": location})
        return True
    table_metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    if location not in (
        Folder(spark, value).uri()
        for label, value, _ in table_metadata
        if label == "Location"
    ):
        raise ValueError(
            f"The catalog already has a table {name}, which does not lie in {path}."
        )
    return False
