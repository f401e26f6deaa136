"""Ad hoc extracts: run a caller-supplied SQL query against the logs and write the result as TSV files."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.sinks.delimited import read_tsv, write_tsv
from appgauge.sources.logs import LOGS, read_table
from appgauge.workspace import resolve_output_dir

USER_DAY_QUERY = """
SELECT date_from_unix_date(int(floor(unix_seconds(ts) / 86400))) AS event_date, user_id, gender, age, os,
       count_if(action = 'view') AS views, count_if(action = 'like') AS likes
FROM {feed_actions}
GROUP BY ALL
"""


def query_logs(
    spark: SparkSession, data_dir: str, query: str, args: dict | None = None
) -> DataFrame:
    """Run Spark SQL, binding `{feed_actions}` and `{message_actions}` to the logs and `:name` parameters to `args`."""
    return spark.sql(
        query,
        args,
        **{
            log: read_table(spark, data_dir, log)
            for log in LOGS
            if f"{{{log}}}" in query
        },
    )


def feed_user_day_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query: str = USER_DAY_QUERY,
    name: str = "feed_user_days",
) -> DataFrame:
    """Write a query result as TSV files. The default query counts views and likes per user and day.

    Returns the rows read back from the written files.
    """
    if not name.isidentifier():
        raise ValueError(f"An extract's name must be one word, not {name!r}.")
    result = query_logs(spark, data_dir, query)
    path = f"{resolve_output_dir(spark, output_dir)}/extracts/{name}"
    write_tsv(result, path)
    return read_tsv(spark, path, result.schema)
