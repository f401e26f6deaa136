"""Outbox table of ready-to-send messages, consumed by downstream chat or email senders."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import start_of_day
from appgauge.folders import Folder
from appgauge.functions.periods import utc_day
from appgauge.sinks.switched import SwitchedTable
from appgauge.workspace import materialize_with_metrics, release

CHANNELS = {
    **dict.fromkeys(["feed_report", "app_report", "week_comparison"], "reports"),
    **dict.fromkeys(["alert", "custom_alert", "outage"], "alerts"),
}

_MESSAGE_SCHEMA = "channel string, period timestamp, message_key string, text string, attachments map<string, string>, day date"


class Attachment(NamedTuple):
    """The directory and rows of a stored attachment."""

    folder: str
    rows: DataFrame


def alert_key() -> Column:
    """Build an alert's message key from its product and metric."""
    return F.concat_ws("_", "product", "metric")


def alert_chart_name() -> Column:
    """Build an alert's chart name from its message key and period."""
    return F.concat_ws("_", alert_key(), F.unix_seconds("period"))


class Outbox:
    """Message store keyed by `kind`, `period` and `message_key`. Publishing upserts on that key.

    Each kind has its own directory, so jobs that publish different kinds can run concurrently.

    A message's `attachments` map names to locations. A location is a directory of Parquet files or of one CSV file. If
    several charts share the directory, a `#name` suffix selects the rows whose `chart` equals that name.

    Every run writes its attachments as a new immutable version, which is never deleted, then updates the message's
    text and locations in one atomic write. Until that write completes, readers see the previous message intact.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._attachments = Folder(spark, f"{output_dir}/attachments")
        self._tables = {
            kind: SwitchedTable(
                spark, f"{output_dir}/outbox/kind={kind}", _MESSAGE_SCHEMA, "day"
            )
            for kind in CHANNELS
        }

    def publish_report(
        self,
        kind: str,
        day: date,
        report: DataFrame,
        attachments: Mapping[str, str] | None = None,
        key: str = "",
    ) -> None:
        """Publish the `text` of a one-row report for `day`, or a no-activity notice if the report is empty.

        The message key defaults to `kind`.
        """
        locations = (
            F.lit(part) for entry in (attachments or {}).items() for part in entry
        )
        message = report.agg(
            F.lit(CHANNELS[kind]).alias("channel"),
            F.lit(start_of_day(day)).alias("period"),
            F.lit(key or kind).alias("message_key"),
            F.coalesce(
                F.first("text"), F.lit(f"There is no activity to report for {day}.")
            ).alias("text"),
            F.create_map(*locations).cast("map<string, string>").alias("attachments"),
            F.lit(day).alias("day"),
        )
        has_other_key = F.col("message_key") != (key or kind)
        self._tables[kind].rewrite(
            [day], lambda existing: existing.filter(has_other_key).unionByName(message)
        )

    def publish_alerts(
        self, kind: str, alerts: DataFrame, chart_dir: str | None = None
    ) -> None:
        """Upsert alerts by `period`, `product` and `metric`. A null `text` deletes the matching alert."""
        location = F.concat(F.lit(f"{chart_dir}#"), alert_chart_name())
        attachments = (
            F.create_map(F.lit("chart"), location) if chart_dir else F.create_map()
        )
        messages, metrics = materialize_with_metrics(
            alerts.select(
                F.lit(CHANNELS[kind]).alias("channel"),
                "period",
                alert_key().alias("message_key"),
                "text",
                attachments.cast("map<string, string>").alias("attachments"),
                utc_day("period").alias("day"),
            ),
            days=F.collect_set("day"),
        )

        def merge_messages(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(messages, ["period", "message_key"], "left_anti")
            return unchanged.unionByName(messages.dropna(subset="text"))

        self._tables[kind].rewrite(metrics["days"], merge_messages)
        release(messages)

    def attach(
        self, name: str, subject: date | str, rows: DataFrame, sort_by: Sequence[str]
    ) -> Attachment:
        """Write a new version of chart data. Each `chart` stays in one file; without that column, all rows do."""
        version_dir = self._new_edition(name, subject)
        repartitioned = (
            rows.repartition("chart") if "chart" in rows.columns else rows.coalesce(1)
        )
        repartitioned.sortWithinPartitions(*sort_by).write.parquet(version_dir)
        return Attachment(
            version_dir, self._spark.read.schema(rows.schema).parquet(version_dir)
        )

    def attach_csv(self, name: str, subject: date | str, rows: DataFrame) -> Attachment:
        """Write a new version of a small attachment as one CSV file with a header, preserving row order."""
        version_dir = self._new_edition(name, subject)
        rows.coalesce(1).write.csv(version_dir, header=True)
        return Attachment(
            version_dir, self._spark.read.csv(version_dir, rows.schema, header=True)
        )

    def register(self, name: str) -> None:
        """Register the outbox in the Spark catalog as view `name`, over one `<name>_<kind>` table per kind."""
        for kind, table in self._tables.items():
            table.register(f"{name}_{kind}")
        union_sql = " UNION ALL ".join(
            f"SELECT '{kind}' AS kind, * FROM {name}_{kind}" for kind in CHANNELS
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS IDENTIFIER(:name) AS {union_sql}",
            {"name": name},
        )

    def read(self) -> DataFrame:
        """Return all messages, without their attachments."""
        return self._messages(CHANNELS).select(
            "channel", "kind", "period", "message_key", "text"
        )

    def links(self, kinds: Sequence[str] = tuple(CHANNELS)) -> DataFrame:
        """Return one row per message and `attachment`, with its `location` also parsed into `folder` and `chart`."""
        entries = F.explode("attachments").alias("attachment", "location")
        parts = {"folder": 1, "chart": 2}
        return (
            self._messages(kinds)
            .select("kind", "period", "message_key", entries)
            .withColumns(
                {
                    name: F.split_part("location", F.lit("#"), F.lit(index))
                    for name, index in parts.items()
                }
            )
        )

    def charts(self, kind: str, schema: str) -> DataFrame:
        """Return the data points of the charts referenced by alerts of the given kind."""
        links = self.links([kind]).select("chart", _attachment_version("folder"))
        points = self._editions(f"{kind}_charts", "parquet", schema)
        return points.join(links, ["chart", "edition"], "left_semi").drop("edition")

    def attachment_sizes(self) -> DataFrame:
        """Return every attachment link, with the row count at its location as `points`."""
        csv_rows = self._editions(".", "csv", "first_field string").select(
            F.lit("").alias("chart"), "edition"
        )
        all_rows = (
            self._editions(".", "parquet", "chart string").fillna("").union(csv_rows)
        )
        counts = all_rows.groupBy("edition", "chart").agg(F.count("*").alias("points"))
        joined = (
            self.links()
            .select("*", _attachment_version("folder"))
            .join(counts, ["edition", "chart"], "left")
        )
        return joined.drop("edition", "folder", "chart").fillna(0, ["points"])

    def _messages(self, kinds: Sequence[str]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                self._tables[kind].read().withColumn("kind", F.lit(kind))
                for kind in kinds
            ),
        )

    def _new_edition(self, name: str, subject: date | str) -> str:
        version = (
            max(map(int, self._attachments.names(f"{name}/{subject}")), default=0) + 1
        )
        return f"{self._attachments.uri()}/{name}/{subject}/{version}"

    def _editions(self, name: str, file_format: str, schema: str) -> DataFrame:
        """Read all attachment versions with this name and format in one scan, tagging each row with its `edition`."""
        if not self._attachments.has(name):
            return self._spark.createDataFrame([], f"{schema}, edition string").limit(0)
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*.{file_format}",
            "header": True,
        }
        rows = self._spark.read.load(
            f"{self._attachments.path}/{name}", file_format, schema, **options
        )
        return rows.select(
            "*",
            _attachment_version(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")),
        )


def _attachment_version(version_dir: Column | str) -> Column:
    """Extract the trailing `<name>/<subject>/<version>` from an attachment's directory path."""
    return F.substring_index(version_dir, "/", -3).alias("edition")
