"""Reconcile and deduplicate a segment table written by append-only loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.operators.calendar import build_date_spine
from appgauge.plans.segments.metrics import PROFILE, SEGMENT_KEY
from appgauge.sinks.tables import store
from appgauge.sources.logs import read_table
from appgauge.sources.schemas import SEGMENT_COUNT_COLUMNS
from appgauge.workspace import resolve_output_dir


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per day and segment, with the original row count in `copies`.

    A rerun sees more events than the previous load, so keep the row with the lexicographically largest counts.
    """
    return (
        segments.groupBy(*SEGMENT_KEY)
        .agg(
            F.max(F.struct(*SEGMENT_COUNT_COLUMNS)).alias("greatest"),
            F.count("*").alias("copies"),
        )
        .select(*SEGMENT_KEY, "greatest.*", "copies")
    )


def reconcile_segments(segments: DataFrame) -> DataFrame:
    """Assign a `status` to each date in the table's range: 'missing', 'repeated', 'unbalanced' or 'ok'.

    All three dimensions cover the same users, so their totals must match on a fully loaded day.
    """
    dimension_stats = segments.groupBy("event_date", "dimension").agg(
        F.count("*").alias("stored_rows"),
        (F.count("*") - F.count_distinct("dimension_value")).alias("surplus_rows"),
        F.when(
            F.col("dimension").isin(*PROFILE), F.struct(*sums(*SEGMENT_COUNT_COLUMNS))
        ).alias("totals"),
    )
    daily_stats = dimension_stats.groupBy("event_date").agg(
        *sums("stored_rows", "surplus_rows"),
        (
            (F.count("totals") == len(PROFILE)) & (F.min("totals") == F.max("totals"))
        ).alias("totals_agree"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("surplus_rows") > 0, "repeated")
        .when(~F.col("totals_agree"), "unbalanced")
        .otherwise("ok")
    )
    return (
        build_date_spine(segments, "event_date")
        .join(daily_stats, "event_date", "left")
        .fillna({"stored_rows": 0, "surplus_rows": 0, "totals_agree": False})
        .withColumn("status", status)
    )


def segment_table_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate `segment_history`, write the result to a new table and return the deduplicated rows."""
    deduplicated = deduplicate_segments(read_table(spark, data_dir, "segment_history"))
    store(
        deduplicated.drop("copies"),
        f"{resolve_output_dir(spark, output_dir)}/segments_repaired",
    )
    return deduplicated


def segment_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit `segment_history` for missing, duplicated and partially loaded days."""
    return reconcile_segments(read_table(spark, data_dir, "segment_history"))
