"""The app's eight KPIs: the daily report, plus daily and weekly aggregates over the full history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE
from appgauge.functions.counts import count_distinct_small_ints, alias_columns
from appgauge.functions.periods import week_start
from appgauge.functions.ratios import percent, ratio, round_half_even
from appgauge.functions.text import grouped_label, number_label, percent_label
from appgauge.plans.reports.activity import (
    latest_feed_day,
    read_activity,
    read_report_logs,
)
from appgauge.sinks.outbox import Outbox
from appgauge.sources.logs import filter_date_range
from appgauge.workspace import materialize, resolve_output_dir

HOME_COUNTRY = "Russia"

HEADING = "App report for {day}"
RUSSIAN_HEADING = "Отчёт по приложению за {day}"
# English and Russian labels for each report metric.
LABELS, RUSSIAN_LABELS = zip(
    ("DAU", "DAU"),
    ("Views", "Просмотры"),
    ("Likes", "Лайки"),
    ("Mean CTR", "CTR"),
    ("Views per viewer", "Просмотры в среднем"),
    ("Likes per liker", "Лайки в среднем"),
    ("Messages", "Сообщений всего"),
    ("Messages per user", "Сообщений в среднем"),
    ("From {country}", "Пользователей из России"),
    ("Organic", "Органических пользователей"),
    ("Won by ads", "Рекламных пользователей"),
    ("Also messaging", "Активных пользователей"),
    ("Reading only", "Только читающих ленту"),
)


def kpi_aggregates() -> dict[str, Column]:
    """Return the eight KPI aggregations over `daily_activity`. `active_users` counts rows, not distinct users."""
    # Sum integer hundredths so the mean is deterministic regardless of the order partial aggregates are merged in.
    ctr_hundredths = F.rint(F.col("ctr") * 100).cast("long")
    return {
        "active_users": F.count("*"),
        "views": F.sum("views"),
        "likes": F.sum("likes"),
        "ctr": ratio(F.sum(ctr_hundredths), F.count("ctr") * 100),
        "views_per_user": F.avg("views_per_user"),
        "likes_per_user": F.avg("likes_per_user"),
        "messages": F.sum("messages"),
        "messages_per_user": F.avg("messages_per_user"),
    }


def compute_report_metrics(
    activity: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute the 13 unrounded report metrics for each day in `daily_activity`."""

    def percent_matching(condition: Column) -> Column:
        return percent(F.count_if(condition), F.count("*"))

    kpis = kpi_aggregates()
    return activity.groupBy("day").agg(
        kpis["active_users"].alias("dau"),
        kpis["views"].alias("views"),
        kpis["likes"].alias("likes"),
        (kpis["ctr"] * 100).alias("ctr_pct"),
        kpis["views_per_user"].alias("views_per_user"),
        kpis["likes_per_user"].alias("likes_per_user"),
        kpis["messages"].alias("messages"),
        kpis["messages_per_user"].alias("messages_per_user"),
        percent_matching(F.col("country") == home_country).alias("home_country_pct"),
        percent_matching(F.col("source") == "organic").alias("organic_pct"),
        percent_matching(F.col("source") == "ads").alias("ads_pct"),
        percent_matching(F.col("messages") > 0).alias("messaging_pct"),
        percent_matching(F.col("messages") == 0).alias("read_only_pct"),
    )


def build_app_report(
    activity: DataFrame,
    home_country: str = HOME_COUNTRY,
    heading: str = HEADING,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Return the 13 report metrics, rounded to two decimals, and the message text for each day in `daily_activity`."""
    report = compute_report_metrics(activity, home_country)
    text = _format_message(heading, _format_lines(report, labels, home_country))
    rounded_cols = {
        name: round_half_even(F.col(name), 2)
        for name, dtype in report.dtypes
        if dtype == "double"
    }
    return report.withColumn("text", text).withColumns(rounded_cols)


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    home_country: str = HOME_COUNTRY,
    heading: str = HEADING,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Publish activity, per-user means, audience shares and the messaging split for the latest day.

    `heading` supports a `{day}` placeholder, and each label supports a `{country}` placeholder.
    """
    report = materialize(
        build_app_report(
            _read_latest_activity(spark, data_dir, run_date),
            home_country,
            heading,
            labels,
        )
    )
    Outbox(spark, resolve_output_dir(spark, output_dir)).publish_report(
        "app_report", run_date - DAY, report
    )
    return report


def localized_app_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    home_country: str = HOME_COUNTRY,
    language: str = "ru",
    heading: str = RUSSIAN_HEADING,
    labels: Sequence[str] = RUSSIAN_LABELS,
) -> DataFrame:
    """Publish a localized app report under its own outbox key and return its lines with unrounded values."""
    metrics = compute_report_metrics(
        _read_latest_activity(spark, data_dir, run_date), home_country
    )
    report = materialize(
        metrics.select(
            "day", _format_lines(metrics, labels, home_country).alias("lines")
        )
    )
    message = report.select(_format_message(heading, F.col("lines")).alias("text"))
    outbox = Outbox(spark, resolve_output_dir(spark, output_dir))
    outbox.publish_report(
        "app_report", run_date - DAY, message, key=f"app_report_{language}"
    )
    return report.select("day", F.inline("lines"))


def app_kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs, including both the mean per-user CTR and the pooled CTR (total likes / total views)."""
    daily_kpis = (
        read_activity(spark, data_dir)
        .groupBy("day")
        .agg(*alias_columns(kpi_aggregates()))
    )
    return daily_kpis.withColumn("pooled_ctr", ratio("likes", "views"))


def app_kpis_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per ISO week. The ISO year is the calendar year of the week's Thursday."""
    activity = read_activity(spark, data_dir).withColumn(
        "week_start", week_start("day")
    )
    return activity.groupBy("week_start").agg(
        F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        count_distinct_small_ints(F.weekday("day")).alias("days_present"),
        *alias_columns(kpi_aggregates()),
    )


def _read_latest_activity(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    feed, _ = read_report_logs(spark, data_dir, run_date)
    day = latest_feed_day(feed, run_date)
    return read_activity(spark, data_dir, lambda log: filter_date_range(log, day, day))


def _format_lines(
    metrics: DataFrame, labels: Sequence[str], home_country: str
) -> Column:
    """Build an array of (`line_no`, `label`, `value`, `line`) structs, one per `compute_report_metrics` metric."""
    metric_names = metrics.drop("day").columns
    lines = []
    if len(labels) != len(metric_names):
        raise ValueError(
            f"The report needs {len(metric_names)} labels, not {len(labels)}."
        )
    for line_no, (name, label) in enumerate(zip(metric_names, labels), 1):
        label = label.replace("{country}", home_country)
        value = F.col(name).cast("double")
        formatter = (
            grouped_label
            if line_no <= 3
            else percent_label if name.endswith("_pct") else number_label
        )
        line = F.concat(F.lit(f"{label}: "), formatter(round_half_even(value, 2)))
        lines.append(
            F.struct(
                *alias_columns(
                    {
                        "line_no": F.lit(line_no),
                        "label": F.lit(label),
                        "value": value,
                        "line": line,
                    }
                )
            )
        )
    return F.array(*lines)


def _format_message(heading: str, lines: Column) -> Column:
    return F.concat_ws(
        "\n",
        F.replace(F.lit(heading), F.lit("{day}"), F.col("day").cast("string")),
        lines["line"],
    )
