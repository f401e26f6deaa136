"""Build current and historical user profiles from the attributes denormalized onto every event."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import DEFAULT_RUN_DATE, start_of_day
from appgauge.functions.periods import utc_day
from appgauge.operators.ranking import first_per_group
from appgauge.sinks.switched import SwitchedTable
from appgauge.sinks.tables import store
from appgauge.sources.deliveries import pending_batches
from appgauge.sources.events import read_events
from appgauge.sources.schemas import ATTRIBUTES_SCHEMA, ATTRIBUTES
from appgauge.workspace import resolve_output_dir

# Part of the table's partition layout; it must not change once profiles have been written.
PROFILE_SHARDS = 8
# Each attribute is stored with the timestamp of the event that set it, so an older event cannot overwrite it.
PROFILE_SCHEMA = ", ".join(
    [f"user_id bigint, {ATTRIBUTES_SCHEMA}, first_seen timestamp, last_seen timestamp"]
    + [f"{name}_at timestamp" for name in ATTRIBUTES]
    + ["shard int"]
)


def get_profile_table(spark: SparkSession, output_dir: str) -> SwitchedTable:
    """Return the profile table. It may contain multiple rows per user, which `read_current_profiles` merges on read."""
    return SwitchedTable(spark, f"{output_dir}/user_profiles", PROFILE_SCHEMA, "shard")


def upsert_profiles(events: DataFrame, table: SwitchedTable) -> None:
    """Append profile updates derived from the events. Out-of-order and duplicate events do not affect the result.

    Existing files are not rewritten until a shard accumulates enough changes to be compacted.
    """
    updates = (
        events.groupBy("user_id", *ATTRIBUTES)
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .withColumns({f"{name}_at": F.col("last_seen") for name in ATTRIBUTES})
    )
    table.compact(range(PROFILE_SHARDS), _latest_values)
    table.append(_latest_values(updates))


def read_current_profiles(table: SwitchedTable) -> DataFrame:
    """Return one row per user, with the latest non-null value of each attribute."""
    return _latest_values(table.read()).select(
        "user_id", *ATTRIBUTES, "first_seen", "last_seen"
    )


def build_profile_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each user's most frequent profile per active day. `valid_to` is exclusive."""
    profile_counts = (
        events.groupBy("user_id", utc_day().alias("valid_from"), *ATTRIBUTES)
        .count()
        .repartition("user_id")
    )
    daily_profiles = first_per_group(
        profile_counts,
        ["user_id", "valid_from"],
        [F.desc("count"), *map(F.asc_nulls_last, ATTRIBUTES)],
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    profile = F.struct(*ATTRIBUTES)
    return (
        daily_profiles.withColumn(
            "is_unchanged", profile.eqNullSafe(F.lag(profile).over(user_window))
        )
        .filter(~F.col("is_unchanged"))
        .select(
            "user_id",
            "valid_from",
            F.lead("valid_from").over(user_window).alias("valid_to"),
            *ATTRIBUTES,
        )
    )


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Maintain one current profile per user: load events that arrived before `run_date`, then upsert the rest.

    The table tracks which log files it has ingested, so later runs upsert only new files.
    """
    table = get_profile_table(spark, resolve_output_dir(spark, output_dir))
    is_initial_load = F.col("arrived_at") < start_of_day(run_date)
    for batch in pending_batches(data_dir, table):
        for predicate in (
            (is_initial_load, ~is_initial_load) if batch.number == 1 else (F.lit(True),)
        ):
            upsert_profiles(batch.events.filter(predicate), table)
    return read_current_profiles(table)


def user_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store effective-dated versions of each user's profile for point-in-time reporting."""
    versions = build_profile_history(read_events(spark, data_dir))
    return store(
        versions, f"{resolve_output_dir(spark, output_dir)}/user_profile_history"
    )


def _latest_values(rows: DataFrame) -> DataFrame:
    """Return one row per user with the latest non-null attribute values. Timestamp ties go to the greater value."""
    latest_exprs = {
        name: F.max(
            F.when(F.col(name).isNotNull(), F.struct(f"{name}_at", name))
        ).alias(name)
        for name in ATTRIBUTES
    }
    return (
        rows.groupBy("user_id")
        .agg(
            *latest_exprs.values(),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "user_id",
            *(f"{name}.*" for name in latest_exprs),
            "first_seen",
            "last_seen",
        )
        .withColumn(
            "shard", F.pmod(F.xxhash64("user_id"), F.lit(PROFILE_SHARDS)).cast("int")
        )
    )
