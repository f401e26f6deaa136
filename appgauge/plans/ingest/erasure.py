"""Erase dormant users from stored copies of both logs, with an audit report counting all deleted or updated rows."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE, start_of_day
from appgauge.folders import Folder
from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day
from appgauge.operators.skew import HotKeys, make_hot_key_getter, left_join_lookup
from appgauge.session import side_by_side
from appgauge.sinks.switched import Transform, SwitchedTable
from appgauge.sinks.tables import store
from appgauge.sources.events import FEED, PRODUCTS
from appgauge.sources.logs import LOGS, read_table
from appgauge.sources.schemas import TABLE_SCHEMAS
from appgauge.workspace import resolve_output_dir

DORMANCY_DAYS = 28
_PLAN_SCHEMA = "product string, event_date date, rows_erased bigint, users_erased bigint, receivers_cleared bigint"


def get_log_table(spark: SparkSession, output_dir: str, log: str) -> SwitchedTable:
    """Return the stored copy of a log, partitioned by event date, from which users are erased."""
    return SwitchedTable(
        spark,
        f"{output_dir}/stored_logs/{log}",
        f"{TABLE_SCHEMAS[log]}, event_date date",
        "event_date",
    )


def find_dormant_users(
    feed: DataFrame, messages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return users whose last feed event or sent message is before `cutoff`. Received messages do not count."""
    activity = feed.select("user_id", "ts").union(messages.select("user_id", "ts"))
    return (
        activity.groupBy("user_id")
        .agg(F.max("ts").alias("last"))
        .filter(F.col("last") < cutoff)
        .select("user_id")
    )


def dormant_user_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    idle_days: int = DORMANCY_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Delete the rows of users inactive for `idle_days`, and set `receiver_id` to null on messages sent to them.

    The first run copies the input, which is never modified. The user list and erasure plan are saved before any
    partition is rewritten, so a resumed run erases the same users even if some of their rows are already deleted. Only
    partitions that reference these users are rewritten. Returns erased and retained counts per product and day. If
    `database` is given, the stored logs are registered there so other jobs can read them as `catalog:<database>`.
    """
    output_dir, cutoff = (
        resolve_output_dir(spark, output_dir),
        run_date - idle_days * DAY,
    )
    tables = {
        product: get_log_table(spark, output_dir, log)
        for product, log in zip(PRODUCTS, LOGS)
    }
    side_by_side(
        spark,
        [
            partial(_initialize_log_table, data_dir, *pair, database)
            for pair in zip(LOGS, tables.values())
        ],
    )

    erasures_root = Folder(spark, f"{output_dir}/erasures")
    run_folder = Folder(spark, f"{erasures_root.path}/{cutoff}")
    if not run_folder.has("_finished"):
        logs = {product: table.read() for product, table in tables.items()}
        if not run_folder.has("_planned"):
            store(
                find_dormant_users(*logs.values(), start_of_day(cutoff)),
                f"{run_folder.path}/users",
            )
        users = spark.read.schema("user_id bigint").parquet(f"{run_folder.path}/users")
        # Feed partitions on or after the latest cutoff of any erasure have no dormant users and were never emptied.
        is_unaffected = F.col("event_date") >= date.fromisoformat(
            max(erasures_root.names())
        )
        logs[FEED] = logs[FEED].filter(~is_unaffected)
        add_flags = partial(_with_erasure_flags, users=users, count=users.count())
        flag_transforms = {
            product: partial(add_flags, hot_keys=make_hot_key_getter(log))
            for product, log in logs.items()
        }

        if not run_folder.has("_planned"):
            feed, messages = (
                _plan(product, flag_transforms[product](log))
                for product, log in logs.items()
            )
            noop_plan = _build_noop_plan(FEED, tables[FEED]).filter(is_unaffected)
            store(feed.union(noop_plan).union(messages), f"{run_folder.path}/plan")
            run_folder.mark("_planned")
        plan = spark.read.schema(_PLAN_SCHEMA).parquet(f"{run_folder.path}/plan")
        affected = plan.filter(
            F.col("rows_erased") + F.col("receivers_cleared") > 0
        ).collect()
        affected_days = {
            name: [row.event_date for row in affected if row.product == name]
            for name in tables
        }
        erase = partial(_erase_users, change=f"erasure-{cutoff}")
        side_by_side(
            spark,
            [
                partial(erase, tables[name], affected_days[name], flag_transforms[name])
                for name in tables
            ],
        )
        run_folder.mark("_finished")
    # Clear the user list, as it is the last remaining record of the erased user IDs.
    store(spark.range(0).toDF("user_id"), f"{run_folder.path}/users")

    plan = spark.read.schema(_PLAN_SCHEMA).parquet(f"{run_folder.path}/plan")
    feed, messages = (
        _count_retained(product, table.read()) for product, table in tables.items()
    )
    audit_report = plan.join(
        feed.union(messages), ["product", "event_date"], "left"
    ).fillna(0)
    return store(audit_report, f"{run_folder.path}/account")


def _initialize_log_table(
    data_dir: str, log: str, table: SwitchedTable, database: str | None
) -> None:
    table.merge_once(
        "copy",
        [],
        lambda _: read_table(table.spark, data_dir, log).withColumn(
            "event_date", utc_day()
        ),
    )
    if database:
        table.register(f"{database}.{log}")


def _with_erasure_flags(
    log: DataFrame, users: DataFrame, count: int, hot_keys: Callable[[str], HotKeys]
) -> DataFrame:
    """Flag rows whose user (`is_erased`) or receiver (`is_cleared`) is in `users`. `count` is the number of users."""
    for join_key, flag_column in (
        ("user_id", "is_erased"),
        ("receiver_id", "is_cleared"),
    ):
        if join_key in log.columns:
            lookup = users.select(
                F.col("user_id").alias(join_key), F.lit(True).alias(flag_column)
            )
            log = left_join_lookup(log, lookup, join_key, count, hot_keys).fillna(
                False, [flag_column]
            )
        else:
            log = log.withColumn(flag_column, F.lit(False))
    return log


def _plan(product: str, marked: DataFrame) -> DataFrame:
    is_erased = F.col("is_erased")
    return marked.groupBy(F.lit(product).alias("product"), "event_date").agg(
        F.count_if(is_erased).alias("rows_erased"),
        F.count_distinct(F.when(is_erased, F.col("user_id"))).alias("users_erased"),
        F.count_if(F.col("is_cleared") & ~is_erased).alias("receivers_cleared"),
    )


def _build_noop_plan(product: str, table: SwitchedTable) -> DataFrame:
    """Build a plan with zero counts for every stored partition, without scanning the table."""
    event_date = F.explode(F.lit(list(table.locations())).cast("array<date>")).alias(
        "event_date"
    )
    zero_counts = (
        F.lit(0).alias(name)
        for name in ("rows_erased", "users_erased", "receivers_cleared")
    )
    return table.spark.range(1, numPartitions=1).select(
        F.lit(product).alias("product"), event_date, *zero_counts
    )


def _erase_users(
    table: SwitchedTable, days: list[date], mark: Transform, change: str
) -> None:
    def apply_erasure(df: DataFrame) -> DataFrame:
        retained = mark(df).filter(~F.col("is_erased"))
        receiver_updates = {
            name: F.when(~F.col("is_cleared"), F.col(name))
            for name in retained.columns
            if name == "receiver_id"
        }
        return retained.withColumns(receiver_updates)

    if days:
        table.merge_once(change, days, apply_erasure)
        table.forget_once(f"{change}_both_sides", days)


def _count_retained(product: str, log: DataFrame) -> DataFrame:
    has_null_receiver = (
        F.isnull("receiver_id") if "receiver_id" in log.columns else F.lit(False)
    )
    user_counts = log.groupBy("event_date", "user_id").agg(
        F.count("*").alias("rows_kept"),
        F.count_if(has_null_receiver).alias("null_receivers"),
    )
    by_day = user_counts.groupBy(F.lit(product).alias("product"), "event_date")
    return by_day.agg(
        *sums("rows_kept"), F.count("*").alias("users_kept"), *sums("null_receivers")
    )
