"""Salted joins for data skewed by a few hot keys, such as an automated account or a pinned post."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.workspace import materialize_with_count, release

MOST_BROADCAST_ROWS = 500_000
ROWS_PER_LANE = 100_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is within the broadcast threshold."""
    return broadcast_if_count_small(*materialize_with_count(lookup))


def broadcast_if_count_small(lookup: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its known row count, `rows`, is within the broadcast threshold."""
    return F.broadcast(lookup) if rows <= MOST_BROADCAST_ROWS else lookup


@dataclass(frozen=True)
class HotKeys:
    """The values of `column` that are too frequent for one task.

    `table` maps each `hot_key` to its number of salt buckets (`lanes`). It is None if there are no hot keys.
    """

    column: str
    table: DataFrame | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, column: str, row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows per key. The scan is skipped if `row_count` fits in one salt bucket.

        Every key that exceeds the bucket size is salted. That size is at least `row_count / MOST_BROADCAST_ROWS`,
        so there are fewer than `MOST_BROADCAST_ROWS` hot keys and their table can always be broadcast.
        """
        row_count = rows.count() if row_count is None else row_count
        if row_count <= ROWS_PER_LANE:
            return cls(column)
        num_salts = F.ceil(
            F.count("*")
            / max(ROWS_PER_LANE, math.ceil(row_count / MOST_BROADCAST_ROWS))
        )
        salts_per_key = rows.groupBy(F.col(column).alias("hot_key")).agg(
            num_salts.cast("int").alias("lanes")
        )
        table, hot_key_count = materialize_with_count(
            salts_per_key.filter(F.col("lanes") > 1)
        )
        if hot_key_count:
            return cls(column, table)
        release(table)
        return cls(column)

    def __bool__(self) -> bool:
        return self.table is not None

    def on(self, column: str) -> "HotKeys":
        """Return the same hot keys bound to another column."""
        return HotKeys(column, self.table)

    @property
    def join_key(self) -> list[str]:
        """The join columns for the outputs of `split` and `repeat`."""
        return [self.column, "lane"] if self else [self.column]

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt rows with a hot key, which may be null. The salt is a hash of the row, so retries are deterministic."""
        if not self:
            return rows
        salt = F.pmod(F.xxhash64(*rows.columns), F.col("lanes")).cast("int")
        return self._with_lanes(rows).withColumn("lane", salt).drop("lanes")

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self:
            return lookup
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        return self._with_lanes(lookup).withColumn("lane", salt).drop("lanes")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted inner or left join of `rows` with a lookup table that has one row per key."""
        return (
            self.split(rows).join(self.repeat(lookup), self.join_key, how).drop("lane")
        )

    def merge_join(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but force a sort-merge join, since a broadcast would collect all of `lookup` on the driver."""
        return (
            self.split(rows)
            .join(self.repeat(lookup).hint("merge"), self.join_key, how)
            .drop("lane")
        )

    def _with_lanes(self, rows: DataFrame) -> DataFrame:
        is_hot = F.col(self.column).eqNullSafe(F.col("hot_key"))
        return (
            rows.join(F.broadcast(self.table), is_hot, "left")
            .drop("hot_key")
            .fillna(1, ["lanes"])
        )


def make_hot_key_getter(rows: DataFrame) -> Callable[[str], HotKeys]:
    """Return a function that lazily detects and caches the hot keys for a given column name."""
    get_row_count = cache(rows.count)
    return cache(lambda column: HotKeys.find(rows, column, get_row_count()))


def left_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    lookup_row_count: int,
    hot_keys: Callable[[str], HotKeys] | None = None,
) -> DataFrame:
    """Left join a narrow lookup table with one row per key, broadcasting it if small and salting hot keys otherwise.

    Multiple joins on the same table, or on subsets of it, can share that table's `hot_keys`.
    """
    if lookup_row_count <= MOST_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), join_key, "left")
    return (hot_keys or make_hot_key_getter(rows))(join_key).join(rows, lookup, "left")
