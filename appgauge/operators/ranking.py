"""Top-N selection and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group by `order_by`, with a 1-based row number in `place`.

    Spark pushes this filter down as a window group limit before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order_by`."""
    return top_n_per_group(rows, group_cols, order_by, 1).drop("place")


def distributed_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_bin: Column,
    tie_col: str,
) -> DataFrame:
    """Add a per-group row number, `place`, ordered by integer `score_col` descending, then `tie_col` ascending.

    To avoid sorting a whole group in one task, rows are numbered within partitions of equal score and `tie_bin`,
    then offset by the sizes of the preceding partitions. `tie_bin` must be non-decreasing in `tie_col`.
    """
    partition_cols = [*group_cols, score_col, "tie_bin"]
    rows = rows.withColumn("tie_bin", tie_bin)
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(F.desc(score_col), "tie_bin")
    ) - F.col("count")
    offsets = (
        rows.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, offset.alias("ahead"))
    )
    row_number = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(tie_col)
    )
    return (
        rows.join(offsets, partition_cols)
        .withColumn("place", row_number)
        .drop("tie_bin", "ahead")
    )
