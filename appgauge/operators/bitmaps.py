"""Mergeable exact distinct counts using sparse bitmaps of integer ids, stored as rows of a `word` index and 64 `bits`.

Bitmaps are merged by grouping on `word`, so updates are incremental and idempotent. A bitmap of any size is
distributed by word. Spark's `bitmap_construct_agg` works the same way but uses 4 KB buckets, which can cost 4 KB per
id when ids are sparse; here an id never costs more than one narrow row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def singleton_bitmap(member_id: Column) -> dict[str, Column]:
    """Return the `word` and `bits` of a bitmap containing one id. Both are null for a null id, which is not counted."""
    member_id = member_id.cast("long")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), member_id.bitwiseAND(63).cast("int")
    )
    return {"word": F.shiftright(member_id, 6), "bits": bitmask}


def bitmap_union() -> Column:
    """Return an aggregate that merges the `bits` of rows with the same `word` using bitwise OR."""
    return F.bit_or("bits").alias("bits")


def bitmap_cardinality() -> Column:
    """Return an aggregate that counts the ids in a bitmap. Rows must already be merged by `word`."""
    return F.zeroifnull(F.sum(F.bit_count("bits")))
