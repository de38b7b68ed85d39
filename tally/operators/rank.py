"""Sorts, positions and top-k.

Every ranking is expressed as a list of sort columns, so one order can drive
the output sort, the top-k cut and the 1-based position column alike.
Positions over a whole result are computed without funnelling rows through a
single task: the sorted result is range-partitioned, each partition is
counted, and a row's position is the number of rows in earlier partitions
plus its index inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

# ---------------------------------------------------------------------------
# Orders.  Strings compare by their UTF-8 bytes, Spark's default collation.


def count_desc(cnt: str = "cnt") -> list[Column]:
    """Count descending; rows with equal counts in no set order."""
    return [F.col(cnt).desc()]


def count_desc_key_asc(key: str, cnt: str = "cnt") -> list[Column]:
    """Count descending, then key ascending (the seller ranking)."""
    return [F.col(cnt).desc(), F.col(key).asc()]


def count_desc_key_desc(key: str, cnt: str = "cnt") -> list[Column]:
    """Count descending, then key descending (the category ranking)."""
    return [F.col(cnt).desc(), F.col(key).desc()]


def count_asc_key_asc(key: str, cnt: str = "cnt") -> list[Column]:
    """Count ascending, then key ascending."""
    return [F.col(cnt).asc(), F.col(key).asc()]


def key_asc(key: str) -> list[Column]:
    """Key byte order."""
    return [F.col(key).asc()]


# ---------------------------------------------------------------------------
# Sorting operators.


def sort_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort: a range exchange followed by a sort in every partition.

    Written part files, read in name order, are then in this order too.
    """
    return df.orderBy(*order)


def sort_within_partitions(
    df: DataFrame, order: Sequence[Column], bucket: Sequence[str] | None = None
) -> DataFrame:
    """Sort each partition on its own, with no global order.

    Without ``bucket`` there is no shuffle at all.  With ``bucket`` the rows
    are first hash-partitioned by those columns and the sort leads with them,
    so every bucket is contiguous and internally sorted.
    """
    if bucket:
        df = df.repartition(*bucket)
        return df.sortWithinPartitions(*[F.col(c) for c in bucket], *order)
    return df.sortWithinPartitions(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are not extended.

    Plans as a bounded per-partition top-k followed by one merge of at most
    ``k`` rows per partition.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, pos: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based position.

    Spark pushes the limit into each partition before the window
    (``WindowGroupLimit``), so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("long")).where(F.col(pos) <= k)


def top_k_sharded(
    counts: DataFrame, key: str, shard: str, order: Sequence[Column], k: int, cnt: str = "cnt"
) -> DataFrame:
    """Pruned top ``k`` of ``shard, key, cnt`` partial counts.

    Every shard keeps only its own first ``k`` keys in ``order``; the kept
    counts are summed per key and the first ``k`` sums kept.  This bounds what
    each shard contributes, but the sums are lower bounds of the true totals
    and a key that is large overall yet never large in one shard is lost.
    With one shard it equals the exact top ``k``.
    """
    kept = top_k_per_group(counts, [shard], order, k, pos="_shard_pos").select(key, cnt)
    summed = kept.groupBy(key).agg(F.sum(cnt).alias(cnt))
    return top_k(summed, order, k)


def number_small(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Add a 1-based position to a result known to be small, such as a top-k."""
    w = Window.orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("long")).orderBy(pos)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    pos: str = "pos",
) -> DataFrame:
    """Add the 1-based position of every row in ``order`` (within ``partition_by``).

    The sorted rows are checkpointed to the shared checkpoint folder so that
    the partition counts and the rows they number are the same physical
    partitions, even if an executor is lost and work is recomputed.  Without
    ``partition_by`` the offsets are broadcast and the rows keep their
    sorted order.
    """
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    keys = list(partition_by)
    ordered = df.orderBy(*[F.col(c) for c in keys], *order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    summary = tagged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    if not keys:
        # One row per partition of the sorted result: a bounded side.
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, ["_part", *keys])
    return numbered.select(
        *[F.col(c) for c in cols],
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias(pos),
    )
