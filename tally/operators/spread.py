"""Medians, running sums and gaps in sorted values, where one group may hold a large share of all rows.

Values are sorted over all partitions and kept in the shared checkpoint folder.  One row per partition
(and group) then says what lies before it, so no task ever sees a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the exact median of a decimal ``value``: the middle one, or the mean of the two middle ones.

    Equal values are counted before anything moves.  Only the sorted partitions in which a group's middle
    lies are looked at again.  Rows with a null key or value take no part.
    """
    checkpoint_dir(df.sparkSession)
    keys = list(keys)
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.orderBy(*keys, value).checkpoint().withColumn("_part", F.spark_partition_id())

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part", *keys).agg(F.sum("_n").alias("_rows"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).withColumn("_total", F.sum("_rows").over(group))
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = parts.where((F.col("_before") < high) & (F.col("_before") + F.col("_rows") >= low)).drop("_rows")

    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part", *keys).orderBy(value))
    found = placed.join(middle, ["_part", *keys]).withColumn("_upto", upto)
    holds = lambda place: F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place), F.col(value)))
    return found.groupBy(*keys).agg(((holds(low) + holds(high)) * F.lit(Decimal("0.5"))).alias(name))


def running_sums(df: DataFrame, order: Sequence[Column], value: str, before: str = "before", total: str = "total") -> DataFrame:
    """Add the sum of ``value`` over all rows earlier in ``order``, which must leave no ties, and over all rows.

    A null counts as 0.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).checkpoint().withColumn("_part", F.spark_partition_id())
    zero = F.lit(0).cast(placed.schema[value].dataType)
    worth = F.coalesce(value, zero)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each sorted partition.
    parts = placed.groupBy("_part").agg(F.sum(worth).alias("_sum"))
    parts = parts.select(
        "_part", F.coalesce(F.sum("_sum").over(earlier(Window.orderBy("_part"))), zero).alias("_offset"), F.sum("_sum").over(Window.partitionBy()).alias(total)
    )
    within = F.coalesce(F.sum(worth).over(earlier(Window.partitionBy("_part").orderBy(*order))), zero)
    found = placed.withColumn(before, within).join(F.broadcast(parts), "_part")
    return found.withColumn(before, F.col(before) + F.col("_offset")).drop("_part", "_offset")


def missing_ranges(df: DataFrame, number: str) -> DataFrame:
    """``first_missing, last_missing, missing``: the longest ranges of whole numbers between the smallest and
    the largest ``number`` that no row has.  Nulls and repeated numbers don't matter."""
    checkpoint_dir(df.sparkSession)
    numbers = df.select(F.col(number).cast("long").alias("n")).dropna().distinct()
    placed = numbers.orderBy("n").checkpoint().withColumn("part", F.spark_partition_id())
    within = placed.select("n", F.lag("n").over(Window.partitionBy("part").orderBy("n")).alias("before"))
    # One row for each sorted partition.
    ends = placed.groupBy("part").agg(F.min("n").alias("n"), F.max("n").alias("last"))
    between = ends.select("n", F.lag("last").over(Window.orderBy("part")).alias("before"))
    gaps = within.unionByName(between).where("n - before > 1")
    return gaps.select(
        (F.col("before") + 1).alias("first_missing"), (F.col("n") - 1).alias("last_missing"), (F.col("n") - F.col("before") - 1).alias("missing")
    )
