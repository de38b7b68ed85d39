"""Counting and merging counts.

Every aggregate here is a sum or a count, so Spark combines partial results
inside each map task before the shuffle: a key that holds a large share of
all rows still sends one row per map task, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "cnt") -> DataFrame:
    """Rows per key as ``bigint``; every row counts, repeated rows included."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_counts(df: DataFrame, keys: Sequence[str] | str, cnt: str = "cnt") -> DataFrame:
    """Sum partial counts per key, in 64 bits."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(cnt).cast("long")).alias(cnt))


def distinct_counts(df: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """One row per distinct (key, count) pair."""
    return df.select(key, cnt).dropDuplicates([key, cnt])


def count_physical_lines(df: DataFrame, key: str, line: Sequence[str], name: str = "cnt") -> DataFrame:
    """Distinct ``line`` identities per key, so a line delivered twice counts once.

    Deduplicates on (key, line identity) first, which keeps a hot key spread
    over many partitions, then counts per key with map-side combining.
    """
    physical = df.select(key, *line).dropDuplicates([key, *line])
    return count_by(physical, key, name)


def add_counts(left: DataFrame, right: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Per key, the sum of both sides' counts; a key missing on one side adds 0."""
    both = left.select(key, F.col(cnt).cast("long").alias(cnt)).unionByName(
        right.select(key, F.col(cnt).cast("long").alias(cnt))
    )
    return merge_counts(both, key, cnt)
