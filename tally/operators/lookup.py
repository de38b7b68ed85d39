"""Lookups: one value per key from a dimension table, and the left join to it.

The join never fans out, because the dimension is first reduced to one row
per key.  No side is broadcast by hint: adaptive execution measures the
reduced dimension at run time and broadcasts it only when it is small, and
otherwise keeps a shuffled join, splitting skewed partitions of the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(dim: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key`` holding the ``value`` of its last row in ``order``.

    ``order`` lists columns that give the writing order, for instance the file
    name and the line number.  Rows tied on all of them must be copies.
    """
    seq = F.struct(*[F.col(c) for c in order])
    return dim.groupBy(key).agg(F.max_by(F.col(value), seq).alias(value))


def first_and_last(
    dim: DataFrame, key: str, value: str, order: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Per key: the number of rows, the first and the last ``value`` in ``order``."""
    seq = F.struct(*[F.col(c) for c in order])
    return (
        dim.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min_by(F.col(value), seq).alias("first_" + value),
            F.max_by(F.col(value), seq).alias("last_" + value),
        )
        .where(F.col("n_lines") >= min_rows)
    )


def left_lookup(df: DataFrame, dim: DataFrame, on: str, missing: str | None = None) -> DataFrame:
    """Left outer equi-join of ``df`` to a dimension with one row per key.

    Unmatched left rows stay, with nulls (or ``missing``) in the looked-up
    columns; unmatched dimension rows go.
    """
    joined = df.join(dim, on, "left")
    if missing is None:
        return joined
    extra = [c for c in dim.columns if c != on]
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(missing)).alias(c) if c in extra else F.col(c) for c in joined.columns]
    )


def keys_without_match(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose key is on no ``dim`` row (an anti join)."""
    return df.join(dim.select(on), on, "left_anti")


#: A dimension with at most this many bytes of text and keys is broadcast to every task.
BROADCAST_BYTES = 64 << 20
#: Rows of one key that one task gets when the dimension is not broadcast.
ROWS_PER_TASK = 1_000_000


def left_lookup_facts(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left outer join of a large fact table to a dimension with one row per key.

    The dimension is measured first (one job over the dimension only).  Up to
    ``broadcast_bytes`` it is broadcast, and the facts are joined where they lie,
    without a shuffle.  Beyond that the join is shuffled, and every key with
    more than ``rows_per_task`` fact rows is spread over as many tasks as its
    rows need: they get a salt from a hash of the row, and only these keys'
    dimension rows are copied, once per salt.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in dim.columns), F.lit(0))
    if (dim.agg(F.sum(width)).first()[0] or 0) <= broadcast_bytes:
        return facts.join(F.broadcast(dim), on, "left")
    counts = facts.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    # No more keys than the facts have times rows_per_task rows, and 10,000 at most.
    least = F.greatest(F.lit(rows_per_task), F.ceil(F.lit(facts.count() / 10_000)))
    hot = F.broadcast(counts.where(F.col("_n") > least).select(on, F.ceil(F.col("_n") / least).cast("long").alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1))
    salted_facts = facts.join(hot, on, "left").withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), salts))
    salted_dim = dim.join(hot, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)))
    return salted_facts.drop("_salts").join(salted_dim.drop("_salts"), [on, "_salt"], "left").drop("_salt")
