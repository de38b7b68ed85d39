"""Shards along a Hilbert curve through several columns of metadata.

Each column is cut into ranges with about as many rows, and a row's ranges are a point in a grid.  The
Hilbert curve visits every point and stays near: rows that are close on it are close in every column.
Shards are runs of the curve, so each one covers a small part of every column's values, and readers
that filter by any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.rank import with_position

#: Bits for each column: 2 ** BITS ranges.
BITS = 6


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, a grid of 2 ** ``bits`` in every dimension.

    Goes from the highest bit to the lowest and undoes the rotation of each smaller cube, then
    interleaves the bits as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    bit = high
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), high
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> b) & 1)
    return index


def _number(docs: DataFrame, name: str) -> Column:
    """A number in the column's order; of a string, its first seven bytes decide."""
    if dict(docs.dtypes)[name] != "string":
        return F.col(name).cast("double")
    head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("double")


def shard(docs: DataFrame, by: Sequence[str], shards: int, key: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Add ``curve``, ``shard`` from 0 and ``slot`` from 0, the place in the shard, to every row.

    Shards are runs of the Hilbert curve through the columns ``by``; their numbers of rows differ by one at
    most.  Null is the lowest value.  Rows at one point go by ``key``, then by a hash of all other columns, so
    equal rows may stand in any order.  All columns of ``docs`` move with their rows, texts too;
    :func:`write_shards` writes them.
    """
    if clash := {"curve", "shard", "slot"} & {*docs.columns}:
        raise ValueError(f"docs already has {sorted(clash)}")
    numbers = {c: _number(docs, c) for c in by}
    cuts = docs.agg(*(F.percentile_approx(x, [i / 2**bits for i in range(1, 2**bits)], 10_000).alias(c) for c, x in numbers.items())).first()
    edges = [np.unique(cuts[c] or []) for c in by]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        points = [np.searchsorted(e, c.fillna(-np.inf).to_numpy(), side="right") for e, c in zip(edges, columns, strict=True)]
        return pd.Series(hilbert_index(np.stack(points, axis=1), bits))

    rest = [F.col(c) for c in docs.columns if c != key and not dict(docs.dtypes)[c].startswith("map")]
    # Range sorts send a sample of their keys to the driver, so texts are none.
    placed = with_position(docs.withColumn("curve", curve(*numbers.values())), [F.col("curve"), F.col(key), *([F.xxhash64(*rest)] if rest else [])], pos="_pos")
    total = placed.agg(F.count(F.lit(1))).first()[0]
    # Shard s holds the positions from ceil(s * total / shards) on.
    number = F.floor((F.col("_pos") - 1) * shards / F.lit(max(total, 1))) if total * shards < 2**52 else F.expr(f"((_pos - 1) * cast({shards} as decimal(38, 0))) div {total}")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return placed.withColumn("shard", number.cast("int")).withColumn("slot", (F.col("_pos") - 1 - first).cast("long")).drop("_pos")


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write Parquet below ``path``, one folder for each shard, in curve order; fails if ``path`` exists."""
    ordered = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def sharded_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` in one of 16 shards by source, language and length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    sharded = shard(docs.withColumn("size", size), ["source", "lang", "size"], 16)
    return sharded.select(
        "doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
