"""Token sequences written in the order in which training reads them.

A keyed Feistel permutation gives every sequence a slot in a shuffled order that no one has to store:
the slot follows from the sequence's number and the key.  Shards hold consecutive slots as records of one
size, so a reader finds slot n by arithmetic, reads on from there, and can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bytescan import mix
from tally.llm.packing import cut_documents
from tally.llm.tokens import default_tokenizer
from tally.operators.lookup import left_lookup_facts
from tally.operators.rank import with_position
from tally.session import checkpoint_dir

#: Rounds of the permutation.
ROUNDS = 6


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Place of each number in a permutation of 0 to ``n`` - 1.

    The network permutes the next power of four; a result beyond ``n`` goes through it again until it is below
    (cycle-walking), which keeps it a permutation.
    """
    half = max(((n - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.uint64([key * ROUNDS + turn]))) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def training_shards(
    sequences: DataFrame, length: int, key: int = 1, per_shard: int = 1024, pad: int = 0, order: Sequence[str] = (), width: int = 4
) -> DataFrame:
    """``shard, first_slot, sequences, data``: all rows of ``sequences`` in shuffled order.

    ``ids`` holds a sequence as little-endian unsigned numbers of ``width`` bytes, ``length`` of them at most.  ``data`` has a record of
    ``width * length + 4`` bytes for each slot: the number of ids, then the ids, filled up with ``pad``.
    Null ids are an empty sequence; a longer one fails.  Other columns are not looked at.

    Sequences are numbered by the columns ``order``, ties by their ids, however the input is partitioned; so the same
    rows and ``key`` give the same order anywhere, and a run can go on where another ended.  Each partition of the result, and so
    each file written from it, holds consecutive slots.
    """
    spark = sequences.sparkSession
    checkpoint_dir(spark)
    ids = F.coalesce("ids", F.lit(b""))
    fits = F.octet_length(ids) <= width * length
    ids = F.when(fits, ids).otherwise(F.raise_error(F.lit("a sequence doesn't fit into its record")).cast("binary"))
    kept = sequences.select(F.struct(*order, F.xxhash64("ids").alias("_ids")).alias("place"), ids.alias("ids")).checkpoint()
    kept = kept.withColumn("row", F.monotonically_increasing_id())
    total = kept.count()
    shards = max(1, -(-total // per_shard))
    files = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy() - 1, total, key))

    slots = with_position(kept.select("row", "place"), [F.col("place")], pos="number").select("row", slot("number").alias("slot"))
    placed = left_lookup_facts(kept.drop("place"), slots.checkpoint(), "row").withColumn("shard", F.expr(f"slot div {per_shard}"))
    placed = placed.repartitionById(files, F.expr(f"cast(shard * {files} div {shards} as int)")).sortWithinPartitions("slot")
    count = F.unhex(F.lpad(F.hex(F.expr(f"octet_length(ids) div {width}")), 8, "0"))
    filler = F.lit(pad.to_bytes(width, "little"))
    return placed.select("shard", "slot", F.concat(count, F.rpad("ids", width * length, filler)).alias("record")).mapInArrow(
        _join_records, "shard long, first_slot long, sequences long, data binary"
    )


def _join_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shard, from records sorted by slot."""
    rows = ((shard, slot, record) for batch in batches for shard, slot, record in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for shard, records in groupby(rows, key=itemgetter(0)):
        records = list(records)
        data = b"".join(record for *_, record in records)
        columns = [shard], [records[0][1]], [len(records)], pa.array([data], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], names=["shard", "first_slot", "sequences", "data"])


def read_slots(shards: DataFrame, length: int, first: int, last: int, width: int = 4) -> DataFrame:
    """``slot, ids`` of the slots from ``first`` to ``last``, from the shards that hold them only."""
    size = width * length + 4
    wanted = shards.where(f"first_slot <= {last} and first_slot + sequences > {first}")
    slots = wanted.select("data", "first_slot", F.explode(F.expr("sequence(first_slot, first_slot + sequences - 1)")).alias("slot"))

    @F.pandas_udf("array<long>")
    def ids(record: pd.Series) -> pd.Series:
        return record.map(lambda x: np.frombuffer(x, f"<u{width}", int.from_bytes(x[:4], "big"), 4).astype(np.int64))

    start = ((F.col("slot") - F.col("first_slot")) * size + 1).cast("int")
    return slots.where(f"slot between {first} and {last}").select("slot", ids(F.substring("data", start, F.lit(size))).alias("ids"))


def training_order_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all ``documents`` in sequences of up to 1024, as shuffled shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sequences = cut_documents(docs, default_tokenizer(), capacity=1024, width=2)
    return training_shards(sequences, 1024, order=["doc_id", "piece"], width=2)
