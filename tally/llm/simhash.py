"""Near-duplicate texts by fingerprints of 64 bits that differ in few places.

Bit i of a fingerprint says whether most of the text's word shingles have bit i set in their hashes.
Fingerprints that are close agree on some part of their bits, so those that share a part meet in a bucket.  There
they are compared in vertical bit planes: one machine word holds one bit of 64 fingerprints, and a few words of
carry-save counters hold 64 distances at once.  Words in which every distance is too large are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tally.llm.components import connected_components
from tally.llm.tokens import in_parts
from tally.session import checkpoint_dir

SEED = 42
#: Fingerprints that share a bucket by chance, about; more parts make for fuller agreement and more buckets.
BY_CHANCE = 64
#: Rows that are compared in one group, about; and rows of one bucket that are compared with each other in one go.
GROUP, CHUNK = 65_536, 8192

_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, size: int = 4) -> int:
    """The fingerprint of a text's runs of ``size`` words, repeated ones included; 0 without words.

    A-Z count as lower case.  A text with fewer words is one run.
    """
    words = text.lower().split()
    if not words:
        return 0
    text, size = b" ".join(words), min(size, len(words))
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    runs, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for first in range(0, runs, GROUP):
        spans = zip(starts[first : min(first + GROUP, runs)], ends[first + size - 1 :], strict=False)
        hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<u8")[0])


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            found = np.array([fingerprint(text or b"", size) for text in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return run


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words: bit j of word w in row i is bit i of fingerprint 64 * w + j.  One more word is empty."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros((64, (-(-len(prints) // 64) + 1) * 64), np.uint8)
    out[:, : len(prints)] = bits.T
    return np.packbits(out, axis=1, bitorder="little").view("<u8")


def close_at(planes: np.ndarray, asked: np.ndarray, apart: int, radius: int) -> np.ndarray:
    """The rows i, of those ``asked`` for, that differ from row i + ``apart`` in ``radius`` bits at most.

    Counters start so high that one bit too many makes them overflow.
    """
    asked = np.packbits(np.pad(asked, (0, -len(asked) % 64)), bitorder="little").view("<u8")
    at = np.flatnonzero(asked)
    left, (skip, shift) = asked[at], divmod(apart, 64)
    start = 2 ** radius.bit_length() - 1 - radius
    counters = [np.full(len(at), _ALL if start >> k & 1 else 0, np.uint64) for k in range(radius.bit_length())]
    for i in range(0, 64, 8):
        some = planes[i : i + 8]
        others = some[:, at + skip]
        if shift:
            others = others >> np.uint64(shift) | some[:, at + skip + 1] << np.uint64(64 - shift)
        differ = some[:, at] ^ others
        for a, b in zip(differ[::2], differ[1::2], strict=True):
            either = a ^ b
            carry = a & b | either & counters[0]
            counters[0] = counters[0] ^ either
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            left = left & ~carry
        alive = left != 0
        if not alive.all():
            at, left, counters = at[alive], left[alive], [c[alive] for c in counters]
            if not len(at):
                break
    word, bit = np.nonzero(np.unpackbits(left.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word] * 64 + bit


def linked(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each fingerprint to the first one that can be reached through close ones in its bucket."""
    order = np.argsort(buckets, kind="stable")
    prints, buckets = prints[order], buckets[order]
    later = np.searchsorted(buckets, buckets, side="right") - np.arange(len(buckets)) - 1
    planes, group = bit_planes(prints), np.arange(len(prints))
    for apart in range(1, int(later.max(initial=0)) + 1):
        first = close_at(planes, later >= apart, apart, radius)
        while len(first := first[group[first] != group[first + apart]]):
            a, b = group[first], group[first + apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (further := group[group]).tobytes() != group.tobytes():
                group = further
    moved = np.flatnonzero(group != np.arange(len(group)))
    return prints[moved], prints[group[moved]]


def part_masks(n: int, radius: int) -> list[int]:
    """Bits that must agree for two fingerprints to meet, for each way to agree; any two within ``radius`` meet.

    64 bits are cut into parts.  At most ``radius`` of them can differ, so all others agree.  There are as many parts
    as ``n`` fingerprints need to share a bucket with few others by chance.
    """
    parts = radius + 1
    while parts < 64 and 2 ** (64 * (parts - radius) // parts) * BY_CHANCE < n:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(some) for some in combinations(masks, parts - radius)]


def _close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all ``fingerprint`` values, each given once, within ``radius`` of each other."""
    n = prints.count()
    masks = np.array(part_masks(n, radius), np.uint64).view(np.int64).tolist()
    mask = F.explode(F.array(*(F.struct(F.lit(i).alias("way"), F.lit(m).alias("bits")) for i, m in enumerate(masks))))
    dealt = prints.select("fingerprint", mask.alias("mask"))
    dealt = dealt.select("fingerprint", F.xxhash64("mask.way", F.col("fingerprint").bitwiseAND(F.col("mask.bits"))).alias("bucket"))

    # Chunks of a large bucket meet in pairs.
    large = dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks")).where("chunks > 1").checkpoint()
    if large.take(1):
        mine = dealt.join(large, "bucket", "left").withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1))))
        mine = mine.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1)))
        dealt = mine.select("fingerprint", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("bucket"))

    def run(rows: pa.Table) -> pa.Table:
        a, b = linked(rows["fingerprint"].to_numpy().view(np.uint64), rows["bucket"].to_numpy(), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    groups = F.pmod("bucket", F.lit(max(1, n * len(masks) // GROUP)))
    return dealt.groupBy(groups.alias("part")).applyInArrow(run, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits (1 or more); ``component_id`` is the smallest id
    that links lead to.  A null or empty text has fingerprint 0 and is linked like any other.  A row without an
    id is linked too but gives no component its id; where no row has one, ``component_id`` is null.  Repeated rows
    stay.  Other columns aren't looked at.

    Equal fingerprints are compared once, and a bucket returns one link for each of its members at most.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign(shingle_words), "id long, fingerprint long").checkpoint()
    firsts = signed.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    found = connected_components(_close_links(firsts.select("fingerprint"), radius)).withColumnRenamed("id", "fingerprint")
    firsts = firsts.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    components = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(components, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_fingerprints_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` with close fingerprints, on shingles of four words."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
