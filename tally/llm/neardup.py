"""Near-duplicate documents: min-max hashing, then exact comparison of shingle sets.

Every document is reduced to a signature.  Each permutation of the hash space gives two values,
the smallest and the largest hash of the set, so half the permutations fill a signature of the
same length.  Documents that agree on a band of the signature become candidates; whole sets
decide about links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bytescan import mix, text_bytes, words
from tally.llm.components import connected_components
from tally.llm.tokens import in_parts
from tally.session import checkpoint_dir

#: Permutations of the hash space; each gives a smallest and a largest value.
PERMUTATIONS = 64
#: Signature values in a band.  With 128 values in 32 bands, two documents with a similarity of
#: 0.8 share no band with a probability of 5e-8.
BAND = 4
#: Documents of one candidate cluster that are compared in one block.
BLOCK = 128

_U64 = np.uint64


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words; of the whole text if it has fewer words."""
    if not len(hashes):
        return hashes
    runs = max(len(hashes) - size + 1, 1)
    total = np.full(runs, min(len(hashes), size), dtype=np.uint64)
    for i in range(min(len(hashes), size)):
        total = mix(total + hashes[i : i + runs])
    return np.unique(total)


def _permute(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))
    return (seeds >> _U64(32)).astype(np.uint32)[:, None] | np.uint32(1), seeds.astype(np.uint32)[:, None]


def signature(items: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each permutation, 2 * ``permutations`` in all."""
    factor, shift = _permute(permutations)
    low, high = [], []
    folded = (items >> _U64(32)).astype(np.uint32)
    for i in range(0, len(folded), 2048):
        x = folded[None, i : i + 2048] * factor
        x ^= x >> np.uint32(15)
        x *= factor
        x += shift
        low.append(x.min(axis=1))
        high.append(x.max(axis=1))
    return np.stack([np.min(low, axis=0), np.max(high, axis=0)], axis=1).ravel()


def _bands(signature_: np.ndarray, band: int) -> np.ndarray:
    rows = signature_.reshape(-1, band).astype(np.uint64)
    key = np.arange(len(rows), dtype=np.uint64)
    for i in range(band):
        key = mix(key + rows[:, i])
    return key


def _sign(size: int, permutations: int, band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            hashes, at = words(*text_bytes(batch.column(1)))
            sizes, marks, bands = [], [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                items = shingles(hashes[a:b], size)
                sizes.append(len(items))
                marks.append((items.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(items)) if len(items) else _U64(0)))
                bands.append(_bands(signature(items, permutations), band).view(np.int64) if len(items) else None)
            marks = np.array(marks, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "mark_a", "mark_b", "bands"],
            )

    return run


def _link(size: int, percent: int):
    """Links between the groups of one block of documents; documents of one group are linked already."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("group", "ascending"), ("id", "ascending")])
        hashes, at = words(*text_bytes(block["text"]))
        sets = [shingles(hashes[a:b], size) for a, b in zip(at[:-1], at[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(items, kind="stable")
        _, item = np.unique(items, return_inverse=True)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(item))])
        holders, item_at = owner[order], np.concatenate([[0], np.cumsum(sizes)])
        known = block["group"].to_numpy()
        group = np.searchsorted(known, known)
        for i in range(len(sets)):
            # Two documents in different groups can't both be in the first document's group.
            if group[i] == group[0] and (i or group[-1] == group[0]):
                continue
            mine = item[item_at[i] : item_at[i + 1]]
            lengths = cuts[mine + 1] - cuts[mine]
            places = np.repeat(cuts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[places], minlength=len(sets))
            near = (shared > 0) & (100 * shared >= percent * (sizes + sizes[i] - shared))
            joined = np.unique(group[near])
            group[np.isin(group, joined)] = joined[0]
        links = np.unique(np.stack([known, known[group]], axis=1)[known != known[group]], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _grouped(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """``clusters`` with each document's ``group`` moved to where ``links`` lead."""
    moves = connected_components(links).select(F.col("id").alias("group"), F.col("component").alias("_to"))
    return clusters.join(moves, "group", "left").select("id", "component", F.coalesce("_to", "group").alias("group"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    permutations: int = PERMUTATIONS,
    band: int = BAND,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of word shingles share at least ``percent`` % of their
    union; ``component_id`` is the smallest id that links lead to, and ``kept`` marks the one
    document of each group that has this id.  A-Z count as lower case.  A text with fewer words than a
    shingle is one shingle.  A null text or one without words has an empty set and is linked with
    nothing.  Rows with a null id are kept and linked with nothing; rows that share an id are one
    document.  Other columns of ``docs`` are not looked at.

    Equal sets meet once, through one representative.  Candidates are found by links from each
    bucket's members to its smallest id, never by pairs.  Clusters of candidates are compared in
    blocks of bounded size, and a block returns at most one link for each document.  The work grows with
    a cluster's size times the number of its documents that are outside its largest group.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = docs.mapInArrow(
        _sign(shingle_words, permutations, band),
        "id long, n_shingles long, mark_a long, mark_b long, bands array<long>",
    ).checkpoint()

    marks = ["n_shingles", "mark_a", "mark_b"]
    firsts = signed.where("n_shingles > 0").groupBy(*marks).agg(F.min("id").alias("first")).checkpoint()

    # Buckets of representatives, and a link from each member to the smallest one.
    members = signed.join(firsts.select(F.col("first").alias("id"), *marks), ["id", *marks]).select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    candidates = members.join(buckets.select("bucket", "hub").checkpoint(), "bucket").where("id != hub").select("id", "hub").distinct()
    clusters = connected_components(candidates, "id", "hub")

    # Each cluster is dealt into blocks, and its smallest id goes into every one: near-copies of one text are
    # linked through it.
    linked = lambda met: docs.join(met, "id").groupBy(*(c for c in met.columns if c not in ("id", "group"))).applyInArrow(_link(shingle_words, percent), "a long, b long")
    place = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks")).checkpoint()
    everywhere = F.when(F.col("id") == F.col("component"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array(place(F.col("blocks"))))
    met = clusters.join(sizes, "component").select("id", F.col("id").alias("group"), "component", F.explode(everywhere).alias("block"))
    grouped = _grouped(clusters.withColumn("group", F.col("id")), linked(met)).checkpoint()

    # Where a cluster of several blocks is left with several groups, documents outside its largest group meet
    # all others.  That group's documents don't meet each other again.
    counts = grouped.join(sizes.where("blocks > 1"), "component").groupBy("component", "group").agg(F.count("id").alias("n"))
    largest = counts.groupBy("component").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    largest = largest.select("component", F.col("top.group").alias("main"), blocks(F.col("top.n")).alias("inner"), blocks(F.col("n") - F.col("top.n")).alias("outer"))
    inside = F.col("group") == F.col("main")
    met = (
        grouped.join(largest.checkpoint(), "component")
        .withColumn("mine", F.when(inside, F.col("outer") + place(F.col("inner"))).otherwise(place(F.col("outer"))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)))
        .where("mine != other")
        .select("id", "group", "component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    )
    groups = _grouped(grouped, linked(met)).select("id", F.col("group").alias("component"))

    firsts = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(*marks, F.coalesce("component", "first").alias("component")).checkpoint()
    return signed.drop("bands").join(firsts, marks, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal ``documents``, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
