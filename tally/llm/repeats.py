"""Passages that repeat across documents, found by narrowing down groups of equal windows.

Every byte starts a suffix, and only its first ``length`` bytes, its window, matter: windows that are equal are exactly
the repeated passages.  Sorting all suffixes byte by byte would move every one of them several times.  Instead, windows are
grouped by hashes of growing parts of them, in three passes, and one leaves as soon as no other shares its part:

1. The first part is one short run of bytes from inside the window, its *anchor*: the run with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows share one, so this
   pass moves one value for about 17 suffixes.
2. The next part is everything that the windows around one anchor cover.  Where another document
   has all of it, all these windows are repeated.
3. Of the windows around other anchors, each has the bytes right before the anchor or those right after
   it.  Where neither is the same elsewhere, the anchor alone is repeated.  Windows that are left, mostly at
   the ends of repeated passages, are compared whole.

A pass deals its keys out by value.  A document block sends a key at most once, for its smallest
document, so a passage that every document has costs one key for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bytescan import BYTE_CODE, running_sums, span_hash, text_bytes

#: Windows that can share an anchor.
SPREAD = 32
#: Bytes scanned at a time.
SEGMENT = 1 << 17
#: Bytes of text in a block, about, and blocks for each range of keys.
BLOCK, PER_BUCKET = 6 << 20, 2

_U64 = np.uint64
_PACKS = "bucket int, block int, keys binary, wholes binary, docs binary, starts binary, counts binary, sides binary"
_PACK_NAMES = ["keys", "wholes", "docs", "starts", "counts", "sides"]
_RUNS = "block int, final boolean, starts binary, counts binary"


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, hash of the anchor, hash of all they cover, hashes of its sides.

    The sides are 16 bits each for half of a window's other bytes before the anchor, and after it; 0 where no
    window of the run has so many there.
    """
    spread = min(SPREAD, 1 << ((2 * length // 3).bit_length() - 1))
    size = length - spread + 1
    side = spread // 2
    found = [np.zeros((0, 5), np.uint64)]
    for a in range(0, len(data) - length + 1, SEGMENT):
        part = data[a : a + SEGMENT + length - 1]
        windows = len(part) - length + 1
        sums = running_sums(BYTE_CODE[part])
        runs = len(part) - size + 1
        at = np.arange(runs, dtype=np.uint64)
        rank = span_hash(sums, at.view(np.int64), at.view(np.int64) + size)
        best = (rank & ~_U64(SEGMENT * 2 - 1)) | at
        step = 1
        while step < spread:
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        anchor = (best & _U64(SEGMENT * 2 - 1)).astype(np.int64)
        # The last length - 1 starts of a text have no whole window.
        ends = bounds[(bounds > a) & (bounds < a + len(part) + length)] - a
        short = (ends[:, None] - np.arange(1, length)).ravel()
        valid = np.ones(windows + 1, dtype=bool)
        valid[short[(short >= 0) & (short < windows)]] = False
        valid[-1] = False
        new = valid[:-1].copy()
        new[1:] &= ~valid[:-2] | (anchor[1:windows] != anchor[: windows - 1])
        stop = valid[:-1] & (~valid[1:] | np.append(anchor[1:windows] != anchor[: windows - 1], True))
        first, last = np.flatnonzero(new), np.flatnonzero(stop)
        whole = span_hash(sums, first, last + length)
        at = anchor[first]
        left = np.where(at - first >= side, span_hash(sums, np.maximum(at - side, 0), at + size) & _U64(0xFFFE) | _U64(1), 0)
        right = np.where(last + length - at - size >= side, span_hash(sums, at, np.minimum(at + size + side, len(part))) & _U64(0xFFFE) | _U64(1), 0)
        columns = (first + a).astype(np.uint64), (last - first + 1).astype(np.uint64), rank[at], whole, left << _U64(16) | right
        found.append(np.stack(columns, axis=1))
    return tuple(np.concatenate(found).T)


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table.select(["id", "text"]), [("id", "ascending"), ("text", "ascending")]))


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and bounds of a block's documents in one fixed order."""
    table = _ordered(table)
    data, bounds = text_bytes(table["text"])
    return table["id"].to_numpy(), data, bounds


def _deal(block: int, buckets: int, keys: np.ndarray, *more: np.ndarray) -> pa.Table:
    """One row for each bucket; keys are sorted, and each bucket gets a range of them."""
    cuts = np.searchsorted(keys >> _U64(32), (np.arange(buckets + 1, dtype=np.uint64) << _U64(32)) // _U64(buckets))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    columns = [[_packed(x[cuts[i] : cuts[i + 1]]) for i in full] for x in (keys, *more)]
    return _packs(full, [block] * len(full), columns + [[None] * len(full)] * (len(_PACK_NAMES) - len(columns)))


def _packs(buckets: list[int], blocks: list[int], columns: list[list[bytes | None]]) -> pa.Table:
    return pa.table(
        [pa.array(buckets, pa.int32()), pa.array(blocks, pa.int32()), *(pa.array(x, pa.binary()) for x in columns)],
        names=["bucket", "block", *_PACK_NAMES],
    )


def _packed(values: np.ndarray) -> bytes:
    """First the first bytes of all values, then the second ones, and so on: bytes that hardly change then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values, and the row of each."""
    data, bounds = text_bytes(column)
    width = np.dtype(kind).itemsize
    out = np.empty((len(data) // width, width), np.uint8)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a // width : b // width] = data[a:b].reshape(width, -1).T
    n = np.diff(bounds) // width
    return out.reshape(-1).view(kind), np.repeat(np.arange(len(n)), n)


def _first_pass(length: int, buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, data, bounds = _read(table)
        return _deal(key[0].as_py(), buckets, np.unique(_anchors(data, bounds, length)[2]))

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each pack of sorted keys, the keys that another block has too."""
    keys, row = _values(table["keys"], np.uint64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(keys), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    cuts = np.searchsorted(row[shared], np.arange(len(table) + 1))
    keys = keys[shared]
    packs = [_packed(keys[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"block": table["block"], "keys": pa.array(packs, pa.binary())})


def _second_pass(length: int, buckets: int):
    def run(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        ids, data, bounds = _read(table)
        start, count, anchor, whole, sides = _anchors(data, bounds, length)
        doc = ids[np.searchsorted(bounds, start.astype(np.int64), side="right") - 1].astype(np.int64)
        elsewhere = np.unique(_values(shared["keys"], np.uint64)[0]) if len(shared) else np.zeros(0, np.uint64)
        order = np.lexsort((doc, whole, anchor))
        start, count, anchor, whole, doc, sides = (x[order] for x in (start, count, anchor, whole, doc, sides))
        same = anchor[1:] == anchor[:-1]
        keep = np.isin(anchor, elsewhere)
        keep[1:] |= same
        keep[:-1] |= same
        start, count, anchor, whole, doc, sides = (x[keep] for x in (start, count, anchor, whole, doc, sides))
        if not len(ids) or not len(start):
            return _deal(0, buckets, np.zeros(0, np.uint64))
        # Of equal neighbourhoods only those in the smallest document can be new.
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
        old = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        block = key[0].as_py()
        done = [_packed(start[old].astype(np.uint32)), _packed(count[old].astype(np.uint8))]
        done = _packs([-1 - block], [block], [[None], [None], [None], done[:1], done[1:], [None]])
        columns = anchor, whole, doc, start.astype(np.uint32), count.astype(np.uint8), sides.astype(np.uint32)
        return pa.concat_tables([done, _deal(block, buckets, *(x[~old] for x in columns))])

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Runs that a smaller document has whole are final; where an anchor has other surroundings too, windows must be looked at."""
    if table["bucket"][0].as_py() < 0:
        return _runs(table["block"], [True] * len(table), table["starts"], table["counts"])
    anchor, row = _values(table["keys"], np.uint64)
    whole, doc = _values(table["wholes"], np.uint64)[0], _values(table["docs"], np.int64)[0]
    starts, counts = _values(table["starts"], np.uint32)[0], _values(table["counts"], np.uint8)[0]
    order = np.lexsort((doc, whole, anchor))
    anchor_, whole_, doc_ = anchor[order], whole[order], doc[order]
    next_whole = np.append(True, (anchor_[1:] != anchor_[:-1]) | (whole_[1:] != whole_[:-1]))
    old = np.zeros(len(order), dtype=bool)
    old[order] = doc_ > doc_[np.flatnonzero(next_whole)][np.cumsum(next_whole) - 1]
    sides = _values(table["sides"], np.uint32)[0]
    mixed = np.zeros(len(order), dtype=bool)
    for side in (sides >> 16, sides & 0xFFFF):
        order = np.lexsort((whole, side, anchor))
        next_side = np.append(True, (anchor[order][1:] != anchor[order][:-1]) | (side[order][1:] != side[order][:-1]))
        next_whole = next_side | np.append(True, whole[order][1:] != whole[order][:-1])
        kinds = np.add.reduceat(next_whole.astype(np.int64), np.flatnonzero(next_side))
        mixed[order] |= (kinds[np.cumsum(next_side) - 1] > 1) & (side[order] > 0)
    out = []
    for final, chosen in ((True, old), (False, mixed & ~old)):
        cuts = np.searchsorted(row[chosen], np.arange(len(table) + 1))
        full = np.flatnonzero(cuts[1:] > cuts[:-1])
        s, c = starts[chosen], counts[chosen]
        out.append(_runs(table["block"].take(pa.array(full)), [final] * len(full), [_packed(s[cuts[i] : cuts[i + 1]]) for i in full], [_packed(c[cuts[i] : cuts[i + 1]]) for i in full]))
    return pa.concat_tables(out)


def _runs(block, final, starts, counts) -> pa.Table:
    as_binary = lambda x: x if isinstance(x, pa.ChunkedArray) else pa.array(x, pa.binary())
    return pa.table({"block": block, "final": pa.array(final, pa.bool_()), "starts": as_binary(starts), "counts": as_binary(counts)})


def _spread(runs: pa.Table) -> np.ndarray:
    """Every window start of packed runs."""
    starts, counts = _values(runs["starts"], np.uint32)[0].astype(np.int64), _values(runs["counts"], np.uint8)[0].astype(np.int64)
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _third_pass(length: int, buckets: int):
    def run(key: tuple, table: pa.Table, runs: pa.Table) -> pa.Table:
        ids, data, bounds = _read(table)
        open_ = _spread(runs.filter(pc.invert(runs["final"])))
        hashes = [np.zeros(0, np.uint64)]
        open_.sort()
        for a in range(0, len(data), SEGMENT):
            mine = open_[np.searchsorted(open_, a) : np.searchsorted(open_, a + SEGMENT)] - a
            if len(mine):
                hashes.append(span_hash(running_sums(BYTE_CODE[data[a : a + SEGMENT + length - 1]]), mine, mine + length))
        hashes = np.concatenate(hashes)
        doc = ids[np.searchsorted(bounds, open_, side="right") - 1].astype(np.int64)
        order = np.lexsort((doc, hashes))
        return _deal(key[0].as_py(), buckets, hashes[order], np.zeros(0), doc[order], open_[order].astype(np.uint32))

    return run


def _settle_windows(table: pa.Table) -> pa.Table:
    """Windows that a smaller document has too."""
    hashes, row = _values(table["keys"], np.uint64)
    doc, starts = _values(table["docs"], np.int64)[0], _values(table["starts"], np.uint32)[0]
    order = np.lexsort((doc, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    old = np.zeros(len(order), dtype=bool)
    old[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    cuts = np.searchsorted(row[old], np.arange(len(table) + 1))
    starts = starts[old]
    packs = [starts[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return _runs(table["block"], [True] * len(packs), [_packed(x) for x in packs], [b"\x01" * len(x) for x in packs])


def _cut(length: int):
    def run(key: tuple, table: pa.Table, runs: pa.Table) -> pa.Table:
        ids, data, bounds = _read(table)
        edges = np.zeros(len(data) + 1, dtype=np.int32)
        final = runs.filter(runs["final"])
        starts, counts = _values(final["starts"], np.uint32)[0].astype(np.int64), _values(final["counts"], np.uint8)[0].astype(np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + counts + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        gone_before = np.append(0, np.cumsum(gone))
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        first[bounds[:-1][bounds[:-1] < len(data)]] = gone[bounds[:-1][bounds[:-1] < len(data)]]
        opened = np.flatnonzero(first)
        last = gone.copy()
        last[:-1] &= ~gone[1:] | first[1:]
        closed = np.flatnonzero(last) + 1
        spans = np.searchsorted(opened, bounds)
        within = np.repeat(bounds[:-1], np.diff(spans))
        pair = pa.StructArray.from_arrays([pa.array(opened - within), pa.array(closed - within)], names=["start", "end"])
        kept = bounds - gone_before[bounds]
        left = data[~gone].tobytes()
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(bounds),
                "n_removed": np.diff(gone_before[bounds]),
                "spans": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pair),
                "kept_text": pa.array([left[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary()),
                "others": _ordered(table)["others"],
            }
        )

    return run


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``length`` bytes or more that a document with a smaller id has too.

    Returns ``doc_id, n_bytes, n_removed, spans, kept_text, others`` for every row: spans are the removed
    runs as byte offsets (start, end), kept_text holds the other bytes of the UTF-8 text, and others the
    remaining columns of ``docs``.  A byte goes if any string of ``length`` bytes that covers it also starts in
    a document with a smaller id; texts are judged as they came in.  A null text is empty.  Rows with a null id
    have no order and stay as they are.  Rows that share an id don't remove each other's passages.

    Documents are dealt into blocks of about BLOCK bytes, so a task's work doesn't grow with the input.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK + 2
    buckets = -(-blocks // PER_BUCKET)
    rest = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    others = (F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))).alias("others")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), others)
    texts = rows.where("id is not null").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")

    firsts = texts.applyInArrow(_first_pass(length, buckets), _PACKS).select("bucket", "block", "keys")
    shared = firsts.groupBy("bucket").applyInArrow(_shared, "block int, keys binary").groupBy("block")
    seconds = texts.cogroup(shared).applyInArrow(_second_pass(length, buckets), _PACKS)
    runs = seconds.groupBy("bucket").applyInArrow(_settle, _RUNS)
    thirds = texts.cogroup(runs.groupBy("block")).applyInArrow(_third_pass(length, buckets), _PACKS)
    windows = thirds.groupBy("bucket").applyInArrow(_settle_windows, _RUNS)
    spans = "array<struct<start: long, end: long>>"
    kind = rows.schema["others"].dataType.simpleString()
    cut = texts.cogroup(runs.unionAll(windows).groupBy("block")).applyInArrow(
        _cut(length), f"doc_id long, n_bytes long, n_removed long, spans {spans}, kept_text binary, others {kind}"
    )
    size = F.octet_length("text").cast("long")
    return cut.unionByName(
        rows.where("id is null").select(
            F.col("id").alias("doc_id"), size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.array().cast(spans).alias("spans"), F.encode("text", "UTF-8").alias("kept_text"), "others"
        )
    )


def removed_repeats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` without the passages that earlier ones have."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept_text", 256).alias("kept_sha256"))
