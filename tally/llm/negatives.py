"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are kept by dimension.  For each anchor, dimensions are read in the order of their weight in it.  What the
dimensions still to come can add lies between two bounds, known from each one's smallest and largest value; a
candidate goes as soon as these bounds put it outside all that is looked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

#: Rows in a block of candidates, and in a block of anchors.
CANDIDATES, ANCHORS = 8192, 16_384
#: Dimensions that are read before candidates are looked at again.
STEP = 8


def by_dimension(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each dimension; short vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out.T)


def scan(anchor: np.ndarray, columns: np.ndarray, ranges: np.ndarray, open_: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that ``keep(lowest, highest)`` never turned down, and their exact scores.

    ``open_`` marks the candidates to begin with, ``ranges`` has each dimension's smallest and largest value.
    """
    n = min(len(anchor), len(columns))
    order = np.argsort(-np.abs(anchor[:n]), kind="stable")
    order = order[: np.count_nonzero(anchor[:n])]
    adds = np.sort(anchor[order] * ranges[:, order], axis=0)
    still = np.concatenate([np.cumsum(adds[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
    rows = np.flatnonzero(open_)
    score = np.zeros(len(rows), np.int64)
    for first in range(0, len(order), STEP):
        some = order[first : first + STEP]
        for dimension in some:
            score += anchor[dimension] * (columns[dimension] if len(rows) == columns.shape[1] else columns[dimension][rows])
        lowest, highest = still[:, min(first + STEP, len(order))]
        good = keep(score + lowest, score + highest)
        if not good.all():
            rows, score = rows[good], score[good]
        if not len(rows):
            break
    return rows, score


def _at_least(scores: np.ndarray, k: int) -> int | None:
    """The ``k``-th highest score, if there are so many."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else None


def _best(rows: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    return np.lexsort((ids[rows], -score))[:k]


def _positives(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids, labels, columns, ranges = _block(candidates)
    found = [(np.zeros(0, np.int64),) * 3]

    def keep(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        least = _at_least(lowest, k)
        return np.ones(len(lowest), bool) if least is None else highest >= least

    for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), by_dimension(anchors["weights"]).T, strict=True):
        rows, score = scan(vector, columns, ranges, (labels == label) & (ids != anchor), keep)
        best = _best(rows, score, ids, k)
        found.append((np.full(len(best), anchor), ids[rows[best]], score[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, candidates: pa.Table, k: int, low: int, high: int) -> pa.Table:
    ids, labels, columns, ranges = _block(candidates)
    found = [(np.zeros(0, np.int64),) * 5]
    for anchor, label, vector, positives in zip(
        anchors["id"].to_pylist(), anchors["label"].to_pylist(), by_dimension(anchors["weights"]).T, anchors["positives"].to_pylist(), strict=True
    ):
        windows = [(p["positive_id"], s, -(-low * s // 100), high * s // 100) for p in positives if (s := p["positive_score"]) >= 0]

        def keep(lowest: np.ndarray, highest: np.ndarray, windows: list = windows) -> np.ndarray:
            good = np.zeros(len(lowest), bool)
            for _, _, least, most in windows:
                may = (highest >= least) & (lowest <= most)
                surely = _at_least(lowest[(lowest >= least) & (highest <= most)], k)
                good |= may if surely is None else may & (highest >= surely)
            return good

        if windows:
            rows, score = scan(vector, columns, ranges, labels != label, keep)
        for positive, own, least, most in windows:
            inside = np.flatnonzero((score >= least) & (score <= most))
            best = inside[_best(rows[inside], score[inside], ids, k)]
            found.append((np.full(len(best), anchor), np.full(len(best), positive), np.full(len(best), own), ids[rows[best]], score[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _block(candidates: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    columns = by_dimension(candidates["weights"])
    ranges = np.stack([columns.min(axis=1), columns.max(axis=1)]) if columns.size else np.zeros((2, len(columns)), np.int64)
    return candidates["id"].to_numpy(), candidates["label"].to_numpy(), columns, ranges


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    weights_col: str = "weights",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of whole-number weights; higher ones come first, ties by the smaller id.  An anchor's
    positives are its best ``positives`` other rows of the same label.  For each, the best ``negatives`` rows of other labels are
    returned whose score is ``low`` to ``high`` % of the positive's.  A pair without any has no row.

    Rows with a null id, label, vector or weight take no part; of rows that share an id, the one with the smallest
    vector and label counts.  A shorter vector has weight 0 in further dimensions.  Other columns aren't looked at.

    Rows are dealt into blocks at random, whatever their label, and each block of anchors meets each block of candidates.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(weights_col).cast("array<long>").alias("weights"), is_anchor.alias("asks")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("weights", lambda x: x.isNotNull()))
    rows = rows.groupBy("id").agg(F.min(F.struct("weights", "label", "asks")).alias("row")).select("id", "row.*").checkpoint()
    n, asking = rows.agg(F.count("id"), F.count_if("asks")).first()
    blocks = {"candidates": max(1, -(-n // CANDIDATES)), "anchors": max(1, -(-asking // ANCHORS))}
    own = lambda side: F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(side)
    every = lambda side: F.explode(F.expr(f"sequence(0L, {blocks[side] - 1}L)")).alias(side)
    candidates = rows.select("id", "label", "weights", own("candidates"), every("anchors")).groupBy("candidates", "anchors")
    meet = lambda anchors: anchors.select("*", every("candidates"), own("anchors")).groupBy("candidates", "anchors").cogroup(candidates)

    def place(order: tuple[str, ...], score: str, other: str) -> Column:
        return F.row_number().over(Window.partitionBy(*order).orderBy(F.desc(score), other))

    # Columns of their own, as they meet those that they come from.
    anchors = rows.where("asks").select(*(F.col(c).alias(c) for c in ("id", "label", "weights")))
    near = meet(anchors).applyInArrow(lambda a, b: _positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("place", place(("anchor_id",), "positive_score", "positive_id"))
    near = near.where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = meet(anchors.join(near, "id")).applyInArrow(lambda a, b: _negatives(a, b, negatives, low, high), schema)
    ranked = hard.withColumn("rank", place(("anchor_id", "positive_id"), "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
