"""Exact nearest vectors by inner product, term at a time.

Vectors are sparse rows of integer weights.  A block of candidates is turned into postings, one list of
(candidate, weight) for each dimension.  Every dimension of a query scatters its weighted postings into a
dense array of scores, the best of a block are selected, and the blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

#: Rows in a block of candidates, and in a block of queries; and queries that are scored together.
CANDIDATES, QUERIES, TOGETHER = 4096, 16_384, 256


def quantise(vector: str, steps: int = 256) -> Column:
    """Each component times ``steps``, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their weights, short vectors filled up with zeros."""
    rows = rows.sort_by("id")
    vectors = rows["weights"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy(), out


def _best(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids, weights = _matrix(queries)
        ids, candidates = _matrix(candidates)
        found = [(np.zeros(0, np.int64),) * 3]
        for first in range(0, len(query_ids), TOGETHER):
            some = slice(first, first + TOGETHER)
            found += _best_of_some(query_ids[some], weights[some], ids, candidates, k)
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    return run


def _best_of_some(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    scores = np.zeros((len(query_ids), len(ids)), dtype=np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        posting, asking = np.flatnonzero(candidates[:, term]), np.flatnonzero(queries[:, term])
        if len(posting) == len(ids) and len(asking) == len(query_ids):
            scores += queries[:, term, None] * candidates[:, term]
        else:
            scores[np.ix_(asking, posting)] += queries[asking, term, None] * candidates[posting, term]
    found = []
    for query, line in zip(query_ids, scores, strict=True):
        others = np.flatnonzero(ids != query)
        line = line[others]
        if len(line) > k:  # all that reach the k-th highest score; ids are in order, so ties go to the smallest
            near = np.flatnonzero(line >= np.partition(line, len(line) - k)[len(line) - k])
            others, line = others[near], line[near]
        top = np.argsort(-line, kind="stable")[:k]
        found.append((np.full(len(top), query), ids[others[top]], line[top]))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", weights_col: str = "weights") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the highest inner product.

    Queries are the rows of which ``is_query`` holds; every row but the query's own is a candidate.  Ties go
    to the smaller id.  Rows with a null id, a null vector or a null weight take no part; of rows that share an id,
    the one with the smallest vector counts.  A shorter vector has weight 0 in further dimensions.

    Each block of queries meets each block of candidates once; blocks have a bounded number of rows.  Up to QUERIES queries
    the candidates move once, however many there are.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(weights_col).cast("array<long>").alias("weights"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("weights", lambda x: x.isNotNull()))
    rows = rows.groupBy("id").agg(F.min_by("asks", "weights").alias("asks"), F.min("weights").alias("weights")).checkpoint()
    n, asking = rows.agg(F.count("id"), F.count_if("asks")).first()
    blocks = {"candidates": max(1, -(-n // CANDIDATES)), "queries": max(1, -(-asking // QUERIES))}
    own = lambda side: F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(side)
    every = lambda side: F.explode(F.expr(f"sequence(0L, {blocks[side] - 1}L)")).alias(side)
    candidates = rows.select("id", "weights", own("candidates"), every("queries")).groupBy("candidates", "queries")
    # Columns of their own, as they meet those that they come from.
    queries = rows.where("asks").select(F.col("id").alias("id"), F.col("weights").alias("weights"))
    queries = queries.select("*", every("candidates"), own("queries")).groupBy("candidates", "queries")
    best = queries.cogroup(candidates).applyInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("weights", quantise("embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
