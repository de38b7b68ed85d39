"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every node of ``links``; component is the smallest id that can be reached.

    In each pass every node moves to its smallest neighbour, and on from there, and links are drawn
    between the places where their ends are now.  Links within one place go, so each pass has far
    fewer than the one before; only a long chain of rising ids takes a pass for every four.  Only ids
    move.  A pass ends in tables below the shared checkpoint folder, so a lost executor costs one pass,
    and sizes are measured anew, which a checkpoint's estimates are not.  A link with a null end is no link.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    step = count()

    def kept(pairs: DataFrame) -> DataFrame:
        path = f"{folder}/{next(step)}"
        pairs.write.parquet(path)
        return spark.read.schema(pairs.schema).parquet(path)

    links = kept(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b"))
    places = None
    while places is None or links.take(1):
        ends = kept(links.unionAll(links.select("b", "a")).groupBy("a").agg(F.least("a", F.min("b")).alias("b")))
        for _ in range(2):
            ends = _follow(ends, "b", ends)
        ends = kept(ends)
        places = ends if places is None else kept(_follow(places, "b", ends))
        links = kept(_follow(_follow(links, "a", ends), "b", ends).where("a != b").distinct())
    return places.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _follow(pairs: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``pairs`` with ``column`` moved on; a node without a move stays."""
    moves = moves.select(F.col("a").alias(column), F.col("b").alias("_to"))
    return pairs.join(moves, column, "left").withColumn(column, F.coalesce("_to", column)).select("a", "b")
