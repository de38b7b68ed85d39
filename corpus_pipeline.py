"""From raw documents to packed training sequences.

    python -m corpus_pipeline /tables /out/packed

Each stage gets what the one before kept, as a table with the columns of ``documents`` (doc_id, text,
...); the last one returns the sequences' token ids, each document's piece with its place.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.neardup import near_duplicates
from tally.llm.packing import about_tokens, cut_documents, pack
from tally.llm.quality import rate_quality
from tally.llm.repeats import remove_repeats
from tally.llm.tokens import default_tokenizer
from tally.session import build_session, checkpoint_dir


def _kept(docs: DataFrame, rate: Callable[..., DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``rate`` keeps.

    Each row is rated under a number of its own, as ids may be missing or repeated.  The numbers follow from how the
    rows lie in their files, so ``docs`` must come from files or be kept in memory.
    """
    number = "_" + max(docs.columns, key=len)  # a name that no column has
    rows = docs.withColumn(number, F.monotonically_increasing_id())
    turned_down = rate(rows, id_col=number).where("not kept").select(F.col("doc_id").alias(number))
    return rows.join(turned_down, number, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep.  Null, empty and very short texts go; repeated rows are judged alike."""
    return _kept(docs, rate_quality)


def _first_of_each(docs: DataFrame, id_col: str) -> DataFrame:
    """Groups of near-duplicates by the rows' numbers; the row with the smallest ``doc_id`` is kept, then the first one."""
    names = docs.select(F.col(id_col).alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", id_col).alias("place"))
    groups = near_duplicates(docs, id_col=id_col).select("doc_id", "component_id").join(names, "doc_id")
    firsts = groups.groupBy("component_id").agg(F.min_by("doc_id", "place").alias("first"))
    return groups.join(firsts, "component_id").select("doc_id", (F.col("doc_id") == F.col("first")).alias("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and so one of several equal rows.

    Texts without words are nobody's duplicates and stay.
    """
    return _kept(docs, _first_of_each)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing else go.

    A character that is cut in two goes whole.  ``n_chars``, if there is one, is counted again.  Documents without an id have no
    place in the order and stay as they are; those that share one don't cut each other.
    """
    cut = remove_repeats(docs)
    text = F.replace(F.make_valid_utf8(F.col("kept_text").cast("string")), F.lit("�"), F.lit(""))
    left = cut.select("doc_id", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept_text").cast("string")).alias("text"), "n_removed", "others")
    left = left.where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\f\r")) != ""))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(own.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: each document's token ids and where they stand; long documents come in several pieces."""
    return pack(cut_documents(docs, default_tokenizer()), tokens=about_tokens(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` below ``folder``; what each one keeps is written below the checkpoint folder.

    An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
