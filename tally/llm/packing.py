"""Pack documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents, and attention cost (the sum of squared
lengths).  A piece goes to the open sequence that can take it under every one of them and is left
with the smallest weighted residual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.tokens import WordTokenizer, default_tokenizer, in_parts
from tally.session import checkpoint_dir

#: Tokens that are packed together, as a multiple of a sequence's capacity.
GROUP_SEQUENCES = 256


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", width: int = 4
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each document, ``end_id`` last.

    Only documents of more than ``capacity`` ids are cut, every ``capacity`` ids.  ids are packed as
    little-endian unsigned numbers of ``width`` bytes, 4 or 2; an id that doesn't fit into 2 bytes fails.  A null text is empty
    and gives ``end_id`` alone.
    """
    kind = {2: "<u2", 4: "<u4"}[width]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in (part for whole in batches for part in in_parts(whole, 1)):
            ids, at = encoder.encode(batch.column(1))
            rows, pieces, starts, lengths, packed = [], [], [], [], []
            end = np.array([end_id], dtype=kind).tobytes()
            if len(ids) and ids.max() >> 8 * width:
                raise ValueError(f"token id {ids.max()} doesn't fit into {width} bytes")
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                data = ids[a:b].astype(kind).tobytes() + end
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(min(capacity, b - a + 1 - start))
                    packed.append(data[width * start : width * (start + capacity)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest pieces first.

    A piece asks for (length, 1, length ** 2).  Of the sequences with room for all three, it goes to
    the one whose weighted residual is smallest afterwards; a new one opens if there is none.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((0, 3))
    number = np.zeros(0, np.int64)
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min() if len(lengths) else 0
    scale = weights / capacities
    for i in order:
        asks = np.array([lengths[i], 1, lengths[i] ** 2], dtype=float)
        after = left - asks
        fits = (after >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, ((after * scale) ** 2).sum(axis=1), np.inf)
            k = int(norm.argmin())
        else:
            k = len(left)
            left = np.vstack([left, capacities])
            number = np.append(number, opened)
            opened += 1
        sequence[i], offset[i] = number[k], capacities[0] - left[k, 0]
        left[k] -= asks
        if left[k, 0] < shortest or left[k, 1] < 1:  # full
            left[k], number[k] = left[-1], number[-1]
            left, number = left[:-1], number[:-1]
    return sequence, offset


def about_tokens(docs: DataFrame, text_col: str = "text") -> int:
    """Roughly how many tokens the texts have, from their bytes."""
    return int(docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4 + 1), F.lit(0.0))).first()[0])


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    documents: int = 4096,
    attention: int | None = None,
    weights: tuple[float, ...] = (1.0, 0.01, 0.01),
    tokens: int | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    All other columns, such as ``ids``, stay: a sequence is the ids of its rows by ``offset``.  Columns that have the added
    names already are replaced.  A sequence holds at most ``capacity`` tokens, ``documents`` pieces, and ``attention`` as sum of
    squared lengths (``capacity`` ** 2 if not given, which never binds).  Pieces are dealt at random into
    groups of about 256 sequences, and each group is packed on its own; at most one sequence of a group stays
    mostly empty.  A piece over a capacity, or without a length, fails.  Ties go by the other columns.

    ``tokens`` is about how many tokens there are.  If it isn't given, the pieces are kept in the checkpoint folder and counted.
    """
    capacities = np.array([capacity, documents, attention or capacity**2], dtype=float)
    pieces = pieces.drop("sequence_id", "offset")
    if tokens is None:
        checkpoint_dir(pieces.sparkSession)
        pieces = pieces.checkpoint()
        tokens = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    names, groups = pieces.columns, max(1, round(tokens / (capacity * GROUP_SEQUENCES)))
    group = "_" + max(names, key=len)  # a name that no column has

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(names).sort_by([(c, "ascending") for c in names])
        if table["length"].null_count or (table["length"].to_numpy() > min(capacities[0], capacities[2] ** 0.5)).any():
            raise ValueError("a piece has no length or is longer than a sequence can take")
        sequence, offset = best_fit(table["length"].to_numpy(), capacities, np.array(weights))
        sequence = key[0].as_py() + sequence * groups
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset.astype(np.int64)))

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.withColumn(group, F.pmod(F.xxhash64(*names), F.lit(groups))).groupBy(group).applyInArrow(run, schema)


def packed_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of ``documents`` with its place in a sequence of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(cut_documents(docs, default_tokenizer()), tokens=about_tokens(docs))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
