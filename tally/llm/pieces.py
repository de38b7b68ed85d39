"""Subword pieces of a SentencePiece model, found with joins.

Texts are cut wherever no piece can lie across: between two characters that no piece has next to each other.  Every
distinct unit in between is encoded once.  Its substrings are exploded and joined to the table of pieces; the
matches are the edges of a lattice over the unit's characters, and a fold over the positions keeps the best path to
each (Viterbi).  Texts are then put together from their units.

A unigram model's scores are log probabilities, and the best path has the highest sum, as in the library; only paths that are
equally good can be chosen differently.  In a model made by merges, scores are only ranks; the best path then has the fewest pieces, and of those the best ranks.  Such a model's own
encoder replays the merges instead, so its ids can differ from these; both decode to the same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tally.llm.bytescan import SEGMENT, mix, running_sums, span_hash
from tally.llm.tokens import in_parts
from tally.session import checkpoint_dir

#: File of the default model, in the folder that TOKENIZER_DIR names.
MODEL = "piece_bpe_32k.model"
#: Stands for a space; words begin with it.
SPACE = "▁"
#: Units that every task knows, the most frequent ones; each takes some 20 bytes.  Others come by a join.
KNOWN = 6_000_000
#: Characters up to which a unit's path is found by the fold; it copies the path at each step.
FOLDED = 400
#: Where scores are ranks: what each piece costs besides, and the score of a character without a piece.
PIECE_COST, BYTES_SCORE = 1e7, -1e10


class Pieces:
    """The ordinary pieces of a model, with their ids and the scores that a path adds up."""

    def __init__(self, path: str):
        self.path = path
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = [model.get_score(i) for i in ids]
        ranks = all(score == int(score) for score in scores)
        #: A character that is no piece is written as bytes.
        self.bytes_score = BYTES_SCORE if ranks else min(scores) - 10
        self.table = {model.id_to_piece(i): (i, score - PIECE_COST * ranks) for i, score in zip(ids, scores, strict=True)}
        self.longest = max(map(len, self.table), default=1)

    def rows(self, spark: SparkSession) -> DataFrame:
        """``piece, id, score``; a model has some ten thousand."""
        return spark.createDataFrame([(piece, *found) for piece, found in self.table.items()], "piece string, id int, score double")

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A class for each character, and which classes some piece has next to each other."""
        pairs = {piece[i : i + 2] for piece in self.table for i in range(len(piece) - 1)}
        classes = np.zeros(0x110000, np.int16)
        letters = sorted({ord(c) for pair in pairs for c in pair})
        classes[letters] = np.arange(1, len(letters) + 1)
        together = np.zeros((len(letters) + 1,) * 2, bool)
        for a, b in pairs:
            together[classes[ord(a)], classes[ord(b)]] = True
        return classes, together

    def units(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one string, the n + 1 bounds of its units, a hash of each, and the n + 1 bounds of the texts' units."""
        classes, together = self._pairs
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        whole = "".join(marked)
        letters = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, marked)])
        kind = classes[letters]
        first = np.ones(len(letters) + 1, bool)
        first[1:-1] = ~together[kind[:-1], kind[1:]]
        first[bounds] = True
        cuts = np.flatnonzero(first)
        hashes = [np.zeros(0, np.uint64)]
        done = 0
        while done < len(cuts) - 1:
            end = max(int(np.searchsorted(cuts, cuts[done] + SEGMENT, side="right")) - 1, done + 1)
            some = cuts[done : end + 1] - cuts[done]
            sums = running_sums(mix(letters[cuts[done] : cuts[end]].astype(np.uint64) + np.uint64(1)))
            hashes.append(span_hash(sums, some[:-1], some[1:]))
            done = end
        return whole, cuts, np.concatenate(hashes).view(np.int64), np.searchsorted(cuts, bounds)

    def best_path(self, unit: str) -> list[int]:
        """Ids on the best path through a unit; minus its place, from 1, for a character without a piece."""
        best = [(0.0, 0, 0)]
        for end in range(1, len(unit) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                found = self.table.get(unit[start:end]) or ((-end, self.bytes_score) if start == end - 1 else None)
                if found:
                    ways.append((best[start][0] + found[1], -start, found[0]))
            best.append(max(ways))
        path, end = [], len(unit)
        while end:
            path.append(best[end][2])
            end = -best[end][1]
        return path[::-1]


def byte_ids(path: str) -> list[int]:
    """Ids of the pieces for the bytes 0 to 255."""
    model = SentencePieceProcessor(model_file=path)
    return [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


def _count_units(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole, 0, 2 << 20)):
            whole, cuts, hashes, _ = pieces.units([text or "" for text in batch.column(0).to_pylist()])
            unit, at, n = np.unique(hashes, return_index=True, return_counts=True)
            words = [whole[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(words, pa.string()), pa.array(n)], names=["unit", "word", "n"])

    return run


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``ids`` to rows with a non-empty ``word``, each of which occurs once, and its number of ``letters``.

    Words that are already dealt out by all their columns are not shuffled again.
    """
    # Numbers are found much faster than strings; the piece itself decides.
    table = pieces.rows(words.sparkSession).withColumn("part_hash", F.xxhash64("piece"))
    starts = words.where(F.col("letters") <= FOLDED).select("*", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(1, least({pieces.longest}, length(word) - start + 1))")).alias("size"))
    spans = spans.withColumn("part", F.expr("substring(word, start, size)")).withColumn("part_hash", F.xxhash64("part"))
    found = spans.join(F.broadcast(table), "part_hash", "left").withColumn("id", F.when(F.col("part") == F.col("piece"), F.col("id")))
    # A single character can always be written as bytes; its place stands for them, as a negative id.
    score = F.when(F.col("id").isNull(), pieces.bytes_score).otherwise(F.col("score")).alias("score")
    edge = F.struct((F.col("start") + F.col("size") - 1).alias("end"), "start", score, F.coalesce("id", -F.col("start")).alias("id"))
    edges = found.where(F.col("id").isNotNull() | (F.col("size") == 1)).groupBy(*words.columns).agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    # ``paths`` has the best path to each place before ``end``, ``best`` the last edge of the best one to ``end`` so far.
    nothing = F.expr(
        "struct(cast(array() as array<struct<score: double, ids: array<int>>>) as paths, 0 as end, struct(0D as score, 0 as back, 0 as id) as best)"
    )

    def path_to_end(state: Column) -> Column:
        before = F.get(state["paths"], -state["best"]["back"] - 1)["ids"]
        return F.when(state["end"] == 0, F.array().cast("array<int>")).otherwise(F.array_append(before, state["best"]["id"]))

    def follow(state: Column, edge: Column) -> Column:
        before = F.when(edge["start"] - 1 == state["end"], state["best"]["score"]).otherwise(F.get(state["paths"], edge["start"] - 1)["score"])
        way = F.struct((before + edge["score"]).alias("score"), (-edge["start"]).alias("back"), edge["id"].alias("id"))
        done = F.array_append(state["paths"], F.struct(state["best"]["score"].alias("score"), path_to_end(state).alias("ids")))
        same_end = F.struct(state["paths"].alias("paths"), state["end"].alias("end"), F.greatest(state["best"], way).alias("best"))
        return F.when(edge["end"] == state["end"], same_end).otherwise(F.struct(done.alias("paths"), edge["end"].alias("end"), way.alias("best")))

    taken = edges.select(*words.columns, F.aggregate("edges", nothing, follow, path_to_end).alias("ids"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [pieces.best_path(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], names=[*batch.schema.names, "ids"])

    schema = ", ".join(f"{name} {kind}" for name, kind in words.dtypes) + ", ids array<int>"
    taken = taken.unionByName(words.where(F.col("letters") > FOLDED).mapInArrow(walk, schema))

    codes = F.lit(byte_ids(pieces.path))

    def as_bytes(place: Column) -> Column:
        digits = F.hex(F.encode(F.substr(F.col("word"), place, F.lit(1)), "UTF-8"))
        return F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda i: F.get(codes, F.conv(F.substr(digits, i, F.lit(2)), 16, 10).cast("int")))

    spelled = F.flatten(F.transform("ids", lambda i: F.when(i < 0, as_bytes(-i)).otherwise(F.array(i))))
    return taken.withColumn("ids", F.when(F.exists("ids", lambda i: i < 0), spelled).otherwise(F.col("ids")))


class Known:
    """Ids of many units, in a few arrays."""

    def __init__(self, units: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        """``sizes``: how many of ``ids`` each unit has, one unit after another."""
        ends = np.cumsum(sizes)
        order = np.argsort(units.view(np.uint64))
        self.units = units.view(np.uint64)[order]
        self.sizes, self.first = sizes[order].astype(np.int32), (ends - sizes)[order].astype(np.int64 if len(ids) >> 31 else np.int32)
        self.ids = ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.int32)
        # Hashes are spread evenly, so their first bits lead close to their place.
        self.shift = np.uint64(64 - max(len(units) // 4, 2).bit_length())
        self.near = np.searchsorted(self.units, np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, units: np.ndarray) -> np.ndarray:
        """Place of each unit, -1 if it isn't known."""
        if not len(self.units):
            return np.full(len(units), -1)
        units = units.view(np.uint64)
        at = np.minimum(self.near[units >> self.shift], len(self.units) - 1)
        todo = np.flatnonzero(self.units[at] < units)
        while len(todo):
            at[todo] += 1
            todo = todo[at[todo] < len(self.units)]
            todo = todo[self.units[at[todo]] < units[todo]]
        at = np.minimum(at, len(self.units) - 1)
        return np.where(self.units[at] == units, at, -1)


def _put_together(pieces: Pieces, known):
    """Each text's ids; where a unit isn't known, minus its number among ``rare``, from 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in (part for whole in batches for part in in_parts(whole, 1, 1 << 20)):
            _, _, hashes, bounds = pieces.units([text or "" for text in batch.column(1).to_pylist()])
            at = table.find(hashes)
            rare = at < 0
            sizes = np.where(rare, 1, table.sizes[at] if len(table.sizes) else 1)
            ends = np.cumsum(np.append(0, sizes))
            source = np.repeat(np.where(rare, 0, table.first[at] if len(table.first) else 0) - ends[:-1], sizes) + np.arange(ends[-1])
            ids = table.ids[source].astype(np.int32) if len(table.ids) else np.zeros(len(source), np.int32)
            before = np.cumsum(np.append(0, rare))
            ids[ends[:-1][rare]] = np.repeat(before[bounds[:-1]], np.diff(before[bounds])) - np.arange(before[-1]) - 1
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values)) for cuts, values in ((ends[bounds], ids), (before[bounds], hashes[rare]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["doc_id", "ids", "rare"])

    return run


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row, also without an id or with a repeated one; a null or empty text has no ids.

    The most frequent units are shared with every task, KNOWN at most.  Texts with others get those by a join.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    pieces = Pieces(path)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counted = texts.select("text").mapInArrow(_count_units(pieces), "unit long, word string, n long")
    # Counted here, so that long and short words come from one pass over the texts.
    counted = counted.groupBy("unit", "word").agg(F.sum("n").alias("n"), F.max(F.length("word")).alias("letters"))
    level = F.floor(F.log2("n")).cast("int")
    encoded = encode_words(counted.select("unit", "word", "letters", level.alias("level")), pieces).select("unit", "level", "ids").checkpoint()

    # At most 64 levels of frequency; as many of the highest ones are shared as fit.
    levels = sorted(encoded.groupBy("level").count().collect(), reverse=True)
    total, least = 0, 64
    for row in levels:
        total += row["count"]
        if total <= KNOWN:
            least = row["level"]
    shared = encoded.where(F.col("level") >= least).select("unit", "ids").toArrow()
    lists = shared["ids"].combine_chunks()
    known = spark.sparkContext.broadcast(
        Known(shared["unit"].to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False))
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    coded = texts.mapInArrow(_put_together(pieces, known), f"doc_id {kind}, ids array<int>, rare array<long>")
    if total <= KNOWN:
        return coded.drop("rare")

    coded = coded.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    wanted = coded.select("row", F.posexplode("rare").alias("place", "unit"))
    missing = wanted.join(encoded.where(F.col("level") < least).select("unit", F.col("ids").alias("found")), "unit")
    missing = missing.groupBy("row").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "found"))), lambda x: x["found"]).alias("found"))
    whole = F.flatten(F.transform("ids", lambda i: F.when(i < 0, F.get("found", -i - 1)).otherwise(F.array(i))))
    return coded.join(missing, "row", "left").select("doc_id", F.when(F.size("rare") > 0, whole).otherwise(F.col("ids")).alias("ids"))


def decoded_text(path: str, ids: str = "ids") -> Column:
    """The text of a column of ids, without the space that encoding puts first."""
    model = SentencePieceProcessor(model_file=path)
    codes = [model.id_to_piece(i).encode().hex() for i in range(model.get_piece_size())]
    for b, i in enumerate(byte_ids(path)):
        codes[i] = f"{b:02x}"
    # One constant, split once when the query is planned.
    table = F.split(F.lit(",".join(codes)), ",")
    data = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
    return F.substr(F.replace(F.decode(data, "UTF-8"), F.lit(SPACE), F.lit(" ")), F.lit(2))


def decode(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """``key, decoded`` from rows of ``key, ids``."""
    return encoded.select(key, decoded_text(path).alias("decoded"))


def encoded_documents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` with its piece ids and a checksum of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return encoded.select("doc_id", "ids", F.crc32(F.encode(decoded_text(path), "UTF-8")).alias("text_crc32"))
