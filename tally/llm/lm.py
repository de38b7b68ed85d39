"""A log-bilinear language model, trained by noise-contrastive estimation.

Words fall into classes: each of the most frequent words is a class of its own, and the others share
classes by their last two bytes.  A text's probability is that of each word's class given the classes
of the two words before it, times the share of the word in its class.  The first factor is the model: the log
probability of a class is linear in a vector for it and in one for each word of its context.

Spark counts words and pairs of classes over the whole corpus; training needs only these counts.  The
number of classes grows with the root of the vocabulary, up to MOST_OWN + ENDINGS, so the counts that
training gets stay below a known size, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bytescan import LOWER, text_bytes, word_spans
from tally.llm.tokens import in_parts
from tally.session import checkpoint_dir

#: Words with a class of their own at most, and classes of the others.
MOST_OWN, ENDINGS = 1024, 256
#: Words before a word that the model looks at.
CONTEXT = 2
#: Words of at least one in this many tokens are known to every task; there are at most as many.
KNOWN = 2_000_000
#: Added to the count of every word, and of one unseen word.
ADDED = 0.1
#: Stands for the end of a text.
END = 0
#: Size of the vectors, noise words for each word of the corpus, and steps of training.
SIZE, NOISE, STEPS = 24, 10, 400
#: Bytes of text that a task works on at a time, and words whose vectors it multiplies at a time.
PART, AT_ONCE = 2 << 20, 1 << 16


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash and ending, texts one after another with END last, and the n + 1 bounds."""
    data, bounds = text_bytes(column)
    words, starts, ends = word_spans(data, bounds)
    last = LOWER[data[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, LOWER[data[np.maximum(ends - 2, 0)]], 0)
    at = np.searchsorted(starts, bounds)
    hashes = np.insert(words.view(np.int64), at[1:], END)
    return hashes, np.insert((last * 31 + before) % ENDINGS, at[1:], 0), at + np.arange(len(at))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in in_parts(whole, 0, PART)):
        hashes, endings, _ = _tokens(batch.column(0))
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(endings[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])


class Vocabulary:
    """Counts of the frequent words, and of the classes of all words."""

    def __init__(self, counts: DataFrame):
        """``counts``: ``word, ending, n``, one row for each distinct word."""
        self.tokens, self.types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
        # At most KNOWN rows of 16 bytes: their shares add up to 1.
        known = counts.where(F.col("n") * KNOWN >= self.tokens).select("word", "n").toPandas().sort_values(["n", "word"], ascending=False)
        #: Words with a class of their own, and all classes.
        self.own = min(MOST_OWN, 2 * int(self.types**0.5))
        self.size = self.own + ENDINGS
        frequent = known["word"].to_numpy()[: self.own].astype(np.int64)
        known = known.sort_values("word")
        self.word, self.count = known["word"].to_numpy().astype(np.int64), known["n"].to_numpy().astype(np.int64)
        order = np.argsort(frequent)
        self.frequent, self.class_of = frequent[order], order
        shared = counts.where(~F.col("word").isin(frequent.tolist())) if len(frequent) else counts
        self.class_tokens, self.class_types = np.zeros(self.size), np.zeros(self.size)
        for row in shared.groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("types")).collect():
            self.class_tokens[self.own + row["ending"]] = row["n"]
            self.class_types[self.own + row["ending"]] = row["types"]
        self.end = int(self.classes(np.array([END]), np.array([0]))[0])

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Class of each token."""
        found, at = _find(self.frequent, hashes)
        out = self.own + endings
        out[found] = self.class_of[at[found]]
        return out

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Count of each token, 0 if it isn't among the known words."""
        found, at = _find(self.word, hashes)
        out = np.zeros(len(hashes), dtype=np.int64)
        out[found] = self.count[at[found]]
        return out


def _find(sorted_: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return sorted_[at] == values, at


def _before(classes: np.ndarray, bounds: np.ndarray, end: int) -> list[np.ndarray]:
    """Classes of the token before each one, of the one before that, and so on; a text begins after ends."""
    out = []
    for _ in range(CONTEXT):
        classes = np.roll(classes, 1)
        classes[bounds[:-1]] = end
        out.append(classes)
    return out


def _count_pairs(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        size = vocabulary.size
        total = np.zeros(CONTEXT * size * size, dtype=np.int64)
        for batch in (part for whole in batches for part in in_parts(whole, 0, PART)):
            hashes, endings, bounds = _tokens(batch.column(0))
            classes = vocabulary.classes(hashes, endings)
            for k, before in enumerate(_before(classes, bounds, vocabulary.end)):
                np.add.at(total, (k * size + before) * size + classes, 1)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    return run


def train(pairs: np.ndarray, size: int = SIZE, noise: int = NOISE, steps: int = STEPS, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the classes as context and as target, and the targets' biases, from counts of target (column) by context (row).

    Noise-contrastive estimation: the model learns to tell words of the corpus from ``noise`` times as
    many drawn by frequency alone.  All pairs are looked at in every step, with the expected number of noise
    words, so nothing is sampled.
    """
    classes = len(pairs)
    total = max(pairs.sum(), 1)
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + classes)
    real, fake = (pairs / total).astype(np.float32), (noise * np.outer(pairs.sum(axis=1) / total, share)).astype(np.float32)
    random = np.random.default_rng(1)
    values = [random.normal(0, 0.1, (classes, size)), random.normal(0, 0.1, (classes, size)), np.log(share)]
    values = [x.astype(np.float32) for x in values]
    often = np.log(noise * share).astype(np.float32)
    slow, square = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for step in range(1, steps + 1):
        context, target, bias = values
        chance = 1 / (1 + np.exp(np.clip(often - bias - context @ target.T, -50, 50)))
        slope = real - (real + fake) * chance
        for k, grad in enumerate((slope @ target, slope.T @ context, slope.sum(axis=0))):
            slow[k] += 0.1 * (grad - slow[k])
            square[k] += 0.01 * (grad**2 - square[k])
            move = slow[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
            values[k] = values[k] + np.float32(rate * (1 - step / (steps + 1))) * move
    return tuple(values)


class Model:
    """Log probability of a class after two others.

    Each place of the context has vectors of its own, and what they say is added up.  Both words often say the same,
    such as which language it is, so the sum is scaled by the weight under which the corpus is likeliest.
    """

    def __init__(self, pairs: np.ndarray, end: int, steps: int = STEPS):
        """``pairs``: counts by place of the context, class there, and class of the word; ``end``: the class of ends."""
        near, far = pairs
        share = np.log((near.sum(axis=0) + 1) / (near.sum() + len(near)))
        trained = [train(x, steps=steps) for x in pairs]
        says = [context.astype(float) @ target.T + (bias - share) for context, target, bias in trained]
        # How often each two classes are a context: as often as they are neighbours, but no text goes on after its end.
        contexts = near.T.copy()
        contexts[end] = 0
        contexts[end, end] = near[:, end].sum()
        gain = (near * says[0]).sum() + (far * says[1]).sum()
        likelihood = lambda weight: weight * gain - (contexts * _normaliser(says, share, weight)).sum()
        weight = max(np.linspace(0.4, 1, 7), key=likelihood)
        self.context = [(weight * context).astype(np.float32) for context, _, _ in trained]
        self.target = [target for _, target, _ in trained]
        self.bias = share + weight * sum(bias - share for _, _, bias in trained)
        self.normaliser = _normaliser(says, share, weight).astype(np.float32)

    def log_probability(self, before: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
        """Of each class, given those before it, the nearest first."""
        score = self.bias[classes] - self.normaliser[before[0], before[1]]
        for a in range(0, len(classes), AT_ONCE):
            part = slice(a, a + AT_ONCE)
            for context, target, at in zip(self.context, self.target, before, strict=True):
                score[part] += np.einsum("ij,ij->i", context[at[part]], target[classes[part]])
        return score


def _normaliser(says: list[np.ndarray], share: np.ndarray, weight: float) -> np.ndarray:
    """Log of the sum over all classes, for every context of two: one product of matrices, as the exponential of a sum is a product."""
    near, far = weight * says[0] + share, weight * says[1]
    most = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
    return np.log(np.exp(near - most[0]) @ np.exp(far - most[1]).T) + most[0] + most[1].T


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, classes_after = model.value
        spread = np.log10(vocabulary.class_tokens + ADDED * (vocabulary.class_types + 1))
        for batch in (part for whole in batches for part in in_parts(whole, 2, PART)):
            hashes, endings, bounds = _tokens(batch.column(2))
            classes = vocabulary.classes(hashes, endings)
            counts = vocabulary.counts(hashes)
            alone = classes < vocabulary.own
            share = np.log10(counts + ADDED)
            share[counts == 0] = 0  # added when the word's count is there
            word = np.where(alone, 0, share - spread[classes])
            score = classes_after.log_probability(_before(classes, bounds, vocabulary.end), classes) / np.log(10) + word
            rare = counts == 0
            at = np.concatenate([[0], np.cumsum(rare)])[bounds]
            total = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(np.diff(bounds)),
                    total((counts > 0).astype(np.int64)),
                    total(share),
                    total(score),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes[rare])),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "share", "score", "rare"],
            )

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text, by a model of the texts that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row;
    base_score is by word frequency alone.  A-Z count as lower case, and every text has an end as its
    last token.  A null text is empty.  Where ``held_out`` is null, the text is held out.  Rows with
    a null id are scored like others, and so are rows that share an id; other columns are not looked at.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_col).alias("text"))
    training = docs.where("not held_out").select("text")
    counts = training.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    vocabulary = Vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    pairs = np.zeros(CONTEXT * vocabulary.size**2)
    # At most as many rows as that: 3.3 million.
    found = training.mapInArrow(_count_pairs(shared), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    model = spark.sparkContext.broadcast((vocabulary, Model(pairs.reshape(CONTEXT, vocabulary.size, vocabulary.size), vocabulary.end)))

    scored = docs.mapInArrow(
        _score(model),
        "doc_id long, held_out boolean, n_tokens long, n_known long, share double, score double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Words too rare for every task to know: their counts come by a join.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    added = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("share") + more - F.col("n_tokens") * float(np.log10(vocabulary.tokens + ADDED * (vocabulary.types + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a tenth of them, by checksum of the id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
