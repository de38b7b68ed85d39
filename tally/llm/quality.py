"""Quality of documents by weak supervision.

Simple rules look at a text and vote for good, vote for bad, or abstain.  No rule is trusted as it
stands: expectation maximisation estimates from all documents how often each rule's votes are right,
and a document's quality is the probability that follows from its votes.

Everything is built from Spark SQL functions.  The texts are read once; votes are counted by pattern,
and there are at most 3 ** (number of rules) patterns, however many documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

#: White space between words: space, and tab to carriage return.
SPACE = " \t\n\x0b\f\r"
#: Frequent function words of the languages that are expected: English, German, French, Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for on was with as "
    "der die und den von zu das ist mit für "
    "de la le les des et un une que pour "
    "el los del y en por con para una"
).split()
#: Estimation ends when no figure moves by more than this, or after so many steps.
TOLERANCE, STEPS = 1e-6, 500


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, one row for each document; no text is carried along.

    ``n_repeat_words`` counts the words that stand in a run of five words found twice or more in the
    text, the first included.  A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
        lines.alias("lines"),
    )
    n = F.size("words")
    # Five copies of the words, each one word further on, side by side.
    five = F.transform(F.arrays_zip(*(F.slice("words", 1 + k, n - 4) for k in range(5))), lambda run: F.xxhash64(run))
    runs = words.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_marks",
        "n_capital_runs",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_intersect("words", F.lit(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
        F.when(n >= 5, five).alias("runs"),
    )
    # Sorted with their places, equal runs are neighbours.
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    placed = runs.withColumn(
        "runs", F.when(repeats, F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    )
    same = lambda run, i: (F.get("runs", i - 1)["run"] == run["run"]) | (F.get("runs", i + 1)["run"] == run["run"])
    found = placed.withColumn(
        "at", F.array_sort(F.transform(F.filter("runs", lambda run, i: F.coalesce(same(run, i), F.lit(False))), lambda run: run["at"]))
    )
    covered = F.aggregate(
        "at",
        F.struct(F.lit(0).alias("words"), F.lit(-5).alias("last")),
        lambda sum_, at: F.struct((sum_["words"] + F.least(F.lit(5), at - sum_["last"])).alias("words"), at.alias("last")),
    )["words"]
    return found.select(*runs.drop("runs").columns, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _vote(bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, 0 to abstain."""
    return F.coalesce(F.when(bad, -1).when(good, 1), F.lit(0))


def rules() -> dict[str, Column]:
    """Votes by rule, over the columns of :func:`text_measures`; on less than 20 words most abstain."""
    share = lambda part, whole="n_words": F.try_divide(F.col(part), F.col(whole))
    long_ = F.col("n_words") >= 20
    return {
        "symbols": _vote(share("n_symbols") > 0.3, long_ & (share("n_symbols") < 0.1)),
        "capitals": _vote(share("n_capital_runs") > 0.5, long_ & (share("n_capital_runs") < 0.1)),
        "word_length": _vote((share("word_chars") > 15) | (share("word_chars") < 2), long_ & share("word_chars").between(3, 10)),
        "function_words": _vote(long_ & (F.col("n_function_words") < 2), F.col("n_function_words") >= 3),
        "marks": _vote(long_ & (share("n_marks", "word_chars") > 0.1), long_ & (share("n_marks", "word_chars") < 0.05)),
    }


def estimate_accuracies(patterns: list[tuple[int, tuple[int, ...]]]) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents, and for each rule how often its votes on good and on bad ones are right.

    ``patterns``: how many documents got these votes, for every pattern that occurs.  A rule starts at
    0.8 and counts as right in eight of ten imagined votes, so one that never votes stays there.
    """
    good, rates = 0.8, [(0.8, 0.8)] * len(patterns[0][1] if patterns else ())
    for _ in range(STEPS):
        weights = [(n, votes, 1 / (1 + math.exp(-_log_odds(good, rates, votes)))) for n, votes in patterns]
        total = sum(n for n, _, _ in weights)
        new = []
        for k in range(len(rates)):
            hits = [sum(n * p for n, v, p in weights if v[k] > 0), sum(n * (1 - p) for n, v, p in weights if v[k] < 0)]
            votes = [sum(n * p for n, v, p in weights if v[k]), sum(n * (1 - p) for n, v, p in weights if v[k])]
            new.append(tuple((h + 8) / (v + 10) for h, v in zip(hits, votes, strict=True)))
        share = (sum(n * p for n, _, p in weights) + 8) / (total + 10)
        moved = max([abs(share - good), *(abs(a - b) for x, y in zip(new, rates, strict=True) for a, b in zip(x, y, strict=True))])
        good, rates = share, new
        if moved < TOLERANCE:
            break
    return good, rates


def _evidence(rate: tuple[float, float]) -> tuple[float, float]:
    """What a vote for good and a vote for bad add to the log odds of a good document."""
    on_good, on_bad = rate
    return math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)


def _log_odds(good: float, rates: list[tuple[float, float]], votes: tuple[int, ...]) -> float:
    return math.log(good / (1 - good)) + sum(_evidence(r)[v < 0] for r, v in zip(rates, votes, strict=True) if v)


def probability_good(good: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, given its columns of votes."""
    odds = F.lit(math.log(good / (1 - good)))
    for name, rate in rates.items():
        for_good, for_bad = _evidence(rate)
        odds = odds + F.when(F.col(name) > 0, for_good).when(F.col(name) < 0, for_bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def rate_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id``, the measures, each rule's vote, ``p_good``, ``base_failed`` and ``kept`` for every row.

    A text fails outright with fewer than ten words, or with over 20 % of its words in repeated runs of
    five.  Other texts are kept from ``p_good`` = ``least`` on.  A null text has no words and fails.
    Every row is rated on its own, so null and repeated ids stay as they are; other columns are not
    looked at.
    """
    checkpoint_dir(docs.sparkSession)
    votes = rules()
    rated = text_measures(docs, id_col, text_col).withColumns({f"vote_{k}": v.cast("int") for k, v in votes.items()}).checkpoint()
    names = [f"vote_{k}" for k in votes]
    # At most 3 ** len(names) rows.
    patterns = rated.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    good, rates = estimate_accuracies([(row["n"], tuple(row[v] for v in names)) for row in patterns])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        rated.withColumn("p_good", probability_good(good, dict(zip(names, rates, strict=False))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("p_good") >= least))
    )


def document_quality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict on every one of ``documents``."""
    return rate_quality(spark.read.parquet(f"{folder}/documents.parquet"))
