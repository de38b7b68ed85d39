"""Distributed positions and top-k against brute force in Python."""

import random

from pyspark.sql import functions as F

from tally.operators.rank import count_desc, sort_within_partitions, top_k_per_group, with_position
from plan_text import physical_plan


def test_global_positions_match_a_python_sort(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", rnd.randint(1, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, cnt bigint").repartition(7)
    got = {r.key: r.pos for r in with_position(df, [F.col("cnt").desc(), F.col("key")]).collect()}
    expected = {key: i + 1 for i, (key, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_grouped_positions_match_a_python_sort(spark):
    rnd = random.Random(11)
    # One group holds about a third of all rows.
    rows = [("hot" if rnd.random() < 0.34 else f"g{rnd.randint(0, 30)}", i, rnd.randint(0, 5)) for i in range(4000)]
    df = spark.createDataFrame(rows, "grp string, line bigint, cnt bigint").repartition(5)
    got = {(r.grp, r.line): r.pos for r in with_position(df, [F.col("cnt"), F.col("line")], ["grp"]).collect()}
    expected = {}
    for grp in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == grp), key=lambda r: (r[2], r[1]))
        expected.update({(grp, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_positions_with_free_ties_are_a_permutation_by_count(spark):
    rows = [(f"k{i}", i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, cnt bigint").repartition(3)
    got = sorted((r.pos, r.cnt) for r in with_position(df, count_desc()).collect())
    assert [p for p, _ in got] == list(range(1, 201))
    assert [c for _, c in got] == sorted((c for _, c in rows), reverse=True)


def test_empty_input_gets_no_positions(spark):
    df = spark.createDataFrame([], "key string, cnt bigint")
    assert with_position(df, count_desc()).count() == 0


def test_top_k_per_group(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1)]
    df = spark.createDataFrame(rows, "g string, key string, cnt bigint")
    got = {(r.g, r.key): r.pos for r in top_k_per_group(df, ["g"], [F.col("cnt").desc(), F.col("key").desc()], 2).collect()}
    assert got == {("a", "y"): 1, ("a", "x"): 2, ("b", "x"): 1}


def test_sort_within_partitions_does_not_shuffle(spark):
    rows = [(f"k{i % 50}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, cnt bigint").repartition(4)
    local = sort_within_partitions(df, [F.col("cnt"), F.col("key")])
    plan = physical_plan(local)
    assert plan.count("Exchange") == physical_plan(df).count("Exchange")
    for part in local.rdd.glom().collect():
        assert [(r.cnt, r.key) for r in part] == sorted((r.cnt, r.key) for r in part)


def test_sort_within_buckets_keeps_buckets_contiguous(spark):
    rows = [(f"f{i % 5}", f"k{i}", i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "file string, key string, cnt bigint")
    bucketed = sort_within_partitions(df, [F.col("cnt"), F.col("key")], bucket=["file"])
    seen = set()
    for part in bucketed.rdd.glom().collect():
        files = [r.file for r in part]
        runs = [f for i, f in enumerate(files) if i == 0 or files[i - 1] != f]
        assert len(runs) == len(set(runs)) and not (set(runs) & seen)
        seen |= set(runs)
        for f in set(runs):
            members = [(r.cnt, r.key) for r in part if r.file == f]
            assert members == sorted(members)
    assert seen == {f"f{i}" for i in range(5)}
