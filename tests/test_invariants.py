"""Properties that hold on the shared tables whatever the data: sums, shared rows, partitioning."""

import pytest
from pyspark.sql import functions as F

from tally.plans import catalogue, invoices, saved
from plan_text import physical_plan


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return {name: spark.read.parquet(f"{folder}/{name}.parquet")
            for name in ("invoice_lines", "book_lines", "category_lines", "count_lines")}


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_counts_sum_to_accepted_lines(tables):
    lines = tables["invoice_lines"]
    counters = invoices.seller_counts_counters(lines).first()
    total = invoices.seller_counts(lines).agg(F.sum("cnt")).first()[0]
    assert total == counters.accepted_lines == invoices.invoice_sellers(lines).count()
    assert counters.input_lines == lines.count() == counters.accepted_lines + invoices.invoice_rejects(lines).count()
    books = tables["book_lines"]
    assert catalogue.category_counts(books).agg(F.sum("cnt")).first()[0] == catalogue.book_categories(books).count()
    per_file = catalogue.category_counts_per_file(books).groupBy("cate_id").agg(F.sum("cnt").alias("cnt"))
    assert _rows(per_file, "cate_id", "cnt") == _rows(catalogue.category_counts(books), "cate_id", "cnt")


def test_rankings_hold_the_same_rows(tables):
    lines = tables["invoice_lines"]
    expected = _rows(invoices.seller_counts(lines), "seller_code", "cnt")
    for order in ("code", "desc", "tiebreak", "asc"):
        ranked = invoices.seller_ranking(lines, order)
        assert _rows(ranked, "seller_code", "cnt") == expected
        assert sorted(r.pos for r in ranked.collect()) == list(range(1, len(expected) + 1))


def test_by_count_and_by_id_hold_the_same_rows(tables):
    books, cats = tables["book_lines"], tables["category_lines"]
    a = catalogue.top_categories(books, cats, "count")
    b = catalogue.top_categories(books, cats, "id")
    assert _rows(a, "cate_id", "cnt", "cate_name") == _rows(b, "cate_id", "cnt", "cate_name")
    ranking = catalogue.category_ranking(books).where("pos <= 10")
    assert _rows(ranking, "cate_id", "cnt", "pos") == _rows(a, "cate_id", "cnt", "pos")


def test_partitioning_changes_nothing(spark, tables):
    lines = tables["invoice_lines"]
    baseline = _rows(invoices.seller_ranking(lines, "tiebreak"), "seller_code", "cnt", "pos")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shuffled = lines.repartition(int(partitions) + 2)
            assert _rows(invoices.seller_ranking(shuffled, "tiebreak"), "seller_code", "cnt", "pos") == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_lookup_keeps_every_book_row(tables):
    books, cats = tables["book_lines"], tables["category_lines"]
    assert catalogue.books_named(books, cats).count() == catalogue.book_categories(books).count()


def test_saved_merge_and_update_agree(tables):
    counts, lines = tables["count_lines"], tables["invoice_lines"]
    merged = dict(saved.saved_seller_counts_merged(counts).collect())
    fresh = dict(invoices.seller_counts(lines).collect())
    updated = dict(saved.seller_counts_update(counts, lines).collect())
    assert updated == {k: merged.get(k, 0) + fresh.get(k, 0) for k in set(merged) | set(fresh)}


def test_lookup_without_broadcast_spreads_hot_keys(spark):
    from pyspark.sql import functions as F

    from tally.operators.lookup import left_lookup_facts

    # A third of the facts share one key.
    facts = spark.range(3000).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
    )
    dim = spark.range(50).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), F.lit("name").alias("name"))
    dim = dim.unionByName(spark.createDataFrame([("hot", "Hot"), ("unused", "x")], "key string, name string"))
    expected = sorted((r.key, r.line_no, r.name) for r in facts.join(dim, "key", "left").collect())
    salted = left_lookup_facts(facts, dim, "key", broadcast_bytes=0, rows_per_task=50)
    plan = physical_plan(salted)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = salted.select("key", "line_no", "name", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert sorted((r.key, r.line_no, r.name) for r in rows) == expected
    assert len({r.part for r in rows if r.key == "hot"}) > 1
