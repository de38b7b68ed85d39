"""Reading, checking, merging and resuming from saved counts."""

import pytest
from pyspark.errors import PySparkException

from tally.plans import invoices, saved
from tally.sinks import totals

SELLER_FILE = "stage/seller_counts/run_0000/part-r-00000"
OTHER_RUN = "stage/seller_counts/run_0001/part-r-00000"
SHARD = "stage/category_counts/run_0000/part-m-00000"


def test_sums_pass_the_32_bit_limit(rows_of):
    lines = rows_of([(SELLER_FILE, 1, "S1\t2147483647"), (OTHER_RUN, 1, "S1\t1"), (OTHER_RUN, 2, "\t+7 ")])
    assert dict(saved.saved_seller_counts_merged(lines).collect()) == {"S1": 2147483648, "": 7}


def test_category_partials_add_up_even_within_one_file(rows_of):
    lines = rows_of([(SHARD, 1, "c1\t3"), (SHARD, 2, "c1\t4"), (SELLER_FILE, 1, "c1\t100")])
    assert dict(saved.saved_category_counts_merged(lines).collect()) == {"c1": 7}


def test_bad_count_fails_the_job_and_is_listed(rows_of):
    lines = rows_of([(SELLER_FILE, 1, "S1\t5"), (SELLER_FILE, 2, "S2\tx"), (SELLER_FILE, 3, "S3"),
                     (SELLER_FILE, 4, "S4\t5\r")])
    with pytest.raises(PySparkException):
        saved.saved_seller_counts_merged(lines).collect()
    bad = sorted(r.line_no for r in saved.saved_count_errors(lines).collect())
    assert bad == [2, 3, 4]


def test_distinct_pairs_compare_counts_as_integers(rows_of):
    lines = rows_of([(SELLER_FILE, 1, "S1\t5"), (OTHER_RUN, 1, "S1\t05"), (SHARD, 1, "S1\t6")])
    assert sorted(tuple(r) for r in saved.saved_counts_distinct(lines).collect()) == [("S1", 5), ("S1", 6)]


def test_sorted_per_file_restarts_positions(rows_of):
    rows = [(SELLER_FILE, 1, "b\t2"), (SELLER_FILE, 2, "a\t2"), (SELLER_FILE, 3, "c\t1"),
            (OTHER_RUN, 1, "z\t9"), (OTHER_RUN, 2, "y\t10"), (SHARD, 1, "q\t1")]
    got = {(r.file_name, r.count_key): r.pos_in_file for r in saved.saved_seller_counts_sorted_per_file(rows_of(rows)).collect()}
    assert got == {(SELLER_FILE, "c"): 1, (SELLER_FILE, "a"): 2, (SELLER_FILE, "b"): 3,
                   (OTHER_RUN, "z"): 1, (OTHER_RUN, "y"): 2}


def test_ranking_from_saved(rows_of):
    lines = rows_of([(SELLER_FILE, 1, "b\t2"), (OTHER_RUN, 1, "a\t1"), (OTHER_RUN, 2, "b\t0"), (OTHER_RUN, 3, "c\t1")])
    got = [(r.seller_code, r.cnt) for r in saved.seller_ranking_from_saved(lines).orderBy("pos").collect()]
    assert got == [("b", 2), ("a", 1), ("c", 1)]


def test_top_categories_from_saved(rows_of):
    counts = rows_of([(SHARD, 1, "c1\t3"), (SHARD, 2, "c2\t3"), (SHARD, 3, "c1\t1")])
    cats = rows_of([("dim/book_category.txt", 1, "c1\tOne")])
    got = [tuple(r) for r in saved.top_categories_from_saved(counts, cats).orderBy("pos").collect()]
    assert got == [("c1", 4, "One", 1), ("c2", 3, None, 2)]


def test_tagged_by_path(rows_of):
    counts = rows_of([(SELLER_FILE, 1, "a\t1"), (SHARD, 1, "b\t2")])
    cats = rows_of([("dim/part-r-notes.txt", 1, "c\tName"), ("dim/book_category.txt", 1, "d\tName")])
    got = {r.file_name: r.source for r in saved.lines_tagged_by_path(counts, cats).collect()}
    assert got == {SELLER_FILE: "counts", SHARD: "categories", "dim/part-r-notes.txt": "counts",
                   "dim/book_category.txt": "categories"}


def test_update_adds_saved_and_new(rows_of):
    counts = rows_of([(SELLER_FILE, 1, "S1\t10")])
    invoices = rows_of([("efp/a.txt", 1, "1 S1 x y z w"), ("efp/a.txt", 2, "2 S2 x y z w")])
    assert dict(saved.seller_counts_update(counts, invoices).collect()) == {"S1": 11, "S2": 1}


def test_totals_table_upserts_once_per_file(spark, rows_of, tmp_path):
    table = str(tmp_path / "seller_totals")
    saved.create_seller_totals(rows_of([(SELLER_FILE, 1, "S1\t10"), (OTHER_RUN, 1, "S9\t1")]), table)
    first = rows_of([("efp/a.txt", 1, "1 S1 x y z w"), ("efp/a.txt", 2, "2 S2 x y z w"), ("efp/a.txt", 3, "bad")])
    assert saved.update_seller_totals(spark, table, first) == 1
    assert dict(saved.read_seller_totals(spark, table).collect()) == {"S1": 11, "S2": 1, "S9": 1}
    # Rerunning the same files adds nothing; a new file next to them is still added.
    assert saved.update_seller_totals(spark, table, first) is None
    second = first.unionByName(rows_of([("efp/b.txt", 1, "3 S2 x y z w")]))
    assert saved.update_seller_totals(spark, table, second) == 2
    assert dict(saved.read_seller_totals(spark, table).collect()) == {"S1": 11, "S2": 2, "S9": 1}


def test_totals_table_snapshots_keep_the_same_totals(spark, rows_of, tmp_path):
    table = str(tmp_path / "totals")
    saved.create_seller_totals(rows_of([(SELLER_FILE, 1, "S1\t10")]), table)
    expected = {"S1": 10}
    for day in range(1, 6):
        lines = rows_of([(f"efp/{day}.txt", 1, f"1 S{day % 3} x y z w"), (f"efp/{day}.txt", 2, "2 S1 x y z w")])
        per_file = invoices.seller_counts_per_file(lines)
        assert totals.add_to_totals(spark, table, per_file, "seller_code", snapshot_every=2) == day
        expected[f"S{day % 3}"] = expected.get(f"S{day % 3}", 0) + 1
        expected["S1"] += 1
        assert dict(saved.read_seller_totals(spark, table).collect()) == expected
        # A rerun of an already counted day adds nothing, snapshot or not.
        assert totals.add_to_totals(spark, table, per_file, "seller_code", snapshot_every=2) is None
    full_versions = sorted(r.version for r in spark.read.parquet(table).where("full").select("version").distinct().collect())
    assert full_versions == [0, 2, 4]
