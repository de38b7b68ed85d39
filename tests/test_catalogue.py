"""Category jobs on hand-written catalogue and category lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tally.operators.rank import top_k
from tally.plans import catalogue
from plan_text import physical_plan

FILLER = "\t".join(["b", "978", "title", "author", "pub", "2000", "9.99", "100", "en", "paper"])
BOOKS = {"c01": 5, "c02": 4, "c03": 3, "c04": 3, "c05": 1, "c06": 1,
         "c07": 1, "c08": 1, "c09": 1, "c10": 1, "c11": 1, "c12": 1}
CATEGORIES = ["c01\tFiction", "c02\tZoology", "c02\tArt", "c03\t小说\tignored",
              "c04\t\tempty name", "c05\tCut", "c99\tUnused"]
EXPECTED_BY_COUNT = [("c01", 5, "Fiction"), ("c02", 4, "Art"), ("c04", 3, ""), ("c03", 3, "小说"),
                     ("c12", 1, None), ("c11", 1, None), ("c10", 1, None), ("c09", 1, None),
                     ("c08", 1, None), ("c07", 1, None)]


@pytest.fixture
def books(lines_of):
    values = [f"{FILLER}\t{cate}" for cate, n in BOOKS.items() for _ in range(n)]
    values += ["short\tline", "", f"{FILLER}\t", f"{FILLER}\tc01\ttag"]
    return lines_of(values, file_name="books/a.tsv", partitions=3)


@pytest.fixture
def categories(lines_of):
    return lines_of(CATEGORIES, file_name="dim/book_category.txt")


def _rows(df, *cols):
    return [tuple(r) for r in df.orderBy("pos").select(*cols).collect()]


def test_top_categories_by_count(books, categories):
    got = _rows(catalogue.top_categories(books, categories), "cate_id", "cnt", "cate_name")
    expected = [("c01", 6, "Fiction")] + EXPECTED_BY_COUNT[1:]
    assert got == expected


def test_top_categories_by_id_holds_the_same_rows(books, categories):
    by_count = _rows(catalogue.top_categories(books, categories, "count"), "cate_id", "cnt", "cate_name")
    by_id = _rows(catalogue.top_categories(books, categories, "id"), "cate_id", "cnt", "cate_name")
    assert by_id == sorted(by_count)


def test_sample_category_order(spark):
    counts = spark.createDataFrame(
        [("01.01.00.00.00.00", 713), ("01.01.01.00.00.00", 5750), ("01.01.02.00.00.00", 7275),
         ("01.01.03.00.00.00", 2958), ("01.01.04.00.00.00", 1316)], "cate_id string, cnt bigint")
    got = [r.cate_id for r in top_k(counts, catalogue.by_count(), 10).collect()]
    assert got == ["01.01.02.00.00.00", "01.01.01.00.00.00", "01.01.03.00.00.00",
                   "01.01.04.00.00.00", "01.01.00.00.00.00"]


def test_later_file_renames(rows_of):
    cats = rows_of([("dim/book_category_patch.txt", 1, "c1\tNew"), ("dim/book_category.txt", 9, "c1\tOld"),
                    ("dim/book_category.txt", 1, "\tEmpty id"), ("dim/book_category.txt", 2, "c2\t  spaced  ")])
    got = dict(catalogue.category_names_latest(cats).collect())
    assert got == {"c1": "New", "": "Empty id", "c2": "  spaced  "}
    renamed = catalogue.renamed_categories(cats).collect()
    assert [tuple(r) for r in renamed] == [("c1", 2, "Old", "New")]


@pytest.mark.parametrize("short", ["zz-not-in-top", "c01\t", "c01\t\t", ""])
def test_short_category_line_fails_even_outside_the_top(books, lines_of, short):
    bad = lines_of(CATEGORIES + [short], file_name="dim/book_category.txt")
    with pytest.raises(PySparkException):
        catalogue.top_categories(books, bad).collect()
    with pytest.raises(PySparkException):
        catalogue.category_lookup(bad).collect()
    errors = catalogue.category_line_errors(bad).collect()
    assert [r.value for r in errors] == [short]


def test_lookup_keeps_row_count(books, categories):
    assert catalogue.books_named(books, categories).count() == catalogue.book_categories(books).count() == 24


def test_without_name_and_without_books(books, categories):
    no_name = dict(catalogue.categories_without_name(books, categories).collect())
    assert no_name == {f"c{i:02d}": 1 for i in range(6, 13)}
    no_books = dict(catalogue.categories_without_books(books, categories).collect())
    assert no_books == {"c99": "Unused"}


def test_odd_ids_are_plain_keys(lines_of):
    # Made-up category ids with a hash, a trailing space, full-width digits and the empty id.
    ids = ["a#b", "a#b", "x ", "０１"]
    # An empty id only survives when a field follows it; a trailing empty field is dropped.
    books = lines_of([f"{FILLER}\t{i}" for i in ids] + [f"{FILLER}\t\ttag", f"{FILLER}\t"])
    got = dict(catalogue.category_counts(books).collect())
    assert got == {"a#b": 2, "x ": 1, "０１": 1, "": 1}


def test_counters(books, categories):
    row = catalogue.top_categories_counters(books, categories).first().asDict()
    assert row == {"book_lines": 27, "accepted_lines": 24, "categories": 12, "category_lines": 7, "category_ids": 6}


def test_sharded_top_k_is_a_lower_bound(rows_of):
    rows = []
    for shard, key, n in [(0, "x", 3), (0, "z", 2), (1, "y", 3), (1, "z", 2)]:
        rows += [(f"s{shard}", i, f"{FILLER}\t{key}") for i in range(n)]
    books = rows_of(rows)
    assert [tuple(r) for r in catalogue.top_categories_stage(books, k=1).select("cate_id", "cnt").collect()] == [("z", 4)]
    assert [tuple(r) for r in catalogue.top_categories_sharded(books, k=1).select("cate_id", "cnt").collect()] == [("y", 3)]
    loss = {r.cate_id: tuple(r)[1:] for r in catalogue.top_categories_pruning_loss(books, k=1).collect()}
    assert loss == {"z": (4, 1, None, None), "y": (3, None, 3, 1)}


def test_sharded_with_one_shard_is_exact(books):
    exact = _rows(catalogue.top_categories_stage(books), "cate_id", "cnt")
    pruned = _rows(catalogue.top_categories_sharded(books), "cate_id", "cnt")
    assert exact == pruned


def test_per_file_top(rows_of):
    rows = [("f1", i, f"{FILLER}\tc{i % 3}") for i in range(7)] + [("f2", 1, f"{FILLER}\tc9")]
    got = {(r.file_name, r.cate_id): (r.cnt, r.pos) for r in catalogue.top_categories_per_file(rows_of(rows), k=2).collect()}
    assert got == {("f1", "c0"): (3, 1), ("f1", "c2"): (2, 2), ("f2", "c9"): (1, 1)}


def test_top_lines_print_missing_names_as_null(books, categories):
    lines = [r.line for r in catalogue.top_categories_lines(books, categories).orderBy("pos").collect()]
    assert lines[:3] == ["c01\t6\tFiction", "c02\t4\tArt", "c04\t3\t"]
    assert lines[4] == "c12\t1\tnull"


def test_approx_top_within_error(spark, data_dir):
    books = spark.read.parquet(f"{data_dir}/sf0.01/book_lines.parquet")
    exact = {r.cate_id: r.cnt for r in catalogue.category_counts(books).collect()}
    n = sum(exact.values())
    approx = catalogue.top_categories_approx(books).collect()
    assert len(approx) == min(10, len(exact)) == len({r.cate_id for r in approx})
    assert all(abs(r.cnt - exact[r.cate_id]) <= 0.001 * n for r in approx)
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {c for c, v in exact.items() if v > tenth + 0.002 * n}
    assert must <= {r.cate_id for r in approx}
    assert [r.pos for r in approx] == list(range(1, len(approx) + 1))


def test_no_python_evaluation_in_plans(books, categories):
    plan = physical_plan(catalogue.top_categories(books, categories))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_plans_as_bounded_take(books):
    plan = physical_plan(catalogue.top_categories_stage(books))
    assert "TakeOrderedAndProject" in plan


def test_approx_top_within_error_when_ids_outnumber_the_sketch(spark):
    # 60,000 distinct ids with a heavy head, more than the sketch tracks.
    ids = spark.range(400_000).select(
        F.when(F.col("id") % 5 == 0, (F.col("id") % 23).cast("string"))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 60_000).cast("string")))
        .alias("cate")
    )
    books = ids.select(
        F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"),
        F.concat(F.lit(FILLER + "\t"), F.col("cate")).alias("value"),
    ).repartition(8)
    exact = {r.cate_id: r.cnt for r in catalogue.category_counts(books).collect()}
    n = sum(exact.values())
    approx = catalogue.top_categories_approx(books).collect()
    assert len(approx) == 10 == len({r.cate_id for r in approx})
    assert all(abs(r.cnt - exact[r.cate_id]) <= 0.001 * n for r in approx)
    tenth = sorted(exact.values(), reverse=True)[9]
    assert {c for c, v in exact.items() if v > tenth + 0.002 * n} <= {r.cate_id for r in approx}
