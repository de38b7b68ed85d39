"""Late files, cut-off writes, odd paths and bad lines: nothing is lost without an error."""

import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tally.operators.lookup import left_lookup_facts
from tally.plans import catalogue, invoices, saved
from tally.sinks import commits, totals
from tally.sinks.text import check_output_path
from tally.sources.lines import scan_lines
from tally.streaming import counts as streaming

FILLER = "\t".join(["b", "978", "title", "author", "pub", "2000", "9.99", "100", "en", "paper"])


def _old(path, text, days=30):
    path.write_text(text)
    then = time.time() - days * 86400
    os.utime(path, (then, then))


def test_a_file_dated_weeks_back_is_counted_after_a_restart(spark, tmp_path):
    landing, sink, checkpoint = tmp_path / "in", str(tmp_path / "sink"), str(tmp_path / "state")
    landing.mkdir()
    (landing / "new.txt").write_text("1 S1 a b c d\n")
    for _ in range(2):
        lines = streaming.read_lines_stream(spark, str(landing))
        streaming.start_seller_counts(lines, sink, checkpoint, available_now=True).awaitTermination()
        _old(landing / "late.txt", "2 S1 a b c d\n3 S2 a b c d\n")
    assert dict(streaming.read_seller_counts(spark, sink).collect()) == {"S1": 2, "S2": 1}


def test_a_late_catalogue_file_counts_and_a_new_patch_renames(spark, tmp_path):
    landing, names = tmp_path / "in", tmp_path / "dim"
    landing.mkdir()
    names.mkdir()
    (landing / "new.tsv").write_text(f"{FILLER}\tc1\n")
    (names / "a.txt").write_text("c1\tOne\n")
    for _ in range(2):
        query = streaming.start_top_categories(
            streaming.read_lines_stream(spark, str(landing)), lambda: scan_lines(spark, str(names)),
            str(tmp_path / "sink"), str(tmp_path / "state"), available_now=True,
        )
        query.awaitTermination()
        _old(landing / "late.tsv", f"{FILLER}\tc1\n")
        (names / "b.txt").write_text("c1\tUne\n")
    assert [tuple(r) for r in streaming.read_top_categories(spark, str(tmp_path / "sink")).collect()] == [("c1", 2, "Une", 1)]


def test_an_output_inside_a_globbed_input_is_refused(spark, tmp_path):
    source = tmp_path / "efp" / "2026-01"
    source.mkdir(parents=True)
    (source / "x.txt").write_text("1 S1 a b c d\n")
    with pytest.raises(ValueError):
        invoices.run_seller_counts(spark, f"{tmp_path}/efp/2026-*", f"{source}/out")
    for spelling in (f"file://{source}", f"file:{source}/", f"{source}//x.txt", f"{tmp_path}/efp/./2026-01"):
        with pytest.raises(ValueError):
            check_output_path(str(source), [spelling])


def test_totals_survive_a_version_that_was_cut_off(spark, tmp_path):
    table = str(tmp_path / "totals")
    totals.create_totals(spark.createDataFrame([("S1", 5)], "seller string, cnt long"), table, "seller")
    # What a crash leaves: the folder of the next version with only some of its rows, and no record of it.
    cut = spark.createDataFrame([(None, None, "day1", False)], "seller string, cnt long, applied_file string, full boolean")
    cut.write.parquet(f"{table}/version=1")
    new = spark.createDataFrame([("day1", "S1", 2), ("day1", "S2", 1)], "file_name string, seller string, cnt long")
    assert totals.add_to_totals(spark, table, new, "seller") == 1
    assert dict(totals.read_totals(spark, table, "seller").collect()) == {"S1": 7, "S2": 1}
    assert totals.add_to_totals(spark, table, new, "seller") is None


def test_totals_are_read_from_the_latest_full_version_on(spark, tmp_path):
    table = str(tmp_path / "totals")
    totals.create_totals(spark.createDataFrame([("S1", 1)], "seller string, cnt long"), table, "seller")
    for day in range(3):
        new = spark.createDataFrame([(f"day{day}", "S1", 1)], "file_name string, seller string, cnt long")
        totals.add_to_totals(spark, table, new, "seller", snapshot_every=2)
    read = totals.read_totals(spark, table, "seller")
    assert read.collect() == [("S1", 4)]
    assert {path.split("version=")[1][0] for path in read.inputFiles()} == {"2", "3"}


@pytest.mark.parametrize("folder", ["with space", "统计+100%"])
def test_saved_counts_below_a_root_with_an_odd_name(spark, tmp_path, folder):
    saved_at = tmp_path / folder / "stage" / "seller_counts" / "run_1"
    saved_at.mkdir(parents=True)
    (saved_at / "part-r-00000").write_text("S1\t2\nS2\t3\n")
    out = tmp_path / "out"
    saved.run_seller_ranking_from_saved(spark, str(saved_at), str(out), root=str(tmp_path / folder))
    assert "".join(p.read_text() for p in sorted(out.glob("part-*"))) == "S2\t3\nS1\t2\n"
    with pytest.raises(PySparkException):
        saved.run_seller_ranking_from_saved(spark, str(saved_at), str(out), root=str(tmp_path / "elsewhere"))


def test_a_category_id_with_a_carriage_return_is_written(spark, tmp_path, lines_of):
    books, names = lines_of([f"{FILLER}\tc\r1\tx"]), lines_of(["c\r1\tOne"])
    catalogue.write_top_categories(books, names, str(tmp_path / "stage"), str(tmp_path / "out"))
    assert b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*")) == b"c\r1\t1\tOne\n"


def test_bad_lines_fail_even_if_nothing_else_is_read(spark, lines_of):
    with pytest.raises(PySparkException):
        catalogue.top_categories(lines_of(["short"]), lines_of(["c1\tOne", "c2"])).collect()
    for result in (
        catalogue.category_lookup(lines_of(["c2"])),
        catalogue.category_names_latest(lines_of(["c2"])),
        saved.saved_counts(lines_of(["S1\tmany"])),
        saved.saved_seller_counts_merged(lines_of(["S1\tmany"], file_name="stage/seller_counts/x")),
    ):
        with pytest.raises(PySparkException):
            result.count()


def test_approximate_top_ten_of_equally_common_categories(spark):
    value = F.concat(F.lit(f"{FILLER}\tc"), F.col("id").cast("string"))
    books = spark.range(200_000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), value.alias("value"))
    top = catalogue.top_categories_approx(books).collect()
    assert len({r.cate_id for r in top}) == 10
    assert all(abs(r.cnt - 1) <= 200 for r in top)


def test_equal_counts_are_sorted_in_several_partitions(spark, lines_of):
    lines = lines_of([f"1 S{i} a b c d" for i in range(4000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = invoices.ranked_sellers(lines, "desc").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4


def test_every_key_above_the_limit_is_spread(spark):
    facts = spark.range(8000).select((F.col("id") % 80).cast("string").alias("key"), F.col("id").alias("row"))
    dim = spark.range(80).select(F.col("id").cast("string").alias("key"), F.lit("name").alias("name"))
    joined = left_lookup_facts(facts, dim, "key", broadcast_bytes=0, rows_per_task=10)
    assert joined.where("name = 'name'").count() == 8000


def test_each_file_has_its_own_ranking(spark, rows_of, tmp_path):
    values = [("a", "S1"), ("a", "S1"), ("a", "S2"), ("b", "S3"), ("a", "S0")]
    lines = rows_of([(f, i, f"{i} {s} a b c d") for i, (f, s) in enumerate(values)] + [("c", 1, "short")])
    got = sorted(tuple(r) for r in invoices.seller_ranking_asc_per_file(lines).collect())
    assert got == [("a", "S0", 1, 1), ("a", "S1", 2, 3), ("a", "S2", 1, 2), ("b", "S3", 1, 1)]
    invoices.write_seller_ranking_per_file(lines, str(tmp_path / "out"))
    assert "".join(p.read_text() for p in (tmp_path / "out" / "file_name=a").glob("part-*")) == "S0\t1\nS2\t1\nS1\t2\n"


def test_join_input_keeps_its_tags(spark, lines_of):
    got = catalogue.top_categories_join_input(lines_of([f"{FILLER}\tc1"] * 2), lines_of(["c1\tOne", "c1\tUne\tnote"]))
    assert sorted(tuple(r) for r in got.collect()) == [("cate", "c1", "One"), ("cate", "c1", "Une"), ("topca", "c1", "2")]


def test_an_id_with_a_byte_order_mark_keeps_its_name(spark, rows_of, tmp_path):
    books = rows_of([("b.tsv", i, f"{FILLER}\t{cate}") for i, cate in enumerate(["\ufeffc1", "\ufeffc1", "c1"])])
    names = rows_of([("n.txt", 1, "\ufeffc1\tMarked"), ("n.txt", 2, "c1\tPlain")])
    catalogue.write_top_categories(books, names, str(tmp_path / "stage"), str(tmp_path / "named"))
    written = {name: b"".join(p.read_bytes() for p in sorted((tmp_path / name).glob("part-*"))).decode() for name in ("stage", "named")}
    assert written == {"stage": "\ufeffc1\t2\nc1\t1\n", "named": "\ufeffc1\t2\tMarked\nc1\t1\tPlain\n"}


def test_a_sink_is_read_from_its_latest_full_part_on(spark, tmp_path, monkeypatch):
    sink = str(tmp_path / "sink")
    assert streaming.read_seller_counts(spark, sink).count() == streaming.read_top_categories(spark, sink).count() == 0
    write = streaming._upsert_writer(sink, "seller_code", "cnt", snapshot_every=10)
    for batch in [*range(30), 29]:
        write(spark.createDataFrame([(f"S{batch % 7}", batch)], "seller_code string, cnt long"), batch)
    assert dict(streaming.read_seller_counts(spark, sink).collect()) == {f"S{i % 7}": i for i in range(23, 30)}

    opened = []
    schema = type(spark.read).schema
    monkeypatch.setattr(type(spark.read), "schema", lambda self, x: opened.append(schema(self, x)) or _Listing(opened))
    assert commits.current_parts(spark, sink) == list(range(20, 30))
    files = [name for name in opened if isinstance(name, str)]
    assert files and all("/from=20/" in name for name in files) and len(files) == 11
    assert commits.current_parts(spark, sink, before=20) == list(range(10, 20))


class _Listing:
    """Notes the files that a reader opens."""

    def __init__(self, opened):
        self.opened, self.reader = opened, opened[-1]

    def parquet(self, path):
        rows = self.reader.parquet(path)
        self.opened.extend(rows.inputFiles())
        return rows
