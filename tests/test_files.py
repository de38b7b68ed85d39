"""Jobs from text files to text files: scanning, writing, replacing and refusing."""

import gzip
from pathlib import Path

import pytest

from tally.plans import catalogue, invoices, saved
from tally.sinks.text import check_output_path
from tally.sources.lines import scan_lines

FILLER = "\t".join(["b", "978", "title", "author", "pub", "2000", "9.99", "100", "en", "paper"])


def _read_output(folder) -> bytes:
    parts = sorted(p for p in Path(folder).iterdir() if p.name.startswith("part-"))
    return b"".join(p.read_bytes() for p in parts)


def test_scan_lines_numbers_lines_across_splits(spark, tmp_path):
    root = tmp_path / "in"
    root.mkdir()
    big = [f"line {i} " + "x" * (i % 37) for i in range(5000)]
    (root / "big.txt").write_text("\n".join(big) + "\n")
    (root / "crlf.txt").write_bytes(b"a b\r\nc d\r\n\r\ne\r\n")
    (root / "bom.txt").write_bytes("\ufeffh1\nh2\n".encode("utf-8"))
    with gzip.open(root / "zipped.txt.gz", "wt") as fh:
        fh.write("g1\ng2\n")
    (root / "_ignored.txt").write_text("no\n")
    (root / ".hidden.txt").write_text("no\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_lines(spark, str(root), root=str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    assert set(by_file) == {"big.txt", "crlf.txt", "bom.txt", "zipped.txt.gz"}
    assert sorted(by_file["bom.txt"]) == [(1, "h1"), (2, "h2")]
    assert sorted(by_file["big.txt"]) == list(enumerate(big, start=1))
    assert sorted(by_file["crlf.txt"]) == [(1, "a b"), (2, "c d"), (3, ""), (4, "e")]
    assert sorted(by_file["zipped.txt.gz"]) == [(1, "g1"), (2, "g2")]


def _invoice_files(root: Path) -> str:
    folder = root / "efp"
    folder.mkdir(parents=True)
    (folder / "day1.txt").write_text("1 S2 a b c d\n2 S2 a b c d\n3 S1 a b c d\n4 S1 a b c d  \n")
    (folder / "day2.txt").write_text("5 S3 a b c d\n6 S10 a b c d\n7  a b c d\n 8 S9 a b c\n9 S9 a b c\n\n")
    return str(folder)


def test_seller_jobs_write_sorted_tsv_and_replace(spark, tmp_path):
    source = _invoice_files(tmp_path)
    out = str(tmp_path / "out")
    figures = invoices.run_seller_counts(spark, source, out)
    assert _read_output(out) == b"\t1\n8\t1\nS1\t2\nS10\t1\nS2\t2\nS3\t1\n"
    assert figures == {"input_lines": 10, "accepted_lines": 8, "rejected_lines": 2, "sellers": 6}
    invoices.run_seller_counts(spark, source, out, order="tiebreak")
    assert _read_output(out) == b"S1\t2\nS2\t2\n\t1\n8\t1\nS10\t1\nS3\t1\n"
    invoices.run_seller_counts(spark, source, out, order="asc")
    assert _read_output(out) == b"\t1\n8\t1\nS10\t1\nS3\t1\nS1\t2\nS2\t2\n"


def test_seller_job_keeps_rejects_apart(spark, tmp_path):
    source = _invoice_files(tmp_path)
    rejects = str(tmp_path / "rejects")
    invoices.run_seller_counts(spark, source, str(tmp_path / "out"), rejects=rejects)
    kept = spark.read.parquet(rejects).collect()
    assert sorted((r.value, r.n_fields) for r in kept) == [("", 1), ("9 S9 a b c", 5)]
    for row in kept:
        lines = Path(row.file_name.removeprefix("file:")).read_bytes().decode().splitlines()
        assert lines[row.line_no - 1] == row.value


def test_output_overlapping_an_input_is_refused(spark, tmp_path):
    source = _invoice_files(tmp_path)
    before = {p.name: p.read_bytes() for p in Path(source).iterdir()}
    with pytest.raises(ValueError):
        invoices.run_seller_counts(spark, source, source)
    with pytest.raises(ValueError):
        invoices.run_seller_counts(spark, source, str(Path(source) / "inside"))
    with pytest.raises(ValueError):
        invoices.run_seller_counts(spark, source, str(tmp_path))
    assert {p.name: p.read_bytes() for p in Path(source).iterdir()} == before


def test_path_checks(spark):
    check_output_path("/data/out", ["/data/in", "file:///data/input"])
    for bad in ["/data/in", "/data/in/x", "/data", "file:/data/in/"]:
        with pytest.raises(ValueError):
            check_output_path(bad, ["/data/in"])


def test_top_categories_job_writes_stage_and_named_lines(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    counts = {"c01": 5, "c02": 4, "c03": 3, "c04": 3, "c05": 1, "c06": 1, "c07": 1,
              "c08": 1, "c09": 1, "c10": 1, "c11": 1, "c12": 1}
    lines = [f"{FILLER}\t{c}" for c, n in counts.items() for _ in range(n)] + ["short"]
    (books / "catalog_1.tsv").write_text("\n".join(lines[:9]) + "\n")
    (books / "catalog_2.tsv").write_text("\n".join(lines[9:]) + "\n")
    dim = tmp_path / "dim"
    dim.mkdir()
    (dim / "book_category.txt").write_text("c01\tFiction\nc02\tZoology\nc03\t小说\tignored\nc04\t\tempty name\n")
    (dim / "book_category_patch.txt").write_text("c02\tArt\nc99\tUnused\n")
    stage, out = str(tmp_path / "top10"), str(tmp_path / "named")
    figures = catalogue.run_top_categories(spark, str(books), str(dim), stage, out)
    assert figures == {"book_lines": 24, "accepted_lines": 23, "categories": 12}
    assert _read_output(stage) == (
        b"c01\t5\nc02\t4\nc04\t3\nc03\t3\nc12\t1\nc11\t1\nc10\t1\nc09\t1\nc08\t1\nc07\t1\n"
    )
    assert _read_output(out).decode() == (
        "c01\t5\tFiction\nc02\t4\tArt\nc04\t3\t\nc03\t3\t小说\nc12\t1\tnull\nc11\t1\tnull\n"
        "c10\t1\tnull\nc09\t1\tnull\nc08\t1\tnull\nc07\t1\tnull\n"
    )
    catalogue.run_top_categories(spark, str(books), str(dim), stage, out, by="id")
    assert _read_output(out).decode().splitlines()[:3] == ["c01\t5\tFiction", "c02\t4\tArt", "c03\t3\t小说"]


def test_resume_ranking_from_saved_files(spark, tmp_path):
    run = tmp_path / "stage" / "seller_counts" / "run_0000"
    run.mkdir(parents=True)
    (run / "part-r-00000").write_text("S1\t2147483647\nS2\t5\n")
    (run / "part-r-00001").write_text("S1\t1\n\t3\n")
    out = str(tmp_path / "ranked")
    saved.run_seller_ranking_from_saved(spark, str(run), out)
    assert _read_output(out) == b"S1\t2147483648\nS2\t5\n\t3\n"


def test_category_file_named_like_reducer_output_is_read_as_names(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    (books / "catalog.tsv").write_text(f"{FILLER}\ta#b\n{FILLER}\ta#b\n{FILLER}\t\tx\n")
    dim = tmp_path / "dim"
    dim.mkdir()
    (dim / "part-r-00000").write_text("a#b\tHashed\n\tEmpty id\n")
    stage, out = str(tmp_path / "top10"), str(tmp_path / "named")
    catalogue.run_top_categories(spark, str(books), str(dim), stage, out)
    assert _read_output(out).decode() == "a#b\t2\tHashed\n\t1\tEmpty id\n"


def test_top_categories_job_fails_before_writing_on_a_short_name_line(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    (books / "catalog.tsv").write_text(f"{FILLER}\tc1\n")
    dim = tmp_path / "dim"
    dim.mkdir()
    (dim / "book_category.txt").write_text("c1\tOne\nc2\n")
    stage, out = tmp_path / "top10", tmp_path / "named"
    with pytest.raises(ValueError, match="book_category.txt:2"):
        catalogue.run_top_categories(spark, str(books), str(dim), str(stage), str(out))
    assert not stage.exists() and not out.exists()


def test_scan_lines_with_files_packed_together_and_split_apart(spark, tmp_path):
    root = tmp_path / "packed"
    root.mkdir()
    expected = {}
    for i in range(30):
        lines = [f"f{i} line {j}" for j in range(i % 7 + 1)]
        (root / f"small_{i:02d}.txt").write_text("\n".join(lines) + "\n")
        expected[f"small_{i:02d}.txt"] = lines
    big = [f"big {j} " + "y" * (j % 50) for j in range(3000)]
    (root / "big.txt").write_text("\n".join(big) + "\n")
    expected["big.txt"] = big
    settings = {"spark.sql.files.maxPartitionBytes": "8192", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = scan_lines(spark, str(root), root=str(root)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    got = {}
    for r in rows:
        got.setdefault(r.file_name, []).append((r.line_no, r.value))
    assert {name: [v for _, v in sorted(pairs)] for name, pairs in got.items()} == expected
    assert all(sorted(n for n, _ in pairs) == list(range(1, len(pairs) + 1)) for pairs in got.values())
