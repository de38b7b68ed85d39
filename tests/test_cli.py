"""The command line, driven in-process on small files."""

import json
from pathlib import Path

from tally.__main__ import main
from tally.plans import billing, book_table, saved
from tally.streaming.counts import read_seller_counts, read_top_categories

FILLER = "\t".join(["b", "978", "title", "author", "pub", "2000", "9.99", "100", "en", "paper"])


def _output(folder) -> str:
    parts = sorted(p for p in Path(folder).iterdir() if p.name.startswith("part-"))
    return "".join(p.read_text() for p in parts)


def test_every_job_runs_from_the_command_line(spark, tmp_path, capsys):
    efp = tmp_path / "efp"
    efp.mkdir()
    (efp / "day1.txt").write_text("1 S1 a b c d\n2 S2 a b c d\n3 S1 a b c d\nbad\n")
    books, dim = tmp_path / "books", tmp_path / "dim"
    books.mkdir()
    dim.mkdir()
    (books / "c.tsv").write_text(f"{FILLER}\tc1\n{FILLER}\tc1\n{FILLER}\tc2\n")
    (dim / "names.txt").write_text("c1\tOne\n")
    runs = tmp_path / "stage" / "seller_counts" / "run_0000"
    runs.mkdir(parents=True)
    (runs / "part-r-00000").write_text("S1\t5\nS9\t1\n")
    shards = tmp_path / "stage" / "category_counts" / "run_0000"
    shards.mkdir(parents=True)
    (shards / "part-m-00000").write_text("c2\t7\nc1\t1\n")

    main(["seller-counts", str(efp), str(tmp_path / "counts"), "--order", "tiebreak"])
    assert _output(tmp_path / "counts") == "S1\t2\nS2\t1\n"
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rejected_lines"] == 1

    main(["top-categories", str(books), str(dim), str(tmp_path / "top10"), str(tmp_path / "named")])
    assert _output(tmp_path / "named") == "c1\t2\tOne\nc2\t1\tnull\n"

    main(["seller-ranking-from-saved", str(runs), str(tmp_path / "ranking")])
    assert _output(tmp_path / "ranking") == "S1\t5\nS9\t1\n"

    main(["top-categories-from-saved", str(shards), str(dim), str(tmp_path / "resumed")])
    assert _output(tmp_path / "resumed") == "c2\t7\tnull\nc1\t1\tOne\n"

    table = str(tmp_path / "totals")
    main(["create-seller-totals", str(runs), table])
    main(["update-seller-totals", table, str(efp)])
    main(["update-seller-totals", table, str(efp)])
    assert dict(saved.read_seller_totals(spark, table).collect()) == {"S1": 7, "S2": 1, "S9": 1}

    (efp / "day2.txt").write_text("4 S1 b 20260101 1.50 K\n")
    main(["load-invoices", str(efp), str(tmp_path / "invoices")])
    assert [(r.line_no, r.seller_code) for r in billing.read_invoices(spark, str(tmp_path / "invoices")).collect()] == [(1, "S1")]
    assert billing.read_set_aside(spark, str(tmp_path / "invoices")).count() == 4
    (efp / "day2.txt").unlink()

    main(["update-books", str(books), str(tmp_path / "catalogue")])
    assert [(r.line_no, r.cate_id) for r in book_table.read_books(spark, str(tmp_path / "catalogue")).collect()] == [(3, "c2")]

    main(["stream-seller-counts", str(efp), str(tmp_path / "live"), "--checkpoint", str(tmp_path / "ck"), "--once",
          "--max-files", "1"])
    assert dict(read_seller_counts(spark, str(tmp_path / "live")).collect()) == {"S1": 2, "S2": 1}

    main(["stream-top-categories", str(books), str(dim), str(tmp_path / "live_top"), "--checkpoint",
          str(tmp_path / "ck_top"), "--once"])
    assert [tuple(r) for r in read_top_categories(spark, str(tmp_path / "live_top")).orderBy("pos").collect()] == [
        ("c1", 2, "One", 1), ("c2", 1, None, 2),
    ]
