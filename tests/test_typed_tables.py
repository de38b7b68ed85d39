"""Typed invoices, books and the category tree against whole hand-written results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.operators.spread import medians, missing_ranges, running_sums
from tally.plans import billing, book_table, category_tree, standing


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


# Made-up invoices: a credit note, a second delivery of line 1, days that don't exist, and amounts out of shape.
INVOICES = [
    ("efp/01/a.txt", 1, "1 S1 B1 20260131 10.50 K"),
    ("efp/01/a.txt", 1, "1 S1 B1 20260131 10.50 K"),
    ("efp/01/a.txt", 2, "2 S1 B1 20260101 -0.75 K  "),
    ("efp/01/a.txt", 3, "1 S1 B1 20260131 10.50 K"),
    ("efp/01/a.txt", 4, "4 S1 B1 20260230 1.00 K"),
    ("efp/01/a.txt", 5, "5 S1 B1 00000101 1.00 K"),
    ("efp/01/a.txt", 6, "6 S1 B1 20260201 1.0 K"),
    ("efp/02/b.txt", 1, "7  B1 20240229 9999999999999999.99 "),
    ("efp/02/b.txt", 2, "8  B1 20240229 9999999999999999.99 K"),
    ("efp/02/b.txt", 3, "9  B1 20240201 9999999999999999.99 K"),
    ("efp/02/b.txt", 4, ""),
    ("c.txt", 1, "10 S1 B1 2026020１ 1.00 K"),
]
LOADED = Counter({
    ("efp/01/a.txt", 1, "1", "S1", "B1", date(2026, 1, 31), Decimal("10.50"), "K"): 1,
    ("efp/01/a.txt", 2, "2", "S1", "B1", date(2026, 1, 1), Decimal("-0.75"), "K"): 1,
    ("efp/01/a.txt", 3, "1", "S1", "B1", date(2026, 1, 31), Decimal("10.50"), "K"): 1,
    ("efp/02/b.txt", 2, "8", "", "B1", date(2024, 2, 29), Decimal("9999999999999999.99"), "K"): 1,
    ("efp/02/b.txt", 3, "9", "", "B1", date(2024, 2, 1), Decimal("9999999999999999.99"), "K"): 1,
})


def test_invoices_are_loaded_once_and_others_set_aside(spark, rows_of, tmp_path):
    table = str(tmp_path / "invoices")
    billing.load_invoices(rows_of(INVOICES), table)
    aside = Counter({row: 1 for row in INVOICES if (row[0], row[1]) not in {key[:2] for key in LOADED}})
    assert _rows(billing.read_invoices(spark, table)) == LOADED
    assert _rows(billing.read_set_aside(spark, table)) == aside
    billing.load_invoices(rows_of(INVOICES), table)
    assert _rows(billing.read_invoices(spark, table)) == LOADED

    # One folder is delivered anew; the others stay, and a line that was set aside there is gone.
    billing.load_invoices(rows_of([("efp/01/a.txt", 1, "11 S3 B1 20260131 1.00 K")]), table)
    assert _rows(billing.read_invoices(spark, table).select("invoice_no")) == Counter({("8",): 1, ("9",): 1, ("11",): 1})
    assert {row.file_name for row in billing.read_set_aside(spark, table).collect()} == {"efp/02/b.txt", "c.txt"}
    with pytest.raises(ValueError, match="overlaps"):
        billing.load_invoices(rows_of(INVOICES), table, [table])


def test_revenue_adds_up_exactly(rows_of):
    got = _rows(billing.seller_revenue_by_month(rows_of(INVOICES)))
    assert got == Counter({("S1", date(2026, 1, 1), 3, Decimal("20.25")): 1, ("", date(2024, 2, 1), 2, Decimal("19999999999999999.98")): 1})


def test_spellings_of_one_code(rows_of):
    codes = ["ab1", "AB1", "ＡＢ１", "AB1\u00a0", "\t\u3000ab1", "AB 1", "ÄB1", "äB1", "AB\u00a01", "X2", "X2"]
    rows = [("f", i, f"1 {code} b c d e") for i, code in enumerate(codes)]
    expected = {("AB1", code): 1 for code in codes[:5]}
    got = {(r.clean_code, r.seller_code): r.cnt for r in billing.seller_code_spellings(rows_of(rows + rows[:1])).collect()}
    assert got == expected | {("AB1", "ab1"): 2}


def test_activity_takes_the_earliest_of_the_longest_gaps(rows_of):
    days = ["20260101", "20260104", "20260103", "20260103", "20260106", "20261301"]
    rows = [("f", i, f"1 S b {day} x e") for i, day in enumerate(days)] + [("f", 9, "1 T b 20260105 x e")]
    assert _rows(billing.seller_activity(rows_of(rows))) == Counter({
        ("S", date(2026, 1, 1), date(2026, 1, 6), 4, 2, date(2026, 1, 1)): 1,
        ("T", date(2026, 1, 5), date(2026, 1, 5), 1, None, None): 1,
    })


def test_months_fill_up_as_files_arrive(spark):
    written = [datetime(2026, 2, 1), datetime(2026, 3, 31, 23, 59), None, datetime(2026, 1, 1), datetime(2026, 2, 28)]
    rows = [("f", i, "1 S b 20260110 x e", at) for i, at in enumerate(written)]
    lines = spark.createDataFrame([*rows, rows[0]], "file_name string, line_no long, value string, file_time timestamp")
    january = date(2026, 1, 1)
    assert _rows(billing.month_completeness(lines)) == Counter({
        (january, january, 1, 1): 1, (january, date(2026, 2, 1), 2, 3): 1, (january, date(2026, 3, 1), 1, 4): 1, (january, None, 1, None): 1,
    })


def test_a_lost_decimal_point_is_found(rows_of):
    amounts = ["1.00", "-1.01", "100.51", "-100.50", "1.00", "0.99", "1.02"]
    rows = [("f", i, f"1 S b c {amount} e") for i, amount in enumerate(amounts)]
    # The usual amount is 1.01, so 100.51 is under a hundred times it.
    assert _rows(billing.invoice_amount_outliers(rows_of(rows))) == Counter()
    found = _rows(billing.invoice_amount_outliers(rows_of([*rows, ("f", 7, "1 S b c 0.98 e"), ("f", 8, "1 S b c -101.00 e"), ("f", 9, "1 S b c 0.01 e")])))
    assert found == Counter({("f", 8, "S", Decimal("-101.00"), Decimal("1.005")): 1, ("f", 2, "S", Decimal("100.51"), Decimal("1.005")): 1})


def test_few_sellers_bring_in_most_revenue(rows_of):
    # Made-up invoices: 100.00 in all, where E's credit note is larger than its invoice.
    amounts = [("A", "60.00"), ("B", "15.00"), ("B", "5.00"), ("C", "15.00"), ("D1", "2.50"), ("D2", "2.50"), ("E", "1.00"), ("E", "-9.00"), ("F", "0.00")]
    rows = [("f", i, f"1 {seller} b 2026010{i + 1} {amount} e") for i, (seller, amount) in enumerate(amounts)]
    assert _rows(standing.seller_revenue_classes(rows_of([*rows, rows[0]]))) == Counter({
        (seller, n, Decimal(revenue), Decimal(before), name): 1
        for seller, n, revenue, before, name in [
            ("A", 1, "60.00", "0.00", "A"), ("B", 2, "20.00", "60.00", "A"), ("C", 1, "15.00", "80.00", "B"), ("D1", 1, "2.50", "95.00", "C"),
            ("D2", 1, "2.50", "97.50", "C"), ("F", 1, "0.00", "100.00", "C"), ("E", 2, "-8.00", "100.00", "C"),
        ]
    })
    assert _rows(standing.seller_revenue_classes(rows_of([]))) == Counter()


def test_sellers_win_and_lose_places(rows_of):
    # Made-up invoices: S leads in December, T in January, U in March.
    sold = {"202512": "SSTU", "202601": "STT", "202603": "TUU"}
    rows = [(month, i, f"1 {seller} b {month}15 1.00 e") for month, sellers in sold.items() for i, seller in enumerate(sellers)]
    december, january, march = date(2025, 12, 1), date(2026, 1, 1), date(2026, 3, 1)
    assert _rows(standing.seller_rank_changes(rows_of(rows + rows[-1:]))) == Counter({
        (december, "S", 2, 1, None, None): 1, (december, "T", 1, 2, None, None): 1, (december, "U", 1, 3, None, None): 1,
        (january, "T", 2, 1, 2, 1): 1, (january, "S", 1, 2, 1, -1): 1, (march, "U", 2, 1, None, None): 1, (march, "T", 1, 2, None, None): 1,
    })


def test_running_sums_over_many_partitions(spark):
    rows = [(i, None if i % 7 == 0 else i * i % 31) for i in range(2000)]
    got = {r.i: (r.before, r.total) for r in running_sums(spark.createDataFrame(rows, "i long, v long"), [F.desc("i")], "v").collect()}
    total = sum(v or 0 for _, v in rows)
    assert got == {i: (sum(v or 0 for _, v in rows[i + 1 :]), total) for i, _ in rows}


def test_medians_and_gaps_over_many_partitions(spark):
    rows = [("hot", Decimal(i * i % 997)) for i in range(3000)] + [("even", Decimal(1)), ("even", Decimal(2)), (None, Decimal(5)), ("none", None)]
    got = {r.k: r.median for r in medians(spark.createDataFrame(rows, "k string, v decimal(10,2)"), ["k"], "v").collect()}
    hot = sorted(v for k, v in rows if k == "hot")
    assert got == {"hot": (hot[1499] + hot[1500]) / 2, "even": Decimal("1.5")}

    numbers = sorted({i * i for i in range(200)} | {10**17})
    gaps = missing_ranges(spark.createDataFrame([(str(n),) for n in [*numbers, 4]] + [(None,)], "n string"), "n")
    assert _rows(gaps) == Counter((a + 1, b - 1, b - a - 1) for a, b in zip(numbers, numbers[1:]) if b - a > 1)
    assert missing_ranges(spark.createDataFrame([(5,), (5,)], "n long"), "n").count() == 0


def _book(*values, cate="04.03.08.00.00.00"):
    fields = ["b1", "978", "Title", "Author", "Press", "2020", "9.90", "100", "en", "paper", cate]
    for place, value in values:
        fields[place] = value
    return "\t".join(fields)


def test_books_are_counted_up_the_tree(lines_of):
    ids = ["04.03.08.00.00.00", "04.03.08.00.00.00", "04.03.08.01.00.00", "04.03.00.00.00.00", "00.00.00.00.00.00", "04.03.08", " 4.03.08.00.00.00"]
    books = lines_of([_book(cate=x) for x in ids] + [_book(cate="")[:-1]])
    names = lines_of(["04.00.00.00.00.00\tArts", "04.03.08.00.00.00\tOld", "04.03.08.00.00.00\tFilm", "04.03.00.00.00.00\t\tempty", "99\tUnused"])
    assert _rows(category_tree.category_tree_counts(books, names)) == Counter({
        ("04.03.08.01.00.00", 1, 1, None): 1, ("04.03.08.00.00.00", 2, 3, "Film"): 1, ("04.03.00.00.00.00", 1, 4, ""): 1,
        ("04.00.00.00.00.00", 0, 4, "Arts"): 1, ("00.00.00.00.00.00", 1, 1, None): 1, ("04.03.08", 1, 1, None): 1, (" 4.03.08.00.00.00", 1, 1, None): 1,
    })
    paths = {r.cate_id: (r.cate_name, r.path) for r in category_tree.category_paths(books, names).collect()}
    assert paths == {
        "04.03.08.01.00.00": (None, ["Arts", "Film"]), "04.03.08.00.00.00": ("Film", ["Arts", "Film"]), "04.03.00.00.00.00": ("", ["Arts"]),
        "04.00.00.00.00.00": ("Arts", ["Arts"]), "00.00.00.00.00.00": (None, []), "04.03.08": (None, []), " 4.03.08.00.00.00": (None, []), "99": ("Unused", ["Unused"]),
    }
    for job in (category_tree.category_tree_counts, category_tree.category_paths, book_table.category_prices):
        with pytest.raises(Exception, match="fewer than two fields"):
            job(lines_of([]), lines_of(["04.00.00.00.00.00"])).collect()


def test_books_are_replaced_by_later_listings(spark, rows_of, tmp_path):
    landed = [
        [("b.tsv", 2, _book((2, "Second"), (5, ""))), ("b.tsv", 3, _book((0, "b2"), (6, "9.9")))],
        [("a.tsv", 9, _book((2, "Earlier file"))), ("a.tsv", 10, _book((0, "b3")) + "\ttag")],
        [("b.tsv", 10, _book((2, "Last"), (7, "")))],
    ]
    state = lambda table: (_rows(book_table.read_books(spark, table).select("book_id", "title", "year", "pages", "file_name", "line_no")), _rows(book_table.read_set_aside(spark, table)))
    expected = Counter({("b1", "Last", 2020, None, "b.tsv", 10): 1, ("b3", "Title", 2020, 100, "a.tsv", 10): 1}), Counter({landed[0][1]: 1})
    for name, order in (("in order", [0, 1, 2]), ("late", [2, 0, 1, 0, 2])):
        table = str(tmp_path / name)
        for i in order:
            book_table.update_books(table, rows_of(landed[i]), full_every=2)
        assert state(table) == expected
    with pytest.raises(ValueError, match="no table"):
        book_table.read_books(spark, str(tmp_path / "none"))


def test_books_arrive_as_a_stream(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "books")
    landing.mkdir()
    for name, titles in (("1.tsv", ["First", "Again"]), ("2.tsv", ["Second", *map(str, range(50)), "Last"])):
        (landing / name).write_text("".join(_book((2, title)) + "\n" for title in titles))
        book_table.keep_books_current(spark, str(landing), table, str(tmp_path / "state"), available_now=True).awaitTermination()
        assert [(r.title, r.line_no) for r in book_table.read_books(spark, table).collect()] == [(titles[-1], len(titles))]
