"""Jobs on a few hand-written lines, compared with every row that they should return."""

import pytest

from tally.plans import catalogue, invoices, saved

TEN = "\t".join("0123456789")


@pytest.fixture
def books(lines_of):
    return lines_of([f"{TEN}\tc1", f"{TEN}\tc2", TEN, f"{TEN}\tc2\ttag", f"{TEN}\t", f"{TEN}\tc3", ""])


@pytest.fixture
def categories(lines_of):
    return lines_of(["c1\tOld", "c3\tThree", "c1\tNew"])


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fields(lines_of):
    got = _rows(invoices.invoice_fields(lines_of(["1 S1 a b c d", " x  ", "  ", ""])), "line_no", "fields", "n_fields")
    assert got == [(1, ["1", "S1", "a", "b", "c", "d"], 6), (2, ["", "x"], 2), (3, [], 0), (4, [""], 1)]
    assert _rows(catalogue.book_fields(lines_of(["a b\t\tc\t"])), "fields", "n_fields") == [(["a b", "", "c"], 3)]


def test_book_rejects_and_profile(books):
    assert _rows(catalogue.book_rejects(books), "line_no", "value", "n_fields") == [(3, TEN, 10), (5, f"{TEN}\t", 10), (7, "", 1)]
    assert _rows(catalogue.book_field_count_profile(books), "n_fields", "lines", "accepted") == [(1, 1, False), (10, 2, False), (11, 3, True), (12, 1, True)]


def test_named_counts(books, categories):
    got = _rows(catalogue.category_counts_named(books, categories), "pos", "cate_id", "cnt", "cate_name")
    assert got == [(1, "c2", 2, None), (2, "c3", 1, "Three"), (3, "c1", 1, "New")]
    lines = _rows(catalogue.top_categories_lines(books, categories, by="id"), "pos", "line")
    assert lines == [(1, "c1\t1\tNew"), (2, "c2\t2\tnull"), (3, "c3\t1\tThree")]


def test_saved_and_written_counts(lines_of):
    assert _rows(saved.saved_counts(lines_of(["S1\t5", "\t +7 "])), "line_no", "count_key", "cnt") == [(1, "S1", 5), (2, "", 7)]
    lines = invoices.seller_ranking_lines(lines_of(["1 S2 a b c d", "2 S10 a b c d", "3 S2 a b c d", "4 S2 a"]), "code")
    assert _rows(lines, "pos", "line") == [(1, "S10\t1"), (2, "S2\t2")]
