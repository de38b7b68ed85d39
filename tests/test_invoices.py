"""Seller jobs on hand-written invoice lines."""

from tally.plans import invoices

KEPT = ["1 S2 a b c d", "2 S2 a b c d", "3 S1 a b c d", "4 S1 a b c d  ",
        "5 S3 a b c d", "6 S10 a b c d", "7  a b c d", " 8 S9 a b c"]
DROPPED = ["9 S9 a b c", "10 S9 a b c d e", "11 S9  a b c d", "12 S9 a b c ", "", "   "]


def _pairs(df, *cols):
    return [tuple(r) for r in df.orderBy("pos").select(*cols).collect()]


def test_counts_by_code(lines_of):
    got = _pairs(invoices.seller_ranking(lines_of(KEPT + DROPPED), "code"), "seller_code", "cnt")
    assert got == [("", 1), ("8", 1), ("S1", 2), ("S10", 1), ("S2", 2), ("S3", 1)]


def test_ranking_tiebreak_by_code_ascending(lines_of):
    got = _pairs(invoices.seller_ranking(lines_of(KEPT + DROPPED), "tiebreak"), "seller_code", "cnt")
    assert got == [("S1", 2), ("S2", 2), ("", 1), ("8", 1), ("S10", 1), ("S3", 1)]


def test_ranking_ascending_is_one_global_order(lines_of):
    got = _pairs(invoices.seller_ranking(lines_of(KEPT + DROPPED, partitions=4), "asc"), "seller_code", "cnt")
    assert got == [("", 1), ("8", 1), ("S10", 1), ("S3", 1), ("S1", 2), ("S2", 2)]


def test_ranking_desc_puts_ties_in_consecutive_positions(lines_of):
    rows = invoices.seller_ranking(lines_of(KEPT + DROPPED), "desc").collect()
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 7))
    assert [r.cnt for r in by_pos] == [2, 2, 1, 1, 1, 1]
    assert {r.seller_code for r in by_pos[:2]} == {"S1", "S2"}


def test_top_sellers_does_not_extend_ties(lines_of):
    got = _pairs(invoices.top_sellers(lines_of(KEPT + DROPPED), k=3), "seller_code", "cnt")
    assert got == [("S1", 2), ("S2", 2), ("", 1)]


def test_odd_codes_are_distinct_sellers(lines_of):
    # Made-up seller codes differing only in case, width or a trailing no-break space.
    values = ["1 ab x y z w", "2 AB x y z w", "3 ａｂ x y z w", "4 ab  x y z w", "5 ab x y z w\r"]
    got = dict(invoices.seller_counts(lines_of(values)).collect())
    assert got == {"ab": 2, "AB": 1, "ａｂ": 1, "ab ": 1}


def test_counters(lines_of):
    row = invoices.seller_counts_counters(lines_of(KEPT + DROPPED)).first()
    assert row.asDict() == {"input_lines": 14, "accepted_lines": 8, "rejected_lines": 6, "sellers": 6}


def test_counters_on_empty_input(lines_of):
    row = invoices.seller_counts_counters(lines_of([])).first()
    assert row.asDict() == {"input_lines": 0, "accepted_lines": 0, "rejected_lines": 0, "sellers": 0}


def test_empty_input_gives_no_counts(lines_of):
    assert invoices.seller_ranking(lines_of(["bad line"]), "tiebreak").count() == 0


def test_rejects_and_profile(lines_of):
    rejects = invoices.invoice_rejects(lines_of(KEPT + DROPPED)).collect()
    assert sorted((r.value, r.n_fields) for r in rejects) == sorted(
        [("9 S9 a b c", 5), ("10 S9 a b c d e", 7), ("11 S9  a b c d", 7), ("12 S9 a b c ", 5), ("", 1), ("   ", 0)]
    )
    profile = {r.n_fields: (r.lines, r.accepted) for r in invoices.invoice_field_count_profile(lines_of(KEPT + DROPPED)).collect()}
    assert profile == {0: (1, False), 1: (1, False), 5: (2, False), 6: (8, True), 7: (2, False)}


def test_exactly_once_counts_physical_lines(rows_of):
    rows = [("a", 1, "1 S1 x y z w"), ("a", 1, "1 S1 x y z w"), ("a", 2, "1 S1 x y z w"), ("b", 1, "1 S1 x y z w"),
            ("b", 2, "2 S2 x y z w"), ("b", 2, "2 S2 x y z w")]
    lines = rows_of(rows)
    assert dict(invoices.seller_counts_exactly_once(lines).collect()) == {"S1": 3, "S2": 1}
    assert dict(invoices.seller_counts(lines).collect()) == {"S1": 4, "S2": 2}


def test_repeated_lines(rows_of):
    rows = [("a", 1, "1 S1 x y z w"), ("a", 2, "1 S1 x y z w"), ("b", 1, "1 S1 x y z w"),
            ("b", 2, "2 S2 x y z w"), ("b", 3, "short")]
    got = {r.value: (r.copies, r.files) for r in invoices.repeated_invoice_lines(rows_of(rows)).collect()}
    assert got == {"1 S1 x y z w": (3, 2)}


def test_per_file_counts_sum_to_totals(rows_of):
    rows = [("a", 1, "1 S1 x y z w"), ("a", 2, "1 S2 x y z w"), ("b", 1, "1 S1 x y z w")]
    got = {(r.file_name, r.seller_code): r.cnt for r in invoices.seller_counts_per_file(rows_of(rows)).collect()}
    assert got == {("a", "S1"): 1, ("a", "S2"): 1, ("b", "S1"): 1}


def test_ranking_lines_text(lines_of):
    got = [r.line for r in invoices.seller_ranking_lines(lines_of(KEPT)).orderBy("pos").collect()]
    assert got == ["S1\t2", "S2\t2", "\t1", "8\t1", "S10\t1", "S3\t1"]
