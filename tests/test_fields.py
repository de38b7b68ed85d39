"""Splitting lines into fields and reading counts, on hand-written lines."""

import pytest
from pyspark.sql import functions as F

from tally.functions.fields import SPACE, TAB, field_count, parse_count, split_fields


def _split(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select("value", split_fields("value", sep).alias("f"), field_count("value", sep).alias("n")).collect()
    return {r.value: (list(r.f), r.n) for r in rows}


def test_space_split_keeps_inner_and_leading_empties_and_drops_trailing(spark):
    got = _split(spark, ["4 S1 a b c d  ", "7  a b c d", " 8 S9 a b c", "12 S9 a b c ", "a\t b", "", "   "], SPACE)
    assert got["4 S1 a b c d  "] == (["4", "S1", "a", "b", "c", "d"], 6)
    assert got["7  a b c d"] == (["7", "", "a", "b", "c", "d"], 6)
    assert got[" 8 S9 a b c"] == (["", "8", "S9", "a", "b", "c"], 6)
    assert got["12 S9 a b c "] == (["12", "S9", "a", "b", "c"], 5)
    assert got["a\t b"] == (["a\t", "b"], 2)
    assert got[""] == ([""], 1)
    assert got["   "] == ([], 0)


def test_tab_split(spark):
    got = _split(spark, ["a\t\tb\t\t", "\t\t", "x", "a b\tc "], TAB)
    assert got["a\t\tb\t\t"] == (["a", "", "b"], 3)
    assert got["\t\t"] == ([], 0)
    assert got["x"] == (["x"], 1)
    assert got["a b\tc "] == (["a b", "c "], 2)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5", 5),
        (" 5", 5),
        ("+5 ", 5),
        ("-3", -3),
        ("05", 5),
        ("2147483648", 2147483648),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        ("5\r", None),
        ("1e3", None),
        ("5.0", None),
        ("５", None),
        ("", None),
        ("x", None),
        (None, None),
    ],
)
def test_parse_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_count(F.col("t"))).first()[0] == expected
