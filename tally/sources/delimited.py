"""Typed readers for the two small tab-separated formats the jobs read back.

* **Counts**: ``key<TAB>count`` lines, as the counting jobs write them.
* **Pairs**: ``id<TAB>name[<TAB>anything]`` lines, such as a name lookup.

A malformed line fails the job: the check is a filter, so it runs on every
line even if no column is read, on the executors, without an
extra pass.  The ``*_errors`` functions list the offending lines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.fields import TAB, count_text_is_integer, field_count, raw_split
from tally.sources.lines import scan_lines


def _where(line: str) -> F.Column:
    position = F.coalesce(F.col("line_no").cast("string"), F.lit("?"))
    return F.concat_ws("", F.lit(line + " at "), F.col("file_name"), F.lit(":"), position, F.lit(": "), F.col("value"))


def _checked(lines: DataFrame, valid: F.Column, message: str) -> DataFrame:
    """All lines; the first one that isn't ``valid`` fails the job."""
    return lines.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(_where(message)).cast("boolean")))


def parse_counts(
    lines: DataFrame, key: str = "count_key", cnt: str = "cnt", keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """``key`` (field 0, as written) and ``cnt`` (field 1 as ``bigint``) of every count line.

    The count may carry a sign and surrounding spaces; it must fit 64 bits.
    A line without a valid count fails the job.
    """
    parts = raw_split("value", TAB, 3)
    text = F.get(parts, 1)
    value = F.trim(text, F.lit(" ")).try_cast("long")
    valid = count_text_is_integer(text) & value.isNotNull()
    return _checked(lines, valid, "not a valid count line").select(*keep, F.get(parts, 0).alias(key), value.alias(cnt))


def count_errors(lines: DataFrame) -> DataFrame:
    """The count lines :func:`parse_counts` would fail on, untouched."""
    text = F.get(raw_split("value", TAB, 3), 1)
    valid = F.coalesce(count_text_is_integer(text), F.lit(False))
    return lines.where(~valid).select("file_name", "line_no", "value")


def parse_pairs(
    lines: DataFrame, key: str, value: str, keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """``key`` (field 0) and ``value`` (field 1), both as written, of every pair line.

    Further fields are ignored.  A line with fewer than two fields fails the job.
    """
    parts = raw_split("value", TAB, 3)
    checked = _checked(lines, F.size(parts) >= 2, "line has fewer than two fields")
    return checked.select(*keep, F.get(parts, 0).alias(key), F.get(parts, 1).alias(value))


def pair_errors(lines: DataFrame) -> DataFrame:
    """The pair lines :func:`parse_pairs` would fail on, untouched."""
    return lines.where(field_count("value", TAB) < 2).select("file_name", "line_no", "value")


def pair_check(lines: DataFrame) -> DataFrame:
    """No rows and no columns; computing it fails the job if any pair line has fewer than two fields.

    Union it into a result that reads only some of the pairs, so every line
    is still checked: a filter and a scan, no shuffle.
    """
    short = field_count("value", TAB) < 2
    failing = F.raise_error(_where("line has fewer than two fields")).cast("boolean")
    return lines.where(F.when(short, failing).otherwise(F.lit(False))).select()


def scan_counts(spark: SparkSession, paths: str | Sequence[str], key: str = "count_key", cnt: str = "cnt") -> DataFrame:
    """Read saved ``key<TAB>count`` files as typed rows."""
    return parse_counts(scan_lines(spark, paths, line_sep="\n"), key, cnt)


def scan_pairs(spark: SparkSession, paths: str | Sequence[str], key: str, value: str) -> DataFrame:
    """Read ``id<TAB>name`` files as typed rows, keeping file and line for their order."""
    return parse_pairs(scan_lines(spark, paths), key, value)
