"""Column expressions that turn a raw delimited line into fields.

A line is split the way the counting jobs have always split it: trailing
delimiters are removed first, then the text is cut at every single
delimiter, so a leading delimiter or two adjacent ones give empty fields.
Nothing is trimmed or unquoted.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(value: Column | str, sep: str) -> Column:
    """``value`` without any trailing ``sep`` characters."""
    return F.rtrim(_col(value), F.lit(sep))


def raw_split(value: Column | str, sep: str, limit: int = -1) -> Column:
    """Split after stripping trailing delimiters, into at most ``limit`` parts.

    Differs from :func:`split_fields` only for a line made of delimiters
    alone, where it gives ``[""]`` instead of ``[]``.  Both have fewer fields
    than any job accepts, so the acceptance tests use this cheaper form.  With
    a ``limit`` the last part holds the rest of the line unsplit.
    """
    return F.split(strip_trailing(value, sep), re.escape(sep), limit)


def _only_delimiters(value: Column, sep: str) -> Column:
    # A line made only of delimiters has no fields at all, unlike an empty
    # line, which has one empty field.
    return (value != "") & (strip_trailing(value, sep) == "")


def split_fields(value: Column | str, sep: str) -> Column:
    """The line's fields as ``array<string>``, trailing empty fields dropped."""
    value = _col(value)
    return F.when(_only_delimiters(value, sep), F.array().cast("array<string>")).otherwise(
        raw_split(value, sep)
    )


def field_count(value: Column | str, sep: str) -> Column:
    """Number of elements of :func:`split_fields`, as ``int``."""
    value = _col(value)
    return F.when(_only_delimiters(value, sep), F.lit(0)).otherwise(F.size(raw_split(value, sep)))


def count_text_is_integer(text: Column) -> Column:
    """True when ``text`` is an optionally signed run of ASCII digits with optional
    surrounding spaces, and its value fits a signed 64-bit integer.

    The pattern is checked first because Spark's own cast also accepts tabs,
    carriage returns and other control characters around the digits.
    """
    return text.rlike(r"\A *[+-]?[0-9]+ *\z") & F.trim(text, F.lit(SPACE)).try_cast("long").isNotNull()


def parse_count(text: Column) -> Column:
    """``text`` as ``bigint``; null when it is not a valid count."""
    return F.when(count_text_is_integer(text), F.trim(text, F.lit(SPACE)).try_cast("long"))


def parse_day(text: Column) -> Column:
    """``text`` as a date if it is eight ASCII digits (yyyyMMdd) that name a real day from year 1 on, else null."""
    spelled = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}\z") & ~text.startswith("0000"), spelled.try_cast("date"))


def parse_amount(text: Column, digits: int, signed: bool = False) -> Column:
    """``text`` as a decimal if it is 1 to ``digits`` ASCII digits, a point and two ASCII digits, else null.

    With ``signed`` a minus sign may come first.
    """
    shape = rf"\A{'-?' if signed else ''}[0-9]{{1,{digits}}}\.[0-9]{{2}}\z"
    return F.when(text.rlike(shape), text.try_cast(f"decimal({digits + 2},2)"))
