"""Turning tables of raw lines into records.

A *lines* table has one row per physical line: ``file_name``, ``line_no`` and
the untouched ``value``.  The operators here split values into fields, keep
or reject lines by their field count, pick fields by position, and tag lines
by where they came from.  None of them shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.fields import field_count, raw_split, split_fields

LINE_KEYS = ("file_name", "line_no")


def split_lines(lines: DataFrame, sep: str, keep: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Every line with its ``fields`` (``array<string>``) and ``n_fields`` (``int``)."""
    fields = split_fields("value", sep)
    return lines.select(*keep, fields.alias("fields"), F.size(fields).alias("n_fields"))


def _project(
    lines: DataFrame,
    sep: str,
    n: int,
    accept,
    project: Mapping[str, int],
    keep: Sequence[str],
) -> DataFrame:
    # Splitting into at most one part more than the fields looked at gives
    # the same answers without cutting up the rest of a long line.
    parts = raw_split("value", sep, max(n, *[i + 1 for i in project.values()]) + 1)
    picked = [F.get(parts, index).alias(name) for name, index in project.items()]
    return lines.where(accept(F.size(parts))).select(*keep, *picked)


def keep_exact_fields(
    lines: DataFrame,
    sep: str,
    n: int,
    project: Mapping[str, int],
    keep: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Lines with exactly ``n`` fields, projected to the fields named in ``project``.

    Other lines are dropped silently.
    """
    return _project(lines, sep, n, lambda size: size == n, project, keep)


def keep_min_fields(
    lines: DataFrame,
    sep: str,
    n: int,
    project: Mapping[str, int],
    keep: Sequence[str] = LINE_KEYS,
) -> DataFrame:
    """Lines with ``n`` fields or more, projected to the fields named in ``project``."""
    return _project(lines, sep, n, lambda size: size >= n, project, keep)


def rejected_lines(
    lines: DataFrame, sep: str, accepted, keep: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """The lines ``accepted(n_fields)`` turns away, untouched, with their field count."""
    n = field_count("value", sep)
    return lines.where(~accepted(n)).select(*keep, "value", n.alias("n_fields"))


def field_count_profile(lines: DataFrame, sep: str, accepted) -> DataFrame:
    """Lines per field count, and whether that count is accepted."""
    n = field_count("value", sep).alias("n_fields")
    return (
        lines.groupBy(n)
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("n_fields", "lines", accepted(F.col("n_fields")).alias("accepted"))
    )


def label_by_path(
    lines: DataFrame, needle: str, match: str, other: str, path: str = "file_name", name: str = "source"
) -> DataFrame:
    """Tag each line by whether its file path contains ``needle`` (case matters)."""
    tag = F.when(F.col(path).contains(needle), F.lit(match)).otherwise(F.lit(other))
    return lines.withColumn(name, tag)


def union_tagged(parts: Mapping[str, DataFrame], name: str = "source") -> DataFrame:
    """``UNION ALL`` of several inputs by column name, each row tagged with its origin."""
    tagged = [df.withColumn(name, F.lit(tag)) for tag, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def line_text(*cols: Column | str, sep: str = "\t", null_text: str = "null") -> Column:
    """Join columns into one output line, printing a null as ``null_text``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text)) for c in cols]
    return F.concat_ws(sep, *parts)
