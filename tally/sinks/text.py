"""Writing results as plain text lines, and quarantining rejected lines.

Results are written with Spark's text writer: no header, no quoting, no
escaping, one line per row.  The writer replaces an earlier result, so a
rerun gives the same output, but it refuses a target that overlaps one of
the job's inputs, because replacing it would delete the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.records import line_text
from tally.session import checkpoint_dir


def _places(path: str) -> list[tuple[str, str, str]]:
    """File system, host or bucket, and folder of a path, of each match if it is a glob.

    Hadoop resolves the path, so every spelling of a folder gives the same place.
    """
    spark = SparkSession.active()
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = named.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(named) if set(path) & set("*?[{") else None
    paths = [status.getPath() for status in found] if found else [named]
    uris = [files.makeQualified(p).toUri() for p in paths]
    return [(uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/") + "/") for uri in uris]


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` equals, lies inside, or contains any of ``inputs``."""
    (*store, target), *_ = _places(output)
    for source in inputs:
        for *other, place in _places(source):
            if store == other and (target.startswith(place) or place.startswith(target)):
                raise ValueError(f"output path {output!r} overlaps input {source!r}")


def write_lines(
    df: DataFrame,
    path: str,
    line: Column | str = "line",
    single_file: bool = False,
    inputs: Iterable[str] = (),
) -> None:
    """Write one text line per row, in the DataFrame's order, replacing ``path``.

    A globally sorted DataFrame gives part files that, read in name order,
    are in that order.  ``single_file`` merges the sorted partitions into one
    file without a shuffle; use it only for small results.  ``inputs`` are the
    paths the rows were read from; a target that overlaps one is refused.
    """
    check_output_path(path, inputs)
    out = df.select((F.col(line) if isinstance(line, str) else line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    single_file: bool = False,
    inputs: Iterable[str] = (),
    null_text: str = "null",
) -> None:
    """Write ``columns`` tab-joined, a null printed as ``null_text``."""
    write_lines(df, path, line_text(*columns, null_text=null_text), single_file, inputs)


def write_quarantine(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Keep rejected lines, with their file, position and field count, as Parquet."""
    check_output_path(path, inputs)
    df.write.mode("overwrite").parquet(path)



def write_stage(
    df: DataFrame, path: str, key: str, cnt: str = "cnt", inputs: Iterable[str] = ()
) -> DataFrame:
    """Keep ``key<TAB>cnt`` rows as a user-visible intermediate result and continue from them.

    The rows are computed once, kept in the checkpoint folder, and written in the DataFrame's order, replacing
    ``path``.  Later steps go on from the rows themselves: text that is read back can differ, as readers drop a byte-order mark.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.select(key, cnt).checkpoint()
    write_tsv(kept, path, [key, cnt], single_file=True, inputs=inputs)
    return kept
