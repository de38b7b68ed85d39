"""Reading lines: from saved line tables, or from delimited text files.

Both give the same *lines* shape: ``file_name string, line_no bigint,
value string``, one row per physical line, line terminators removed and
nothing else touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "value")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The line table ``name`` stored as Parquet below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _file_name(spark: SparkSession, root: str | None) -> Column:
    """The decoded file URI, relative to ``root`` if given; a file elsewhere fails the job."""
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    name = F.regexp_replace(decoded, "^([a-z0-9]+):///", "$1:/")
    if root is None:
        return name
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    top = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/") + "/"
    outside = F.raise_error(F.concat(F.lit(f"not below {top}: "), name))
    return F.when(name.startswith(top), F.substring(name, len(top) + 1, 1 << 30)).otherwise(outside)


def place_lines(text: DataFrame) -> DataFrame:
    """Lines of text files, read as a table or a stream, with the input split that each came from."""
    return text.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"), "value")


def number_lines(placed: DataFrame, root: str | None = None) -> DataFrame:
    """Whole files' lines (:func:`place_lines`) as ``file_name, line_no, value``, numbered split by split."""
    raw = placed.withColumn("_row", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_start").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_start", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_path", "_start"])
    return numbered.select(
        _file_name(placed.sparkSession, root).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "value",
    )


def scan_lines(
    spark: SparkSession, paths: str | Sequence[str], root: str | None = None, line_numbers: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Read files, directories or globs as lines with their file and 1-based line number.

    Files whose names start with ``_`` or ``.`` are skipped and compressed
    files are decompressed by extension, as for any Spark text input.  A line
    ends at LF, CR or CRLF, or only at ``line_sep`` when given.  ``file_name`` is the
    file's decoded URI, relative to ``root`` when given; a file that isn't below
    ``root`` fails the job.

    Line numbers are found without a per-file sort: every input split is
    counted on its own, a split's first line number is the number of lines in
    the earlier splits of the same file, and a line's number is that plus its
    index inside the split.  That takes a second, cheap pass over the splits
    and a join with one row per split; jobs that only count lines pass
    ``line_numbers=False`` and get a null ``line_no`` instead.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = place_lines(spark.read.text(paths, lineSep=line_sep))
    if not line_numbers:
        return raw.select(
            _file_name(spark, root).alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
        )
    return number_lines(raw, root)
