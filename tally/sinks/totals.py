"""A keyed totals table that new counts are added into, at most once per input file.

The table is a Parquet folder of versions (``version=N``).  A version holds
the keys whose totals changed in that update, with their new totals, and the
names of the input files the update took in.  An update counts
once its version is recorded (:mod:`tally.sinks.commits`), so its new totals and its
file list take effect together: a rerun over files already taken in adds nothing,
and one after a crash starts the version again.  The current total of a key is its
row in the latest version that holds it.

The first version, and every ``snapshot_every``-th one after it, holds the
full state instead (every key and every file taken in so far, marked
``full``); readers start from the latest full version, so reading stays
bounded however many updates have run.

One writer at a time is assumed; readers may run alongside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.aggregate import merge_counts
from tally.session import checkpoint_dir
from tally.sinks.commits import current_parts, read_parts, record


def _current_rows(spark: SparkSession, path: str) -> DataFrame:
    versions = current_parts(spark, path)
    if not versions:
        raise ValueError(f"no totals table at {path!r}")
    return read_parts(spark, path, "version", versions)


def _write_version(rows: DataFrame, path: str, version: int, full: bool) -> None:
    rows.withColumn("full", F.lit(full)).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")
    record(rows.sparkSession, path, version, full)


def _markers(files: DataFrame, key_type, key: str, cnt: str) -> DataFrame:
    return files.select(
        F.lit(None).cast(key_type).alias(key),
        F.lit(None).cast("long").alias(cnt),
        F.col("file_name").alias("applied_file"),
    )


def create_totals(totals: DataFrame, path: str, key: str, cnt: str = "cnt") -> None:
    """Start a totals table at ``path`` from ``key, cnt`` rows (summed per key)."""
    spark = totals.sparkSession
    if current_parts(spark, path):
        raise ValueError(f"a totals table already exists at {path!r}")
    rows = merge_counts(totals.select(key, cnt), key, cnt).withColumn("applied_file", F.lit(None).cast("string"))
    _write_version(rows, path, 0, full=True)


def read_totals(spark: SparkSession, path: str, key: str, cnt: str = "cnt") -> DataFrame:
    """The current ``key, cnt`` of every key in the table."""
    rows = _current_rows(spark, path).where(F.col("applied_file").isNull())
    return rows.groupBy(key).agg(F.max_by(cnt, "version").alias(cnt))


def applied_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the input files whose counts the table already holds."""
    rows = _current_rows(spark, path).where(F.col("applied_file").isNotNull())
    return rows.select(F.col("applied_file").alias("file_name")).distinct()


def add_to_totals(
    spark: SparkSession,
    path: str,
    counts_per_file: DataFrame,
    key: str,
    cnt: str = "cnt",
    snapshot_every: int = 20,
) -> int | None:
    """Add ``file_name, key, cnt`` partial counts of files not yet taken in.

    Keys already in the table get their totals raised; new keys are
    inserted.  Returns the version written, or ``None`` when every file had
    been taken in before.
    """
    taken = applied_files(spark, path)
    version = current_parts(spark, path)[-1] + 1
    checkpoint_dir(spark)
    fresh = counts_per_file.join(taken, "file_name", "left_anti").checkpoint()
    files = fresh.select("file_name").distinct()
    if files.isEmpty():
        return None
    delta = merge_counts(fresh.select(key, cnt), key, cnt)
    current = read_totals(spark, path, key, cnt).withColumnRenamed(cnt, "_old")
    full = bool(snapshot_every) and version % snapshot_every == 0
    how = "full" if full else "left"
    updated = delta.join(current, key, how).select(
        key,
        (F.coalesce(F.col(cnt), F.lit(0)) + F.coalesce(F.col("_old"), F.lit(0))).alias(cnt),
        F.lit(None).cast("string").alias("applied_file"),
    )
    if full:
        files = files.unionByName(taken).distinct()
    key_type = delta.schema[key].dataType
    _write_version(updated.unionByName(_markers(files, key_type, key, cnt)), path, version, full)
    return version
