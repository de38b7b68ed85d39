"""A log of finished writes, for tables that are folders of numbered parts.

A part is written whole and then recorded, in one small file.  Readers open recorded parts only, so one
that a crash cut short is never seen, and its number is written again.  Some parts hold the full state; readers
start at the latest of them and open no older folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, full boolean"


def _starts(spark: SparkSession, path: str) -> list[int]:
    """Numbers at which a folder of the log begins, the latest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_log")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted((int(name.removeprefix("from=")) for name in found if name.startswith("from=")), reverse=True)


def record(spark: SparkSession, path: str, number: int, full: bool) -> None:
    """Note that part ``number`` is whole; noting it again changes nothing.

    A full part begins a new folder of the log, so readers never open notes that are older.
    """
    start = number if full else next((n for n in _starts(spark, path) if n <= number), number)
    row = spark.createDataFrame([(number, full)], LOG_SCHEMA).coalesce(1)
    row.write.mode("append").parquet(f"{path.rstrip('/')}/_log/from={start}")


def current_parts(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Numbers of the recorded parts from the latest full one on, below ``before`` if given; none if nothing is recorded."""
    for start in _starts(spark, path):
        if before is None or start < before:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{path.rstrip('/')}/_log/from={start}")
            found = {row.number for row in log.collect() if before is None or row.number < before}
            if found:  # a crash can leave an empty folder
                return sorted(found)
    return []


def read_parts(spark: SparkSession, path: str, name: str, numbers: list[int]) -> DataFrame:
    """Rows of the parts ``name=N``, with ``name`` as a column."""
    path = path.rstrip("/")
    return spark.read.option("basePath", path).parquet(*(f"{path}/{name}={n}" for n in numbers)).withColumn(name, F.col(name).cast("long"))
