"""Keeping seller counts and the named top categories current as files land.

Both jobs are Structured Streaming queries over a folder that files land
in.  The running counts live in Spark's state store; the checkpoint folder
records which files each micro-batch took and the state after it, so a
restart neither loses nor recounts a file.

Sinks are plain Parquet folders written from ``foreachBatch``, one
sub-folder per micro-batch (``batch_id=N``).  A replayed batch rewrites its
own sub-folder with the same rows, so the sink is exactly-once too.

* Seller counts run in *update* mode: a batch writes only the sellers whose
  count changed, with their new totals, and :func:`read_seller_counts` takes
  each seller's row from its latest batch.  Every ``snapshot_every`` batches
  the batch writes the full current state instead (marked ``full``), and
  readers start from the latest such snapshot, so reading stays bounded as
  batches accumulate.
* The top categories run in *complete* mode over the per-category counts
  (one row per category, not per line): each batch re-ranks them, attaches
  the latest names and writes the top ``k``; :func:`read_top_categories`
  reads the latest batch.

There is no watermark: the counts are totals over all time, so a late file
or an old issue date is simply counted, and the state grows with the number
of keys, not with time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans import catalogue, invoices
from tally.sinks.commits import current_parts, read_parts, record

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def read_lines_stream(
    spark: SparkSession, path: str, fmt: str = "text", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of the files landing in ``path`` (a folder or glob), as a stream.

    ``fmt="text"`` reads raw text files, with ``file_name`` from the file's
    path; ``fmt="parquet"`` reads files that already hold ``file_name``,
    ``line_no`` and ``value``.  Files are taken in the order they landed,
    however old they are.
    """
    # By default, files a week older than the newest one seen would be left out after a restart.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(path).select(
            F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
        )
    return reader.schema(LINE_SCHEMA).format(fmt).load(path)


def _latest_per_key(rows: DataFrame, key: str, cnt: str) -> DataFrame:
    return rows.groupBy(key).agg(F.max_by(cnt, "batch_id").alias(cnt))


def _upsert_writer(sink: str, key: str, cnt: str, snapshot_every: int):
    sink = sink.rstrip("/")

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(key, cnt)
        full = bool(snapshot_every) and batch_id > 0 and batch_id % snapshot_every == 0
        if full:
            # Only earlier batches are read, so a replay of this batch writes the same rows.
            earlier = _sink_rows(changed.sparkSession, sink, before=batch_id)
            if earlier is not None:
                merged = earlier.select(key, cnt, "batch_id").unionByName(
                    rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                )
                rows = _latest_per_key(merged, key, cnt)
        rows.withColumn("full", F.lit(full)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        record(changed.sparkSession, sink, batch_id, full)

    return write


def _sink_rows(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """Rows of an upsert sink from its latest snapshot on (only batches before ``before``)."""
    parts = current_parts(spark, sink, before)
    return read_parts(spark, sink, "batch_id", parts) if parts else None


def _start(
    result: DataFrame,
    mode: str,
    writer,
    checkpoint: str,
    available_now: bool,
    name: str | None,
    state_partitions: int | None,
):
    stream = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        stream = stream.queryName(name)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")
    if not state_partitions:
        return stream.start()
    # The query copies the session's settings when it starts, and the number
    # of state partitions is fixed by the first run of a checkpoint.
    conf = result.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return stream.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def start_seller_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
    state_partitions: int | None = None,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Count accepted invoice lines per seller as they arrive, upserting into ``sink``.

    ``available_now`` processes what has landed and stops, for scheduled runs.
    ``state_partitions`` sizes the state store on the first run (the session's
    shuffle partitions otherwise); later runs keep the checkpoint's number.
    Every ``snapshot_every`` batches the sink gets the full state (0: never).
    """
    counts = invoices.seller_counts(lines)
    writer = _upsert_writer(sink, "seller_code", "cnt", snapshot_every)
    return _start(counts, "update", writer, checkpoint, available_now, name, state_partitions)


def read_seller_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current ``seller_code, cnt`` of a seller-count sink, read from its latest snapshot on; no rows before the first batch."""
    rows = _sink_rows(spark, sink)
    return spark.createDataFrame([], "seller_code string, cnt long") if rows is None else _latest_per_key(rows, "seller_code", "cnt")


def start_top_categories(
    books: DataFrame,
    categories: DataFrame | Callable[[], DataFrame],
    sink: str,
    checkpoint: str,
    k: int = catalogue.TOP_K,
    available_now: bool = False,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the named top ``k`` categories current as catalogue files arrive.

    ``categories`` is a lines table of category names, or a function that reads
    one.  Every batch calls the function, so files that landed since then
    rename categories too; a table keeps the files it was made from.
    """
    counts = catalogue.category_counts(books)
    sink = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        names = categories() if callable(categories) else categories
        top = catalogue.top_categories_from_counts(batch, names, k)
        top.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        record(batch.sparkSession, sink, batch_id, True)

    return _start(counts, "complete", write, checkpoint, available_now, name, state_partitions)


def read_top_categories(spark: SparkSession, sink: str) -> DataFrame:
    """The named top categories written by the latest batch: ``cate_id, cnt, cate_name, pos``; no rows before the first."""
    latest = current_parts(spark, sink)[-1:]
    if not latest:
        return spark.createDataFrame([], "cate_id string, cnt long, cate_name string, pos long")
    return read_parts(spark, sink, "batch_id", latest).select("cate_id", "cnt", "cate_name", "pos")
