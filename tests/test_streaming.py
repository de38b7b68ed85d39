"""Streaming counts over text files that land while the job stops and restarts."""

from pathlib import Path

from tally.plans import catalogue, invoices
from tally.streaming import counts as streaming

FILLER = "\t".join(["b", "978", "title", "author", "pub", "2000", "9.99", "100", "en", "paper"])


def _land(folder: Path, name: str, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def test_seller_counts_survive_restarts_without_recounting(spark, tmp_path):
    landing, sink, checkpoint = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    waves = [
        [("day1.txt", ["1 S1 a b c d", "2 S2 a b c d", "bad"])],
        [("day3.txt", ["3 S1 a b c d"]), ("day2.txt", ["4 S3 a b c d", "4 S3 a b c d"])],
        [],
        [("day4.txt", ["5 S2 a b c d  ", " 6 S9 a b c"])],
    ]
    everything = []
    for wave in waves:
        for name, lines in wave:
            _land(landing, name, lines)
            everything += lines
        query = streaming.start_seller_counts(
            streaming.read_lines_stream(spark, str(landing)), sink, checkpoint, available_now=True,
            snapshot_every=2,
        )
        query.awaitTermination()
    got = dict(streaming.read_seller_counts(spark, sink).collect())
    # Batch 2 holds the whole state, so reading starts there.
    snapshot = spark.read.parquet(sink).where("batch_id = 2")
    assert snapshot.where("full").count() == snapshot.count() == 4
    batch = spark.createDataFrame([("x", i, v) for i, v in enumerate(everything)], "file_name string, line_no bigint, value string")
    assert got == dict(invoices.seller_counts(batch).collect()) == {"S1": 2, "S2": 2, "S3": 2, "6": 1}


def test_top_categories_stream_matches_batch(spark, tmp_path, lines_of):
    landing, sink, checkpoint = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    categories = lines_of(["c1\tOne", "c2\tTwo", "c2\tDeux"], file_name="dim/book_category.txt")
    files = {
        "a.tsv": [f"{FILLER}\tc{i % 12}" for i in range(40)],
        "b.tsv": [f"{FILLER}\tc1" for _ in range(5)] + ["short"],
    }
    all_lines = []
    for name, lines in files.items():
        _land(landing, name, lines)
        all_lines += lines
        query = streaming.start_top_categories(
            streaming.read_lines_stream(spark, str(landing)), categories, sink, checkpoint, available_now=True
        )
        query.awaitTermination()
    got = [tuple(r) for r in streaming.read_top_categories(spark, sink).orderBy("pos").collect()]
    expected = [tuple(r) for r in catalogue.top_categories(lines_of(all_lines), categories).orderBy("pos").collect()]
    assert got == expected
    assert got[0][:3] == ("c1", 9, "One")


def test_stop_in_the_middle_of_a_backlog_then_resume(spark, tmp_path):
    import time

    landing, sink, checkpoint = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for day in range(1, 5):
        _land(landing, f"day{day}.txt", [f"{day} S{day % 2} a b c d", f"{day}b S9 a b c d"])
    stream = streaming.read_lines_stream(spark, str(landing), max_files_per_trigger=1)
    query = streaming.start_seller_counts(stream, sink, checkpoint)
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    first_run = spark.read.parquet(sink).select("batch_id").distinct().count()
    assert 1 <= first_run < 4
    resumed = streaming.start_seller_counts(
        streaming.read_lines_stream(spark, str(landing), max_files_per_trigger=1), sink, checkpoint, available_now=True
    )
    resumed.awaitTermination()
    assert dict(streaming.read_seller_counts(spark, sink).collect()) == {"S0": 2, "S1": 2, "S9": 4}
