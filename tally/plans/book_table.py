"""The catalogue as a typed table with one current row per book, and prices per category.

A catalogue line is loaded if it has eleven fields or more, a price with two decimals, and a year and a number of
pages that are empty or whole numbers.  A later listing of a book, by file name and line number, replaces an earlier
one whole, in whatever order the files arrive.  Lines that can't be loaded are set aside.

The table is a folder of updates (:mod:`tally.sinks.commits`): each holds what newly landed files bring, and
every so many hold all current rows, so reading stays bounded.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.fields import TAB, parse_amount, raw_split
from tally.operators.lookup import left_lookup
from tally.operators.records import LINE_KEYS, keep_min_fields
from tally.operators.spread import medians
from tally.plans.catalogue import BOOK_MIN_FIELDS, BOOK_TABLE, CATEGORY_FIELD, CATEGORY_TABLE, category_names_latest
from tally.session import checkpoint_dir
from tally.sinks.commits import current_parts, read_parts, record
from tally.sources.delimited import pair_check
from tally.sources.lines import number_lines, place_lines, read_line_table

TEXTS = ("book_id", "catalogue_no", "title", "author", "publisher", "year", "price", "pages", "language", "binding", "cate_id")
COLUMNS = (*TEXTS, *LINE_KEYS)
PRICE_FIELD, PRICE_DIGITS = 6, 8


def _whole(text: str) -> Column:
    """``text`` as a number of 1 to 9 digits, else null."""
    return F.when(F.col(text).rlike(r"\A[0-9]{1,9}\z"), F.col(text).try_cast("int"))


def _price(text: str = "price") -> Column:
    return parse_amount(F.col(text), PRICE_DIGITS)


def typed_books(lines: DataFrame) -> DataFrame:
    """Every catalogue line with its first eleven fields, typed, and its ``value`` if it can't be loaded."""
    split = lines.select(*LINE_KEYS, "value", raw_split("value", TAB, BOOK_MIN_FIELDS + 1).alias("fields"))
    split = split.select(*LINE_KEYS, "value", *(F.get("fields", i).alias(name) for i, name in enumerate(TEXTS)))
    fits = _price().isNotNull() & F.col("cate_id").isNotNull()
    for number in ("year", "pages"):
        fits &= (F.col(number) == "") | _whole(number).isNotNull()
    checked = split.withColumn("loaded", F.coalesce(fits, F.lit(False)))
    checked = checked.withColumns({"year": _whole("year"), "pages": _whole("pages"), "price": _price()})
    return checked.withColumn("value", F.when(~F.col("loaded"), F.col("value"))).select(*COLUMNS, "value")


def _current(rows: DataFrame) -> DataFrame:
    """The last listing of each book, and each line that was set aside once."""
    books = rows.where("value is null").groupBy("book_id").agg(F.max_by(F.struct(*COLUMNS), F.struct(*LINE_KEYS)).alias("book"))
    aside = rows.where("value is not null").select(*LINE_KEYS, "value").distinct()
    return books.select("book.*").unionByName(aside, allowMissingColumns=True)


def update_books(table: str, lines: DataFrame, full_every: int = 20) -> None:
    """Take newly landed catalogue lines into the table at ``table``, which the first call starts.

    Taking the same files in again, or in another order, gives the same table.
    """
    spark = lines.sparkSession
    parts = current_parts(spark, table)
    number = parts[-1] + 1 if parts else 0
    rows, full = typed_books(lines), number % full_every == 0
    if full and parts:
        rows = rows.unionByName(read_parts(spark, table, "update", parts).select(*rows.columns))
    _current(rows).write.mode("overwrite").parquet(f"{table.rstrip('/')}/update={number}")
    record(spark, table, number, full)


def keep_books_current(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = False, max_files: int | None = None
) -> StreamingQuery:
    """Start a stream that takes text files into the table as they land below ``landing``.

    A batch that is repeated after a crash changes nothing.  ``max_files`` bounds the files of one batch.
    """
    # By default, files a week older than the newest one seen would be left out after a restart.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = place_lines(reader.text(landing)).writeStream.foreachBatch(lambda batch, _: update_books(table, number_lines(batch)))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _rows(spark: SparkSession, table: str) -> DataFrame:
    parts = current_parts(spark, table)
    if not parts:
        raise ValueError(f"no table of books at {table!r}")
    return _current(read_parts(spark, table, "update", parts))


def read_books(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every book."""
    return _rows(spark, table).where("value is null").drop("value")


def read_set_aside(spark: SparkSession, table: str) -> DataFrame:
    """``file_name, line_no, value`` of the lines that could not be loaded."""
    return _rows(spark, table).where("value is not null").select(*LINE_KEYS, "value")


def category_prices(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Number of priced books and their lowest, median and highest price per category, with its latest name.

    A book line counts once however often it was delivered, and only with a valid price.  A category line with
    fewer than two fields fails the job.
    """
    priced = keep_min_fields(books, TAB, BOOK_MIN_FIELDS, {"cate_id": CATEGORY_FIELD, "price": PRICE_FIELD})
    priced = priced.withColumn("price", _price()).where("price is not null").distinct()
    sums = priced.groupBy("cate_id").agg(F.count(F.lit(1)).alias("books"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    middle = medians(priced, ["cate_id"], "price", "median_price").withColumn("median_price", F.col("median_price").cast("decimal(11,3)"))
    named = left_lookup(sums.join(middle, "cate_id"), category_names_latest(categories), "cate_id")
    found = named.select("cate_id", "cate_name", "books", "min_price", "median_price", "max_price")
    return found.unionByName(pair_check(categories), allowMissingColumns=True)


def book_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table of all catalogue lines, built below the checkpoint folder and read back from it."""
    table = f"{checkpoint_dir(spark)}/books-{uuid.uuid4().hex}"
    update_books(table, read_line_table(spark, tables_dir, BOOK_TABLE))
    return read_books(spark, table)


def category_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, median and highest book price of every category."""
    return category_prices(read_line_table(spark, tables_dir, BOOK_TABLE), read_line_table(spark, tables_dir, CATEGORY_TABLE))


# The same results in DuckDB SQL, as an independent check.

_BOOKS = r"""
books AS (
    SELECT DISTINCT file_name, line_no, f
    FROM (SELECT file_name, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM book_lines)
    WHERE len(f) >= 11 AND regexp_full_match(f[7], '[0-9]{1,8}\.[0-9]{2}')
)"""

BOOK_TABLE_SQL = rf"""WITH {_BOOKS}
SELECT f[1] AS book_id, f[2] AS catalogue_no, f[3] AS title, f[4] AS author, f[5] AS publisher, CAST(nullif(f[6], '') AS INTEGER) AS year,
       CAST(f[7] AS DECIMAL(10, 2)) AS price, CAST(nullif(f[8], '') AS INTEGER) AS pages, f[9] AS language, f[10] AS binding, f[11] AS cate_id,
       file_name, line_no
FROM books WHERE regexp_full_match(f[6], '[0-9]{{0,9}}') AND regexp_full_match(f[8], '[0-9]{{0,9}}')
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1"""

CATEGORY_PRICES_SQL = f"""WITH {_BOOKS},
name_lines AS (SELECT file_name, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM category_lines),
names AS (SELECT f[1] AS cate_id, arg_max(f[2], (file_name, line_no)) AS cate_name FROM name_lines GROUP BY 1),
placed AS (
    SELECT f[11] AS cate_id, CAST(f[7] AS DECIMAL(10, 2)) AS price,
           row_number() OVER (PARTITION BY f[11] ORDER BY CAST(f[7] AS DECIMAL(10, 2))) AS place, count(*) OVER (PARTITION BY f[11]) AS n
    FROM books
)
SELECT cate_id, any_value(cate_name) AS cate_name, count(*) AS books, min(price) AS min_price,
       CAST((min(price) FILTER (WHERE place = (n + 1) // 2) + min(price) FILTER (WHERE place = n // 2 + 1)) * 0.5 AS DECIMAL(11, 3)) AS median_price,
       max(price) AS max_price
FROM placed LEFT JOIN names USING (cate_id) GROUP BY cate_id"""
