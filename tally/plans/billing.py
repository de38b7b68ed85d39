"""Invoice lines as typed rows, and the jobs that need their dates and amounts.

An accepted invoice line has six fields: invoice number, seller, buyer, day of issue (yyyyMMdd), amount and
kind.  A day must be a real one, and an amount has two decimals and may be negative, as on a credit note.
Each job says which of the two it needs; lines without them are left out, never an error.  Rows that share
file and line number are copies of one physical line, which counts once.  Text stays exactly as written.

:func:`load_invoices` keeps a typed table of all lines; its folders follow those of the export files, so a
day can be loaded again without touching the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.fields import SPACE, parse_amount, parse_day, raw_split
from tally.operators.aggregate import count_by
from tally.operators.records import LINE_KEYS, keep_exact_fields
from tally.operators.spread import medians, missing_ranges
from tally.plans.invoices import INVOICE_FIELDS, INVOICE_TABLE, invoice_sellers
from tally.session import checkpoint_dir
from tally.sinks.text import check_output_path
from tally.sources.lines import read_line_table

#: Digits of an amount before its point, at most.
AMOUNT_DIGITS = 16
INVOICE_COLUMNS = "invoice_no string, seller_code string, buyer_code string, issue_date date, amount decimal(18,2), kind string"
#: An amount this many times the seller's usual one is an outlier.
OUTLIER_TIMES = 100


def _day(text: str = "issue_date") -> Column:
    return parse_day(F.col(text))


def _amount(text: str = "amount") -> Column:
    return parse_amount(F.col(text), AMOUNT_DIGITS, signed=True)


def _with_fields(lines: DataFrame, fields: dict[str, int], keep: Sequence[str] = LINE_KEYS) -> DataFrame:
    return keep_exact_fields(lines, SPACE, INVOICE_FIELDS, fields, keep)


# ---------------------------------------------------------------------------
# The typed table


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every physical line once: its fields, typed, if it can be loaded, and else its ``value``; ``loaded`` says which."""
    names = [column.split()[0] for column in INVOICE_COLUMNS.split(", ")]
    split = lines.select(*LINE_KEYS, "value", raw_split("value", SPACE, INVOICE_FIELDS + 1).alias("fields"))
    typed = split.select(*LINE_KEYS, "value", F.size("fields").alias("n"), *(F.get("fields", i).alias(name) for i, name in enumerate(names)))
    typed = typed.withColumns({"issue_date": _day(), "amount": _amount()})
    typed = typed.withColumn("loaded", F.coalesce((F.col("n") == INVOICE_FIELDS) & F.col("issue_date").isNotNull() & F.col("amount").isNotNull(), F.lit(False)))
    return typed.select(
        *LINE_KEYS, "loaded", *(F.when(F.col("loaded"), F.col(name)).alias(name) for name in names), F.when(~F.col("loaded"), F.col("value")).alias("value")
    ).distinct()


def load_invoices(lines: DataFrame, table: str, inputs: Sequence[str] = ()) -> None:
    """Keep the typed lines at ``table``, loaded ones and those set aside, in one write.

    The table has a folder for each folder of export files.  Those that ``lines`` come from are
    replaced whole, others stay, so a rerun changes nothing and late files are taken in by loading their folder
    again.  A large folder is written by several tasks.
    """
    check_output_path(table, inputs)
    rows = typed_lines(lines).withColumn("folder", F.regexp_extract("file_name", "^(.*)/", 1))
    dealt = rows.hint("rebalance", F.col("folder"))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(table)


def _table(spark: SparkSession, table: str) -> DataFrame:
    schema = f"file_name string, line_no long, loaded boolean, {INVOICE_COLUMNS}, value string, folder string"
    return spark.read.schema(schema).parquet(table)


def read_invoices(spark: SparkSession, table: str) -> DataFrame:
    """The loaded invoices of a table that :func:`load_invoices` keeps, with their file and line."""
    return _table(spark, table).where("loaded").drop("loaded", "value", "folder")


def read_set_aside(spark: SparkSession, table: str) -> DataFrame:
    """``file_name, line_no, value`` of the lines that could not be loaded."""
    return _table(spark, table).where("not loaded").select(*LINE_KEYS, "value")


# ---------------------------------------------------------------------------
# Jobs


def seller_revenue_by_month(lines: DataFrame) -> DataFrame:
    """``seller_code, issue_month, invoices, amount``: exact sums, credit notes included, by the month on the invoice."""
    dated = _with_fields(lines, {"seller_code": 1, "issue_date": 3, "amount": 4})
    dated = dated.select(*LINE_KEYS, "seller_code", F.trunc(_day(), "month").alias("issue_month"), _amount().alias("amount"))
    physical = dated.where("issue_month is not null and amount is not null").distinct()
    return physical.groupBy("seller_code", "issue_month").agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))


def month_completeness(lines: DataFrame) -> DataFrame:
    """How the number of invoices issued in a month grows with the months in which files were written.

    ``issue_month, file_month, invoices, invoices_so_far``; a file without a time has neither month nor running sum.
    """
    dated = _with_fields(lines, {"issue_date": 3}, [*LINE_KEYS, "file_time"])
    # Whole days since 1970 in UTC, whatever the session's time zone.
    written = F.date_from_unix_date(F.floor(F.unix_micros("file_time") / 86_400_000_000).cast("int"))
    months = dated.select(*LINE_KEYS, F.trunc(_day(), "month").alias("issue_month"), F.trunc(written, "month").alias("file_month"))
    counts = count_by(months.where("issue_month is not null").distinct(), ["issue_month", "file_month"], "invoices")
    so_far = F.sum("invoices").over(Window.partitionBy("issue_month").orderBy(F.asc_nulls_last("file_month")))
    return counts.withColumn("invoices_so_far", F.when(F.col("file_month").isNotNull(), so_far))


def seller_activity(lines: DataFrame) -> DataFrame:
    """First and last day on which each seller issued invoices, number of such days, and the longest silence.

    ``longest_gap`` is in days, from ``gap_start`` to the next active day; the earliest counts on a tie.  A seller
    has one row for each day at most before days are compared.
    """
    days = _with_fields(lines, {"seller_code": 1, "issue_date": 3}, []).select("seller_code", _day().alias("day")).dropna().distinct()
    gap = F.datediff(F.lead("day").over(Window.partitionBy("seller_code").orderBy("day")), "day")
    longest = F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.unix_date("day")).alias("earlier"))))
    sellers = days.withColumn("gap", gap).groupBy("seller_code")
    found = sellers.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("day").alias("active_days"), longest.alias("longest"))
    return found.select(
        "seller_code", "first_date", "last_date", "active_days", F.col("longest.gap").alias("longest_gap"), F.date_from_unix_date(-F.col("longest.earlier")).alias("gap_start")
    )


def invoice_amount_outliers(lines: DataFrame, times: int = OUTLIER_TIMES) -> DataFrame:
    """Invoices of more than ``times`` their seller's usual amount, as when a decimal point was lost.

    The usual amount is the median of all amounts without their signs.
    """
    amounts = _with_fields(lines, {"seller_code": 1, "amount": 4}).withColumn("amount", _amount()).where("amount is not null").distinct()
    usual = medians(amounts.select("seller_code", F.abs("amount").alias("size")), ["seller_code"], "size", "usual_amount")
    # Adaptive execution splits a seller with a large share of all lines; each has one usual amount.
    found = amounts.join(usual, "seller_code").where(F.abs("amount") > times * F.col("usual_amount"))
    return found.select(*LINE_KEYS, "seller_code", "amount", F.col("usual_amount").cast("decimal(19,3)").alias("usual_amount"))


def invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Ranges of invoice numbers that no accepted line carries: ``first_missing, last_missing, missing``."""
    number = F.when(F.col("invoice_no").rlike(r"\A[0-9]{1,18}\z"), F.col("invoice_no").try_cast("long"))
    return missing_ranges(_with_fields(lines, {"invoice_no": 0}, []).select(number.alias("number")), "number")


#: Full-width forms of the ASCII characters from ! to ~, then those.
FULL_WIDTH, HALF_WIDTH = ("".join(map(chr, range(first, first + 94))) for first in (0xFF01, 0x21))
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def clean_code(code: Column | str) -> Column:
    """A seller code in half-width upper case, without tabs, carriage returns and no-break or wide spaces at its ends."""
    half = F.translate(code, FULL_WIDTH, HALF_WIDTH)
    return F.btrim(F.translate(half, LETTERS, LETTERS.upper()), F.lit("\t\r\u00a0\u3000"))


def seller_code_spellings(lines: DataFrame) -> DataFrame:
    """Codes that differ only in spelling, with the accepted lines counted under each: ``clean_code, seller_code, cnt``."""
    counts = count_by(invoice_sellers(lines).select("seller_code"), "seller_code")
    counts = counts.select(clean_code("seller_code").alias("clean_code"), "seller_code", "cnt")
    shared = count_by(counts.select("clean_code"), "clean_code", "spellings").where("spellings > 1")
    return counts.join(shared, "clean_code", "left_semi")


# ---------------------------------------------------------------------------
# Queries over the saved line tables


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, INVOICE_TABLE)


def invoice_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All invoice lines loaded into a typed table below the checkpoint folder, read back from it."""
    table = f"{checkpoint_dir(spark)}/invoices-{uuid.uuid4().hex}"
    load_invoices(_invoices(spark, tables_dir), table)
    return read_invoices(spark, table)


def seller_revenue_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's invoices and revenue per month of issue."""
    return seller_revenue_by_month(_invoices(spark, tables_dir))


def month_completeness_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per month of issue as files came in, to tell when a month is final."""
    return month_completeness(_invoices(spark, tables_dir))


def seller_activity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each seller was active, and its longest silence."""
    return seller_activity(_invoices(spark, tables_dir))


def invoice_amount_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of over a hundred times what their seller usually bills."""
    return invoice_amount_outliers(_invoices(spark, tables_dir))


def invoice_number_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of invoice numbers that were lost."""
    return invoice_number_gaps(_invoices(spark, tables_dir))


def seller_code_spellings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers whose invoices are split over several spellings of one code."""
    return seller_code_spellings(_invoices(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the line tables, as an independent check.

_PHYSICAL = """
physical AS (SELECT DISTINCT file_name, line_no, file_time, string_split(rtrim(value, ' '), ' ') AS f FROM invoice_lines),
invoice AS (
    SELECT file_name, line_no, file_time, f[1] AS invoice_no, f[2] AS seller_code, f[3] AS buyer_code, f[6] AS kind,
           CASE WHEN regexp_full_match(f[4], '[0-9]{8}') AND f[4] >= '00010101'
                THEN TRY_CAST(f[4][1:4] || '-' || f[4][5:6] || '-' || f[4][7:8] AS DATE) END AS issue_date,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,16}\\.[0-9]{2}') THEN CAST(f[5] AS DECIMAL(18, 2)) END AS amount
    FROM physical WHERE len(f) = 6
)"""

INVOICE_TABLE_SQL = f"""WITH {_PHYSICAL}
SELECT file_name, line_no, invoice_no, seller_code, buyer_code, issue_date, amount, kind
FROM invoice WHERE issue_date IS NOT NULL AND amount IS NOT NULL"""

SELLER_REVENUE_BY_MONTH_SQL = f"""WITH {_PHYSICAL}
SELECT seller_code, CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, count(*) AS invoices,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM invoice WHERE issue_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2"""

MONTH_COMPLETENESS_SQL = f"""WITH {_PHYSICAL},
months AS (
    SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month,
           CAST(date_trunc('month', file_time AT TIME ZONE 'UTC') AS DATE) AS file_month, count(*) AS invoices
    FROM invoice WHERE issue_date IS NOT NULL GROUP BY 1, 2
)
SELECT issue_month, file_month, invoices,
       CAST((SELECT sum(e.invoices) FROM months e WHERE e.issue_month = m.issue_month AND e.file_month <= m.file_month) AS BIGINT) AS invoices_so_far
FROM months m"""

SELLER_ACTIVITY_SQL = f"""WITH {_PHYSICAL},
days AS (SELECT DISTINCT seller_code, issue_date AS day FROM invoice WHERE issue_date IS NOT NULL),
gaps AS (SELECT *, CAST(lead(day) OVER (PARTITION BY seller_code ORDER BY day) - day AS INTEGER) AS gap FROM days),
longest AS (SELECT *, row_number() OVER (PARTITION BY seller_code ORDER BY gap DESC NULLS LAST, day) AS place FROM gaps)
SELECT d.seller_code, min(d.day) AS first_date, max(d.day) AS last_date, count(*) AS active_days,
       any_value(l.gap) AS longest_gap, any_value(CASE WHEN l.gap IS NOT NULL THEN l.day END) AS gap_start
FROM days d JOIN longest l ON l.seller_code = d.seller_code AND l.place = 1 GROUP BY d.seller_code"""

INVOICE_AMOUNT_OUTLIERS_SQL = f"""WITH {_PHYSICAL},
placed AS (
    SELECT seller_code, abs(amount) AS size, row_number() OVER (PARTITION BY seller_code ORDER BY abs(amount)) AS place,
           count(*) OVER (PARTITION BY seller_code) AS n
    FROM invoice WHERE amount IS NOT NULL
),
usual AS (
    SELECT seller_code, CAST(CASE WHEN count(*) = 1 THEN 2 ELSE 1 END * sum(size) * 0.5 AS DECIMAL(19, 3)) AS usual_amount
    FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY seller_code
)
SELECT file_name, line_no, seller_code, amount, usual_amount
FROM invoice JOIN usual USING (seller_code) WHERE abs(amount) > 100 * usual_amount"""

INVOICE_NUMBER_GAPS_SQL = f"""WITH {_PHYSICAL},
numbers AS (SELECT DISTINCT CAST(invoice_no AS BIGINT) AS n FROM invoice WHERE regexp_full_match(invoice_no, '[0-9]{{1,18}}')),
pairs AS (SELECT n, lead(n) OVER (ORDER BY n) AS following FROM numbers)
SELECT n + 1 AS first_missing, following - 1 AS last_missing, following - n - 1 AS missing FROM pairs WHERE following - n > 1"""

SELLER_CODE_SPELLINGS_SQL = f"""WITH counted AS (
    SELECT f[2] AS seller_code, count(*) AS cnt
    FROM (SELECT string_split(rtrim(value, ' '), ' ') AS f FROM invoice_lines) WHERE len(f) = 6 GROUP BY 1
),
cleaned AS (
    SELECT trim(translate(translate(seller_code, '{FULL_WIDTH.replace("'", "''")}', '{HALF_WIDTH.replace("'", "''")}'), '{LETTERS}', upper('{LETTERS}')),
                chr(9) || chr(13) || chr(160) || chr(12288)) AS clean_code, seller_code, cnt
    FROM counted
)
SELECT clean_code, seller_code, cnt FROM cleaned
WHERE clean_code IN (SELECT clean_code FROM cleaned GROUP BY clean_code HAVING count(*) > 1)"""
