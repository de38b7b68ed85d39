"""Seller jobs: how many invoices did each seller issue, and who issued most.

An invoice line is accepted when, with trailing spaces removed and split at
every single space, it has exactly six fields; field 1 is the seller code,
kept exactly as written.  Every other line is dropped silently.  Every table
row counts, so a line delivered twice is counted twice, except in
:func:`seller_counts_exactly_once`.

Each job is a ``DataFrame -> DataFrame`` function over a lines table, a
``*_from_tables`` function that reads the saved line tables below a folder,
and, where the job writes text, a ``run_*`` function that reads text files
and writes the result.  The ``*_SQL`` constants state each result in DuckDB
SQL over the line tables, as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.fields import SPACE, raw_split
from tally.operators.aggregate import count_by, count_physical_lines
from tally.operators.rank import (
    count_asc_key_asc,
    count_desc,
    count_desc_key_asc,
    key_asc,
    number_small,
    sort_by,
    sort_within_partitions,
    top_k,
    with_position,
)
from tally.operators.records import (
    field_count_profile,
    keep_exact_fields,
    line_text,
    rejected_lines,
    split_lines,
)
from tally.sinks.text import check_output_path, write_lines, write_quarantine, write_tsv
from tally.session import checkpoint_dir
from tally.sources.lines import read_line_table, scan_lines

INVOICE_TABLE = "invoice_lines"
#: Field layout of an invoice line: invoice number, seller, buyer, date, amount, kind.
INVOICE_FIELDS = 6
SELLER_FIELD = 1


def _accepted(n):
    return n == INVOICE_FIELDS


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, INVOICE_TABLE)


# ---------------------------------------------------------------------------
# Records


def invoice_fields(lines: DataFrame) -> DataFrame:
    """Every invoice line split at single spaces: ``fields`` and ``n_fields``."""
    return split_lines(lines, SPACE)


def invoice_sellers(lines: DataFrame) -> DataFrame:
    """Accepted invoice lines projected to ``file_name, line_no, seller_code``."""
    return keep_exact_fields(lines, SPACE, INVOICE_FIELDS, {"seller_code": SELLER_FIELD})


def invoice_rejects(lines: DataFrame) -> DataFrame:
    """The invoice lines the counting jobs drop, untouched, with their field count."""
    return rejected_lines(lines, SPACE, _accepted)


def invoice_field_count_profile(lines: DataFrame) -> DataFrame:
    """Invoice lines per field count, and whether that count is accepted."""
    return field_count_profile(lines, SPACE, _accepted)


# ---------------------------------------------------------------------------
# Counts


def seller_counts(lines: DataFrame) -> DataFrame:
    """Accepted invoice lines per seller: ``seller_code, cnt``."""
    return count_by(invoice_sellers(lines).select("seller_code"), "seller_code")


def seller_counts_per_file(lines: DataFrame) -> DataFrame:
    """Partial seller counts per invoice file, the form saved counts take."""
    return count_by(invoice_sellers(lines).select("file_name", "seller_code"), ["file_name", "seller_code"])


def seller_counts_exactly_once(lines: DataFrame) -> DataFrame:
    """Seller counts where rows sharing file and position are one physical line."""
    return count_physical_lines(invoice_sellers(lines), "seller_code", ["file_name", "line_no"])


def seller_groups(lines: DataFrame) -> DataFrame:
    """Lines per seller code, with every rejected line in one null group: ``seller_code, n``.

    Both the counts and the run figures follow from these groups, so one
    scan of the input serves both.
    """
    fields = raw_split("value", SPACE, INVOICE_FIELDS + 1)
    seller = F.when(_accepted(F.size(fields)), F.get(fields, SELLER_FIELD))
    return lines.groupBy(seller.alias("seller_code")).agg(F.count(F.lit(1)).alias("n"))


def counters_from_groups(groups: DataFrame) -> DataFrame:
    """The run figures of :func:`seller_groups`: lines read, accepted, rejected, sellers."""
    accepted = F.coalesce(F.sum(F.when(F.col("seller_code").isNotNull(), F.col("n"))), F.lit(0))
    total = F.coalesce(F.sum("n"), F.lit(0))
    return groups.agg(
        total.alias("input_lines"),
        accepted.alias("accepted_lines"),
        (total - accepted).alias("rejected_lines"),
        F.count("seller_code").alias("sellers"),
    )


def seller_counts_counters(lines: DataFrame) -> DataFrame:
    """One row of run figures: lines read, accepted and rejected, and sellers found."""
    return counters_from_groups(seller_groups(lines))


def repeated_invoice_lines(lines: DataFrame) -> DataFrame:
    """Accepted line texts held by two or more rows: ``copies`` and distinct ``files``.

    The map tasks first reduce rows to distinct (text, file) pairs with their
    counts, so copies of a text within a file collapse before anything moves;
    the pairs are then counted per text.  A text copied into a large share
    of all rows therefore never reaches one task as raw rows.
    """
    accepted = lines.where(_accepted(F.size(raw_split("value", SPACE, INVOICE_FIELDS + 1))))
    return (
        accepted.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------------------
# Rankings


def ranked_sellers(lines: DataFrame, order: str = "tiebreak") -> DataFrame:
    """Seller counts sorted for output.

    ``order`` is ``"code"`` (seller code), ``"desc"`` (count descending, ties
    in any order), ``"tiebreak"`` (count descending, then code ascending) or
    ``"asc"`` (count ascending, then code ascending).
    """
    return sort_by(seller_counts(lines), seller_order(order))


def seller_order(order: str):
    """Sort columns for ``order``: ``"code"``, ``"desc"``, ``"tiebreak"`` or ``"asc"``."""
    orders = {
        "code": key_asc("seller_code"),
        # The code spreads equal counts over all sorted partitions.
        "desc": [*count_desc(), *key_asc("seller_code")],
        "tiebreak": count_desc_key_asc("seller_code"),
        "asc": count_asc_key_asc("seller_code"),
    }
    return orders[order]


def seller_ranking(lines: DataFrame, order: str) -> DataFrame:
    """Seller counts with their 1-based output position ``pos`` in ``order``."""
    return with_position(seller_counts(lines), seller_order(order))


def seller_ranking_asc_per_file(lines: DataFrame) -> DataFrame:
    """Each file's sellers by count ascending, then code, with ``pos_in_file``; no order between files.

    A large file's sellers are spread over many sorted partitions.
    """
    return with_position(seller_counts_per_file(lines), count_asc_key_asc("seller_code"), ["file_name"], "pos_in_file")


def write_seller_ranking_per_file(lines: DataFrame, output: str, inputs: Sequence[str] = ()) -> None:
    """Write each file's ranking as ``seller_code<TAB>cnt`` lines in a folder of its own, ``file_name=...``.

    A folder's part files, read in name order, are in the ranking's order.
    """
    check_output_path(output, inputs)
    ranked = sort_within_partitions(seller_ranking_asc_per_file(lines).repartitionByRange("file_name", "pos_in_file"), [F.col("file_name"), F.col("pos_in_file")])
    ranked.select("file_name", line_text("seller_code", "cnt").alias("value")).write.mode("overwrite").partitionBy("file_name").text(output, lineSep="\n")


def top_sellers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most accepted lines, ties by code ascending."""
    order = count_desc_key_asc("seller_code")
    return number_small(top_k(seller_counts(lines), order, k), order)


def seller_ranking_lines(lines: DataFrame, order: str = "tiebreak") -> DataFrame:
    """The text lines a ranking job writes: ``pos, line`` (``seller_code<TAB>cnt``).

    ``order`` is as for :func:`ranked_sellers`; the default is the tie-broken
    ranking, ``"code"`` gives the plain count job's output.
    """
    ranked = seller_ranking(lines, order)
    return ranked.select("pos", line_text("seller_code", "cnt").alias("line"))


# ---------------------------------------------------------------------------
# Queries over the saved line tables


def invoice_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with its fields, to see the lines as the jobs split them."""
    return invoice_fields(_invoices(spark, tables_dir))


def invoice_sellers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted invoice lines with their seller codes; rejected lines give no row."""
    return invoice_sellers(_invoices(spark, tables_dir))


def invoice_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines the counting jobs drop, with their field count, for inspection."""
    return invoice_rejects(_invoices(spark, tables_dir))


def invoice_field_count_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per field count, to see how many lines the jobs accept."""
    return invoice_field_count_profile(_invoices(spark, tables_dir))


def seller_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per seller with ``pos`` in seller code order, as the count job writes them."""
    return seller_ranking(_invoices(spark, tables_dir), "code")


def seller_ranking_desc_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers by invoice count, largest first, ties in any order, with ``pos``."""
    return seller_ranking(_invoices(spark, tables_dir), "desc")


def seller_ranking_tiebreak_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers by invoice count, largest first, ties by code, with ``pos``."""
    return seller_ranking(_invoices(spark, tables_dir), "tiebreak")


def seller_ranking_asc_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers by invoice count, smallest first, ties by code, as one global order."""
    return seller_ranking(_invoices(spark, tables_dir), "asc")


def seller_ranking_asc_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sellers of each invoice file by count, smallest first, each file on its own."""
    return seller_ranking_asc_per_file(_invoices(spark, tables_dir))


def top_sellers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sellers with most invoices, ties by code."""
    return top_sellers(_invoices(spark, tables_dir))


def seller_ranking_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines of the tie-broken seller ranking, with ``pos``."""
    return seller_ranking_lines(_invoices(spark, tables_dir))


def seller_counts_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines of the plain count job, in seller code order."""
    return seller_ranking_lines(_invoices(spark, tables_dir), "code")


def seller_counts_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial seller counts per invoice file, the form saved counts take."""
    return seller_counts_per_file(_invoices(spark, tables_dir))


def seller_counts_exactly_once_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller counts where a line delivered twice (same file and position) counts once."""
    return seller_counts_exactly_once(_invoices(spark, tables_dir))


def seller_counts_counters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count job's run figures: lines read, accepted, rejected, sellers."""
    return seller_counts_counters(_invoices(spark, tables_dir))


def repeated_invoice_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted invoice texts held by two or more rows, with copies and files."""
    return repeated_invoice_lines(_invoices(spark, tables_dir))


# ---------------------------------------------------------------------------
# File-to-file jobs


def write_seller_counts(
    lines: DataFrame,
    output: str,
    order: str = "code",
    rejects: str | None = None,
    single_file: bool = False,
    inputs: Sequence[str] = (),
    numbered: DataFrame | None = None,
) -> dict[str, int]:
    """Write ``seller_code<TAB>cnt`` lines of a lines table to ``output``, in ``order``.

    ``order`` is as for :func:`ranked_sellers`; ``"code"`` is the plain count
    job.  Earlier output is replaced; a target overlapping ``inputs``, the
    paths the lines came from, is refused.  With ``rejects``, the dropped lines are
    kept there as Parquet for inspection, taken from ``numbered`` if the lines
    themselves have no line numbers.  Returns the run figures (lines
    read, accepted, rejected, sellers), taken from the same grouped result as
    the counts, which is checkpointed so the input is scanned once.
    """
    if rejects:
        check_output_path(rejects, [*inputs, output])
    check_output_path(output, inputs)
    checkpoint_dir(lines.sparkSession)
    groups = seller_groups(lines).checkpoint(eager=True)
    counts = groups.where(F.col("seller_code").isNotNull()).select("seller_code", F.col("n").alias("cnt"))
    write_tsv(sort_by(counts, seller_order(order)), output, ["seller_code", "cnt"], single_file, inputs)
    if rejects:
        write_quarantine(invoice_rejects(lines if numbered is None else numbered), rejects, inputs)
    return counters_from_groups(groups).first().asDict()


def run_seller_counts(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    order: str = "code",
    rejects: str | None = None,
    single_file: bool = False,
) -> dict[str, int]:
    """Read invoice files as text lines and write their seller counts, as
    :func:`write_seller_counts` does."""
    inputs = [inputs] if isinstance(inputs, str) else list(inputs)
    check_output_path(output, inputs)
    lines = scan_lines(spark, inputs, line_numbers=False)
    return write_seller_counts(lines, output, order, rejects, single_file, inputs, scan_lines(spark, inputs))


def run_seller_ranking_lines(spark: SparkSession, inputs: str | Sequence[str], output: str) -> None:
    """Write the tie-broken seller ranking as text, one line per seller."""
    inputs = [inputs] if isinstance(inputs, str) else list(inputs)
    ranked = ranked_sellers(scan_lines(spark, inputs, line_numbers=False), "tiebreak")
    write_lines(ranked, output, line_text("seller_code", "cnt"), inputs=inputs)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the line tables, as an independent check.

_INVOICE_SPLIT = """
invoice_split AS (
    SELECT file_name, line_no, value,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS f
    FROM invoice_lines
),
accepted_invoices AS (
    SELECT file_name, line_no, value, f[2] AS seller_code FROM invoice_split WHERE len(f) = 6
),
seller_totals AS (
    SELECT seller_code, count(*) AS cnt FROM accepted_invoices GROUP BY seller_code
)"""

SELLER_COUNTS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT seller_code, cnt, row_number() OVER (ORDER BY seller_code) AS pos FROM seller_totals"""

SELLER_RANKING_TIEBREAK_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos FROM seller_totals"""

SELLER_RANKING_ASC_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt, seller_code) AS pos FROM seller_totals"""

TOP_SELLERS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT * FROM (
    SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos FROM seller_totals
) WHERE pos <= 10"""

SELLER_RANKING_LINES_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos,
       seller_code || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM seller_totals"""

SELLER_COUNTS_LINES_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT row_number() OVER (ORDER BY seller_code) AS pos,
       seller_code || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM seller_totals"""

SELLER_COUNTS_PER_FILE_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT file_name, seller_code, count(*) AS cnt FROM accepted_invoices GROUP BY file_name, seller_code"""

SELLER_RANKING_ASC_PER_FILE_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT file_name, seller_code, count(*) AS cnt,
       row_number() OVER (PARTITION BY file_name ORDER BY count(*), seller_code) AS pos_in_file
FROM accepted_invoices GROUP BY file_name, seller_code"""

SELLER_COUNTS_EXACTLY_ONCE_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT seller_code, count(*) AS cnt
FROM (SELECT DISTINCT file_name, line_no, seller_code FROM accepted_invoices)
GROUP BY seller_code"""

SELLER_COUNTS_COUNTERS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT (SELECT count(*) FROM invoice_lines) AS input_lines,
       (SELECT count(*) FROM accepted_invoices) AS accepted_lines,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM accepted_invoices) AS rejected_lines,
       (SELECT count(DISTINCT seller_code) FROM accepted_invoices) AS sellers"""

INVOICE_FIELDS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT file_name, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM invoice_split"""

INVOICE_SELLERS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT file_name, line_no, seller_code FROM accepted_invoices"""

INVOICE_REJECTS_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT file_name, line_no, value, CAST(len(f) AS INTEGER) AS n_fields FROM invoice_split WHERE len(f) <> 6"""

INVOICE_FIELD_COUNT_PROFILE_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS lines, len(f) = 6 AS accepted
FROM invoice_split GROUP BY len(f)"""

REPEATED_INVOICE_LINES_SQL = f"""WITH {_INVOICE_SPLIT}
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM accepted_invoices GROUP BY value HAVING count(*) >= 2"""
