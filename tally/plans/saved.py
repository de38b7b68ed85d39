"""Jobs over saved counting results: read them back, check them, merge and resume.

Saved results are ``key<TAB>count`` text files.  Seller count files are
reducer outputs (``stage/seller_counts/run_*/part-r-*``), category count
files are map-side partial counts (``stage/category_counts/run_*/part-m-*``).
A count is an optionally signed decimal integer with optional surrounding
spaces, kept in 64 bits; a line without one fails every job that reads
counts, and :func:`saved_count_errors` lists such lines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.aggregate import add_counts, distinct_counts, merge_counts
from tally.operators.rank import count_desc_key_asc, sort_by, with_position
from tally.operators.records import label_by_path, line_text, union_tagged
from tally.plans import catalogue, invoices
from tally.sinks import totals
from tally.sinks.text import write_lines
from tally.sources.delimited import count_errors, parse_counts
from tally.sources.lines import LINE_COLUMNS, read_line_table, scan_lines

COUNT_TABLE = "count_lines"
#: Where the two kinds of saved counts live, relative to the saved-results root.
SELLER_COUNTS_PREFIX = "stage/seller_counts/"
CATEGORY_COUNTS_PREFIX = "stage/category_counts/"
#: Path marker of reducer output files, which the lookup join reads as counts.
REDUCER_OUTPUT_MARK = "part-r"


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, COUNT_TABLE)


def as_saved(lines: DataFrame, prefix: str) -> DataFrame:
    """Mark lines read from count files named directly as saved counts of one kind,
    by placing their file names below ``prefix``."""
    return lines.withColumn("file_name", F.concat(F.lit(prefix), F.col("file_name")))


def _under(lines: DataFrame, prefix: str) -> DataFrame:
    # A prefix filter on the file column reaches the Parquet scan.
    return lines.where(F.col("file_name").startswith(prefix))


# ---------------------------------------------------------------------------
# Reading saved counts


def saved_counts(count_lines: DataFrame) -> DataFrame:
    """Every saved count line as ``file_name, line_no, count_key, cnt``; fails on a bad count."""
    return parse_counts(count_lines)


def saved_count_errors(count_lines: DataFrame) -> DataFrame:
    """The saved count lines a resumed job would fail on."""
    return count_errors(count_lines)


def saved_counts_distinct(count_lines: DataFrame) -> DataFrame:
    """Distinct ``count_key, cnt`` pairs over all saved files; counts compare as integers."""
    return distinct_counts(saved_counts(count_lines), "count_key")


def saved_seller_counts_merged(count_lines: DataFrame) -> DataFrame:
    """Total per seller over all saved seller count files: ``seller_code, cnt``."""
    parsed = saved_counts(_under(count_lines, SELLER_COUNTS_PREFIX))
    return merge_counts(parsed.select(F.col("count_key").alias("seller_code"), "cnt"), "seller_code")


def saved_category_counts_merged(count_lines: DataFrame) -> DataFrame:
    """Exact total per category over all saved per-shard partial counts: ``cate_id, cnt``."""
    parsed = saved_counts(_under(count_lines, CATEGORY_COUNTS_PREFIX))
    return merge_counts(parsed.select(F.col("count_key").alias("cate_id"), "cnt"), "cate_id")


def saved_seller_counts_sorted_per_file(count_lines: DataFrame) -> DataFrame:
    """Each saved seller count file sorted on its own by count, then key, then line.

    ``pos_in_file`` restarts at 1 in every file.  A very large file is
    spread over several sorted partitions rather than held by one task.
    """
    parsed = saved_counts(_under(count_lines, SELLER_COUNTS_PREFIX))
    order = [F.col("cnt").asc(), F.col("count_key").asc(), F.col("line_no").asc()]
    return with_position(parsed, order, partition_by=["file_name"], pos="pos_in_file")


# ---------------------------------------------------------------------------
# Resuming from saved counts


def seller_ranking_from_saved(count_lines: DataFrame) -> DataFrame:
    """Sellers ranked by merged saved counts, ties by code: ``seller_code, cnt, pos``."""
    return with_position(saved_seller_counts_merged(count_lines), count_desc_key_asc("seller_code"))


def top_categories_from_saved(count_lines: DataFrame, category_lines: DataFrame, k: int = catalogue.TOP_K) -> DataFrame:
    """The named top ``k`` categories from merged saved partial counts."""
    return catalogue.top_categories_from_counts(saved_category_counts_merged(count_lines), category_lines, k)


def top_categories_from_saved_lines(count_lines: DataFrame, category_lines: DataFrame, k: int = catalogue.TOP_K) -> DataFrame:
    """The text lines the resumed named job writes: ``pos, line``, a missing name as ``null``."""
    named = top_categories_from_saved(count_lines, category_lines, k)
    return named.select("pos", line_text("cate_id", "cnt", "cate_name").alias("line"))


def seller_counts_update(count_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Saved seller totals plus the counts of new invoice lines, per seller."""
    return add_counts(saved_seller_counts_merged(count_lines), invoices.seller_counts(invoice_lines), "seller_code")


def lines_tagged_by_path(count_lines: DataFrame, category_lines: DataFrame) -> DataFrame:
    """Saved count lines and category lines together, tagged ``counts`` when the path
    holds ``part-r`` and ``categories`` otherwise, as the lookup join's input is."""
    both = union_tagged(
        {"counts": count_lines.select(*LINE_COLUMNS), "categories": category_lines.select(*LINE_COLUMNS)},
        name="_origin",
    ).drop("_origin")
    return label_by_path(both, REDUCER_OUTPUT_MARK, "counts", "categories")


# ---------------------------------------------------------------------------
# The saved seller totals table


def create_seller_totals(count_lines: DataFrame, path: str) -> None:
    """Start a seller totals table at ``path`` from the saved seller count files."""
    totals.create_totals(saved_seller_counts_merged(count_lines), path, "seller_code")


def update_seller_totals(spark: SparkSession, path: str, invoice_lines: DataFrame) -> int | None:
    """Add the counts of newly landed invoice files to the seller totals at ``path``.

    Sellers already there get their totals raised, new sellers are inserted,
    and files taken in by an earlier update are skipped, so a rerun adds
    nothing.  Returns the table version written, or ``None``.
    """
    per_file = invoices.seller_counts_per_file(invoice_lines)
    return totals.add_to_totals(spark, path, per_file, "seller_code")


def read_seller_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current ``seller_code, cnt`` of a seller totals table."""
    return totals.read_totals(spark, path, "seller_code")


# ---------------------------------------------------------------------------
# Queries over the saved line tables


def saved_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count lines as typed rows; fails on a line without a valid count."""
    return saved_counts(_counts(spark, tables_dir))


def saved_count_errors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count lines a resumed job would fail on."""
    return saved_count_errors(_counts(spark, tables_dir))


def saved_counts_distinct_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct key and count pairs over all saved count files."""
    return saved_counts_distinct(_counts(spark, tables_dir))


def saved_seller_counts_merged_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller totals merged from all saved seller count files."""
    return saved_seller_counts_merged(_counts(spark, tables_dir))


def saved_category_counts_merged_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals merged from all saved per-shard partial counts."""
    return saved_category_counts_merged(_counts(spark, tables_dir))


def saved_seller_counts_sorted_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved seller count file sorted on its own, positions per file."""
    return saved_seller_counts_sorted_per_file(_counts(spark, tables_dir))


def seller_ranking_from_saved_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers ranked from merged saved counts, ties by code."""
    return seller_ranking_from_saved(_counts(spark, tables_dir))


def top_categories_from_saved_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named top ten resumed from saved per-shard category counts."""
    return top_categories_from_saved(_counts(spark, tables_dir), read_line_table(spark, tables_dir, catalogue.CATEGORY_TABLE))


def seller_counts_update_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved seller totals plus the counts of the invoice lines, per seller."""
    return seller_counts_update(_counts(spark, tables_dir), read_line_table(spark, tables_dir, invoices.INVOICE_TABLE))


def top_categories_from_saved_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines of the named top ten resumed from saved counts."""
    return top_categories_from_saved_lines(_counts(spark, tables_dir), read_line_table(spark, tables_dir, catalogue.CATEGORY_TABLE))


def lines_tagged_by_path_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count and category lines together, tagged by whether the path holds ``part-r``."""
    return lines_tagged_by_path(_counts(spark, tables_dir), read_line_table(spark, tables_dir, catalogue.CATEGORY_TABLE))


# ---------------------------------------------------------------------------
# File-to-file jobs


def write_seller_ranking_from_saved(count_lines: DataFrame, output: str, inputs: Sequence[str] = ()) -> None:
    """Merge the saved seller counts of a count lines table and write the ranking,
    ties by code, as ``seller_code<TAB>cnt`` lines, replacing earlier output."""
    ranked = sort_by(saved_seller_counts_merged(count_lines), count_desc_key_asc("seller_code"))
    write_lines(ranked, output, line_text("seller_code", "cnt"), inputs=inputs)


def write_top_categories_from_saved(
    count_lines: DataFrame,
    category_lines: DataFrame,
    output: str,
    k: int = catalogue.TOP_K,
    inputs: Sequence[str] = (),
) -> None:
    """Merge saved per-shard category counts and write the named top ``k`` as
    ``cate_id<TAB>cnt<TAB>name`` lines, a missing name printed as ``null``."""
    named = top_categories_from_saved(count_lines, category_lines, k)
    write_lines(
        sort_by(named, [F.col("pos")]),
        output,
        line_text("cate_id", "cnt", "cate_name"),
        single_file=True,
        inputs=inputs,
    )


def run_seller_ranking_from_saved(
    spark: SparkSession, saved: str | Sequence[str], output: str, root: str | None = None
) -> None:
    """Merge saved seller count files and write the ranking, ties by code, as text.

    ``saved`` names the count files or folders; with ``root``, only files
    below ``root/stage/seller_counts/`` are read.
    """
    saved = [saved] if isinstance(saved, str) else list(saved)
    lines = scan_lines(spark, saved, root=root, line_sep="\n")
    if root is None:
        lines = as_saved(lines, SELLER_COUNTS_PREFIX)
    write_seller_ranking_from_saved(lines, output, saved)


def run_top_categories_from_saved(
    spark: SparkSession,
    saved: str | Sequence[str],
    categories: str | Sequence[str],
    output: str,
    k: int = catalogue.TOP_K,
) -> None:
    """Merge saved per-shard category count files and write the named top ``k`` as text."""
    saved = [saved] if isinstance(saved, str) else list(saved)
    categories = [categories] if isinstance(categories, str) else list(categories)
    lines = as_saved(scan_lines(spark, saved, line_sep="\n"), CATEGORY_COUNTS_PREFIX)
    write_top_categories_from_saved(lines, scan_lines(spark, categories), output, k, [*saved, *categories])


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the line tables, as an independent check.

_COUNT_SPLIT = """
count_split AS (
    SELECT file_name, line_no, value, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM count_lines
),
parsed_counts AS (
    SELECT file_name, line_no, f[1] AS count_key, CAST(trim(f[2], ' ') AS BIGINT) AS cnt FROM count_split
),
seller_saved AS (
    SELECT count_key AS seller_code, sum(cnt)::BIGINT AS cnt FROM parsed_counts
    WHERE starts_with(file_name, 'stage/seller_counts/') GROUP BY count_key
),
category_saved AS (
    SELECT count_key AS cate_id, sum(cnt)::BIGINT AS cnt FROM parsed_counts
    WHERE starts_with(file_name, 'stage/category_counts/') GROUP BY count_key
)"""

SAVED_COUNTS_SQL = f"""WITH {_COUNT_SPLIT}
SELECT file_name, line_no, count_key, cnt FROM parsed_counts"""

SAVED_COUNT_ERRORS_SQL = f"""WITH {_COUNT_SPLIT}
SELECT file_name, line_no, value FROM count_split
WHERE f[2] IS NULL OR NOT regexp_full_match(f[2], ' *[+-]?[0-9]+ *')
   OR TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NULL"""

SAVED_COUNTS_DISTINCT_SQL = f"""WITH {_COUNT_SPLIT}
SELECT DISTINCT count_key, cnt FROM parsed_counts"""

SAVED_SELLER_COUNTS_MERGED_SQL = f"""WITH {_COUNT_SPLIT}
SELECT seller_code, cnt FROM seller_saved"""

SAVED_CATEGORY_COUNTS_MERGED_SQL = f"""WITH {_COUNT_SPLIT}
SELECT cate_id, cnt FROM category_saved"""

SAVED_SELLER_COUNTS_SORTED_PER_FILE_SQL = f"""WITH {_COUNT_SPLIT}
SELECT file_name, line_no, count_key, cnt,
       row_number() OVER (PARTITION BY file_name ORDER BY cnt, count_key, line_no) AS pos_in_file
FROM parsed_counts WHERE starts_with(file_name, 'stage/seller_counts/')"""

SELLER_RANKING_FROM_SAVED_SQL = f"""WITH {_COUNT_SPLIT}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos FROM seller_saved"""

TOP_CATEGORIES_FROM_SAVED_SQL = f"""WITH {_COUNT_SPLIT},
category_split AS (
    SELECT file_name, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM category_lines
),
category_names AS (
    SELECT cate_id, cate_name FROM (
        SELECT f[1] AS cate_id, f[2] AS cate_name,
               row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
        FROM category_split
    ) WHERE rn = 1
),
top_ten AS (
    SELECT cate_id, cnt, row_number() OVER (ORDER BY cnt DESC, cate_id DESC) AS pos
    FROM category_saved ORDER BY cnt DESC, cate_id DESC LIMIT 10
)
SELECT t.cate_id, t.cnt, n.cate_name, t.pos FROM top_ten t LEFT JOIN category_names n USING (cate_id)"""

TOP_CATEGORIES_FROM_SAVED_LINES_SQL = f"""SELECT pos,
       cate_id || chr(9) || CAST(cnt AS VARCHAR) || chr(9) || coalesce(cate_name, 'null') AS line
FROM ({TOP_CATEGORIES_FROM_SAVED_SQL})"""

SELLER_COUNTS_UPDATE_SQL = f"""WITH {_COUNT_SPLIT},
invoice_split AS (
    SELECT string_split(rtrim(value, ' '), ' ') AS f FROM invoice_lines
),
new_counts AS (
    SELECT f[2] AS seller_code, count(*) AS cnt FROM invoice_split WHERE len(f) = 6 GROUP BY f[2]
)
SELECT seller_code, sum(cnt)::BIGINT AS cnt
FROM (SELECT * FROM seller_saved UNION ALL SELECT * FROM new_counts)
GROUP BY seller_code"""

LINES_TAGGED_BY_PATH_SQL = """
SELECT file_name, line_no, value,
       CASE WHEN contains(file_name, 'part-r') THEN 'counts' ELSE 'categories' END AS source
FROM (SELECT file_name, line_no, value FROM count_lines
      UNION ALL SELECT file_name, line_no, value FROM category_lines)"""
