"""Category jobs: which book categories hold the most books, and what are they called.

A book line is accepted when, with trailing tabs removed and split at every
tab, it has eleven fields or more; field 10 is the category id, as written.
Category name lines are ``id<TAB>name[<TAB>note]``; a later line (by file
name, then line number) renames an id, and a line with fewer than two fields
fails any job that reads names.

Rankings by count break ties by category id *descending*; the top ten cut
does not extend ties.  As in :mod:`tally.plans.invoices`, each job comes as a
``DataFrame`` function, a ``*_from_tables`` query and, where it writes text,
a ``run_*`` job, with its DuckDB statement in a ``*_SQL`` constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.fields import TAB, raw_split
from tally.operators.aggregate import count_by, merge_counts
from tally.operators.lookup import first_and_last, keys_without_match, latest_by, left_lookup, left_lookup_facts
from tally.operators.rank import (
    count_desc_key_desc,
    key_asc,
    number_small,
    sort_by,
    top_k,
    top_k_per_group,
    top_k_sharded,
    with_position,
)
from tally.operators.records import (
    field_count_profile,
    keep_min_fields,
    line_text,
    rejected_lines,
    split_lines,
    union_tagged,
)
from tally.sinks.text import check_output_path, write_lines, write_quarantine, write_stage
from tally.sources.delimited import pair_check, pair_errors, parse_pairs
from tally.session import checkpoint_dir
from tally.sources.lines import read_line_table, scan_lines

BOOK_TABLE = "book_lines"
CATEGORY_TABLE = "category_lines"
#: A catalogue line has at least eleven fields; the category id is field 10.
BOOK_MIN_FIELDS = 11
CATEGORY_FIELD = 10
#: How many categories the named report keeps.
TOP_K = 10



def by_count():
    """Count descending, then category id descending."""
    return count_desc_key_desc("cate_id")


def by_id():
    """Category id ascending."""
    return key_asc("cate_id")

LINE_ORDER = ["file_name", "line_no"]


def _accepted(n):
    return n >= BOOK_MIN_FIELDS


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, BOOK_TABLE)


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, CATEGORY_TABLE)


# ---------------------------------------------------------------------------
# Records


def book_fields(books: DataFrame) -> DataFrame:
    """Every catalogue line split at tabs: ``fields`` and ``n_fields``."""
    return split_lines(books, TAB)


def book_categories(books: DataFrame) -> DataFrame:
    """Accepted catalogue lines projected to ``file_name, line_no, cate_id``."""
    return keep_min_fields(books, TAB, BOOK_MIN_FIELDS, {"cate_id": CATEGORY_FIELD})


def book_rejects(books: DataFrame) -> DataFrame:
    """The catalogue lines the category jobs drop, untouched, with their field count."""
    return rejected_lines(books, TAB, _accepted)


def book_field_count_profile(books: DataFrame) -> DataFrame:
    """Catalogue lines per field count, and whether that count is accepted."""
    return field_count_profile(books, TAB, _accepted)


# ---------------------------------------------------------------------------
# Category names


def category_lookup(categories: DataFrame) -> DataFrame:
    """Every category line as ``file_name, line_no, cate_id, cate_name``; fails on a short line."""
    return parse_pairs(categories, "cate_id", "cate_name")


def category_line_errors(categories: DataFrame) -> DataFrame:
    """The category lines with fewer than two fields, which make the naming jobs fail."""
    return pair_errors(categories)


def category_names_latest(categories: DataFrame) -> DataFrame:
    """One row per category id with the name on its last line."""
    return latest_by(category_lookup(categories), "cate_id", "cate_name", LINE_ORDER)


def renamed_categories(categories: DataFrame) -> DataFrame:
    """Ids on two or more category lines, with their first and latest names."""
    ids = first_and_last(category_lookup(categories), "cate_id", "cate_name", LINE_ORDER, min_rows=2)
    return ids.select(
        "cate_id", "n_lines", F.col("first_cate_name").alias("first_name"), F.col("last_cate_name").alias("last_name")
    )


def category_ids(categories: DataFrame) -> DataFrame:
    """Field 0 of every category line (no validation): the ids that have a name line."""
    return categories.select(F.get(raw_split("value", TAB, 2), 0).alias("cate_id"))


# ---------------------------------------------------------------------------
# Counts and rankings


def category_counts(books: DataFrame) -> DataFrame:
    """Accepted catalogue lines per category: ``cate_id, cnt``."""
    return count_by(book_categories(books).select("cate_id"), "cate_id")


def category_counts_per_file(books: DataFrame) -> DataFrame:
    """Partial category counts per catalogue file: ``file_name, cate_id, cnt``."""
    return count_by(book_categories(books).select("file_name", "cate_id"), ["file_name", "cate_id"])


def category_counts_by_id(books: DataFrame) -> DataFrame:
    """Category counts with ``pos`` in category id order."""
    return with_position(category_counts(books), by_id())


def category_ranking(books: DataFrame) -> DataFrame:
    """Every category with ``pos`` by count descending, then id descending; no cut."""
    return with_position(category_counts(books), by_count())


def top_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The first ``k`` of ``cate_id, cnt`` rows by count, then id descending, with ``pos``."""
    return number_small(top_k(counts, by_count(), k), by_count())


def top_categories_stage(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """The unnamed top ``k``: ``cate_id, cnt, pos``."""
    return top_counts(category_counts(books), k)


def name_top(top: DataFrame, names: DataFrame, by: str = "count") -> DataFrame:
    """Attach latest names to a top-k of ``cate_id, cnt`` and number it.

    ``by`` is ``"count"`` (count descending, then id descending) or ``"id"``.
    The name table has one row per id, so the join never fans out; an id
    without a name line gets a null name.
    """
    named = left_lookup(top.select("cate_id", "cnt"), names, "cate_id")
    return number_small(named, by_count() if by == "count" else by_id())


def top_categories(books: DataFrame, categories: DataFrame, by: str = "count", k: int = TOP_K) -> DataFrame:
    """The ``k`` largest categories with latest names: ``cate_id, cnt, cate_name, pos``."""
    return top_categories_from_counts(category_counts(books), categories, k, by)


def names_of(ids: DataFrame, categories: DataFrame) -> DataFrame:
    """Latest names of just the ids in ``ids``, a top-k of at most k rows.

    The name lines are first cut down to those ids (a semi join against the
    broadcast ids, whose number is bounded by k), so only their lines are
    shuffled and reduced, however large the name files are.
    """
    wanted = category_lookup(categories).join(F.broadcast(ids.select("cate_id")), "cate_id", "left_semi")
    return latest_by(wanted, "cate_id", "cate_name", LINE_ORDER)


def top_categories_from_counts(
    counts: DataFrame, categories: DataFrame, k: int = TOP_K, by: str = "count"
) -> DataFrame:
    """The named top ``k`` of per-category counts ``cate_id, cnt``.

    Every name line is checked for a missing name beside the join, so the job
    fails on a short one even if there is nothing to name.
    """
    top = top_counts(counts, k)
    named = name_top(top, names_of(top, categories), by)
    return named.unionByName(pair_check(categories), allowMissingColumns=True)


def top_categories_lines(books: DataFrame, categories: DataFrame, k: int = TOP_K, by: str = "count") -> DataFrame:
    """The text lines the named job writes: ``pos, line``, a missing name as ``null``."""
    named = top_categories(books, categories, by, k)
    return named.select("pos", line_text("cate_id", "cnt", "cate_name").alias("line"))


def top_categories_join_input(books: DataFrame, categories: DataFrame, k: int = TOP_K) -> DataFrame:
    """Both inputs of the naming join as ``source, cate_id, content``: the top ``k`` with their counts
    (``topca``), and every category line with its name (``cate``)."""
    top = top_categories_stage(books, k).select("cate_id", F.col("cnt").cast("string").alias("content"))
    names = category_lookup(categories).select("cate_id", F.col("cate_name").alias("content"))
    return union_tagged({"topca": top, "cate": names}).select("source", "cate_id", "content")


def category_counts_named(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category with its count, latest name and ``pos`` by count, then id descending."""
    named = left_lookup(category_counts(books), category_names_latest(categories), "cate_id")
    return with_position(named, by_count())


def books_named(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Every accepted catalogue line with its category's latest name, or null."""
    named = left_lookup_facts(book_categories(books), category_names_latest(categories), "cate_id")
    return named.select("file_name", "line_no", "cate_id", "cate_name")


def categories_without_name(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids on accepted books that no category line names, with their counts."""
    return keys_without_match(category_counts(books), category_ids(categories), "cate_id")


def categories_without_books(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Named categories that no accepted book uses, with their latest names."""
    used = book_categories(books).select("cate_id").distinct()
    return keys_without_match(category_names_latest(categories), used, "cate_id")


def category_groups(books: DataFrame) -> DataFrame:
    """Catalogue lines per category id, every rejected line in one null group: ``cate_id, n``."""
    fields = raw_split("value", TAB, BOOK_MIN_FIELDS + 1)
    cate = F.when(_accepted(F.size(fields)), F.get(fields, CATEGORY_FIELD))
    return books.groupBy(cate.alias("cate_id")).agg(F.count(F.lit(1)).alias("n"))


def top_categories_counters(books: DataFrame, categories: DataFrame) -> DataFrame:
    """One row of run figures for the named job.

    Both inputs are grouped by key in one aggregation (rejected book lines
    in a null group) and the groups are summed, so each table is read once.
    """
    fields = raw_split("value", TAB, BOOK_MIN_FIELDS + 1)
    book_key = F.when(_accepted(F.size(fields)), F.get(fields, CATEGORY_FIELD))
    parts = books.select(F.lit(True).alias("book"), book_key.alias("key")).unionByName(
        category_ids(categories).select(F.lit(False).alias("book"), F.col("cate_id").alias("key"))
    )
    groups = parts.groupBy("book", "key").agg(F.count(F.lit(1)).alias("n"))
    book, key, n = F.col("book"), F.col("key"), F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return groups.agg(
        total(book).alias("book_lines"),
        total(book & key.isNotNull()).alias("accepted_lines"),
        F.count(F.when(book & key.isNotNull(), F.lit(1))).alias("categories"),
        total(~book).alias("category_lines"),
        F.count(F.when(~book, F.lit(1))).alias("category_ids"),
    )


# ---------------------------------------------------------------------------
# Per-file (per-shard) top-k and its loss


def top_categories_per_file(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each catalogue file's own ``k`` largest categories: ``file_name, cate_id, cnt, pos``."""
    return top_k_per_group(category_counts_per_file(books), ["file_name"], by_count(), k)


def top_categories_sharded(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Pruned top ``k``: every file keeps its own top ``k``, survivors are summed, top ``k`` kept.

    Cheaper than the exact answer when shards are many and categories few per
    shard, but counts are lower bounds and true winners can be lost.
    """
    pruned = top_k_sharded(category_counts_per_file(books), "cate_id", "file_name", by_count(), k)
    return number_small(pruned, by_count())


def top_categories_pruning_loss(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exact against pruned top ``k``: each id in either, with both counts and positions."""
    # One exchange of per-file counts serves both rankings.
    per_file = category_counts_per_file(books)
    counts = merge_counts(per_file.select("cate_id", "cnt"), "cate_id", "cnt")
    exact = top_counts(counts, k).select("cate_id", F.col("pos").alias("exact_pos"))
    sharded = top_k_sharded(per_file, "cate_id", "file_name", by_count(), k)
    pruned = number_small(sharded, by_count()).select(
        "cate_id", F.col("cnt").alias("pruned_cnt"), F.col("pos").alias("pruned_pos")
    )
    ids = exact.join(pruned, "cate_id", "full")
    return ids.join(counts, "cate_id", "left").select(
        "cate_id", F.col("cnt").alias("exact_cnt"), "exact_pos", "pruned_cnt", "pruned_pos"
    )


#: Counters the frequent-items sketch keeps.  Its estimates are within about
#: 3.5 / 16384 of the accepted line count of the true counts.
APPROX_ITEMS_TRACKED = 16384


def top_categories_approx(books: DataFrame, k: int = TOP_K, items_tracked: int = APPROX_ITEMS_TRACKED) -> DataFrame:
    """Approximate ``k`` most frequent categories from a mergeable frequent-items sketch.

    Every map task keeps a bounded sketch instead of exact per-key counts,
    and the sketches are merged once; counts are estimates with a bounded
    error, so this suits key spaces too large to count exactly.  Where the sketch finds
    fewer than ``k`` ids, the counts are exact.
    """
    sketch = book_categories(books).agg(
        F.expr(f"approx_top_k(cate_id, {int(k)}, {int(items_tracked)})").alias("top")
    )
    found = sketch.select(F.inline("top")).select(
        F.col("item").alias("cate_id"), F.col("count").cast("long").alias("cnt")
    )
    # A sketch reports only ids that stand out; where counts are too even for that, they are counted.
    top = found.take(k)
    if len(top) < k:
        return top_categories_stage(books, k)
    return top_counts(books.sparkSession.createDataFrame(top, found.schema), k)


# ---------------------------------------------------------------------------
# Queries over the saved line tables


def book_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue line with its fields, as the category jobs split them."""
    return book_fields(_books(spark, tables_dir))


def book_categories_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted catalogue lines with their category ids; rejected lines give no row."""
    return book_categories(_books(spark, tables_dir))


def book_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines the category jobs drop, with their field count."""
    return book_rejects(_books(spark, tables_dir))


def book_field_count_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines per field count, to see how many the category jobs accept."""
    return book_field_count_profile(_books(spark, tables_dir))


def category_lookup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category name lines as typed rows in writing order; fails on a short line."""
    return category_lookup(_categories(spark, tables_dir))


def category_line_errors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category name lines that would make the naming jobs fail."""
    return category_line_errors(_categories(spark, tables_dir))


def category_names_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per category id, a later line renaming an earlier one."""
    return category_names_latest(_categories(spark, tables_dir))


def renamed_categories_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ids on more than one name line, with first and latest names."""
    return renamed_categories(_categories(spark, tables_dir))


def category_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per category with ``pos`` in category id order."""
    return category_counts_by_id(_books(spark, tables_dir))


def category_counts_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial category counts per catalogue file."""
    return category_counts_per_file(_books(spark, tables_dir))


def category_ranking_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category by book count, largest first, ties by id descending, with ``pos``."""
    return category_ranking(_books(spark, tables_dir))


def top_categories_stage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unnamed top ten categories, the result the named job keeps."""
    return top_categories_stage(_books(spark, tables_dir))


def top_categories_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest categories with latest names, by count."""
    return top_categories(_books(spark, tables_dir), _categories(spark, tables_dir), "count")


def top_categories_by_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ten named categories, in category id order."""
    return top_categories(_books(spark, tables_dir), _categories(spark, tables_dir), "id")


def top_categories_join_input_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest categories and all category names in one table, tagged with their input."""
    return top_categories_join_input(_books(spark, tables_dir), _categories(spark, tables_dir))


def top_categories_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines of the named top ten, a missing name printed as ``null``."""
    return top_categories_lines(_books(spark, tables_dir), _categories(spark, tables_dir))


def top_categories_by_id_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text lines of the by-id named top ten."""
    return top_categories_lines(_books(spark, tables_dir), _categories(spark, tables_dir), by="id")


def category_counts_named_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category with its count and latest name, ranked by count."""
    return category_counts_named(_books(spark, tables_dir), _categories(spark, tables_dir))


def books_named_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted catalogue line with its category's latest name, or null."""
    return books_named(_books(spark, tables_dir), _categories(spark, tables_dir))


def categories_without_name_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ids used by books that no name line names, with their counts."""
    return categories_without_name(_books(spark, tables_dir), _categories(spark, tables_dir))


def categories_without_books_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named categories that no accepted book uses, with their latest names."""
    return categories_without_books(_books(spark, tables_dir), _categories(spark, tables_dir))


def top_categories_counters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named job's run figures: book lines, accepted, categories, name lines and ids."""
    return top_categories_counters(_books(spark, tables_dir), _categories(spark, tables_dir))


def top_categories_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue file's own ten largest categories."""
    return top_categories_per_file(_books(spark, tables_dir))


def top_categories_sharded_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pruned top ten built from every file's own top ten."""
    return top_categories_sharded(_books(spark, tables_dir))


def top_categories_pruning_loss_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact against pruned top ten: which winners pruning loses and how counts drop."""
    return top_categories_pruning_loss(_books(spark, tables_dir))


def top_categories_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top ten categories from a frequent-items sketch."""
    return top_categories_approx(_books(spark, tables_dir))


# ---------------------------------------------------------------------------
# File-to-file job


def write_top_categories(
    books: DataFrame,
    categories: DataFrame,
    stage_output: str,
    output: str,
    by: str = "count",
    rejects: str | None = None,
    k: int = TOP_K,
    inputs: Sequence[str] = (),
    numbered: DataFrame | None = None,
) -> dict[str, int]:
    """Write the named top ``k`` of a catalogue lines table and a name lines table.

    Every name line is checked first, so a short one fails the job before
    anything is written.  The unnamed top ``k`` (``cate_id<TAB>cnt``) is
    written to ``stage_output`` as a kept result;
    ``output`` gets ``cate_id<TAB>cnt<TAB>name`` lines, a missing name printed
    as ``null``, by count or by id.  Both outputs are replaced; a target
    overlapping an input, or each other, is refused.  Dropped lines are taken
    from ``numbered`` if ``books`` has no line numbers.  Returns the run figures
    (book lines read and accepted, categories found), taken from the same
    checkpointed per-category groups as the top ``k``, so the catalogue is
    scanned once.
    """
    check_output_path(stage_output, [*inputs, output])
    check_output_path(output, inputs)
    if rejects:
        check_output_path(rejects, [*inputs, stage_output, output])
    bad = category_line_errors(categories).first()
    if bad is not None:
        raise ValueError(f"category line with fewer than two fields at {bad.file_name}:{bad.line_no}")
    checkpoint_dir(books.sparkSession)
    groups = category_groups(books).checkpoint(eager=True)
    counts = groups.where(F.col("cate_id").isNotNull()).select("cate_id", F.col("n").alias("cnt"))
    kept = write_stage(sort_by(top_counts(counts, k), by_count()), stage_output, "cate_id", inputs=inputs)
    named = sort_by(name_top(kept, names_of(kept, categories), by), [F.col("pos")])
    write_lines(named, output, line_text("cate_id", "cnt", "cate_name"), single_file=True, inputs=inputs)
    if rejects:
        write_quarantine(book_rejects(books if numbered is None else numbered), rejects, inputs)
    accepted = F.coalesce(F.sum(F.when(F.col("cate_id").isNotNull(), F.col("n"))), F.lit(0))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("book_lines"),
        accepted.alias("accepted_lines"),
        F.count("cate_id").alias("categories"),
    ).first().asDict()


def run_top_categories(
    spark: SparkSession,
    books: str | Sequence[str],
    categories: str | Sequence[str],
    stage_output: str,
    output: str,
    by: str = "count",
    rejects: str | None = None,
    k: int = TOP_K,
) -> dict[str, int]:
    """Read catalogue and category files as text lines and write the named top ``k``,
    as :func:`write_top_categories` does."""
    books = [books] if isinstance(books, str) else list(books)
    categories = [categories] if isinstance(categories, str) else list(categories)
    inputs = [*books, *categories]
    check_output_path(stage_output, [*inputs, output])
    check_output_path(output, inputs)
    book_lines = scan_lines(spark, books, line_numbers=False)
    return write_top_categories(
        book_lines, scan_lines(spark, categories), stage_output, output, by, rejects, k, inputs, scan_lines(spark, books)
    )


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the line tables, as an independent check.

_BOOK_SPLIT = """
book_split AS (
    SELECT file_name, line_no, value,
           CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
    FROM book_lines
),
accepted_books AS (
    SELECT file_name, line_no, f[11] AS cate_id FROM book_split WHERE len(f) >= 11
),
category_totals AS (
    SELECT cate_id, count(*) AS cnt FROM accepted_books GROUP BY cate_id
)"""

_CATEGORY_NAMES = """
category_split AS (
    SELECT file_name, line_no, value, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM category_lines
),
category_names AS (
    SELECT cate_id, cate_name FROM (
        SELECT f[1] AS cate_id, f[2] AS cate_name,
               row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
        FROM category_split
    ) WHERE rn = 1
)"""

_TOP_TEN = """
top_ten AS (
    SELECT cate_id, cnt, row_number() OVER (ORDER BY cnt DESC, cate_id DESC) AS pos
    FROM category_totals ORDER BY cnt DESC, cate_id DESC LIMIT 10
)"""

BOOK_FIELDS_SQL = f"""WITH {_BOOK_SPLIT}
SELECT file_name, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM book_split"""

BOOK_CATEGORIES_SQL = f"""WITH {_BOOK_SPLIT}
SELECT file_name, line_no, cate_id FROM accepted_books"""

BOOK_REJECTS_SQL = f"""WITH {_BOOK_SPLIT}
SELECT file_name, line_no, value, CAST(len(f) AS INTEGER) AS n_fields FROM book_split WHERE len(f) < 11"""

BOOK_FIELD_COUNT_PROFILE_SQL = f"""WITH {_BOOK_SPLIT}
SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS lines, len(f) >= 11 AS accepted
FROM book_split GROUP BY len(f)"""

CATEGORY_LOOKUP_SQL = f"""WITH {_CATEGORY_NAMES}
SELECT file_name, line_no, f[1] AS cate_id, f[2] AS cate_name FROM category_split"""

CATEGORY_LINE_ERRORS_SQL = f"""WITH {_CATEGORY_NAMES}
SELECT file_name, line_no, value FROM category_split
WHERE (CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN 0 ELSE len(f) END) < 2"""

CATEGORY_NAMES_LATEST_SQL = f"""WITH {_CATEGORY_NAMES}
SELECT cate_id, cate_name FROM category_names"""

RENAMED_CATEGORIES_SQL = f"""WITH {_CATEGORY_NAMES}
SELECT cate_id, count(*) AS n_lines,
       max(CASE WHEN first_rn = 1 THEN cate_name END) AS first_name,
       max(CASE WHEN last_rn = 1 THEN cate_name END) AS last_name
FROM (
    SELECT f[1] AS cate_id, f[2] AS cate_name,
           row_number() OVER (PARTITION BY f[1] ORDER BY file_name, line_no) AS first_rn,
           row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS last_rn
    FROM category_split
)
GROUP BY cate_id HAVING count(*) >= 2"""

CATEGORY_COUNTS_SQL = f"""WITH {_BOOK_SPLIT}
SELECT cate_id, cnt, row_number() OVER (ORDER BY cate_id) AS pos FROM category_totals"""

CATEGORY_COUNTS_PER_FILE_SQL = f"""WITH {_BOOK_SPLIT}
SELECT file_name, cate_id, count(*) AS cnt FROM accepted_books GROUP BY file_name, cate_id"""

CATEGORY_RANKING_SQL = f"""WITH {_BOOK_SPLIT}
SELECT cate_id, cnt, row_number() OVER (ORDER BY cnt DESC, cate_id DESC) AS pos FROM category_totals"""

TOP_CATEGORIES_STAGE_SQL = f"""WITH {_BOOK_SPLIT}, {_TOP_TEN}
SELECT cate_id, cnt, pos FROM top_ten"""

TOP_CATEGORIES_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}, {_TOP_TEN}
SELECT t.cate_id, t.cnt, n.cate_name, t.pos FROM top_ten t LEFT JOIN category_names n USING (cate_id)"""

TOP_CATEGORIES_BY_ID_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}, {_TOP_TEN}
SELECT t.cate_id, t.cnt, n.cate_name, row_number() OVER (ORDER BY t.cate_id) AS pos
FROM top_ten t LEFT JOIN category_names n USING (cate_id)"""

TOP_CATEGORIES_LINES_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}, {_TOP_TEN}
SELECT t.pos, t.cate_id || chr(9) || CAST(t.cnt AS VARCHAR) || chr(9) || coalesce(n.cate_name, 'null') AS line
FROM top_ten t LEFT JOIN category_names n USING (cate_id)"""

TOP_CATEGORIES_JOIN_INPUT_SQL = f"""WITH {_BOOK_SPLIT}, {_TOP_TEN}
SELECT 'topca' AS source, cate_id, CAST(cnt AS VARCHAR) AS content FROM top_ten
UNION ALL
SELECT 'cate', string_split(rtrim(value, chr(9)), chr(9))[1], string_split(rtrim(value, chr(9)), chr(9))[2]
FROM category_lines"""

TOP_CATEGORIES_BY_ID_LINES_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}, {_TOP_TEN}
SELECT row_number() OVER (ORDER BY t.cate_id) AS pos,
       t.cate_id || chr(9) || CAST(t.cnt AS VARCHAR) || chr(9) || coalesce(n.cate_name, 'null') AS line
FROM top_ten t LEFT JOIN category_names n USING (cate_id)"""

CATEGORY_COUNTS_NAMED_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}
SELECT c.cate_id, c.cnt, n.cate_name, row_number() OVER (ORDER BY c.cnt DESC, c.cate_id DESC) AS pos
FROM category_totals c LEFT JOIN category_names n USING (cate_id)"""

BOOKS_NAMED_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}
SELECT b.file_name, b.line_no, b.cate_id, n.cate_name
FROM accepted_books b LEFT JOIN category_names n USING (cate_id)"""

CATEGORIES_WITHOUT_NAME_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}
SELECT cate_id, cnt FROM category_totals
WHERE cate_id NOT IN (SELECT f[1] FROM category_split)"""

CATEGORIES_WITHOUT_BOOKS_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}
SELECT cate_id, cate_name FROM category_names
WHERE cate_id NOT IN (SELECT cate_id FROM accepted_books)"""

TOP_CATEGORIES_COUNTERS_SQL = f"""WITH {_BOOK_SPLIT}, {_CATEGORY_NAMES}
SELECT (SELECT count(*) FROM book_lines) AS book_lines,
       (SELECT count(*) FROM accepted_books) AS accepted_lines,
       (SELECT count(DISTINCT cate_id) FROM accepted_books) AS categories,
       (SELECT count(*) FROM category_lines) AS category_lines,
       (SELECT count(DISTINCT f[1]) FROM category_split) AS category_ids"""

_PRUNED_TOP_TEN = """
per_file AS (
    SELECT * FROM (
        SELECT file_name, cate_id, count(*) AS cnt,
               row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, cate_id DESC) AS pos
        FROM accepted_books GROUP BY file_name, cate_id
    ) WHERE pos <= 10
),
pruned_sums AS (SELECT cate_id, sum(cnt)::BIGINT AS cnt FROM per_file GROUP BY cate_id),
pruned_top AS (
    SELECT cate_id, cnt, row_number() OVER (ORDER BY cnt DESC, cate_id DESC) AS pos
    FROM pruned_sums ORDER BY cnt DESC, cate_id DESC LIMIT 10
)"""

TOP_CATEGORIES_PER_FILE_SQL = f"""WITH {_BOOK_SPLIT}, {_PRUNED_TOP_TEN}
SELECT file_name, cate_id, cnt, pos FROM per_file"""

TOP_CATEGORIES_SHARDED_SQL = f"""WITH {_BOOK_SPLIT}, {_PRUNED_TOP_TEN}
SELECT cate_id, cnt, pos FROM pruned_top"""

TOP_CATEGORIES_PRUNING_LOSS_SQL = f"""WITH {_BOOK_SPLIT}, {_TOP_TEN}, {_PRUNED_TOP_TEN}
SELECT coalesce(e.cate_id, p.cate_id) AS cate_id, c.cnt AS exact_cnt, e.pos AS exact_pos,
       p.cnt AS pruned_cnt, p.pos AS pruned_pos
FROM top_ten e FULL JOIN pruned_top p ON e.cate_id = p.cate_id
LEFT JOIN category_totals c ON c.cate_id = coalesce(e.cate_id, p.cate_id)"""
