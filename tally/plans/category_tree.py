"""Categories as a tree: counts that roll up, and the path of names from the top down.

A tree id is six groups of two digits, like ``04.03.08.00.00.00``; setting its last groups to ``00`` leads to its
parents.  Any other id stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lookup import left_lookup
from tally.plans.catalogue import BOOK_TABLE, CATEGORY_TABLE, book_categories, category_counts, category_lookup, category_names_latest
from tally.sources.delimited import pair_check
from tally.sources.lines import read_line_table

LEVELS = 6


def upward(cate_id: Column | str) -> Column:
    """The id and its different parents, the nearest first; an id outside the tree alone."""
    cate_id = F.col(cate_id) if isinstance(cate_id, str) else cate_id
    ids = [F.concat(F.substring(cate_id, 1, 3 * LEVELS - 1 - 3 * up), F.lit(".00" * up)) for up in range(LEVELS)]
    in_tree = cate_id.rlike(rf"\A[0-9]{{2}}(\.[0-9]{{2}}){{{LEVELS - 1}}}\z")
    return F.when(in_tree, F.array_distinct(F.array(*ids))).otherwise(F.array(cate_id))


def category_tree_counts(books: DataFrame, categories: DataFrame) -> DataFrame:
    """``cate_id, own_cnt, total_cnt, cate_name``: books with exactly this id, and with it or one below it.

    Books are counted per id first, so at most six rows per different id go up the tree.  A parent that
    no book names has a row too.  A category line with fewer than two fields fails the job.
    """
    counts = category_counts(books).select("cnt", F.col("cate_id").alias("own"), F.explode(upward("cate_id")).alias("cate_id"))
    own = F.sum(F.when(F.col("own") == F.col("cate_id"), F.col("cnt")).otherwise(0))
    totals = counts.groupBy("cate_id").agg(own.alias("own_cnt"), F.sum("cnt").alias("total_cnt"))
    named = left_lookup(totals, category_names_latest(categories), "cate_id")
    return named.unionByName(pair_check(categories), allowMissingColumns=True)


def category_paths(books: DataFrame, categories: DataFrame) -> DataFrame:
    """``cate_id, cate_name, path`` of every id on a book or a category line.

    ``path`` has the names of the id's parents from the top down and its own, without missing and empty ones.  A
    category line with fewer than two fields fails the job.
    """
    names = category_names_latest(categories)
    ids = book_categories(books).select("cate_id").unionByName(category_lookup(categories).select("cate_id")).distinct()
    steps = ids.select(F.col("cate_id").alias("own"), F.posexplode(F.reverse(upward("cate_id"))).alias("step", "cate_id"))
    named = left_lookup(steps, names, "cate_id")
    name = F.when(F.col("cate_name") != "", F.struct("step", "cate_name"))
    paths = named.groupBy(F.col("own").alias("cate_id")).agg(
        F.max(F.when(F.col("own") == F.col("cate_id"), F.col("cate_name"))).alias("cate_name"),
        F.transform(F.sort_array(F.collect_list(name)), lambda x: x["cate_name"]).alias("path"),
    )
    return paths.unionByName(pair_check(categories), allowMissingColumns=True)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_line_table(spark, tables_dir, BOOK_TABLE), read_line_table(spark, tables_dir, CATEGORY_TABLE)


def category_tree_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books of every category together with those of its subcategories."""
    return category_tree_counts(*_tables(spark, tables_dir))


def category_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category's path of names from the top level down."""
    return category_paths(*_tables(spark, tables_dir))


# The same results in DuckDB SQL, as an independent check.

_TREE = r"""
book_ids AS (SELECT f[11] AS id FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM book_lines) WHERE len(f) >= 11),
name_lines AS (SELECT file_name, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM category_lines),
names AS (SELECT f[1] AS cate_id, arg_max(f[2], (file_name, line_no)) AS cate_name FROM name_lines GROUP BY 1),
levels AS (SELECT unnest(range(6)) AS up),
parents AS (
    SELECT id AS own, CASE WHEN regexp_full_match(id, '[0-9]{2}(\.[0-9]{2}){5}') THEN id[1:17 - 3 * up] || repeat('.00', up) ELSE id END AS cate_id, max(up) AS up
    FROM (SELECT id FROM book_ids UNION SELECT cate_id FROM names), levels GROUP BY 1, 2
)"""

CATEGORY_TREE_COUNTS_SQL = f"""WITH {_TREE},
counted AS (SELECT id AS own, count(*) AS cnt FROM book_ids GROUP BY id)
SELECT cate_id, CAST(sum(CASE WHEN own = cate_id THEN cnt ELSE 0 END) AS BIGINT) AS own_cnt, CAST(sum(cnt) AS BIGINT) AS total_cnt,
       any_value(cate_name) AS cate_name
FROM counted JOIN parents USING (own) LEFT JOIN names USING (cate_id) GROUP BY cate_id"""

CATEGORY_PATHS_SQL = f"""WITH {_TREE}
SELECT own AS cate_id, max(CASE WHEN own = cate_id THEN cate_name END) AS cate_name,
       coalesce(list(cate_name ORDER BY up DESC) FILTER (WHERE cate_name <> ''), []) AS path
FROM parents LEFT JOIN names USING (cate_id) GROUP BY own"""
