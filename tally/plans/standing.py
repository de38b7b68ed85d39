"""How sellers stand against each other: who brings in most of the revenue, and who moves up or down.

Both jobs start from :func:`tally.plans.billing.seller_revenue_by_month`, so they count each physical line once, and only
invoices with a real day and amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.rank import count_desc_key_asc, with_position
from tally.operators.spread import running_sums
from tally.plans.billing import SELLER_REVENUE_BY_MONTH_SQL, seller_revenue_by_month
from tally.plans.invoices import INVOICE_TABLE
from tally.sources.lines import read_line_table

#: Classes and the share of all revenue, in percent, at which each ends.
CLASSES = (("A", 80), ("B", 95), ("C", 100))


def seller_revenue_classes(lines: DataFrame, classes: Sequence[tuple[str, int]] = CLASSES) -> DataFrame:
    """``seller_code, invoices, revenue, revenue_before, class``: the few sellers with most of the revenue, and the many others.

    Sellers are taken from the largest revenue down, ties by code, and ``revenue_before`` is that of all earlier ones.  A seller is in
    the first class whose share of the total they don't fill yet: with 80 %, class A is the smallest group of
    sellers that brings in 80 % or more.  Sellers whose credit notes outweigh their invoices, or cancel them, are in the last class and
    don't lower the total.
    """
    monthly = seller_revenue_by_month(lines)
    sellers = monthly.groupBy("seller_code").agg(F.sum("invoices").alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    sellers = sellers.withColumn("gain", F.greatest("revenue", F.lit(0).cast("decimal(28,2)")))
    placed = running_sums(sellers, count_desc_key_asc("seller_code", "revenue"), "gain", "revenue_before", "total")
    chosen = F.lit(classes[-1][0])
    for name, percent in reversed(classes[:-1]):
        chosen = F.when((F.col("gain") > 0) & (100 * F.col("revenue_before") < percent * F.col("total")), F.lit(name)).otherwise(chosen)
    return placed.select("seller_code", "invoices", "revenue", F.col("revenue_before").cast("decimal(28,2)").alias("revenue_before"), chosen.alias("class"))


def seller_rank_changes(lines: DataFrame) -> DataFrame:
    """``issue_month, seller_code, invoices, pos, previous_pos, climbed``: each month's ranking, and what changed since the last.

    Sellers are ranked by their invoices of the month, ties by code.  ``climbed`` is the number of places won, negative if
    lost; it and ``previous_pos`` are null where the seller issued nothing in the calendar month before.
    """
    monthly = seller_revenue_by_month(lines).select("issue_month", "seller_code", "invoices")
    ranked = with_position(monthly, count_desc_key_asc("seller_code", "invoices"), ["issue_month"])
    # A seller has one row for each month at most.
    earlier = Window.partitionBy("seller_code").orderBy("issue_month")
    follows = F.lag("issue_month").over(earlier) == F.add_months("issue_month", -1)
    compared = ranked.withColumn("previous_pos", F.when(follows, F.lag("pos").over(earlier)))
    return compared.select("issue_month", "seller_code", "invoices", "pos", "previous_pos", (F.col("previous_pos") - F.col("pos")).alias("climbed"))


def seller_revenue_classes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sellers by their share of the revenue."""
    return seller_revenue_classes(read_line_table(spark, tables_dir, INVOICE_TABLE))


def seller_rank_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's ranking of sellers with the places won or lost."""
    return seller_rank_changes(read_line_table(spark, tables_dir, INVOICE_TABLE))


# The same results in DuckDB SQL, as an independent check.

SELLER_REVENUE_CLASSES_SQL = f"""WITH monthly AS ({SELLER_REVENUE_BY_MONTH_SQL}),
sellers AS (
    SELECT seller_code, CAST(sum(invoices) AS BIGINT) AS invoices, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue FROM monthly GROUP BY 1
),
placed AS (
    SELECT *, coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC, seller_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM sellers
)
SELECT seller_code, invoices, revenue, CAST(before AS DECIMAL(28, 2)) AS revenue_before,
       CASE WHEN revenue > 0 AND 100 * before < 80 * total THEN 'A' WHEN revenue > 0 AND 100 * before < 95 * total THEN 'B' ELSE 'C' END AS class
FROM placed"""

SELLER_RANK_CHANGES_SQL = f"""WITH monthly AS ({SELLER_REVENUE_BY_MONTH_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY issue_month ORDER BY invoices DESC, seller_code) AS pos FROM monthly)
SELECT n.issue_month, n.seller_code, n.invoices, n.pos, p.pos AS previous_pos, p.pos - n.pos AS climbed
FROM ranked n LEFT JOIN ranked p ON p.seller_code = n.seller_code AND p.issue_month = n.issue_month - INTERVAL 1 MONTH"""
