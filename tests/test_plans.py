"""Physical plans of the table queries: what each one must and must not do at scale."""

import re

import pytest

from tally.plans import billing, book_table, catalogue, category_tree, invoices, saved, standing
from plan_text import physical_plan


def _queries():
    for module in (invoices, catalogue, saved, billing, book_table, category_tree, standing):
        for name in sorted(dir(module)):
            if name.endswith("_from_tables"):
                yield pytest.param(getattr(module, name), id=name[: -len("_from_tables")])


def _plan(df) -> str:
    return physical_plan(df)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("query", list(_queries()))
def test_no_python_runs_per_row(spark, tables, query):
    plan = _plan(query(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


# What may feed an exchange into a single partition: one partial row per map
# task of a global aggregate, one row per partition of a sorted result, or a
# top-k of at most k rows per partition.
BOUNDED_INPUTS = ("HashAggregate(keys=[]", "ObjectHashAggregate(keys=[]", "HashAggregate(keys=[_part", "HashAggregate(keys=[part#", "TakeOrderedAndProject")


@pytest.mark.parametrize("query", list(_queries()))
def test_whole_results_never_pass_one_partition(spark, tables, query):
    lines = _plan(query(spark, tables)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1].lstrip(" :+-*()0123456789")
            assert child.startswith(BOUNDED_INPUTS), child


def test_counting_reads_only_the_line_text(spark, tables):
    plan = _plan(invoices.seller_counts(spark.read.parquet(f"{tables}/invoice_lines.parquet")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_saved_count_prefix_reaches_the_scan(spark, tables):
    plan = _plan(saved.saved_seller_counts_merged_from_tables(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(file_name,stage/seller_counts/\)", plan)


def test_top_k_is_bounded(spark, tables):
    for df in (invoices.top_sellers_from_tables(spark, tables), catalogue.top_categories_stage_from_tables(spark, tables)):
        assert "TakeOrderedAndProject(limit=10" in _plan(df)


def test_per_file_top_limits_before_the_shuffle(spark, tables):
    plan = _plan(catalogue.top_categories_per_file_from_tables(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_lookup_is_broadcast_after_its_size_check(spark, tables):
    df = catalogue.books_named_from_tables(spark, tables)
    assert "BroadcastHashJoin" in _plan(df) and "SortMergeJoin" not in _plan(df)
