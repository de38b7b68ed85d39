"""Every table query against its DuckDB statement, on the shared line tables."""

from collections import Counter

import duckdb
import pytest

from tally.plans import billing, book_table, catalogue, category_tree, invoices, saved, standing

TABLES = ["invoice_lines", "book_lines", "category_lines", "count_lines"]


def _cases():
    for module in (invoices, catalogue, saved, billing, category_tree, book_table, standing):
        for name in dir(module):
            if name.endswith("_from_tables"):
                query = name[: -len("_from_tables")]
                sql = getattr(module, query.upper() + "_SQL", None)
                if sql is not None:
                    yield pytest.param(getattr(module, name), sql, id=query)


def _counted(rows):
    """Rows in any order, repeated ones counted; lists as tuples."""
    fixed = lambda v: tuple(map(fixed, v)) if isinstance(v, (list, tuple)) else v
    return Counter(map(fixed, rows))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("query, sql", list(_cases()))
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    got = query(spark, folder)
    expected = con.execute(sql)
    assert got.columns == [column[0] for column in expected.description]
    assert _counted(got.collect()) == _counted(expected.fetchall())
