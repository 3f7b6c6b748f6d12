"""Every query with equivalent SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from triptych.plans import graphs, proximity, stocks

ORDERED = {"sorted_cells", "sorted_vertices"}


def _cases():
    for module in (proximity, stocks, graphs):
        for name in dir(module):
            if name.endswith("_SQL") and name.lower()[:-4] in vars(module):
                query = name.lower()[:-4]
                if callable(getattr(module, query)):
                    yield pytest.param(module, query, getattr(module, name), id=query)


@pytest.mark.parametrize("module,query,sql", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_equivalent_sql(spark, data_dir, module, query, sql, scale):
    tables = f"{data_dir}/{scale}"
    df = getattr(module, query)(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=query in ORDERED)


@pytest.mark.parametrize("module,query,sql", list(_cases()))
def test_query_matches_equivalent_sql_on_odd_rows(spark, data_dir, module, query, sql):
    tables = f"{data_dir}/odd"
    df = getattr(module, query)(spark, tables)
    _, expected = duckdb_rows(tables, sql)
    assert_same_rows(df.collect(), expected, ordered=query in ORDERED)
