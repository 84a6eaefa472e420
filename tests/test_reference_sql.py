"""Every query with reference SQL gives the same rows as the SQL run in DuckDB."""

import pytest

from compare import assert_same_rows, duck, tables_dir
from marketlens.plans import listings, revenue, taxonomy
from marketlens.plans.reference_sql import REFERENCE_SQL

QUERIES = {}
for module in (listings, revenue, taxonomy,):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)

_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(tables_dir(scale))
    return _CONNECTIONS[scale]


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    df = QUERIES[name](spark, tables_dir(scale))
    expected = _con(scale).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)
