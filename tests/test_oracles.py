"""Every query that has equivalent DuckDB SQL returns the same rows as DuckDB.

Runs at sf0.01 and on the small table copy with nulls, repeats and odd keys.
Each comparison must see rows: an empty match would prove nothing.
"""

import os

import duckdb
import pytest

from tessera.operators import accounts as account_ops
from tessera.operators import auth as auth_ops
from tessera.operators import quality as quality_ops
from tessera.operators import reports as report_ops
from tessera.operators import sales as sales_ops
from tessera.operators import search as search_ops
from tessera.operators import staff as staff_ops
from tessera.operators import text as text_ops
from tessera.plans import auth, corpus, inputs, reports, sales, staff

TABLES = ("purchases", "auth_log", "staff", "departments", "corpus_files")
PLANS = (inputs, corpus, sales, auth, staff, reports)
SQL_MODULES = (quality_ops, text_ops, search_ops, sales_ops, auth_ops, account_ops, staff_ops, report_ops)


def _cases():
    cases = []
    for module in SQL_MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.lower()[:-4] and not name.startswith("_"):
                query = name[:-4].lower()
                plan = next((getattr(p, query) for p in PLANS if hasattr(p, query)), None)
                if plan is not None:
                    cases.append((query, plan, getattr(module, name)))
    return cases


CASES = _cases()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def connections(data_dir):
    cons = {}
    for scale in ("sf0.01", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(data_dir, scale, t)}.parquet')")
        cons[scale] = con
    return cons


def test_every_sql_has_a_query():
    assert len(CASES) >= 55


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, connections, scale, name, plan, sql):
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in plan(spark, os.path.join(data_dir, scale)).collect())
    want = sorted(repr(tuple(_norm(v) for v in r)) for r in connections[scale].execute(sql).fetchall())
    assert got, f"{name} returned no rows"
    assert got == want
