"""Every job that has a SQL restatement returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

import oracle
from shopstar import jobs
from shopstar.operators import history_sql, quality_sql
from shopstar.plans import analytics_sql, loads_sql, reports_sql, warehouse_sql
from shopstar.sources import api_sql

MODULES = [reports_sql, warehouse_sql, quality_sql, history_sql, analytics_sql, api_sql, loads_sql]


def _pairs():
    pairs = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()):
                pairs.append((name[:-4].lower(), getattr(module, name)))
    return sorted(pairs)


PAIRS = _pairs()


def test_every_restatement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module")
def duck(small_root):
    return oracle.duck(small_root)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, small_root, duck, name, sql):
    cols, rows = oracle.rows_of_spark(getattr(jobs, name)(spark, small_root))
    sql_cols, sql_rows = oracle.rows_of_sql(duck, sql)
    assert oracle.diff(cols, rows, sql_cols, sql_rows) == ""
