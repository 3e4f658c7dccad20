"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from tapflow import streaming
from tapflow.plans import (
    activity,
    corrections,
    logs,
    lookups,
    monitors,
    oversight,
    reconciliation,
    reference_sql,
    reference_sql_names,
    reports,
)

MODULES = (reports, lookups, reconciliation, monitors, corrections, activity, logs, oversight, streaming)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables_dir, duck, name):
    df = job(name)(spark, tables_dir)
    got = _sorted([tuple(_norm(x) for x in r) for r in df.collect()])
    res = duck.sql(reference_sql(name))
    want = _sorted([tuple(_norm(x) for x in r) for r in res.fetchall()])
    assert df.columns == res.columns
    assert got == want
