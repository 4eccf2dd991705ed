"""Every job that has reference SQL equals it on the sf0.01 tables (DuckDB)."""

import collections
import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from fileledger.plans import (
    export,
)

ISSUER = "issuer-under-test"


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(source):
    c = duckdb.connect()
    for p in Path(source).glob("*.parquet"):
        c.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return c


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, con, sql):
    got, want = bag(df.collect()), bag(con.execute(sql).fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def busiest_user(con):
    return con.execute("SELECT NaesbUserKey FROM user_grants WHERE Inactive = false GROUP BY 1 "
                       "ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0]


@pytest.mark.parametrize("direction", ["inbound", "outbound"])
def test_listing_export(spark, con, source, direction):
    assert_same(export.listing_export(spark, source, direction=direction), con,
                export.listing_export_sql(direction))
