"""Spark jobs against the DuckDB SQL kept beside them."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from tickstats.plans import capture_jobs, feed_jobs, report_jobs, text_jobs, topic_jobs
from tickstats.plans.oracles import oracle_queries
from tickstats.sources.tables import TABLES
from tickstats.streaming import entry_points

JOB_MODULES = (capture_jobs, feed_jobs, report_jobs, text_jobs, topic_jobs, entry_points)


def _job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else float(f"{v:.9g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    return ("v", v)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_sql(spark, table_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(oracle_queries()[name])
    cols = [d[0] for d in rel.description]
    expected = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    df = _job(name)(spark, table_dir)
    assert df.columns == cols
    actual = sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    assert len(actual) == len(expected)
    diff = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
