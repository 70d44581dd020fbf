"""Minute bars against a row-at-a-time model."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from tickstats.plans.capture_jobs import capture_minute_bars
from tickstats.sources.tables import read_table


def test_minute_bars(spark, table_dir):
    groups: dict = {}
    for r in read_table(spark, table_dir, "tick_lines", ["line_id", "line"]).collect():
        f = re.sub(r"\r\Z", "", r.line or "").split(",")
        if len(f) < 6 or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", f[3]) or not re.fullmatch(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}(\.\d{1,6})?", f[5]):
            continue
        at = datetime.fromisoformat(f[5]).replace(tzinfo=timezone.utc)
        groups.setdefault((f"{f[1]}-{f[2]}", at.replace(second=0, microsecond=0).timestamp()), []).append((at, r.line_id, float(f[3])))
    want = {k: (min(v)[2], max(p for *_, p in v), min(p for *_, p in v), max(v)[2], len(v)) for k, v in groups.items()}
    rows = capture_minute_bars(spark, table_dir).selectExpr("category", "unix_seconds(minute) AS m", "open", "high", "low", "close", "n_ticks").collect()
    assert {(r.category, float(r.m)): tuple(r[2:]) for r in rows} == want and len(rows) == len(want) > 100
