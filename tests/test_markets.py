"""Exchange rates, correlations and indicators against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import models
from tests.helpers import close, read_pandas
from tickstats.plans import capture_jobs


@pytest.fixture(scope="module")
def ticks(table_dir):
    lines = read_pandas(table_dir, "tick_lines")
    return models.capture_rows(list(zip(lines.line_id, lines.line)))


def test_implied_rates(spark, table_dir, ticks):
    dollars = defaultdict(list)
    for i, key, price, time in ticks:
        if "-USD-" in key:
            dollars[key].append((time, i, float(price)))
    want = {}
    for i, key, price, time in ticks:
        if "-EUR-" in key:
            last = max((d for d in dollars[key.replace("-EUR-", "-USD-")] if d[0] <= time), default=None)
            want[i] = (float(price), last and last[1], last and last[2], last and last[2] / float(price) if price else None)
    got = {r.line_id: (r.eur_price, r.usd_line_id, r.usd_price, r.rate) for r in capture_jobs.implied_exchange_rates(spark, table_dir).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_correlations(spark, table_dir, ticks):
    closes = {}
    for i, key, price, time in ticks:
        if price > 0:
            at = key, time.replace(minute=0, second=0, microsecond=0)
            closes[at] = max(closes.get(at, (time, i, 0)), (time, i, float(price)))
    changes = defaultdict(dict)
    for (key, hour), (_, _, price) in closes.items():
        if (key, hour - timedelta(hours=1)) in closes:
            changes[key][hour] = price / closes[key, hour - timedelta(hours=1)][2] - 1
    got = {(r.category_a, r.category_b): (r.n_hours, r.correlation) for r in capture_jobs.price_correlations(spark, table_dir).collect()}
    want = {}
    for a in changes:
        for b in changes:
            hours = changes[a].keys() & changes[b].keys()
            if a < b and len(hours) >= 3:
                x, y = ([changes[k][h] for h in hours] for k in (a, b))
                want[a, b] = (len(hours), None if len(set(x)) == 1 or len(set(y)) == 1 else float(np.corrcoef(x, y)[0, 1]))
    assert got.keys() == want.keys() and want
    assert all(close(got[k], want[k], 1e-6) for k in want)


def test_indicators(spark, table_dir):
    bars = defaultdict(list)
    for r in capture_jobs.capture_minute_bars(spark, table_dir).collect():
        bars[r.category].append((r.minute, r.close))
    want = {}
    for key, some in bars.items():
        some.sort()
        ema, g, s = {12: some[0][1], 26: some[0][1]}, [], []
        for n, (minute, price) in enumerate(some):
            move = price - some[n - 1][1] if n else 0.0
            for span in ema:
                ema[span] += 2 / (span + 1) * (price - ema[span])
            if n and len(g) < 14:
                g.append(max(move, 0)), s.append(max(-move, 0))
                up, down = sum(g) / 14, sum(s) / 14
            elif n:
                up, down = (13 * up + max(move, 0)) / 14, (13 * down + max(-move, 0)) / 14
            rsi = 100 * up / (up + down) if len(g) == 14 and up + down else None
            want[key, minute] = (price, ema[12], ema[26], rsi)
    got = {(r.category, r.minute): tuple(r)[2:] for r in capture_jobs.minute_bar_indicators(spark, table_dir).collect()}
    assert got.keys() == want.keys() and any(w[3] for w in want.values())
    assert all(close(got[k], want[k]) for k in want)
