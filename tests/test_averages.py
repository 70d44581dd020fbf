"""Forecast errors of moving averages against plain Python."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest

from tickstats.operators.averages import forecast_errors
from tickstats.operators.running import block_of_sequence


def expected(prices: dict[str, list[str]], lengths):
    out = {}
    for key, texts in prices.items():
        x = [Decimal(t) for t in texts]
        for n in lengths:
            errors, total = [], sum(x[:n])
            for m in range(n + 1, len(x)):
                total += x[m - 1] - x[m - 1 - n]
                errors.append(float((x[m] * n - total) / n))
            if errors:
                out[key, n] = (len(errors), sum(map(abs, errors)) / len(errors), math.sqrt(sum(e * e for e in errors) / len(errors)))
    return out


def check(spark, prices, lengths, block_rows):
    rows = [(k, p) for key in prices for k, p in zip([key] * len(prices[key]), prices[key])]
    random.Random(1).shuffle(keys := [k for k, _ in rows])
    left = {k: iter(p) for k, p in prices.items()}
    rows = [(i, k, next(left[k])) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "line_id long, category string, price string")
    got = forecast_errors(df, ["category"], ["line_id"], "price", lengths, block=block_of_sequence("line_id", 50), block_rows=block_rows)
    act = {(r.category, r.length): tuple(r)[2:] for r in got.collect()}
    want = expected(prices, lengths)
    assert act.keys() == want.keys()
    for key, value in want.items():
        assert act[key] == pytest.approx(value, rel=1e-9, abs=1e-12)
    return act


@pytest.mark.parametrize("block_rows", [7, 100, 1 << 20])
def test_small_blocks(spark, block_rows):
    rng = random.Random(3)
    prices = {"a": [f"{rng.gauss(100, 5):.2f}" for _ in range(400)], "b": ["0.1"] * 130, "c": ["-1", "5"], "d": ["1.5"] * 5 + ["7"]}
    got = check(spark, prices, [1, 4, 50, 120], block_rows)
    assert got["b", 50][1:] == (0.0, 0.0)  # a price that never changes is foretold exactly


def test_average_of_100_000(spark):
    rng = random.Random(4)
    prices = {"a": [f"{1000 + rng.random():.5f}" for _ in range(130_000)]}
    assert ("a", 100_000) in check(spark, prices, [10, 100_000], 40_000)
