"""Comparison helpers for test results."""

from __future__ import annotations

import math

import pandas as pd


def read_pandas(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual: dict, expected: dict, fields: list[str]) -> None:
    """Both map a key to a dict of fields; every key and field must agree."""
    assert set(actual) == set(expected), (
        f"keys differ: {len(set(actual) - set(expected))} extra, "
        f"{len(set(expected) - set(actual))} missing; e.g. "
        f"{list(set(actual) ^ set(expected))[:5]}")
    bad = []
    for k, exp in expected.items():
        act = actual[k]
        for f in fields:
            if not close(act[f], exp[f]):
                bad.append((k, f, act[f], exp[f]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
