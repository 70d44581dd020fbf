"""Random inputs: the blocked plan equals the row-at-a-time model."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import models
from tests.helpers import assert_rows_match
from tickstats.operators.running import block_of_sequence, final_stats, running_stats

PRICES = st.sampled_from(["-1", "0", "0.00000001", "3152.41", "3152.40", "1e0", "99999.5", "12"])
KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", "c-d"])


@st.composite
def inputs(draw):
    n = draw(st.integers(min_value=0, max_value=60))
    gaps = draw(st.lists(st.integers(min_value=1, max_value=40), min_size=n, max_size=n))
    ids, cur = [], 0
    for g in gaps:
        cur += g
        ids.append(cur)
    keys = draw(st.lists(KEYS, min_size=n, max_size=n))
    prices = draw(st.lists(PRICES, min_size=n, max_size=n))
    return [(i, k, str(Decimal(p))) for i, k, p in zip(ids, keys, prices)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=inputs(), block_size=st.integers(min_value=1, max_value=50),
       window=st.integers(min_value=1, max_value=6), warmup=st.sampled_from(["skip_first", "full"]))
def test_running_and_final_stats_match_model(spark, rows, block_size, window, warmup):
    df = spark.createDataFrame(rows, "line_id long, category string, price string")
    blk = block_of_sequence("line_id", block_size)
    out = running_stats(df, ["category"], ["line_id"], "price", block=blk, window=window, warmup=warmup)
    act = {r["line_id"]: r.asDict() for r in out.collect()}
    model_rows = [(i, k, Decimal(p), None) for i, k, p in rows]
    exp = models.keyed_stats(model_rows, window=window, warmup=warmup)
    assert_rows_match(act, exp, ["idx", "mean", "components", "moving_average"])
    fin = final_stats(df, ["category"], ["line_id"], "price", window=window, warmup=warmup, last=["line_id"])
    last = {}
    for i, k, _, _ in model_rows:
        last[k] = dict(exp[i], line_id=i)
    got = {r["category"]: r.asDict() for r in fin.collect()}
    assert_rows_match(got, last, ["line_id", "idx", "mean", "components", "moving_average"])
