"""Shards against their definition and the smallest capacity by exhaustion."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.rows import documents, frame
from tickstats.llm.sharding import shard_by_bytes, smallest_capacity_cuts


@given(st.lists(st.integers(0, 9), min_size=1, max_size=8), st.integers(1, 4))
def test_cuts_have_the_smallest_capacity(sizes, parts):
    loads = lambda ends: [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
    best = min(max(loads([*c, len(sizes)])) for k in range(parts) for c in combinations(range(1, len(sizes)), k))
    ends = smallest_capacity_cuts(sizes, parts)
    assert len(ends) <= parts and ends[-1] == len(sizes) and max(loads(ends)) == best


def test_shards(spark):
    rows = documents(4, 400)
    docs = frame(spark, rows)
    got = shard_by_bytes(docs, 4).collect()
    assert len(got) == len(rows) and got[0].block == "b"
    slots, texts, loads = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        texts[r.text or ""].add(r.shard)
        loads[r.shard] += r.size
    assert set(slots) == {0, 1, 2, 3} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())
    largest = max(r.size for r in got)
    assert max(loads.values()) <= sum(loads.values()) / 4 + largest


def test_no_documents(spark):
    assert shard_by_bytes(frame(spark, [])).count() == 0
