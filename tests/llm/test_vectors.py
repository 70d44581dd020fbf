"""Linked vectors against all pairs by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tickstats.llm import vectors
from tickstats.llm.pairs import components, side_by_side
from tickstats.llm.vectors import link_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, chunk string, part string"


def reach(ids, pairs):
    root = {i: i for i in ids}
    while True:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("most", [7, 1000])
def test_links(spark, most):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 20))
    rows = []
    for i in range(220):
        x = centres[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=20) * rng.choice([0.0, 0.2, 0.35])
        rows.append((i, [float(np.float32(v)) for v in x], None if i == 30 else i % 2))
    nan, inf = float("nan"), float("inf")
    odd = [(300, None, 0), (301, [0.0] * 20, 0), (302, [nan] * 20, 0), (303, [inf] * 20, 0), (304, [None] * 20, 0), (305, [], 0), (None, rows[0][1], 0), (306, [1e-30] * 20, 0), (307, [1e30] * 20, 0)]
    unit = {i: np.array(x) / np.linalg.norm(x) for i, x, label in rows if label is not None}
    pairs = [(a, b) for a in unit for b in unit if a < b and (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.93] + [(306, 307)]
    got = link_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA), most=most).collect()
    root = reach([r[0] for r in rows + odd], pairs)
    assert len(pairs) > 200 and len(got) == len(rows + odd)
    for r in got:
        assert r.n_links == sum(r.vec_id in p for p in pairs), r
        assert r.component_id == root[r.vec_id] and r.kept == (r.vec_id == r.component_id)


@pytest.mark.parametrize("size", [1, 3, 8, 9])
def test_links_of_short_vectors(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(15, size))
    x = centres[np.arange(150) % 15] + rng.normal(size=(150, size)) * 0.2
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    rows = [(i, v.tolist(), 0, "x", "y") for i, v in enumerate(x)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA.replace("float", "double"))).collect()
    assert links.sum() > 150 and {r.vec_id: r.n_links for r in got} == dict(enumerate(links.tolist()))


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(2)
    names = rng.permutation(200).tolist()
    pairs = [(names[i], names[i + 1]) for i in range(80)] + [(names[100], names[k]) for k in range(101, 140)] + [(5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    want = reach(range(200), pairs)
    linked = {x for p in pairs if p[0] != p[1] for x in p}
    assert got == {i: want[i] for i in linked}


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_are_sent_once_per_chunk(spark, monkeypatch):
    sent = []

    def counted(dealt, *more):
        sent.append(dealt.count())
        return side_by_side(dealt, *more)

    monkeypatch.setattr(vectors, "side_by_side", counted)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), 0, "x", "y") for i, v in enumerate(rng.normal(size=(300, 64)))]
    table = spark.createDataFrame(rows, SCHEMA)
    assert link_vectors(table).count() == link_vectors(table, most=100).count() == 300
    assert sent == [300, 3 * 300]


@pytest.mark.parametrize("most", [150, 1000])
def test_many_near_copies(spark, monkeypatch, most):
    monkeypatch.setattr(vectors, "STEP_PAIRS", 5000)
    monkeypatch.setattr(vectors, "MOST_LINKS", 3000)
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(3, 16)), [250, 120, 30], axis=0) + rng.normal(size=(400, 16)) * 0.18
    x = x[rng.permutation(400)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.93, 1)
    root = reach(range(400), np.argwhere(linked).tolist())
    got = link_vectors(spark.createDataFrame([(i, v.tolist(), 0, "x", "y") for i, v in enumerate(x)], SCHEMA.replace("float", "double")), most=most).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (int(n), root[i]) for i, n in enumerate(linked.sum(0) + linked.sum(1))}
    assert linked.sum() > 10_000
