"""Near copies against the Jaccard similarity of all pairs."""

from __future__ import annotations

import random

import pytest

from tests.llm.rows import documents, frame
from tests.llm.test_vectors import reach
from tickstats.llm.near_copies import keep_first_copies, near_copies, prefix_depth


def test_prefixes_get_shorter_for_more_recall():
    depths = [prefix_depth(0.8, 20, r) for r in (0.5, 0.9, 0.99, 0.9999, 1)]
    assert depths == sorted(depths, reverse=True) and depths[0] > depths[-1] == 1


@pytest.mark.parametrize("most", [9, 400])
def test_near_copies(spark, most):
    rng = random.Random(4)
    rows = [(i, t) for i, t in documents(8, 30)[:-2]]
    for i in range(100, 160):
        words = (rows[i % 3][1] or "").split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = str(rng.random())
        rows.append((i, " ".join(words)))
    rows += [(200, "two words"), (201, "two\nwords"), (202, "two"), (203, None), (204, "")]

    def shingles(text):
        words = (text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = frame(spark, [*rows, (None, "x"), rows[0]])
    got = near_copies(docs, most=most).collect()
    root = reach(sets, pairs)
    assert len(pairs) > 50 and len(got) == len(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (root[i], sum(i in p for p in pairs)) for i in sets}
    if most == 400:
        kept = keep_first_copies(docs)
        assert kept.columns == docs.columns and sorted({r.doc_id or 0 for r in kept.collect()}) == sorted(i for i in sets if root[i] == i)


def test_no_documents(spark):
    assert near_copies(frame(spark, [])).count() == 0
