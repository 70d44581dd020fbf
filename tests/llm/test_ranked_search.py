"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, frame
from tickstats.llm.ranked_search import Postings, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(rows, queries, k):
    held = [(i, Counter(terms(t))) for i, t in rows]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, -1 if i is None else i))
        want += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(want)


@pytest.mark.parametrize("k, part", [(10, 1 << 20), (3, 400)])
def test_against_all_scores(spark, k, part):
    rng = random.Random(5)
    rows = [*documents(6), *[(200 + i, "Kara, lon; été " * (i % 3 + 1)) for i in range(25)]]
    words = sorted({w for _, t in rows for w in terms(t)})
    queries = [(i, " ".join(rng.choice([w, w.upper()]) for w in rng.sample(words, min(len(words), 8)))) for i in range(12)]
    queries += [(50, None), (51, " ,. "), (52, "unheard"), (53, queries[0][1]), (54, "kara KARA été")]
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id bigint, text string, score int")
    got = rank_documents(frame(spark, rows).repartition(3), asked, k, part).collect()
    assert sorted((r.item_id, r["rank"], -1 if r.doc_id is None else r.doc_id, r.score) for r in got) == plain(rows, queries, k)
    assert rank_documents(frame(spark, []), asked).count() == rank_documents(frame(spark, rows), asked.limit(0)).count() == 0


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(3)
    n, vocabulary = 3000, 400
    held = [np.unique(rng.zipf(1.3, 30) % vocabulary) for _ in range(n)]
    offsets, flat = np.append(0, np.cumsum([len(h) for h in held])), np.concatenate(held)
    weights = rng.integers(0, 50, len(flat)) * (flat + 1)
    postings = Postings(offsets, flat, weights, vocabulary)
    for _ in range(30):
        query = rng.choice(vocabulary, 12, replace=False)
        scores = np.array([weights[a:b][np.isin(flat[a:b], query)].sum() for a, b in zip(offsets, offsets[1:])])
        best = np.lexsort((np.arange(n), -scores))[:10]
        got, found = postings.search(query, 10)
        assert got.tolist() == best.tolist() and found.tolist() == scores[best].tolist()
    assert postings.blocks
