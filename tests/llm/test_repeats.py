"""Repeated passages, strings and lines against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.rows import documents, frame
from tickstats.llm.byte_repeats import remove_repeated_strings, string_dedup
from tickstats.llm.lines import drop_shared_lines
from tickstats.llm.perfect_hash import PerfectHash
from tickstats.llm.repeats import COVERS
from tickstats.llm.word_repeats import remove_repeated_passages

SPACE = " \t\n\x0b\x0c\r"


def covered(sequences: list, length: int) -> list[list[bool]]:
    """Which items lie in a window that starts more than once."""
    count = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    marks = []
    for s in sequences:
        mark = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[tuple(s[i : i + length])] > 1:
                mark[i : i + length] = [True] * length
        marks.append(mark)
    return marks


@pytest.mark.parametrize("period, size", COVERS.items())
def test_covers_hold_every_distance(period, size):
    assert {(a - b) % period for a in size for b in size} == set(range(period))


@pytest.mark.parametrize("window, period, block", [(35, 21, 3000), (35, 21, 1 << 20), (31, 31, 2000)])
def test_passages(spark, window, period, block):
    rows = documents()
    words = [(t or "").encode().split() for _, t in rows]
    want = sorted((i or -1, b" ".join(w for w, m in zip(s, mark) if not m).decode(), len(s), sum(mark)) for (i, _), s, mark in zip(rows, words, covered(words, window)))
    got = remove_repeated_passages(frame(spark, rows), window, period, block, 500).collect()
    assert sorted((r.doc_id or -1, r.text, r.n_words, r.n_removed) for r in got) == want
    assert sum(r[3] for r in want) > 0


@pytest.mark.parametrize("length, period, fine, block", [(400, 273, 31, 5000), (60, 31, 21, 3000), (60, 31, 0, 1 << 20)])
def test_strings(spark, length, period, fine, block):
    rows = documents(2)
    texts = [(t or "").encode() for _, t in rows]
    want = []
    for (i, _), s, mark in zip(rows, texts, covered(texts, length)):
        runs = sum(m and not (k and mark[k - 1]) for k, m in enumerate(mark))
        want.append((i or -1, bytes(b for b, m in zip(s, mark) if not m), len(s), sum(mark), runs))
    got = remove_repeated_strings(frame(spark, rows), length, period, fine, block, 2000).collect()
    assert sorted((r.doc_id or -1, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == sorted(want)
    assert sum(r[3] for r in want) > 0


def test_string_digests(spark, tmp_path):
    shared = "".join(f"{i:03d}," for i in range(100))
    frame(spark, [(1, f"one {shared}"), (2, f"{shared} two"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    done = string_dedup(spark, str(tmp_path))
    assert done.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = [(1, 404, 400, 1, b"one "), (2, 404, 400, 1, b" two"), (3, 0, 0, 0, b"")]
    assert sorted(map(tuple, done.collect())) == [(*r[:4], sha256(r[4]).hexdigest()) for r in want]


@pytest.mark.parametrize("block", [2000, 1 << 20])
def test_lines(spark, block):
    rows = documents(3)
    key = lambda x: "".join(c.lower() if c.isascii() else c for c in x.strip(SPACE))
    last = 1 << 62
    holders = defaultdict(set)
    for i, t in rows:
        for x in (t or "").split("\n"):
            holders[key(x)].add(last if i is None else i)
    want = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (last if i is None else i)]
        want.append((i or -1, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = frame(spark, rows)
    done = drop_shared_lines(docs, 10, block, 100)
    assert done.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id or -1, r.text, r.n_lines, r.n_dropped) for r in done.collect()) == sorted(want)
    assert sum(r[3] for r in want) > 0 and done.filter("block != 'b' or rest != 1 or kept is not null").count() == 0


def test_perfect_hash_numbers_keys_once():
    import numpy as np

    high = np.arange(5000, dtype=np.uint64) // np.uint64(2)  # pairs of keys share the first number
    low = np.arange(5000, dtype=np.uint64)
    assert sorted(PerfectHash(high, low)(high, low)) == list(range(5000))


def test_empty_table(spark):
    docs = frame(spark, [])
    assert remove_repeated_passages(docs).count() == remove_repeated_strings(docs).count() == drop_shared_lines(docs).count() == 0


def test_long_words_and_lines_that_differ_stay(spark):
    # The Thue-Morse sequence and its mirror image: equal to many polynomial hashes.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    words = " ".join(f"w{i}" for i in range(34))
    docs = frame(spark, [(k, f"{words} {w}\n{w}") for k, w in enumerate([one, other])])
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}
    assert sorted(r.n_dropped for r in drop_shared_lines(docs).collect()) == [0, 0]
