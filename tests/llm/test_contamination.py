"""Benchmark passages in documents against an alignment by brute force."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.rows import documents, frame
from tickstats.llm.contamination import CHANGED, LEAST_WORDS, MASKS, WINDOW, Benchmark, benchmark_overlaps, drop_contaminated


def test_masks_fit_between_any_changed_words():
    for changed in combinations(range(WINDOW), CHANGED):
        assert any(not {at + m for m in mask} & set(changed) for mask in MASKS for at in range(WINDOW - mask[-1]))


def overlap(text: str | None, item: str | None) -> bool:
    a, b = (re.findall(r"\w+", (t or "").lower()) for t in (text, item))
    if len(b) < WINDOW:
        return len(b) >= LEAST_WORDS and any(a[i : i + len(b)] == b for i in range(len(a)))
    windows = ((i, j) for i in range(len(a) - WINDOW + 1) for j in range(len(b) - WINDOW + 1))
    return any(sum(x == y for x, y in zip(a[i : i + WINDOW], b[j : j + WINDOW])) >= WINDOW - CHANGED for i, j in windows)


@pytest.mark.parametrize("part", [200, 1 << 20])
def test_overlaps(spark, part):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(rng.choice([10, 13, 20, 30])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, items[3][1] + "!"), (None, " ".join(word() for _ in range(20)))]
    rows = documents(6, 8)
    for i in range(60):
        words = rng.choice(items[:12])[1].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = word()
        rows.append((100 + i, " ".join([word() for _ in range(9)] + words[rng.randrange(3) :] + ["End."]).title()))
    docs, benchmark = frame(spark, rows), spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark, part).collect()}
    want = {(i, k) for i, t in rows for k, b in items if overlap(t, b)}
    assert got == want and 10 < len(want)
    dirty = {i for i, _ in want}
    kept = drop_contaminated(docs, benchmark, part)
    assert kept.columns == docs.columns and sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(i) for i, _ in rows if i not in dirty)


def test_every_passage_of_every_item(spark):
    long, short = [f"w{i}" for i in range(40)], [f"s{i}" for i in range(8)]
    gap = [f"x{i}" for i in range(20)]
    items = [(1, " ".join(long)), (2, " ".join(long).upper() + "!"), (2, " ".join(long)), (3, " ".join(short)), (4, " ".join(short[:7]))]
    text = long + gap + long[:15] + gap + short + gap + short[:7]
    docs = frame(spark, [(1, " ".join(text)), (2, " ".join(short[:7] + gap))])
    got = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    whole, part = (0, 40, 40), (60, 17, 15)
    assert sorted(map(tuple, got)) == [(1, 1, *whole), (1, 1, *part), (1, 2, *whole), (1, 2, *part), (1, 3, 95, 8, 8)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = frame(spark, documents(6, 8))
    assert benchmark_overlaps(docs, none).count() == 0 and drop_contaminated(docs, none).count() == docs.count()
    assert benchmark_overlaps(docs.limit(0), spark.createDataFrame([(1, "a b " * 9)], none.schema)).count() == 0


def test_texts_that_repeat_themselves():
    items = pa.table({"item_id": [1, 2, 3], "text": ["la " * 300, "do re mi " * 50, "la " * 10]})
    texts = ["la " * 1_000_000, "x " + "re mi do " * 200_000 + "x y " + "la " * 12, "la " * 9]
    begun = time.monotonic()
    got = sorted(Benchmark(items).overlaps(pa.array(texts)))
    assert time.monotonic() - begun < 30
    # Two changed words before the twelve equal ones still make a window of 13.
    assert got == [(0, 0, 0, 1_000_000, 1_000_000), (0, 2, 0, 1_000_000, 1_000_000), (1, 0, 600_001, 14, 12), (1, 1, 0, 600_003, 600_000), (1, 2, 600_003, 12, 12)]


def test_passages_by_brute_force():
    rng = random.Random(9)
    for _ in range(60):
        word = lambda: rng.choice("abc")
        items = [[word() for _ in range(rng.choice([8, 11, 13, 16, 30]))] for _ in range(3)]
        texts = [[word() for _ in range(rng.randrange(70))] + items[0][:20] for _ in range(4)]
        want = []
        for t, text in enumerate(texts):
            for k, item in enumerate(items):
                width, starts, equal = min(WINDOW, len(item)), set(), set()
                for i in range(len(text) - width + 1):
                    for j in range(len(item) - width + 1):
                        same = {i + n for n in range(width) if text[i + n] == item[j + n]}
                        if len(same) >= (WINDOW - CHANGED if width == WINDOW else width):
                            starts.add(i)
                            equal |= same
                runs = []
                for i in sorted(starts):
                    if runs and i < runs[-1][1]:
                        runs[-1][1] = i + width
                    else:
                        runs.append([i, i + width])
                want += [(t, k, a, b - a, len(equal & set(range(a, b)))) for a, b in runs]
        table = pa.table({"item_id": range(3), "text": [" ".join(i) for i in items]})
        assert sorted(Benchmark(table).overlaps(pa.array([" ".join(t) for t in texts]))) == sorted(want)
