"""Personal data against Python's own patterns; every name, number and address here is made up."""

from __future__ import annotations

import random
import re

from tests.llm.rows import documents, frame
from tickstats.llm.personal_data import KINDS, find_personal_data, label_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def base(text: str | None) -> list[tuple[int, int, int]]:
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((k, m.start(), m.end()))
    return found


def card(rng: random.Random) -> str:
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def rows_with_data() -> list[tuple[int, str]]:
    rng = random.Random(2)
    n = lambda a, b: str(rng.randint(a, b))
    rows = []
    for i in range(400):
        data = [f"ann.{i}@mail{i % 5}.example.com", ".".join(n(1, 254) for _ in range(4)), card(rng), f"+1 ({n(201, 899)}) 555-{n(1000, 9999)}", "order " + n(10**11, 10**12), n(10**15, 10**16)]
        rows.append((1000 + i, f"words é around {rng.choice(data)} and {rng.choice(data)}, more 🙂 words"))
    return rows


def test_patterns_and_additions(spark):
    rows = [*documents(7), *rows_with_data()]
    long = [(3000, "1" * 70_000), (3001, "a" * 70_000 + "@b.c"), (3002, "1 " * 30_000), (3003, "a@b" + ".c" * 20_000), (3004, "1." * 30_000), (3005, "+1" + "(" * 50_000),
            (3006, " ".join(f"x{k}@y.zz 10.0.0.{k % 300}" for k in range(3000))), (3007, "a@b.c_d@e.f x@y.z+@q.r 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 +1 2 +49 (30) 1234-56. +1")]
    tricky = [(4000, "call +1 (826) 555-4081 190.137.223.204 now"), (4001, "7536784127813050 4111111111111111 here"), (4002, "write to ann (at) example (dot) com soon"), (4003, "look at this dot product")]
    rows += [*long, *tricky]
    got = find_personal_data(frame(spark, rows)).collect()
    key = lambda i: -1 if i is None else i
    assert sorted((key(r.doc_id), [tuple(s) for s in r.base]) for r in got) == sorted((key(i), base(t)) for i, t in rows)
    texts = dict(rows)
    added = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.added] for r in got}
    assert added[4000] == [("phone", "+1 (826) 555-4081")]
    assert added[4001] == [("card", "4111111111111111")]
    assert added[4002] == [("email", "ann (at) example (dot) com")]
    assert not added[4003] and not any(added[i] for i, _ in documents(7))
    wrong = [x for i in range(1000, 1400) for kind, x in added[i] if kind == "card" and not luhn(x) or kind == "phone" and x[0] != "+"]
    assert not wrong
    assert find_personal_data(frame(spark, [])).count() == 0


def test_label_model_finds_reliable_labelers():
    rng = random.Random(4)
    right = (0.95, 0.9, 0.8, 0.6)
    counts: dict[tuple[int, ...], int] = {}
    truth: dict[tuple[int, ...], int] = {}
    for _ in range(20_000):
        real = rng.random() < 0.3
        votes = tuple(2 if k == 2 and rng.random() < 0.5 else int(real == (rng.random() < p)) for k, p in enumerate(right))
        counts[votes] = counts.get(votes, 0) + 1
        truth[votes] = truth.get(votes, 0) + real
    likely = label_model(counts)
    error = sum(abs(likely[v] * n - truth[v]) for v, n in counts.items()) / 20_000
    assert error < 0.05
