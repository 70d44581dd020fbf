"""The grade model on held-out rows and odd input."""

from __future__ import annotations

import random

from tests.llm.rows import documents, frame
from tickstats.llm.quality import GOOD, grade_documents, quality_grades, select_good, train_grades


def invented(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts of three grades: with insults, with symbols or repeats, and plain."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 6))) for _ in range(500)]
    rows = []
    for i in range(n):
        text, grade = [rng.choice(words) for _ in range(rng.randrange(5, 120))], rng.randrange(3)
        if grade == 0:
            text[rng.randrange(len(text))] = rng.choice(["dolt", "twit", "oaf"])
        elif grade == 1:
            text = [w + "###" for w in text] if i % 2 else text[:1] * len(text)
        rows.append((i, " ".join(text), grade))
    return rows


def test_held_out_grades(spark):
    random.seed(0)
    rows = spark.createDataFrame(invented(1500, 1), "doc_id bigint, text string, grade int")
    model = train_grades(rows, rows.filter("doc_id < 1000").select("doc_id", "grade"), GOOD, 900)
    assert model.thresholds[0] < model.thresholds[1]
    held = grade_documents(rows.filter("doc_id >= 1000"), model).collect()
    right = [(r.top_probability >= 0.5) == (r.grade == GOOD) for r in held]
    assert sum(right) / len(right) > 0.95
    mean = [sum(r.expected_grade for r in held if r.grade == g) / sum(r.grade == g for r in held) for g in range(3)]
    assert mean[0] + 0.5 < mean[1] < mean[2] - 0.5


def test_odd_rows(spark):
    docs = frame(spark, documents(7))
    labels = spark.createDataFrame([(i, None if i == 5 else i % 2, None if i == 6 else int(i % 7 == 0)) for i in range(40)] + [(None, 1, 0), (999, 1, 0)], "doc_id bigint, quality int, toxic int")
    grades = {r.doc_id: r.grade for r in quality_grades(labels).collect()}
    assert (grades[0], grades[2], grades[3], grades[5], grades[6]) == (0, 1, 2, None, None)
    model = train_grades(docs, quality_grades(labels), GOOD)
    graded = grade_documents(docs, model)
    assert graded.count() == docs.count() and graded.columns == [*docs.columns, "expected_grade", "top_probability"]
    kept = select_good(docs, labels.limit(0)).collect()
    assert len(kept) == docs.count() and all(r.top_probability > 0.99 and r.expected_grade > 1.99 for r in kept)
    assert grade_documents(docs.limit(0), model).count() == 0
