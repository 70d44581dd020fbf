"""Invented documents with copies, shared passages, nulls, ties and long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, block string, rest int, n_words int, size string, kept string"


def documents(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "é", "tu", "ß") for b in ("ra", "n", "sel", "o.", "P")]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t "]) for _ in range(k))
    shared = [text(45), text(12) + "\n", "A shared line of text\n", text(300)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [text(rng.randrange(60)), rng.choice(shared), text(rng.randrange(40)), rng.choice([*shared, ""])]
        rows.append((i, "".join(parts)))
    rows += [(n + i, rows[3][1]) for i in range(4)] + [(n + 4, rows[5][1].upper()), (n + 5, text(4000))]
    return [*rows, (n + 6, None), (n + 7, ""), (n + 8, " \n\n "), (n + 9, "x" * 1000), (None, rows[7][1]), (2, rows[2][1])]


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows with extra columns named like those that operators make."""
    return spark.createDataFrame([(*r, "b", 1, 2, "s", None) for r in rows], SCHEMA)
