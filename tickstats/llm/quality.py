"""Grading documents by ordinal regression on hashed text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.textcodes import BYTE_VALUES, LOWER, NOT_PUNCTUATION, NOT_WORD, Fingerprints, mix, row_slices, text_bytes, word_spans

BUCKETS = 1 << 18
#: Labelled documents that a model is fitted to at most.
TRAINING_ROWS = 20_000
#: Grades given to labelled documents, worst first.
TOXIC, POOR, GOOD = range(3)


def text_features(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and n + 1 offsets.

    Features are the words in lower case, the runs of punctuation, and bands of
    three shares: capitals among bytes, punctuation runs and words that repeat
    the one before among words.
    """
    raw, offsets = text_bytes(column)
    n = len(offsets) - 1
    lower = Fingerprints(BYTE_VALUES[0][LOWER[raw]])
    starts, ends, words = word_spans(raw, offsets, NOT_WORD)
    codes = lower(starts, ends)
    text = np.repeat(np.arange(n), np.diff(words))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    begin, end, runs = word_spans(raw, offsets, NOT_PUNCTUATION)
    total = lambda marks, at: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
    many = np.maximum(np.diff(words), 1)
    shares = [total((raw > 64) & (raw < 91), offsets) / np.maximum(np.diff(offsets), 1), np.diff(runs) / many, total(again, words) / many]
    bands = [mix(np.floor(np.log2(x + 1 / 256)).astype(np.int64).astype(np.uint64) + np.uint64(1000 * k + 500)) for k, x in enumerate(shares)]
    every = np.concatenate([codes, lower(begin, end) ^ np.uint64(1), *bands])
    text = np.concatenate([text, np.repeat(np.arange(n), np.diff(runs)), *[np.arange(n)] * 3])
    found = np.unique(text * BUCKETS + (every % np.uint64(BUCKETS)).astype(np.int64))
    return (found % BUCKETS).astype(np.int32), np.searchsorted(found, np.arange(n + 1) * BUCKETS)


@dataclass
class GradeModel:
    """Cumulative-link model: P(grade > k) = sigmoid(score - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above each threshold."""
        sums = np.concatenate([[0], np.cumsum(self.weights[features], dtype=np.float64)])
        score = np.diff(sums[offsets])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_grades(features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, top: int, least: int = 8, steps: int = 400, rate: float = 0.1, shrink: float = 3e-4) -> GradeModel:
    """Fit shared weights and ordered thresholds for grades 0 to ``top`` by Adam.

    Features of fewer than ``least`` texts get no weight, and a penalty of
    ``shrink`` on each weight's size leaves weak ones at zero. Without any
    text there is no ground to mark one down: all get the best grade.
    """
    if not len(grades):
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(top, -np.inf))
    known = np.bincount(features, minlength=BUCKETS) >= least
    use = known[features]
    text = np.repeat(np.arange(len(grades)), np.diff(offsets))[use]
    number = np.cumsum(known) - 1
    column, n = number[features[use]], int(known.sum())
    params = np.concatenate([np.zeros(n), [-1.0], np.full(top - 1, 0.5)])  # weights, first threshold, root of each gap
    first, second = np.zeros_like(params), np.zeros_like(params)
    above = grades[:, None] > np.arange(top)
    for step in range(1, steps + 1):
        gaps = params[n + 1 :]
        cuts = params[n] + np.concatenate([[0.0], np.cumsum(gaps**2)])
        score = np.bincount(text, params[column], minlength=len(grades))
        tail = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        # Likelihood of a grade is the difference of two neighbouring tails.
        edges = np.concatenate([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))], axis=1)
        row = np.arange(len(grades))
        chance = np.maximum(edges[row, grades] - edges[row, grades + 1], 1e-9)
        slope = edges * (1 - edges)
        by_score = -(slope[row, grades] - slope[row, grades + 1]) / chance
        by_cut = np.zeros((len(grades), top + 2))
        by_cut[row, grades] = slope[row, grades] / chance
        by_cut[row, grades + 1] -= slope[row, grades + 1] / chance
        by_cut = by_cut[:, 1:-1].mean(0)
        gradient = np.concatenate([np.bincount(column, by_score[text], minlength=n) / len(grades) , [by_cut.sum()], 2 * gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        params -= pace * first / (1 - 0.9**step)
        params[:n] = np.sign(params[:n]) * np.maximum(np.abs(params[:n]) - pace[:n] * shrink, 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = params[:n]
    return GradeModel(weights, params[n] + np.concatenate([[0.0], np.cumsum(params[n + 1 :] ** 2)]))


def train_grades(docs: DataFrame, graded: DataFrame, top: int, rows: int = TRAINING_ROWS) -> GradeModel:
    """Fit a model to at most ``rows`` rows of ``graded`` (doc_id, grade from 0 to ``top``).

    The rows are chosen by a hash of doc_id, the same ones each time. Rows with
    a null or without a document are left out.
    """
    some = graded.select("doc_id", "grade").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                found, offsets = text_features(part["text"])
                blobs = [found[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([part["grade"], pa.array(blobs, pa.binary())], names=["grade", "features"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", F.col("grade").cast("int").alias("grade"))
    table = labelled.mapInArrow(features, "grade int, features binary").toArrow()
    blobs = table["features"].to_pylist()
    offsets = np.cumsum([0, *(len(b) // 4 for b in blobs)])
    return fit_grades(np.frombuffer(b"".join(blobs), np.int32), offsets, table["grade"].to_numpy().astype(np.int64), top)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade and top_probability, the chance of the best grade.

    Needs ``text``; keeps all other columns, and replaces input columns of the
    two new names. A null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("expected_grade", "top_probability")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                tails = shared.value.tails(*text_features(part["text"]))
                yield pa.record_batch([*part.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])], names=[*part.schema.names, "expected_grade", "top_probability"])

    schema = docs.withColumn("expected_grade", F.lit(0.0)).withColumn("top_probability", F.lit(0.0)).schema
    return docs.mapInArrow(grade, schema)


def quality_grades(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: toxic ones are worst, then those of poor quality."""
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, F.when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD))
    return labels.select("doc_id", grade.alias("grade"))


def select_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that are more likely good than toxic or poor, with their grades.

    Without labelled documents all are kept, with the best grade.
    """
    model = train_grades(docs, quality_grades(labels), GOOD)
    return grade_documents(docs, model).filter(F.col("top_probability") >= least)


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """The documents worth training on, with expected grade and probability of the best grade."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return select_good(docs.select("doc_id", "text"), labels).drop("text")
