"""Finding credentials in text, by patterns and by a trained network."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.secret_model import AFTER, ALPHABETS, BEFORE, SecretModel, candidate_windows, fit_secrets, made_up_secrets
from tickstats.llm.textcodes import row_slices, text_bytes, word_spans

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Texts that may hold either; only these are searched by the patterns above.
MAYBE = r"""AKIA|(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
KINDS = ("assign", "access", "hex", "learned")
NOT_HEX = np.array([chr(b) not in "0123456789abcdef" for b in range(256)])
NOT_TOKEN = np.array([b > 127 or not (chr(b).isalnum() or chr(b) in "+/_=-") for b in range(256)])
#: Documents whose strings are labelled for training, and labelled findings of
#: each kind that the network is trained on, at most.
TRAINING_DOCUMENTS = 20_000
TRAINING_ROWS = 8000
LEAST_TOKEN = 12
SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"


class _Texts:
    """Pattern findings and candidates for the network in some texts."""

    def __init__(self, column: pa.Array):
        raw, offsets = text_bytes(column)
        self.raw, self.offsets = raw, offsets
        self.chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        first = self.chars[offsets]
        self.found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
        values = []
        for k in np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, MAYBE), False).to_numpy(zero_copy_only=False)):
            text = column[int(k)].as_py()
            assigned = [m for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
            self.found[k] += [(m.start(), 0, m.end()) for m in assigned]
            values += [first[k] + m.start(1) for m in assigned]
            self.found[k] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
        for k, a, b in zip(*self._runs(NOT_HEX, 16)):
            self.found[k].append((*self._place(k, a), 2, *self._place(k, b)))
        self.text, starts, ends = self._runs(NOT_TOKEN, LEAST_TOKEN)
        # A name that announces a value counts as text before it, not as part of the string.
        values = np.searchsorted(self.chars, np.array(values, np.int64) + 1) - 1
        run = np.searchsorted(ends, values, "right")
        inside = np.append(starts, len(raw))[run] <= values
        starts[run[inside]] = values[inside]
        self.windows, self.owner = candidate_windows(raw, offsets[self.text], offsets[self.text + 1], starts, ends)
        starts, ends = self.chars[starts], self.chars[ends]
        self.places = np.stack([starts, ends], 1) - first[self.text, None]
        self.known = np.zeros(len(starts), bool)
        for k, found in enumerate(self.found):
            for a, _, b in found:
                self.known[np.searchsorted(ends, first[k] + a, "right") : np.searchsorted(starts, first[k] + b)] = True

    def _runs(self, between: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, _ = word_spans(self.raw, self.offsets, between)
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        return np.searchsorted(self.offsets, starts, "right") - 1, starts, ends

    def _place(self, text: int, at: int) -> tuple[int]:
        return (int(self.chars[at] - self.chars[self.offsets[text]]),)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Strings of ``LEAST_TOKEN`` or more characters and what surrounds them, in windows: label 1 if a pattern finds them, else 0."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                texts = _Texts(part["text"])
                if len(texts.known):
                    yield pa.record_batch([pa.array(texts.known[texts.owner].astype(np.int32)), pa.array([w.tobytes() for w in texts.windows], pa.binary())], names=["label", "window"])

    return docs.select("text").mapInArrow(label, "label int, window binary")


def training_documents(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``documents`` documents, chosen by a hash of ``doc_id``; the same ones each time."""
    some = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    return docs.join(F.broadcast(some.distinct()), "doc_id", "left_semi")


def train_secrets(findings: DataFrame, rows: int = TRAINING_ROWS) -> SecretModel:
    """Fit the network to at most ``rows`` distinct findings of each label, chosen by hash.

    What patterns find is mostly hexadecimal. So that the network knows other
    secrets as well, random strings of several alphabets take the place of
    candidates in the same texts, and as many of them are learned as there are
    other strings. Without any finding by a pattern it learns nothing.
    """
    one = findings.dropna().distinct()
    secret, other = (np.frombuffer(b"".join(one.filter(F.col("label") == k).orderBy(F.xxhash64("window"), "window").limit(rows).toArrow()["window"].to_pylist()), np.uint8).reshape(-1, BEFORE + AFTER) for k in (1, 0))
    rng = np.random.default_rng(3)
    made, kinds = made_up_secrets(np.concatenate([secret, other]) if len(secret) else other[:0], rng)
    windows = np.concatenate([secret, made, other])
    labels = np.repeat([1, 1, 0], [len(secret), len(made), len(other)])
    kinds = np.concatenate([np.full(len(secret), len(ALPHABETS)), kinds, np.zeros(len(other), int)])
    mixed = rng.permutation(len(windows))
    return fit_secrets(windows[mixed], labels[mixed], kinds[mixed])


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Every secret of each text, in column ``secrets``: kind (of ``KINDS``), start and end.

    Places count characters, the end excluded, and are sorted by start, then
    kind. Patterns find assignments, access keys and long hexadecimal strings;
    the network judges every other string of ``LEAST_TOKEN`` or more characters and
    adds those of which any part looks like a secret. Needs ``doc_id`` and ``text`` and returns one row per input row
    with doc_id and secrets; a null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in row_slices(batch):
                texts = _Texts(part["text"])
                new = ~texts.known[texts.owner]
                likely = shared.value.suspects(texts.windows[new])
                for k in np.unique(texts.owner[new][likely]):
                    a, b = texts.places[k].tolist()
                    texts.found[texts.text[k]].append((a, 3, b))
                spans = [[{"kind": k, "start": a, "end": b} for a, k, b in sorted(f)] for f in texts.found]
                yield pa.record_batch([part["doc_id"], pa.array(spans, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets {SPANS}")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' findings and all places."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_secrets(docs, train_secrets(labelled_findings(training_documents(docs))))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
