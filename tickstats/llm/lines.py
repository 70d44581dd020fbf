"""Dropping lines that several documents share, keeping the first document's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.perfect_hash import PerfectHash
from tickstats.llm.repeats import BLOCK_BYTES, BUCKET_KEYS, text_blocks
from tickstats.llm.textcodes import IS_SPACE, LOWER, span_codes, text_bytes

MIN_CHARS = 10
LAST = np.iinfo(np.int64).max
ENTRY = np.dtype([("high", "<u8"), ("low", "<u8"), ("first", "<i8"), ("count", "<i4")])


class _Lines:
    """The long lines of a block's texts by distinct key."""

    def __init__(self, rows: pa.Table, min_chars: int):
        raw, offsets = text_bytes(rows["text"])
        breaks = np.flatnonzero(raw == 10)
        self.per_text = np.diff(np.searchsorted(breaks, offsets)) + 1
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
        solid = np.flatnonzero(~IS_SPACE[raw])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        line = np.flatnonzero(b > a)
        starts, ends = solid[a[line]], solid[b[line] - 1] + 1
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        long = chars[ends] - chars[starts] >= min_chars
        self.line, starts, ends = line[long], starts[long], ends[long]
        lower = LOWER[raw]
        high, low = (span_codes(lower, starts, ends, k) for k in (0, 1))
        self.text = np.repeat(np.arange(len(rows)), self.per_text)[self.line]
        docs = rows["doc_id"].combine_chunks().cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        self.doc = docs[self.text]
        order = np.lexsort((self.doc, low, high))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        self.key = np.empty(len(order), np.int64)
        self.key[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.keys = np.empty(len(first), ENTRY)
        other = new.copy()
        other[1:] |= np.diff(self.text[order]) != 0
        self.keys["high"], self.keys["low"], self.keys["first"] = high[order[first]], low[order[first]], self.doc[order[first]]
        self.keys["count"] = np.add.reduceat(other.astype(np.int32), first) if len(first) else 0


def _probe(asked: pa.Table) -> pa.Table:
    """Index one bucket's lines and look up every block's lines in the index.

    Answers 1 for a line whose first document lies in the block, 2 for one that
    begins elsewhere, 0 for one that a single document holds.
    """
    blobs = [np.frombuffer(b.as_py(), ENTRY) for b in asked["keys"]]
    every = np.concatenate(blobs)
    order = np.lexsort((every["first"], every["low"], every["high"]))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(every["high"][order]) != 0) | (np.diff(every["low"][order]) != 0)
    distinct = every[order[new]]
    index = PerfectHash(distinct["high"], distinct["low"])
    slot = index(distinct["high"], distinct["low"])
    fingerprint, first, count = np.empty(len(slot), np.uint64), np.empty(len(slot), np.int64), np.empty(len(slot), np.int64)
    fingerprint[slot], first[slot] = distinct["low"], distinct["first"]
    count[slot] = np.add.reduceat(every["count"][order].astype(np.int64), np.flatnonzero(new))
    answers = []
    for lines in blobs:
        at = index(lines["high"], lines["low"])
        shared = (fingerprint[at] == lines["low"]) & (count[at] > 1)
        answers.append(np.where(shared, 1 + (first[at] != lines["first"]), 0).astype(np.uint8).tobytes())
    return pa.table([asked["block"], asked["bucket"], pa.array(answers, pa.binary())], names=["block", "bucket", "codes"])


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, block_bytes: int = BLOCK_BYTES, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Keep a line that several documents hold only in the smallest doc_id.

    Lines are compared without white space at their ends and without the case
    of A to Z; lines of fewer than ``min_chars`` characters stay. Needs an
    integer ``doc_id`` and ``text``. Returns every input row with its other
    columns, ``text`` without the dropped lines, n_lines (before) and
    n_dropped; input columns of those two names are replaced. A null text
    becomes an empty one, a null doc_id sorts last, and rows that repeat a
    doc_id count as one document.

    Distinct lines are indexed by a minimal perfect hash per bucket, over
    arrays of fingerprints, counts and first documents. Blocks of documents
    probe these arrays with each distinct line once, so neither the text of
    lines nor a line's documents are gathered anywhere.
    """
    others = [c for c in docs.columns if c.lower() not in ("doc_id", "text", "n_lines", "n_dropped")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(True).alias("none")])
    packed = docs.select("doc_id", "text", rest.alias("rest"))
    blocks, total = text_blocks(packed, block_bytes)
    buckets = max(1, total // 64 // bucket_keys)

    def ask(rows: pa.Table) -> pa.Table:
        keys = _Lines(rows, min_chars).keys
        bucket = ((keys["high"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        blobs = [keys[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(keys)])]
        return pa.table([pa.array(bucket[cuts], pa.int32()), pa.array([rows["block"][0].as_py()] * len(cuts), pa.int32()), pa.array(blobs, pa.binary())], names=["bucket", "block", "keys"])

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        lines = _Lines(rows, min_chars)
        codes = [r["codes"] for r in sorted(answers.to_pylist(), key=lambda r: r["bucket"])]
        code = np.frombuffer(b"".join(codes), np.uint8)[lines.key]
        gone = np.zeros(int(lines.per_text.sum()), bool)
        gone[lines.line] = (code == 2) | (code == 1) & (lines.doc != lines.keys["first"][lines.key])
        ends = np.cumsum(lines.per_text)
        dropped = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.append(0, ends)])
        texts = []
        for text, n, end, some in zip(rows["text"], lines.per_text, ends, dropped):
            text = text.as_py() or ""
            if some:
                text = "\n".join([x for x, g in zip(text.split("\n"), gone[end - n : end].tolist()) if not g])
            texts.append(text)
        counts = [pa.array(x, pa.int64()) for x in (lines.per_text, dropped)]
        return pa.table([rows["doc_id"], pa.array(texts, pa.string()), rows["rest"], *counts], names=["doc_id", "text", "rest", "n_lines", "n_dropped"])

    asked = blocks.groupBy("block").applyInArrow(ask, "bucket int, block int, keys binary")
    answers = asked.groupBy("bucket").applyInArrow(_probe, "block int, bucket int, codes binary")
    schema = packed.withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_dropped", F.lit(0).cast("long")).schema
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
    kept = {c.lower(): F.col(f"rest.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    return done.select(*[kept[c.lower()].alias(c) for c in docs.columns if c.lower() in kept], "n_lines", "n_dropped")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Lines kept of every document, as a digest, after lines of earlier documents go."""
    kept = drop_shared_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
