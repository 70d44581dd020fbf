"""Finding windows of a fixed length that start more than once in a corpus.

Texts are dealt to blocks of a few megabytes, copies of a text to as few as
hold them. Each block asks, in two or three rounds, which fingerprints also
occur in other blocks; fingerprints are sorted in buckets, one bucket per task,
and one bit per fingerprint goes back.

1. *Cover sample.* Only positions in a difference cover modulo ``period`` are
   fingerprinted, over ``length - period + 1`` symbols. Two equal windows share
   an aligned cover position, so a window without a repeated sample is unique.
2. *Finer cover* (long windows only). The same with a smaller period and longer
   strings, only near samples that repeat; this rules out short passages.
3. *Extension.* Every window still open is compared as a whole.

A block sends each distinct fingerprint once, so a passage that a third of all
texts hold is one entry per block, and no pairs of texts are ever formed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.textcodes import Fingerprints
from tickstats.operators.sizing import broadcast_if_small

#: Perfect difference sets: every distance modulo the period occurs among them.
COVERS = {
    21: [3, 6, 7, 12, 14],
    31: [0, 1, 3, 8, 12, 18],
    273: [1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256],
}
BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 1 << 20
#: Rows of two longs that are sent to every executor at most.
BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Windows:
    """Window length, the cover's period, a finer period for long windows, and bytes of a whole window's key."""

    length: int
    period: int
    fine: int = 0
    key_bytes: int = 12


@dataclass
class Symbols:
    """Symbols of a block's texts in two codings, and n + 1 text offsets."""

    codes: Callable[[int], np.ndarray]
    offsets: np.ndarray


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows dealt to blocks, in a new column ``block``, and the bytes of all texts.

    Copies of a text share a block, so that it sends their fingerprints once;
    copies that fill more than one block are spread over as many as they fill.
    """
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    rows = docs.withColumn("copies", F.xxhash64("text"))
    total = docs.agg(F.sum(weight)).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    large = rows.groupBy("copies").agg(F.ceil(F.sum(weight) / block_bytes).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    block = F.pmod(F.xxhash64("copies", part), F.lit(n)).cast("int")
    return rows.join(broadcast_if_small(large, BROADCAST_ROWS), "copies", "left").select(*docs.columns, block.alias("block")).repartition("block"), total


def _near(marks: np.ndarray, n: int, before: int, after: int) -> np.ndarray:
    """Positions from ``before`` below to ``after`` above any mark."""
    steps = np.bincount(np.maximum(marks - before, 0), minlength=n + 1) - np.bincount(np.minimum(marks + after + 1, n), minlength=n + 1)
    return np.cumsum(steps[:-1]) > 0


SAMPLE_BYTES = 6


def _key_bytes(high: np.ndarray, low: np.ndarray | None, width: int) -> np.ndarray:
    keys = np.empty((len(high), width), np.uint8)
    keys[:, :8] = high.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
    if low is not None:
        keys[:, 8:] = low.astype(">u4").view(np.uint8).reshape(-1, 4)[:, : width - 8]
    return keys


def _order(high: np.ndarray, low: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys, and in that order where a new key begins."""
    order = np.argsort(high) if low is None else np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(high[order]) != 0
    if low is not None:
        new[1:] |= np.diff(low[order]) != 0
    return order, new


class _Question:
    """Distinct keys of some windows in bucket order; of a sample, only the first bytes count."""

    def __init__(self, prints: list[Fingerprints], start: np.ndarray, length: int, width: int = SAMPLE_BYTES):
        self.start, self.width, low = start, width, None
        high = prints[0](start, start + length)
        if width < 8:
            high &= ~np.uint64((1 << 8 * (8 - width)) - 1)
        elif width > 8:
            low = prints[1](start, start + length) >> np.uint64(8 * (16 - width)) << np.uint64(8 * (12 - width))
        order, new = _order(high, low)
        self.group = np.empty(len(high), np.int64)
        self.group[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.high, self.low = high[order[first]], None if low is None else low[order[first]]
        self.many = np.diff(np.append(first, len(high))) > 1

    def rows(self, kind: int, block: int, buckets: int) -> list[tuple[int, int, int, bytes]]:
        keys = _key_bytes(self.high, self.low, self.width)
        bucket = ((self.high >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        return [(kind * buckets + int(bucket[a]), self.width, block, keys[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(keys)])]

    def repeated(self, answers: list[tuple[int, int, bytes]]) -> np.ndarray:
        """Starts of the windows that occur more than once."""
        if not len(self.start):
            return self.start
        far = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for _, n, bits in sorted(answers)])
        return self.start[(far.astype(bool) | self.many)[self.group]]


ASK = "bucket int, width int, block int, keys binary"
ANSWER = "block int, bucket int, n int, bits binary"


def _answer(asked: pa.Table) -> pa.Table:
    """For each block's keys of one bucket: which of them other blocks have as well."""
    width = asked["width"][0].as_py()
    blobs = [b.as_py() for b in asked["keys"]]
    counts = np.array([len(b) // width for b in blobs])
    keys = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
    high = np.zeros((len(keys), 8), np.uint8)
    high[:, :width] = keys[:, :8]
    low = None
    if width > 8:
        low = np.zeros((len(keys), 4), np.uint8)
        low[:, : width - 8] = keys[:, 8:]
        low = low.view(">u4").ravel().astype(np.uint32)
    order, new = _order(high.view(">u8").ravel().astype(np.uint64), low)
    found = np.empty(len(keys), bool)
    found[order] = ~new | ~np.append(new[1:], True)
    bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
    return pa.table([asked["block"], asked["bucket"], pa.array(counts, pa.int32()), pa.array(bits, pa.binary())], names=["block", "bucket", "n", "bits"])


class _Search:
    """One block's search, replayed from the answers that are in."""

    def __init__(self, symbols: Symbols, windows: Windows):
        self.w, self.offsets = windows, symbols.offsets
        self.n = int(symbols.offsets[-1])
        sizes = np.diff(symbols.offsets)
        self.begin, self.end = np.repeat(symbols.offsets[:-1], sizes), np.repeat(symbols.offsets[1:], sizes)
        self.codes, self.prints = symbols.codes, [Fingerprints(symbols.codes(0), 0)]

    def cover(self, period: int, within: np.ndarray, length: int) -> np.ndarray:
        chosen = np.zeros(period, bool)
        chosen[COVERS[period]] = True
        at = within[chosen[(within - self.begin[within]) % period]]
        return at[at + length <= self.end[at]]

    def run(self, answers: dict[int, list[tuple[int, int, bytes]]], rounds: int) -> _Question | np.ndarray:
        """The question of a round, or after the last the repeated window starts."""
        size, known = self.w.length, np.arange(self.n)
        open_ = known + size <= self.end
        covers = [p for p in (self.w.period, self.w.fine) if p]
        for k, period in enumerate(covers):
            near = known if k == 0 else np.flatnonzero(_near(np.flatnonzero(open_), self.n, 0, period - 1))
            sample = _Question(self.prints, self.cover(period, near, size - period + 1), size - period + 1)
            if rounds == k:
                return sample
            open_ &= _near(sample.repeated(answers.get(k, [])), self.n, period - 1, 0)
        if self.w.key_bytes > 8:
            self.prints.append(Fingerprints(self.codes(1), 1))
        whole = _Question(self.prints, np.flatnonzero(open_), size, self.w.key_bytes)
        return whole if rounds == len(covers) else whole.repeated(answers.get(len(covers), []))

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Symbols inside a repeated window."""
        return _near(starts, self.n, 0, self.w.length - 1)


def remove_repeats(docs: DataFrame, windows: Windows, symbols: Callable[[pa.Table], Symbols], finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str, symbols_per_byte: float, block_bytes: int = BLOCK_BYTES, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Apply ``finish(block rows, covered symbols, text offsets)`` to every block.

    ``symbols`` reads a block's texts; ``symbols_per_byte`` sizes the buckets.
    """
    blocks, total = text_blocks(docs.select("doc_id", "text"), block_bytes)
    density = len(COVERS[windows.period]) / windows.period
    buckets = max(1, int(total * symbols_per_byte * density / bucket_keys))
    questions = 2 + bool(windows.fine)

    def sort_out(answers: pa.Table | None) -> dict[int, list[tuple[int, int, bytes]]]:
        known: dict[int, list[tuple[int, int, bytes]]] = {}
        for r in answers.to_pylist() if answers is not None else ():
            known.setdefault(r["bucket"] // buckets, []).append((r["bucket"], r["n"], r["bits"]))
        return known

    def ask(rows: pa.Table, answers: pa.Table | None, k: int) -> pa.Table:
        question = _Search(symbols(rows), windows).run(sort_out(answers), k)
        out = question.rows(k, rows["block"][0].as_py(), buckets)
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.binary()))], names=["bucket", "width", "block", "keys"])

    def first(rows: pa.Table) -> pa.Table:
        return ask(rows, None, 0)

    def later(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda rows, answers: ask(rows, answers, k)

    def end(rows: pa.Table, answers: pa.Table) -> pa.Table:
        search = _Search(symbols(rows), windows)
        return finish(rows, search.covered(search.run(sort_out(answers), questions)), search.offsets)

    asked = blocks.groupBy("block").applyInArrow(first, ASK)
    answers = asked.groupBy("bucket").applyInArrow(_answer, ANSWER)
    for k in range(1, questions):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(later(k), ASK)
        answers = answers.unionByName(asked.groupBy("bucket").applyInArrow(_answer, ANSWER))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(end, schema)
