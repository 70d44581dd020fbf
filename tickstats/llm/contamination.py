"""Finding benchmark passages in documents, a few changed words notwithstanding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.textcodes import LOWER, NOT_WORD, mix, row_slices, span_codes, text_bytes, word_spans

#: An overlap has this many words in a row of which at most CHANGED differ.
WINDOW = 13
CHANGED = 2
#: Shorter items, down to this many words, match as a whole and without a change.
LEAST_WORDS = 8
#: Word positions that a seed compares. One of the two masks fits somewhere
#: between any two changed words of a window.
MASKS = ((0, 1, 3, 4, 5, 7), (0, 1, 3, 6, 8, 9))
#: Words around a seed that any window with that seed can hold, counted from its first word.
AROUND = range(1 + min(mask[-1] for mask in MASKS) - WINDOW, WINDOW)
#: Text of benchmark items that is sent to the executors at once.
PART_BYTES = 16 << 20


def _words(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words in lower case, without punctuation, and n + 1 word offsets."""
    raw, offsets = text_bytes(column)
    starts, ends, words = word_spans(raw, offsets, NOT_WORD)
    return span_codes(LOWER[raw], starts, ends), words


def _combined(codes: list[np.ndarray], salt: int) -> np.ndarray:
    """One hash of the codes that stand at the same place of each list."""
    total = np.full(len(codes[0]), salt + 1, np.uint64)
    for k, one in enumerate(codes):
        total += one * np.uint64(2 * (k * 0x9E3779B97F4A7C15 % (1 << 62)) + 1)
    return mix(total)


def _seeds(codes: np.ndarray, mask: tuple[int, ...], salt: int) -> np.ndarray:
    """The seed that begins at each word, from the masked positions only."""
    n = max(0, len(codes) - mask[-1])
    return _combined([codes[at : at + n] for at in mask], salt)


def _near(codes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, outside: int) -> list[np.ndarray]:
    """The words around each place, one array per step of ``AROUND``; ``outside`` beyond ``low`` to ``high``."""
    steps = [at + step for step in AROUND]
    return [np.where((to >= low) & (to < high), codes[np.clip(to, 0, len(codes) - 1)], np.uint64(outside)) for to in steps]


class Benchmark:
    """Words and seeds of benchmark items; items of the same words are searched for once."""

    def __init__(self, items: pa.Table):
        self.codes, offsets = _words(items["text"])
        same: dict[bytes, dict[object, int]] = {}
        for k, (a, b, name) in enumerate(zip(offsets[:-1], offsets[1:], items["item_id"].to_pylist())):
            if b - a >= LEAST_WORDS:
                same.setdefault(self.codes[a:b].tobytes(), {}).setdefault(name, k)
        self.ids = items["item_id"].combine_chunks()
        #: Rows of ``ids`` that have the words of each item searched for.
        self.named = [list(rows.values()) for rows in same.values()]
        kept = np.array([rows[0] for rows in self.named], np.int64)
        self.begin, self.end = offsets[kept], offsets[kept + 1]
        size = self.end - self.begin
        item = np.repeat(np.arange(len(kept)), size)
        place = np.arange(len(item)) - np.repeat(np.cumsum(size) - size, size)
        self.tables = []
        for salt, mask in enumerate(MASKS):
            inside = place + mask[-1] < size[item]
            owner, at = item[inside], self.begin[item[inside]] + place[inside]
            seeds = _seeds(self.codes, mask, salt)[at]
            around = _combined(_near(self.codes, at, self.begin[owner], self.end[owner], 0), 0) if len(at) else seeds
            # Places of an item with the same words around them match the same words.
            order = np.lexsort((around, owner, seeds))
            order = order[_changes(seeds[order], owner[order], around[order])]
            maybe = np.zeros(1 << 22, bool)
            maybe[seeds >> np.uint64(42)] = True
            self.tables.append((seeds[order], owner[order], at[order], maybe))

    def _matches(self, codes: np.ndarray, words: np.ndarray, salt: int) -> tuple[np.ndarray, ...]:
        """Windows that match around the seeds of one mask: item, place, and two sets of bits.

        The bits stand for the steps of ``AROUND`` where a window begins and
        where a word of one is equal. Places with the same words around them are
        compared once, so a text that repeats itself costs no more than its
        different parts.
        """
        (seeds, owner, begins, maybe), mask = self.tables[salt], MASKS[salt]
        own = _seeds(codes, mask, salt)
        at = np.flatnonzero(maybe[own >> np.uint64(42)])
        at = at[np.searchsorted(seeds, own[at], "right") > np.searchsorted(seeds, own[at])]
        text = np.searchsorted(words, at, "right") - 1
        inside = at + mask[-1] < words[text + 1]
        at, low, high = at[inside], words[text[inside]], words[text[inside] + 1]
        if not len(at):
            return (np.zeros(0, np.int64),) * 4
        _, one, like = np.unique(_combined(_near(codes, at, low, high, 0), 0), return_index=True, return_inverse=True)
        a, b = (np.searchsorted(seeds, own[at[one]], side) for side in ("left", "right"))
        place = np.repeat(np.arange(len(one)), b - a)
        entry = np.arange(len(place)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[place]
        item, there, here = owner[entry], begins[entry], one[place]
        first, last = self.begin[item], self.end[item]
        same = np.stack([x == y for x, y in zip(_near(codes, at[here], low[here], high[here], 0), _near(self.codes, there, first, last, 1))])
        equal = np.concatenate([np.zeros((1, len(item)), np.int64), np.cumsum(same, 0)])
        bits = (same << np.arange(len(AROUND))[:, None]).sum(0)
        width = np.minimum(WINDOW, last - first)
        least = np.where(width == WINDOW, WINDOW - CHANGED, width)
        begun, matched, pair = np.zeros_like(bits), np.zeros_like(bits), np.arange(len(item))
        for k, step in enumerate(range(AROUND[0], 1)):
            start, end = at[here] + step, there + step
            fits = (start >= low[here]) & (start + width <= high[here]) & (end >= first) & (end + width <= last)
            good = fits & (equal[k + width, pair] - equal[k] >= least)
            begun |= good.astype(np.int64) << k
            matched |= np.where(good, bits & (((1 << width) - 1) << k), 0)
        order = np.lexsort((place, item))
        order = order[begun[order] > 0]
        new = np.flatnonzero(_changes(item[order], place[order]))
        if not len(new):
            return (np.zeros(0, np.int64),) * 4
        item, place = item[order][new], place[order][new]
        begun, matched = (np.bitwise_or.reduceat(x[order], new) for x in (begun, matched))
        # From the places compared to all that are like them.
        copies, count = np.argsort(like, kind="stable"), np.bincount(like)
        row = np.repeat(np.arange(len(item)), count[place])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count[place]) - count[place], count[place])
        return item[row], at[copies[(np.cumsum(count) - count)[place[row]] + nth]], begun[row], matched[row]

    def overlaps(self, column: pa.ChunkedArray | pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Every overlap of a text and an item: (text, row of ``ids``, first word, words, equal words)."""
        codes, words = _words(column)
        item, at, begun, matched = (np.concatenate(x) for x in zip(*(self._matches(codes, words, salt) for salt in range(len(MASKS)))))
        text = np.searchsorted(words, at, "right") - 1
        order = np.lexsort((item, text))
        rows = []
        for some in np.split(order, np.flatnonzero(_changes(text[order], item[order]))[1:]) if len(order) else []:
            t, i = int(text[some[0]]), int(item[some[0]])
            place = at[some] - words[t]
            begins, equal = np.zeros((2, int(words[t + 1] - words[t])), bool)
            for k, step in enumerate(AROUND):
                begins[place[begun[some] >> k & 1 > 0] + step] = True
                equal[place[matched[some] >> k & 1 > 0] + step] = True
            starts, width = np.flatnonzero(begins), min(WINDOW, int(self.end[i] - self.begin[i]))
            for run in np.split(starts, np.flatnonzero(np.diff(starts) >= width) + 1):
                a, b = int(run[0]), int(run[-1]) + width
                rows += [(t, k, a, b - a, int(equal[a:b].sum())) for k in self.named[i]]
        return rows


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first one does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _in_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[Broadcast[Benchmark]]:
    """The items in parts of bounded size, each sent to the executors."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes)
    for k in range(parts):
        some = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).orderBy("item_id", "text").toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark(some))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Passages that documents share with benchmark items, one row per passage and item.

    An overlap has 13 words in a row, at most two of them changed; case and
    punctuation don't count. Returns doc_id, item_id, first_word, n_words and
    n_equal of every overlap; those of one item that share words of the document
    are joined. Items of 8 to 12 words match as a whole, without a change; shorter
    ones, which ordinary text may repeat by chance, and null texts never match.
    Items with the same words are all named. ``docs`` needs doc_id and text,
    ``benchmark`` item_id and text; other columns are ignored.

    Documents are read once for every ``part_bytes`` of benchmark text, so that
    what is broadcast stays bounded.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word bigint, n_words bigint, n_equal bigint"

    def find(shared: Broadcast[Benchmark]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_slices(batch):
                    if found := shared.value.overlaps(part["text"]):
                        text, item, *numbers = zip(*found)
                        ids = shared.value.ids.take(pa.array(item))
                        yield pa.record_batch([part["doc_id"].take(pa.array(text)), ids, *[pa.array(x, pa.int64()) for x in numbers]], names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return docs.select("doc_id", "text").mapInArrow(rows, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _in_parts(benchmark, part_bytes):
        found = found.unionByName(find(shared))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Documents without a passage of ``benchmark``, all columns as they are."""

    def clean(docs: DataFrame, shared: Broadcast[Benchmark]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_slices(batch):
                    keep = np.ones(len(part), bool)
                    keep[[r[0] for r in shared.value.overlaps(part["text"])]] = False
                    yield part.filter(pa.array(keep))

        return docs.mapInArrow(rows, docs.schema)

    for shared in _in_parts(benchmark, part_bytes):
        docs = clean(docs, shared)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage that a document holds."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark)
