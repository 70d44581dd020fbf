"""Joining documents whose sets of word shingles are alike, by MinHash prefixes of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.pairs import components, local_components, pair_blocks, side_by_side, whole_blocks
from tickstats.llm.textcodes import Fingerprints, mix, row_slices, span_codes, text_bytes, word_spans
from tickstats.operators.sizing import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
#: Longest prefix of a tree's signature that is tried.
DEPTH = 8
RECALL = 0.999
#: Documents of a block in which all pairs are compared.
MOST_ROWS = 400
BROADCAST_ROWS = 100_000


def prefix_depth(similarity: float, trees: int, recall: float, deepest: int = DEPTH) -> int:
    """The longest prefix by which ``trees`` tries find a pair of this similarity with ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(column: pa.ChunkedArray | pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each text's word shingles, and n + 1 offsets.

    A text of fewer than ``size`` words has one shingle of all of them; a text
    without words has none.
    """
    raw, offsets = text_bytes(column)
    starts, ends, words = word_spans(raw, offsets)
    prints = Fingerprints(span_codes(raw, starts, ends))
    count = np.diff(words)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words[text]
    codes = prints(at, np.minimum(at + size, words[text + 1]))
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], size: int, trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    """MinHash signatures, tree by tree, and a 128-bit code of each text's whole set."""
    for batch in batches:
        for part in row_slices(batch):
            codes, offsets = shingle_sets(part["text"], size)
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            begin = offsets[full]
            least = np.empty((len(full), trees * depth), "<u4")
            for k in range(trees * depth):
                turn = np.uint64(mix(np.array([k + 1], np.uint64))[0])
                least[:, k] = mix(np.minimum.reduceat((codes ^ turn) * (turn | np.uint64(1)), begin)) >> np.uint64(32)
            sums = [np.add.reduceat(mix(codes + np.uint64(k)), begin).view(np.int64) for k in (1, 2)]
            yield pa.record_batch([part["doc_id"].take(pa.array(full)), *map(pa.array, sums), pa.array([r.tobytes() for r in least], pa.binary())], names=["doc_id", "set1", "set2", "signature"])


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between the members of a prefix whose signatures agree often enough."""
    for rows in whole_blocks(batches):
        ids = rows["rep"].to_numpy()
        signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u4").reshape(len(ids), -1)
        left, right = [], []
        for i in range(len(ids) - 1):
            near = np.flatnonzero((signature[i + 1 :] == signature[i]).mean(1) >= least) + i + 1
            left.append(np.full(len(near), i))
            right.append(near)
        root = local_components(len(ids), np.concatenate(left), np.concatenate(right))
        some = root != np.arange(len(ids))
        if some.any():
            yield pa.record_batch([pa.array(ids[some]), pa.array(ids[root[some]])], names=["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Exact links among the documents of a block: for each its links to copies of others, and a root."""
    for rows in whole_blocks(batches):
        ids, copies, chunk = (rows[c].to_numpy() for c in ("rep", "copies", "chunk"))
        sets = [np.frombuffer(b, np.uint64) for b in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        codes, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        shared = often > 1
        owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(shared.sum()), 8192):
            a, b = np.searchsorted(column, [low, low + 8192])
            part = np.zeros((len(ids), 8192), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            common += part @ part.T
        union = sizes[:, None] + sizes - common
        linked = common >= similarity * union - 1e-6 * union
        np.fill_diagonal(linked, False)
        if rows["low"][0] != rows["high"][0]:
            linked &= chunk[:, None] != chunk
        i, j = np.nonzero(linked)
        if len(i):
            root = local_components(len(ids), i, j)
            some = linked.any(1)
            yield pa.record_batch([pa.array(x[some], pa.int64()) for x in (ids, linked @ copies, ids[root])], names=["a", "links", "b"])


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS, trees: int = TREES, recall: float = RECALL, most: int = MOST_ROWS) -> DataFrame:
    """Link documents whose word shingles have a Jaccard similarity of at least ``similarity``.

    Needs an integer ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per doc_id: class_id (the smallest doc_id that links reach) and
    n_links (documents linked directly, copies included). Texts without words
    link with nothing; rows without doc_id are left out, and of rows that repeat
    a doc_id one counts.

    Documents of equal shingle sets are joined first and go on as one. Each
    tree's signature is a path in a prefix trie; prefixes are shortened until
    the trees together find a pair at the threshold with ``recall``. Members of
    a prefix whose whole signatures could belong to such a pair form clusters,
    and within a cluster every pair is decided by the exact sets, in blocks of
    ``most`` documents at a time.
    """
    depth = prefix_depth(similarity, trees, recall)
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(lambda b: _signatures(b, size, trees, depth), "doc_id bigint, set1 bigint, set2 bigint, signature binary"))
    classes = signed.groupBy("set1", "set2").agg(F.min("doc_id").alias("rep"), F.count_distinct("doc_id").alias("copies"))
    classes = materialize(classes)
    own = signed.select("set1", "set2", F.col("doc_id").alias("rep"), "signature").join(classes, ["set1", "set2", "rep"]).select("rep", "signature")
    step = 4 * depth
    paths = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda k: F.xxhash64(k, F.substring(F.col("signature"), k * step + 1, F.lit(step))))
    shelf = pair_blocks(own.select("rep", F.explode(paths).alias("group")), "rep", most)
    # Four standard errors below the threshold; one pair in thirty thousand is further off.
    least = similarity - 4 * (similarity * (1 - similarity) / (trees * depth)) ** 0.5
    likely = side_by_side(shelf.join(own, "rep")).mapInArrow(lambda b: _likely(b, least), "a bigint, b bigint")
    clusters = materialize(components(likely).withColumnsRenamed({"id": "doc_id", "component": "group"}))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                codes, offsets = shingle_sets(part["text"], size)
                blobs = [codes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([part["rep"], part["group"], part["copies"], pa.array(blobs, pa.binary())], names=["rep", "group", "copies", "shingles"])

    members = clusters.join(classes, F.col("doc_id") == F.col("rep")).select("doc_id", "rep", "group", "copies")
    chosen = texts.join(broadcast_if_small(members, BROADCAST_ROWS), "doc_id").dropDuplicates(["doc_id"]).select("rep", "group", "copies", "text")
    exact = chosen.mapInArrow(sets, "rep bigint, group bigint, copies bigint, shingles binary")
    found = materialize(side_by_side(pair_blocks(exact, "rep", most)).mapInArrow(lambda b: _verified(b, similarity), "a bigint, links bigint, b bigint"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = classes.join(links, F.col("rep") == F.col("a"), "left").join(components(found), F.col("rep") == F.col("id"), "left")
    named = named.select("set1", "set2", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = signed.select("doc_id", "set1", "set2").join(named, ["set1", "set2"])
    every = texts.select("doc_id").distinct().join(worded.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")), "doc_id", "left")
    return every.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents without those near an earlier one of their class; all columns stay.

    Rows without doc_id stay.
    """
    later = near_copies(docs, **options).filter("class_id != doc_id").select("doc_id")
    return docs.join(broadcast_if_small(later, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Class and number of links of every document, at 0.8 of shingles of five words."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
