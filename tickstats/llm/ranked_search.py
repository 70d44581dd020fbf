"""Ranking documents for queries by the weight of the terms that they share.

Documents are searched in batches. For each query term, a batch's posting list
is cut into blocks of similar documents. A block is summed up by the largest
weight that each term has in any of its documents, which bounds their scores.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.llm.textcodes import LOWER, NOT_WORD, row_slices, span_codes, text_bytes, word_spans
from tickstats.session import checkpoint_dir

#: Documents in a block of a posting list, on average.
BLOCK_DOCS = 16
#: Documents searched at once; summaries grow with their number and the square of their terms.
BATCH_DOCS = 2000
#: Queries that read a posting list whole before it is worth cutting into blocks.
SEARCHED_WHOLE = 2
#: Numbers that sum up a document when blocks are formed.
AXES = 8
#: How much the length of a document counts, in hundredths, and the units of its weights.
LENGTH_SHARE, UNIT = 90, 1_000_000_000
#: Text of queries that is searched for at once.
PART_BYTES = 4 << 20
COUNTS = "doc_id {key}, n bigint, terms array<int>, counts array<int>"


def term_codes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the terms, runs of letters and digits in lower case, and n + 1 term offsets."""
    raw, offsets = text_bytes(column)
    starts, ends, terms = word_spans(raw, offsets, NOT_WORD)
    return span_codes(LOWER[raw], starts, ends), terms


def _expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of positions, the run and the position of every entry."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Postings:
    """Term weights of some documents, sorted by doc_id, with posting lists in blocks.

    ``weights`` of ``terms`` belong to the documents that ``offsets`` delimit.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        self.offsets, self.terms, self.weights = offsets, terms, weights
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        self.docs, self.lists = doc[order], np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, weights)
        axes = np.random.default_rng(0).standard_normal((n_terms, AXES))
        self.place = np.stack([np.bincount(doc, weights * axes[terms, k], len(offsets) - 1) for k in range(AXES)], 1)
        self.place /= np.linalg.norm(self.place, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}
        self.asked = np.zeros(n_terms, np.int64)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All terms of some documents: position in ``docs``, term and weight."""
        which, at = _expand(self.offsets[docs], self.offsets[docs + 1] - self.offsets[docs])
        return which, self.terms[at], self.weights[at]

    def blocks_of(self, term: int) -> tuple[np.ndarray, ...]:
        """The term's documents, the block of each, and the blocks' summaries: block, term, largest weight."""
        if term not in self.blocks:
            docs = self.docs[self.lists[term] : self.lists[term + 1]]
            middle = self.place[docs[:: BLOCK_DOCS]]
            block = np.argmax(self.place[docs] @ middle.T, axis=1)
            which, terms, weights = self.entries(docs)
            key = block[which] * len(self.most) + terms
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            key = key[order[first]]
            owner, terms = (x.astype(np.int32) for x in divmod(key, len(self.most)))
            self.blocks[term] = docs, block, owner, terms, np.maximum.reduceat(weights[order], first)
        return self.blocks[term]

    def search(self, query: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the highest scores from ``least`` up, smaller ones first among equals, and their scores.

        Terms are taken by falling weight. Blocks whose bound is below ``least``, or
        below the k-th score found, are skipped, and so are all lists left when their
        terms together can't reach it.
        """
        query = query[np.argsort(-self.most[query], kind="stable")]
        left = np.cumsum(self.most[query][::-1])[::-1]
        asked = np.zeros(len(self.most), bool)
        asked[query] = True
        seen = np.zeros(len(self.offsets) - 1, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, reach in zip(query.tolist(), left.tolist()):
            if reach < least:
                break
            docs = self.docs[self.lists[term] : self.lists[term + 1]]
            self.asked[term] += 1
            if least > 1 and len(docs) > BLOCK_DOCS and self.asked[term] > SEARCHED_WHOLE:
                docs, block, owner, terms, weights = self.blocks_of(term)
                mine = asked[terms]
                bounds = np.zeros(int(block.max()) + 1, np.int64)
                np.add.at(bounds, owner[mine], weights[mine])
                docs = docs[bounds[block] >= least]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            which, terms, weights = self.entries(docs)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, which[asked[terms]], weights[asked[terms]])
            best, scores = np.append(best, docs), np.append(scores, sums)
            first = np.lexsort((best, -scores))[:k]
            first = first[scores[first] >= least]
            best, scores = best[first], scores[first]
            if len(best) == k:
                least = int(scores[-1])
        return best, scores


def _query_parts(queries: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """The queries in parts of bounded size."""
    items = queries.select("item_id", "text").filter("text is not null")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    for k in range(parts):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).toArrow()


def _counted(docs: DataFrame, codes: np.ndarray) -> DataFrame:
    """Per document its number of terms, and how often it holds each of the terms in ``codes``; kept as a table."""
    spark, schema = docs.sparkSession, COUNTS.format(key=docs.schema["doc_id"].dataType.simpleString())
    shared = spark.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in row_slices(batch):
                own, offsets = term_codes(part["text"])
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = np.flatnonzero(known[at] == own)
                doc = np.searchsorted(offsets, hit, "right") - 1
                key, times = np.unique(doc * len(known) + at[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(key, np.arange(len(part) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (key % len(known), times)]
                yield pa.record_batch([part["doc_id"], pa.array(np.diff(offsets), pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    path = f"{checkpoint_dir(spark)}/terms-{uuid.uuid4()}"
    docs.select("doc_id", "text").mapInArrow(count, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns are
    ignored. Terms are runs of letters, digits and characters beyond ASCII, without
    the case of A to Z. A term counts for more the fewer documents hold it, for less
    the longer the document, and hardly more when it is repeated there. Returns
    item_id, rank (from 1, equal scores by ascending doc_id), doc_id and score.
    Null and empty texts have no terms: such documents never rank, such queries
    return nothing. Rows that repeat a doc_id or an item_id rank on their own.

    Documents are read once for every ``part_bytes`` of query text, which bounds
    what is broadcast; results are exact. Per task and query, ``k`` rows are exchanged.
    """
    item, key = queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    schema = f"query int, item_id {item}, doc_id {key}, score bigint"
    first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = docs.sparkSession.createDataFrame([], f"item_id {item}, rank int, doc_id {key}, score bigint")
    for some in _query_parts(queries, part_bytes):
        found = _search(docs, some, k, schema).withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
        ranked = ranked.unionByName(found.drop("query"))
    return ranked


def _search(docs: DataFrame, queries: pa.Table, k: int, schema: str) -> DataFrame:
    """The best documents for each query in every batch of documents."""
    spark = docs.sparkSession
    own, offsets = term_codes(queries["text"])
    codes, at = np.unique(own, return_inverse=True)
    if not len(codes):
        return spark.createDataFrame([], schema)
    asked = [np.unique(at[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    table = _counted(docs, codes)
    n_docs, n_terms = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(codes), np.int64)
    for term, holders in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    shared = spark.sparkContext.broadcast((weight, asked, queries["item_id"].combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked, items = shared.value
        # The k best scores of each query so far in this task: what is lower can't rank.
        top = np.zeros((len(asked), k), np.int64)
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, len(b), BATCH_DOCS)):
            batch = batch.filter(pc.greater(pc.list_value_length(batch["terms"]), 0))
            if not len(batch):
                continue
            batch = batch.take(pc.array_sort_indices(batch["doc_id"], null_placement="at_start"))
            terms, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            offsets = np.append(0, np.cumsum(pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)))
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy(zero_copy_only=False) * n_docs // n_terms
            weights = weight[terms] * (UNIT * times // (1000 * times + 8 * np.repeat(length, np.diff(offsets))))
            postings = Postings(offsets, terms, weights, len(weight))
            found = [postings.search(query, k, max(1, int(least))) for query, least in zip(asked, top[:, 0])]
            for scores, (_, new) in zip(top, found):
                scores[:] = np.sort(np.append(scores, new))[-k:]
            query = np.repeat(np.arange(len(asked)), [len(best) for best, _ in found])
            best, score = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            yield pa.record_batch([pa.array(query, pa.int32()), items.take(pa.array(query)), batch["doc_id"].take(pa.array(best)), pa.array(score)], names=["query", "item_id", "doc_id", "score"])

    return table.mapInArrow(search, schema)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, items)
