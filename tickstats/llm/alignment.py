"""Aligning the tokens of two tokenizers, and counting which ids stand for each other.

Both tokenizers cut a text into tokens that follow each other without gaps. Where
a token of each ends at the same byte, one group of tokens ends; tokens of one
group that come from different tokenizers are linked.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.llm.textcodes import row_slices
from tickstats.llm.tokens import tokenizer_path
from tickstats.session import checkpoint_dir

#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links that are written out at once.
LINKS = 1 << 21
#: Slices of text whose pairs of ids are counted together.
SLICES = 16
DOCS = "docs array<struct<doc_id:{key},n_a:bigint,n_b:bigint,n_groups:bigint,groups_sha256:string,links:binary>>"
RESULT = "doc_id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
LINK = np.dtype([("pair", "<u4"), ("times", "<u4")])
_ready: dict[int, TokenizerPair] = {}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of every token."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(names)]
        self.sizes = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        # An id with what follows it: an id of its side, the other side or another group.
        self.written = [str(k) + mark for mark in ",|;" for table in (self.bytes_a, self.bytes_b) for k in range(len(table))]

    @classmethod
    def shared(cls, ranks: bytes, pieces: bytes) -> TokenizerPair:
        """The worker's own instance for these definitions."""
        key = hash((ranks, pieces))
        if key not in _ready:
            _ready[key] = cls(ranks, pieces)
        return _ready[key]

    def __call__(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; none where either doesn't return the text's own bytes."""
        texts = [x or "" for x in texts]
        a = self.a.encode_ordinary_batch([f" {x}" for x in texts], num_threads=1)
        b = self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or any(b"".join(map(table.__getitem__, ids[k])) != whole for ids, table in ((a, self.bytes_a), (b, self.bytes_b))):
                a[k], b[k] = [], []
        return a, b


def token_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The group of every token of A, then of every token of B, from their sizes in bytes.

    In order of their starts, a token that begins where all earlier ones have
    ended begins a group.
    """
    ends = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    starts = ends - np.concatenate([sizes_a, sizes_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group


def _merged(place: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each place, with how often they occur."""
    code, times = np.unique(place * size + ids, return_counts=True)
    return code // size, code % size, times


def links(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray, doc: np.ndarray, vocabulary: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (A id, B id) of the links in each document, as ``A id * B's size + B id``: document, pair, times.

    ``doc`` gives the document of each group. Equal ids of a group are merged
    first and links are written out in parts, so a group of any size fits in memory.
    """
    group_a, ids_a, times_a = _merged(group_a, ids_a, vocabulary[0])
    group_b, ids_b, times_b = _merged(group_b, ids_b, vocabulary[1])
    low, high = (np.searchsorted(group_b, group_a, side) for side in ("left", "right"))
    pairs = vocabulary[0] * vocabulary[1]
    found, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for some in np.split(np.arange(len(ids_a)), np.flatnonzero(np.diff(np.cumsum(high - low) // LINKS)) + 1):
        many = (high - low)[some]
        a = np.repeat(some, many)
        b = np.arange(len(a)) + np.repeat(low[some] - (np.cumsum(many) - many), many)
        code = np.concatenate([found, doc[group_a[a]] * pairs + ids_a[a] * vocabulary[1] + ids_b[b]])
        found, at = np.unique(code, return_inverse=True)
        times = np.bincount(at, np.concatenate([times, times_a[a] * times_b[b]]), len(found)).astype(np.int64)
    return found // pairs, found % pairs, times


class _Slices:
    """Documents of some slices of text, with their links numbered by distinct pair."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers, self.docs, self.parts = tokenizers, [], []

    def add(self, rows: pa.RecordBatch) -> None:
        t = self.tokenizers
        a, b = t(rows["text"].to_pylist())
        counts = [np.array([len(x) for x in side]) for side in (a, b)]
        ids = [np.fromiter((i for x in side for i in x), np.int64, int(n.sum())) for side, n in zip((a, b), counts)]
        group = token_groups(t.sizes[0][ids[0]], t.sizes[1][ids[1]])
        doc = np.concatenate([np.repeat(np.arange(len(rows)), n) for n in counts])
        of_group = np.zeros(int(group.max(initial=-1)) + 1, np.int64)
        of_group[group] = doc
        cut = len(ids[0])
        where, pair, times = links(group[:cut], ids[0], group[cut:], ids[1], of_group, (len(t.bytes_a), len(t.bytes_b)))
        digests = self.digests(group, ids, np.cumsum(sum(counts)))
        n_groups = np.bincount(of_group, minlength=len(rows))
        self.parts.append((len(self.docs) + where, pair, times))
        self.docs += zip(rows["doc_id"].to_pylist(), *[n.tolist() for n in (*counts, n_groups)], digests)

    def digests(self, group: np.ndarray, ids: list[np.ndarray], ends: np.ndarray) -> list[str]:
        """A digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        t = self.tokenizers
        shift = len(t.bytes_a)
        side = np.repeat([0, 1], [len(x) for x in ids])
        order = np.argsort(group * 2 + side, kind="stable")
        place = (group * 2 + side)[order]
        follows = np.diff(place, append=-1)
        mark = np.where(follows == 0, 0, np.where((place % 2 == 0) & (follows == 1), 1, 2))
        code = np.concatenate([ids[0], ids[1] + shift])[order] + mark * (shift + len(t.bytes_b))
        begins = np.append(0, ends[:-1])
        return [sha256("".join(map(t.written.__getitem__, code[a:b].tolist()))[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(begins, ends)]

    def row(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        """One row: the documents, and how many of them hold each pair."""
        doc, pair, times = (np.concatenate(x) for x in zip(*self.parts))
        pairs, at, holders = np.unique(pair, return_inverse=True, return_counts=True)
        found = np.empty(len(doc), LINK)
        found["pair"], found["times"] = at, times
        cuts = np.searchsorted(doc, np.arange(len(self.docs) + 1))
        names = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")
        docs = [dict(zip(names, (*d, found[a:b].tobytes()))) for d, a, b in zip(self.docs, cuts[:-1], cuts[1:])]
        self.docs, self.parts = [], []
        return pa.record_batch([[number], [docs], [pairs.tolist()], [holders.tolist()]], schema=schema)


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Groups and links of the tokens that two tokenizers cut each text into.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``ranks_file`` holds
    the ranks of a byte-level BPE vocabulary, which encodes a space and the text,
    ``pieces_file`` a SentencePiece model that puts that space there itself.
    Returns one row per input row: doc_id; n_a and n_b tokens; n_groups; n_links,
    the pairs of one A and one B token in the same group; n_best, those links
    whose pair of ids is held by as many documents as any other pair of their A id;
    count_sum, over all links, of the documents that hold their pair; and a digest
    of the groups. A text that is null or empty, or that either tokenizer would not
    give back, has no tokens. Rows that repeat a document count as documents.

    Texts are tokenized once, by slices that carry their distinct pairs with a
    number of documents; only these counts are exchanged.
    """
    spark, key = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    files = spark.sparkContext.broadcast([Path(f).read_bytes() for f in (ranks_file, pieces_file)])
    schema = f"slice bigint, {DOCS.format(key=key)}, pairs array<bigint>, holders array<bigint>"
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _Slices(TokenizerPair.shared(*files.value))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in row_slices(batch, 1 << 20):
                slices.add(part)
                if len(slices.parts) == SLICES:
                    yield slices.row(number, arrow)
                    number += 1
        if slices.parts:
            yield slices.row(number, arrow)

    path = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4()}"
    docs.select("doc_id", "text").mapInArrow(tokenize, schema).write.parquet(path)
    table = spark.read.schema(schema).parquet(path)
    size_b = len(TokenizerPair.shared(*files.value).bytes_b)
    pairs = table.select("slice", F.inline(F.arrays_zip("pairs", "holders"))).toDF("slice", "pair", "holders")
    first = Window.partitionBy(F.floor(F.col("pair") / size_b))
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("best", F.max("count").over(first) == F.col("count"))
    known = pairs.join(counts, "pair").groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("counts"))
    counted = table.select("slice", "docs").join(known.select("slice", "counts.count", "counts.best"), "slice", "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                rows = pa.RecordBatch.from_struct_array(batch["docs"][k].values)
                count, best = (np.array(batch[c][k].as_py() or [], np.int64) for c in ("count", "best"))
                found = [np.frombuffer(x, LINK) for x in rows["links"].to_pylist()]
                sums = [(int(x["times"].sum()), int(x["times"] @ best[x["pair"]]), int(x["times"] @ count[x["pair"]])) for x in found]
                columns = [pa.array(x, pa.int64()) for x in zip(*sums)]
                yield pa.record_batch([*[rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups")], *columns, rows["groups_sha256"]], names=[c.split()[0] for c in RESULT.format(key=key).split(", ")])

    return counted.mapInArrow(finish, RESULT.format(key=key))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return align_tokens(docs, tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
