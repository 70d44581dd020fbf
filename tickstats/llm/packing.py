"""Packing tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.repeats import text_blocks
from tickstats.llm.tokens import WordTokens, tokenizer_path

CAPACITY = 4096
END_ID = 2
#: Attention over n tokens costs as much as the layers' linear work at this n.
EVEN_TOKENS = 24_576
PACK_BYTES = 4 << 20


def balance(sizes: np.ndarray, capacity: int, even: int = EVEN_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given token counts.

    Whole sequences are cut off long documents first. What is left goes, longest
    first, to the sequence of lowest cost (n + n * n / ``even`` for each piece)
    with room for all of it. A document that fits nowhere is cut to fill gaps,
    so a group needs no more sequences than its tokens fill.
    """
    pieces = []
    sequence = 0
    for doc in np.flatnonzero(sizes >= capacity).tolist():
        for start in range(0, int(sizes[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = sizes % capacity
    n = -(-int(rest.sum()) // capacity)
    used, cost = np.zeros(n, np.int64), np.zeros(n)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(sizes[doc] - rest[doc])
        while left:
            room = capacity - used
            fits = room >= left
            if not fits.any():
                fits = room == room.max()
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            length = min(left, int(room[at]))
            pieces.append((doc, start, length, sequence + at, int(used[at])))
            used[at] += length
            cost[at] += length + length * length / even
            left, start = left - length, start + length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Cut every document's tokens into pieces and place these in sequences.

    Needs ``doc_id`` and ``text``; other columns are ignored. Each row, repeated
    ones too, is tokenized whole and ends with ``end_id``; a null or empty text
    is that id alone. Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (place in the sequence, without gaps). Documents are
    packed in groups of about ``pack_bytes`` of text, each with fewer than
    ``capacity`` tokens of padding. The tokenizer must drop white space.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    blocks, _ = text_blocks(docs.select("doc_id", "text"), pack_bytes)

    def pack(rows: pa.Table) -> pa.Table:
        end = np.array([end_id], "<u4").tobytes()
        ids = [x + end for x in WordTokens.shared(definition.value)(rows["text"].to_pylist())]
        sizes = np.array([len(x) // 4 for x in ids])
        pieces = balance(sizes, capacity)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        block = rows["block"][0].as_py() << 32
        cut = [ids[d][4 * a : 4 * (a + n)] for d, a, n, _, _ in pieces]
        return pa.table([rows["doc_id"].take(pa.array(doc)), start, length, pa.array(cut, pa.binary()), sizes[doc], block + sequence, offset], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").applyInArrow(pack, f"doc_id {key}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, with a checksum of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
