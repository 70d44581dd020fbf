"""Removing passages that repeat anywhere in a corpus, by windows of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.repeats import BLOCK_BYTES, BUCKET_KEYS, Symbols, Windows, remove_repeats
from tickstats.llm.textcodes import span_codes, text_bytes, word_spans

WINDOW_WORDS = 35


def _symbols(rows: pa.Table) -> Symbols:
    raw, offsets = text_bytes(rows["text"])
    starts, ends, words = word_spans(raw, offsets)
    return Symbols(lambda which: span_codes(raw, starts, ends, which), words)


def _finish(rows: pa.Table, covered: np.ndarray, offsets: np.ndarray) -> pa.Table:
    texts, removed = [], []
    for text, a, b in zip(rows["text"], offsets[:-1], offsets[1:]):
        words = (text.as_py() or "").encode().split()
        gone = covered[a:b]
        if gone.any():
            words = [w for w, g in zip(words, gone.tolist()) if not g]
        texts.append(b" ".join(words).decode())
        removed.append(int(gone.sum()))
    return pa.table([rows["doc_id"], pa.array(texts, pa.string()), pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, period: int = 21, block_bytes: int = BLOCK_BYTES, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts elsewhere.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, text (kept words joined by one space), n_words and
    n_removed. A null text counts as empty, repeated rows as copies of each
    other; texts shorter than the window stay. ``period`` is one of ``COVERS``
    and at most ``window``: words are fingerprinted only at cover positions,
    and whole windows only around fingerprints that repeat.
    """
    if period not in (21, 31) or period > window:
        raise ValueError(f"no cover of period {period} for {window} words")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words bigint, n_removed bigint"
    return remove_repeats(docs, Windows(window, period), _symbols, _finish, schema, 1 / 6, block_bytes, bucket_keys)


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Words kept of every document, as a digest, after repeated passages of 35 words go."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
