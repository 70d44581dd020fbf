"""Removing byte strings that repeat anywhere in a corpus, by blockwise suffix sorting.

A suffix array of the whole corpus would hold eight bytes for each byte of
text. Equal strings of 400 bytes only need suffixes that start alike next to
each other, so suffixes are keyed by a fingerprint of their first bytes and
dealt to buckets of bounded size, each sorted by itself. The suffixes of a
difference-cover sample are ranked first (unique or tied); only those near a
tie are sorted further, first by longer prefixes at the positions of a finer
cover, then all that are left by exactly 400 bytes. A key of 10 bytes stands
for a prefix: two among a trillion sorted suffixes may meet by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.repeats import BLOCK_BYTES, BUCKET_KEYS, Symbols, Windows, remove_repeats
from tickstats.llm.textcodes import BYTE_VALUES, text_bytes

LENGTH_BYTES = 400


def _symbols(rows: pa.Table) -> Symbols:
    raw, offsets = text_bytes(rows["text"])
    return Symbols(lambda which: BYTE_VALUES[which][raw], offsets)


def _finish(rows: pa.Table, covered: np.ndarray, offsets: np.ndarray) -> pa.Table:
    raw, _ = text_bytes(rows["text"])
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    inner = offsets[offsets < len(covered)]
    begins[inner] = covered[inner]
    runs, gone = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (begins, covered))
    kept = offsets - gone
    left = raw[~covered].tobytes()
    texts = [left[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
    counts = [pa.array(np.diff(x), pa.int64()) for x in (offsets, gone, runs)]
    return pa.table([rows["doc_id"], pa.array(texts, pa.binary()), *counts], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH_BYTES, period: int = 273, fine: int = 31, block_bytes: int = BLOCK_BYTES, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts elsewhere.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, kept (the remaining bytes, which may cut a character
    in two), n_bytes, n_removed and n_spans (maximal removed runs). A null text
    counts as empty, repeated rows as copies of each other. ``period`` and
    ``fine`` (0 for none) are cover periods of at most ``length``.
    """
    if not max(period, fine) <= length:
        raise ValueError(f"a cover of period {max(period, fine)} does not fit {length} bytes")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return remove_repeats(docs, Windows(length, period, fine, 10), _symbols, _finish, schema, 1, block_bytes, bucket_keys)


def string_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes kept of every document, as a digest, after repeated strings of 400 bytes go."""
    kept = remove_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
