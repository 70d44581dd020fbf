"""Whitespace tokenising and word counting, keeping case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that separate words: the Unicode White_Space characters
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) and the information separators
# U+001C-U+001F, which Python's str.split() also splits on.
SEPARATORS = ("\\t\\n\\x0B\\f\\r\\x20\\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A"
              "\\u2028\\u2029\\u202F\\u205F\\u3000")
TOKEN_PATTERN = f"[^{SEPARATORS}]+"


def tokenize(lines: DataFrame, text_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``line_id``, ``pos`` (0-based) and ``token``."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0)
    return lines.select(id_col, F.posexplode(tokens).alias("pos", "token"))


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences of every distinct word; counts merge map-side before the
    shuffle, so frequent words do not load one task."""
    tokens = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0))
    return (lines.select(tokens.alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def render_counts(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``(word,count)``, the word-count output format."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","),
                                  F.col("count").cast("string"), F.lit(")")).alias("value"))
