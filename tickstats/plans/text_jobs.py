"""Jobs over text and series files (``text_lines``, ``numeric_series``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import series, words
from tickstats.sources.tables import read_table


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of every text line with their positions."""
    return words.tokenize(read_table(spark, root, "text_lines", ["line_id", "line"]))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every whitespace-separated word."""
    return words.word_count(read_table(spark, root, "text_lines", ["line"]))


def series_running_mean(spark: SparkSession, root: str) -> DataFrame:
    """Global running count and mean of the series value, per valid line."""
    return series.series_running_mean(read_table(spark, root, "numeric_series", ["line_id", "line"]))


def series_mean_total(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean over every valid series line."""
    return series.series_total(read_table(spark, root, "numeric_series", ["line_id", "line"]))


def write_word_count(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Count words and write ``(word,count)`` text lines to ``output_path``,
    or print them when no folder is given."""
    counts = word_count(spark, root)
    lines = words.render_counts(counts)
    if output_path:
        lines.write.mode("overwrite").text(output_path)
    else:
        lines.show(truncate=False)
    return counts
