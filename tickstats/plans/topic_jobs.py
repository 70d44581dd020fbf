"""Jobs over the tick topic (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import topic
from tickstats.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def topic_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Strictly decoded ticks with their topic position."""
    return topic.topic_to_ticks(_records(spark, root))


def invalid_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Tick records failing strict decoding, with the first reason."""
    return topic.invalid_topic_records(_records(spark, root))


def topic_tick_stats(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Per-record running statistics of the tick topic."""
    out = topic.topic_tick_stats(_records(spark, root), window)
    return out.select("partition", "offset", "category", "event_time", "idx", "mean",
                      "components", "moving_average")


def topic_final_stats(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Final statistics per product-side over the tick topic."""
    out = topic.topic_final_stats(_records(spark, root), window)
    return out.select("category", F.col("partition").alias("last_partition"),
                      F.col("offset").alias("last_offset"), "event_time", "idx", "mean",
                      "moving_average")


def topic_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record undecoded, one row per (topic, partition, offset)."""
    return _records(spark, root).select("topic", "partition", "offset", "timestamp", "key", "value")
