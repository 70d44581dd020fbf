"""Parquet tables of the application, one folder of ``<name>.parquet`` each.

Readers select only the columns a job needs so that Parquet column pruning
and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_frames", "tick_lines", "topic_records", "result_lines", "numeric_series",
          "text_lines", "feed_subscriptions")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``; optionally only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
