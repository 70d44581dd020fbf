"""Keyed views built on running statistics: registry, late rows, snapshots
and per-hour histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickstats.functions.text import utc_hour
from tickstats.operators.running import running_max_before


def category_registry(rows: DataFrame, key: str = "category", order: str = "line_id") -> DataFrame:
    """Each key with its first row, row count and 1-based first-seen ordinal.

    Counts merge map-side; the ordinal is a window over one row per key.
    """
    c = rows.groupBy(key).agg(F.min(order).alias("first_line_id"),
                              F.count(F.lit(1)).alias("n_lines"))
    w = Window.orderBy("first_line_id")
    return c.select(key, F.row_number().over(w).cast(LongType()).alias("ordinal"),
                    "first_line_id", "n_lines")


def late_rows(rows: DataFrame, *, block: Column, key: str = "category", order: str = "line_id",
              time_col: str = "event_time") -> DataFrame:
    """Rows whose time is earlier than the latest time of earlier rows of the
    same key, with that time as ``max_seen`` and the lag in microseconds."""
    x = running_max_before(rows, [key], [order], time_col, block=block, name="max_seen")
    x = x.filter(F.col(time_col) < F.col("max_seen"))
    return x.select(order, key, time_col, "max_seen",
                    (F.unix_micros("max_seen") - F.unix_micros(time_col)).alias("lag_us"))


def snapshots(stats: DataFrame, every: int = 50) -> DataFrame:
    """Rows whose running count is a multiple of ``every``."""
    if every < 1:
        raise ValueError("snapshot interval must be >= 1")
    return stats.filter(F.col("idx") % F.lit(every) == 0)


def hourly_history(stats: DataFrame, key: str = "category", order: str = "line_id",
                   part: Column | None = None) -> DataFrame:
    """Per key and UTC hour, the ordered lists of times, means and moving
    averages (NULLs kept as elements).

    ``part``, a block of the arrival order, splits each hour into rows of
    bounded size; in order of ``part`` their lists join to the hour's.
    """
    groups = [key, "hour"] + ([] if part is None else ["part"])
    x = stats.withColumn("hour", utc_hour(F.col("event_time")))
    if part is not None:
        x = x.withColumn("part", part)
    item = F.struct(F.col(order).alias("o"), F.col("event_time").alias("t"),
                    F.col("mean").alias("m"), F.col("moving_average").alias("a"))
    g = x.groupBy(*groups).agg(F.sort_array(F.collect_list(item)).alias("__h"))
    return g.select(*groups,
                    F.transform("__h", lambda h: h["t"]).alias("times"),
                    F.transform("__h", lambda h: h["m"]).alias("means"),
                    F.transform("__h", lambda h: h["a"]).alias("moving_averages"))
