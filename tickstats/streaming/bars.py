"""Minute bars published while the capture streams in, and corrected by late ticks.

A minute is over for all product-sides once any line with a later time arrives.
Every micro-batch stores what it adds to each bar, ticks in time apart from late
ones. Bars that the micro-batch publishes or corrects are merged from these
parts, so no state grows with the capture, and a micro-batch that runs again
replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.operators.capture import valid_capture_ticks
from tickstats.operators.running import block_of_sequence, running_max_before
from tickstats.streaming.merging import read_written
from tickstats.streaming.sinks import count_before, write_batch, write_count

MINUTE = 60_000_000
_POINT = "struct<at:bigint,line_id:bigint,price:double>"
PARTS = f"category string, minute timestamp, late boolean, first {_POINT}, last {_POINT}, high double, low double, n bigint, day date, batch bigint"
BAR = "open double, high double, low double, close double"
PUBLISHED = f"category string, minute timestamp, {BAR}, n_ticks bigint"
CORRECTIONS = ("category string, minute timestamp, n_late bigint, old_open double, old_high double, old_low double, old_close double, "
               f"{BAR}, n_ticks bigint")


def _bar(among: Column | None = None, prefix: str = "") -> list[Column]:
    """Open, high, low and close of merged parts, of those only for which ``among`` holds."""
    pick = (lambda c: c) if among is None else (lambda c: F.when(among, c))
    return [F.min(pick(F.col("first")))["price"].alias(f"{prefix}open"), F.max(pick(F.col("high"))).alias(f"{prefix}high"),
            F.min(pick(F.col("low"))).alias(f"{prefix}low"), F.max(pick(F.col("last")))["price"].alias(f"{prefix}close")]


class BarWriter:
    """``foreachBatch`` function over numbered capture lines that arrive in order.

    Writes ``published`` bars, and ``corrections`` with the values before and after
    all late ticks so far.
    """

    def __init__(self, output_path: str, block_size: int = 1 << 20):
        self.path, self.block_size = output_path, block_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, time_path = batch.sparkSession, os.path.join(self.path, "time")
        before = count_before(spark, time_path, batch_id)
        at = F.unix_micros("event_time")
        ticks = valid_capture_ticks(batch).select("line_id", "category", at.alias("at"), F.col("price_text").cast("double").alias("price")).persist()
        try:
            marked = running_max_before(ticks, [], ["line_id"], "at", block=block_of_sequence("line_id", self.block_size), name="seen")
            minute = F.floor(F.col("at") / MINUTE) * MINUTE
            point = F.struct("at", "line_id", "price")
            parts = marked.withColumn("late", F.greatest(F.coalesce("seen", F.lit(0)), F.lit(before)) >= minute + MINUTE).groupBy(
                "category", F.timestamp_micros(minute).alias("minute"), "late").agg(
                F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"), F.count("*").alias("n"))
            write_batch(parts.withColumn("day", F.to_date("minute")), os.path.join(self.path, "parts"), batch_id, ["day"])
            now = max(before, ticks.agg(F.max("at")).first()[0] or 0)
            self._publish(spark, batch_id, before, now)
            self._correct(spark, batch_id)
            write_count(spark, now, time_path, batch_id)
        finally:
            ticks.unpersist()

    def _parts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_written(spark, os.path.join(self.path, "parts"), PARTS).filter(F.col("batch") <= batch_id)

    def _publish(self, spark: SparkSession, batch_id: int, before: int, now: int) -> None:
        """Write the bars of the minutes that have ended since the last micro-batch."""
        from_, to = (F.timestamp_micros(F.lit(t - MINUTE)) for t in (before, now))
        ended = self._parts(spark, batch_id).filter((F.col("day") >= F.to_date(from_)) & (F.col("minute") > from_) & (F.col("minute") <= to) & ~F.col("late"))
        bars = ended.groupBy("category", "minute").agg(*_bar(), F.sum("n").alias("n_ticks"))
        write_batch(bars, os.path.join(self.path, "published"), batch_id)

    def _correct(self, spark: SparkSession, batch_id: int) -> None:
        """Write the bars that this micro-batch's late ticks belong to.

        These are found while the bars of their days are merged, so that no list
        of bars passes through the driver.
        """
        parts, late = self._parts(spark, batch_id), F.col("late")
        new = late & (F.col("batch") == batch_id)
        days = parts.filter(new).select("day").distinct()
        bars = parts.join(F.broadcast(days), "day", "left_semi").groupBy("category", "minute").agg(
            F.sum(F.when(late, F.col("n"))).alias("n_late"), *_bar(~late, "old_"), *_bar(), F.sum("n").alias("n_ticks"),
            F.max(new).alias("new")).filter("new").drop("new")
        write_batch(bars, os.path.join(self.path, "corrections"), batch_id)


def run_minute_bars(lines: DataFrame, writer: BarWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish and correct minute bars of a stream of numbered capture lines."""
    return (lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName("minute-bars")
                 .trigger(**(trigger or {"processingTime": "1 second"})).start())


def corrected_bars(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest correction of every bar that late ticks have changed or added to."""
    written = read_written(spark, os.path.join(output_path, "corrections"), f"{CORRECTIONS}, batch bigint")
    columns = [c for c in written.columns if c not in ("category", "minute", "batch")]
    return written.groupBy("category", "minute").agg(F.max_by(F.struct(*columns), "batch").alias("bar")).select("category", "minute", "bar.*")
