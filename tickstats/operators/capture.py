"""Tick capture lines: ``type,product_id,side,price,size,time`` without header.

``parse_capture_lines`` adds the fields and a validity reason to every line;
the jobs built on it keep the valid ones (the statistics input) or the
invalid ones (the quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.once import with_columns_once
from tickstats.functions.text import (csv_fields, field, is_numeral, strip_trailing_cr,
                                      to_tick_decimal, utc_time)

# Quarantine reasons, in the order they are checked.
CAPTURE_REASONS = ("blank", "too_few_fields", "bad_price", "bad_time")


def parse_capture_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (NULL for a valid line) and the decoded fields.

    A valid line has at least six comma-separated fields (extra ones are
    ignored), a plain decimal numeral as price and a UTC time as sixth field.
    Adds ``type``, ``product_id``, ``side``, ``price_text``, ``size_text``,
    ``category`` (product-side) and ``event_time``.
    """
    x = with_columns_once(lines, {"__text": strip_trailing_cr(F.col(line_col))})
    x = with_columns_once(x, {"__f": csv_fields(F.col("__text"))})
    f = F.col("__f")
    x = with_columns_once(x, {
        "type": field(f, 1), "product_id": field(f, 2), "side": field(f, 3),
        "price_text": field(f, 4), "size_text": field(f, 5), "event_time": utc_time(field(f, 6))})
    reason = (F.when(F.coalesce(F.col("__text"), F.lit("")) == "", F.lit("blank"))
               .when(F.size("__f") < 6, F.lit("too_few_fields"))
               .when(~is_numeral(F.col("price_text")), F.lit("bad_price"))
               .when(F.col("event_time").isNull(), F.lit("bad_time")))
    x = with_columns_once(x, {"reason": reason})
    return (x.withColumn("category", F.concat(F.col("product_id"), F.lit("-"), F.col("side")))
             .drop("__text", "__f"))


def valid_capture_ticks(lines: DataFrame) -> DataFrame:
    """Valid capture lines with ``line_id``, ``category``, ``event_time`` and
    ``price_text``: the input of every statistics job on the capture."""
    return (parse_capture_lines(lines.select("line_id", "line"))
            .filter(F.col("reason").isNull())
            .select("line_id", "category", "event_time", "price_text"))


def capture_to_ticks(lines: DataFrame) -> DataFrame:
    """Typed tick table of the capture, keeping ``line_id`` and ``file_name``.

    A price that does not fit decimal(18,8) makes the line invalid; a size
    that is not such a numeral becomes NULL.
    """
    p = parse_capture_lines(lines)
    price = to_tick_decimal(F.col("price_text"))
    return (p.filter(F.col("reason").isNull())
             .withColumn("price", price)
             .filter(F.col("price").isNotNull())
             .select("line_id", "file_name", "type", "product_id", "side", "price",
                     to_tick_decimal(F.col("size_text")).alias("size"), "event_time"))


def invalid_capture_lines(lines: DataFrame) -> DataFrame:
    """Lines the statistics job cannot read, with the first failing check."""
    return (parse_capture_lines(lines)
            .filter(F.col("reason").isNotNull())
            .select("line_id", "file_name", "reason", "line"))


def capture_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per capture file with the first and last line id."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"))


def minute_bars(lines: DataFrame) -> DataFrame:
    """Open, high, low and close price and number of ticks per product-side and UTC minute.

    A line belongs to the minute of its event time, however late it arrives;
    among equal times the first line opens and the last one closes.
    """
    minute_us = 60_000_000
    ticks = parse_capture_lines(lines).filter(F.col("reason").isNull()).select(
        "category", F.struct("event_time", "line_id").alias("at"), F.col("price_text").cast("double").alias("price"),
        F.timestamp_micros(F.floor(F.unix_micros("event_time") / minute_us) * minute_us).alias("minute"))
    return ticks.groupBy("category", "minute").agg(
        F.min_by("price", "at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"), F.count("*").alias("n_ticks"))
