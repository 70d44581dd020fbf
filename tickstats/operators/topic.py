"""Tick topic records in a message broker's schema (key, value, topic,
partition, offset, timestamp, timestampType).

Values are UTF-8 CSV tick lines, decoded strictly: exactly six fields, price
and size numerals that fit decimal(18,8) and a UTC time. Records of a
product-side may be spread over partitions, so arrival order is the broker
``timestamp``, then ``partition``, then ``offset``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickstats.functions.once import with_columns_once
from tickstats.functions.text import (csv_fields, field, is_numeral, is_numeral_18_8, to_tick_decimal,
                                      utc_time)
from tickstats.operators.running import block_of_sequence, block_of_time, final_stats, running_stats

TICK_TOPIC = "l2-ticks"
TOPIC_REASONS = ("null_value", "not_utf8", "field_count", "bad_number", "bad_time")
TOPIC_ORDER = ["timestamp", "partition", "offset"]
# Records per block the adaptive bucket width aims at, on average.
TARGET_BLOCK_ROWS = 1 << 20


def time_block(records: DataFrame, block_seconds: int | None = None) -> Column:
    """Block column over broker time for the topic statistics.

    With ``block_seconds`` the buckets have that fixed width. Otherwise the
    width comes from one aggregate over the timestamp column (row count and
    time span, a single row to the driver): wide enough that a bucket holds
    about ``TARGET_BLOCK_ROWS`` records on average, and never below one
    second, so both a sparse week and a dense stream give blocks that one
    task can sort.
    """
    if block_seconds is not None:
        return block_of_time("timestamp", block_seconds)
    n, lo, hi = records.agg(F.count(F.lit(1)), F.min(F.unix_micros("timestamp")),
                            F.max(F.unix_micros("timestamp"))).first()
    width_us = 1_000_000
    if n:
        width_us = max(width_us, -(-(hi - lo + 1) * TARGET_BLOCK_ROWS // n))
    return F.floor(F.unix_micros("timestamp") / F.lit(width_us)).cast(LongType())


def parse_topic_records(records: DataFrame, topic: str = TICK_TOPIC,
                        is_number: Callable[[Column], Column] = is_numeral_18_8) -> DataFrame:
    """Records of ``topic`` with their decoded fields and ``reason`` (NULL when valid).

    ``is_number`` tells which prices and sizes are valid; typed ticks need ones
    that fit their type.
    """
    x = records.filter(F.col("topic") == topic)
    x = with_columns_once(x, {"__text": F.col("value").cast("string")})
    x = with_columns_once(x, {"__f": csv_fields(F.col("__text"))})
    f = F.col("__f")
    x = with_columns_once(x, {
        "type": field(f, 1), "product_id": field(f, 2), "side": field(f, 3),
        "price_text": field(f, 4), "size_text": field(f, 5), "event_time": utc_time(field(f, 6))})
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(~F.is_valid_utf8(F.col("__text")), F.lit("not_utf8"))
               .when(F.size("__f") != 6, F.lit("field_count"))
               .when(~is_number(F.col("price_text")) | ~is_number(F.col("size_text")),
                     F.lit("bad_number"))
               .when(F.col("event_time").isNull(), F.lit("bad_time")))
    return with_columns_once(x, {"reason": reason}).drop("__text", "__f")


def with_feed_position(messages: DataFrame) -> DataFrame:
    """Messages with ``frame_id`` and ``pos`` from their headers."""
    header = lambda name: F.get(F.filter("headers", lambda h: h["key"] == name), 0)["value"].cast("string")
    return messages.withColumn("frame_id", header("frame_id").try_cast("long")).withColumn("pos", header("pos").try_cast("int"))


def topic_to_ticks(records: DataFrame) -> DataFrame:
    """Valid tick records as typed ticks with their topic position."""
    p = parse_topic_records(records).filter(F.col("reason").isNull())
    return p.select("partition", "offset", "timestamp", "type", "product_id", "side",
                    to_tick_decimal(F.col("price_text")).alias("price"),
                    to_tick_decimal(F.col("size_text")).alias("size"), "event_time")


def invalid_topic_records(records: DataFrame) -> DataFrame:
    """Tick records that fail strict decoding, with the first failing check."""
    return (parse_topic_records(records).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason"))


def topic_stats_input(records: DataFrame, order: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Records for the statistics: any plain numeral counts."""
    p = parse_topic_records(records, is_number=is_numeral).filter(F.col("reason").isNull())
    return p.select(*order,
                    F.concat("product_id", F.lit("-"), "side").alias("category"),
                    "event_time", "price_text")


def topic_tick_stats(records: DataFrame, window: int = 10, block_seconds: int | None = None) -> DataFrame:
    """Per-record running count, mean and moving average per product-side."""
    x = topic_stats_input(records)
    return running_stats(x, ["category"], TOPIC_ORDER, "price_text",
                         block=time_block(records, block_seconds), window=window)


def feed_order_stats(records: DataFrame, window: int = 10, block_size: int = 1 << 20) -> DataFrame:
    """``topic_tick_stats`` of records that carry their feed position
    (``frame_id``, ``pos``), counted in that order whatever their broker times."""
    order = ["frame_id", "pos"]
    return running_stats(topic_stats_input(records, order), ["category"], order, "price_text",
                         block=block_of_sequence("frame_id", block_size), window=window)


def topic_final_stats(records: DataFrame, window: int = 10) -> DataFrame:
    """Last running statistics per product-side over the valid tick records."""
    x = topic_stats_input(records)
    return final_stats(x, ["category"], TOPIC_ORDER, "price_text",
                       window=window, last=["partition", "offset", "event_time"])
