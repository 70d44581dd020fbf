"""Odd numerals, payloads and prices that parsing must tell apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickstats.functions.json import parse_json_object
from tickstats.functions.text import is_numeral
from tickstats.operators.feed import topic_messages, counted_frames
from tickstats.operators.topic import topic_tick_stats, topic_to_ticks


def test_one_json_object(spark):
    texts = {'{"a":1}': True, ' {"a":[1]} ': True, '{"a":1}]': False, '{"a":1}] junk': False, '{"a":1}] {}': False, '{"a":1},2': False, '[{}]': False, "5": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_json_object(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_numerals_end_with_the_text(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("-3",)], "t string").select(is_numeral(F.col("t")).alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, True]


def test_topic_statistics_take_any_numeral(spark):
    values = [f"l2update,ETH-USD,buy,{p},1.0,2026-03-02 10:00:0{i}" for i, p in enumerate(["10", "0.123456789", "12345678901"])]
    records = spark.createDataFrame([(None, bytearray(v.encode()), "l2-ticks", 0, i) for i, v in enumerate(values)], "key binary, value binary, topic string, partition int, offset long")
    records = records.withColumn("timestamp", F.timestamp_seconds(F.col("offset")))
    assert topic_tick_stats(records).count() == 3 and topic_to_ticks(records).count() == 1


def test_no_cap_unless_asked_for(spark):
    change = '["buy","1","1"]'
    payload = '{"type":"l2update","product_id":"ETH-USD","time":"2026-03-02T10:00:00Z","changes":[' + ",".join([change] * 2000) + "]}"
    frames = spark.range(400).select(F.col("id").alias("frame_id"), F.lit(None).cast("timestamp").alias("received_at"), F.lit(payload).alias("payload"))
    assert topic_messages(counted_frames(frames)).count() == 800_000
