"""Values beyond the exact decimal type count and are summed; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickstats.functions.json import parse_json_object
from tickstats.functions.text import hour_folder, utc_text
from tickstats.operators import series
from tickstats.operators.capture import valid_capture_ticks
from tickstats.operators.running import block_of_sequence, final_stats, running_stats

PRICES = ["10", "1234567890123456789012", "0.123456789", "0.000000000004", "-2.5", "1234567890123456789012"]


@pytest.mark.parametrize("block_size", [2, 1 << 20])
def test_every_price_enters_sum_and_window(spark, block_size):
    lines = spark.createDataFrame(
        [(i, f"l2update,A-B,buy,{p},1,2026-03-04 10:00:00") for i, p in enumerate(PRICES, 1)], "line_id long, line string")
    ticks, block = valid_capture_ticks(lines), block_of_sequence("line_id", block_size)
    values = [float(p) for p in PRICES]
    rows = running_stats(ticks, ["category"], ["line_id"], "price_text", block=block, window=3).orderBy("line_id").collect()
    for n, row in enumerate(rows, 1):
        assert row["mean"] == pytest.approx(sum(values[:n]) / n, rel=1e-12)
        assert row["components"] == values[1:n][-3:]
    last = final_stats(ticks, ["category"], ["line_id"], "price_text", window=3).first()
    assert (last["idx"], last["components"]) == (6, values[-3:])
    assert last["mean"] == pytest.approx(sum(values) / 6, rel=1e-12)


def test_series_adds_large_values(spark):
    lines = spark.createDataFrame([(1, "a,1e20"), (2, "b,5"), (3, "c,nan")], "line_id long, line string")
    assert series.series_total(lines).first().asDict() == {"n": 2, "mean": 5e19}
    means = {r["line_id"]: r["mean"] for r in series.series_running_mean(lines).collect()}
    assert means == {1: 1e20, 2: 5e19}


def test_utc_text_in_zones_with_daylight_saving(spark):
    start = int(dt.datetime(2026, 3, 8, tzinfo=dt.UTC).timestamp() * 1e6)
    times = [start + h * 1_800_000_000 + 120 for h in range(48)] + [-1]
    x = spark.createDataFrame([(t,) for t in times], "us long").withColumn("t", F.timestamp_micros("us"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r[0]: (r[1], r[2]) for r in x.select("us", utc_text(F.col("t")), hour_folder(F.col("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for us in times:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
        assert got[us] == (t.strftime("%Y-%m-%d %H:%M:%S.%f"), t.strftime("%Y-%m-%d--%H"))


def test_objects_may_repeat_a_member(spark):
    x = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1}]',), ('{"a": 1} {}',)], "t string")
    assert [r[0] for r in x.select(parse_json_object(F.col("t")).isNotNull()).collect()] == [True, False, False]
