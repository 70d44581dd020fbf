"""Jobs that follow a stream: messages counted once each, bars corrected by late ticks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import close, read_pandas
from tickstats.plans.feed_jobs import feed_final_stats
from tickstats.sources.storage import rename
from tickstats.streaming import entry_points
from tickstats.streaming.bars import BarWriter, corrected_bars
from tickstats.streaming.delivery import DeliveryWriter, message_files, run_delivery_stats
from tickstats.streaming.entry_points import late_bar_corrections, live_feed_delivery


def test_delivery_matches_the_feed(spark, small):
    want = {r.category: r for r in feed_final_stats(spark, small).collect()}
    got = {r.category: r for r in live_feed_delivery(spark, small, parts=3).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        w = want[key]
        assert (r.n_sent, r.idx, r.last_frame_id, r.last_pos, r.event_time) == (w.idx, w.idx, w.last_frame_id, w.last_pos, w.event_time)
        assert close(r["mean"], w["mean"]) and close(r.moving_average, w.moving_average)


def test_messages_sent_again_count_once(spark, tmp_path):
    text = lambda n: F.encode(n.cast("string"), "UTF-8")
    header = lambda name, n: F.struct(F.lit(name).alias("key"), text(n).alias("value"))
    line = F.concat(F.lit("l2update,A-B,buy,"), F.col("id"), F.lit(",1,2026-03-04 10:00:00"))
    messages = spark.range(1, 41).select(F.lit(None).cast("binary").alias("key"), F.encode(line, "UTF-8").alias("value"), F.array(header("frame_id", F.col("id")), header("pos", F.lit(0))).alias("headers"), "id")
    folder, writer = f"{tmp_path}/topic", DeliveryWriter(f"{tmp_path}/out")
    query = None
    for some in ("id > 20", "id <= 25", "id between 10 and 30"):  # out of order and repeated
        messages.filter(some).drop("id").write.mode("append").parquet(folder)
        query = query or run_delivery_stats(message_files(spark, folder), writer, f"{tmp_path}/checkpoint", {"processingTime": "0 seconds"})
        query.processAllAvailable()
    query.stop()
    row = writer.statistics(spark).first()
    assert (row.idx, row["mean"], row.components, row.frame_id) == (40, 20.5, [float(x) for x in range(31, 41)], 40)


@pytest.mark.parametrize("parts", [1, 5])
def test_late_bars(spark, small, parts):
    lines = read_pandas(small, "tick_lines")
    latest, bars = None, {}
    for i, key, price, time in sorted(models.capture_rows(list(zip(lines.line_id, lines.line)))):
        minute = time.replace(second=0, microsecond=0)
        late = latest is not None and (latest - minute).total_seconds() >= 60
        bars.setdefault((key, minute), []).append((time, i, float(price), late))
        latest = time if latest is None else max(latest, time)
    bar = lambda t: (min(t)[2], max(p[2] for p in t), min(p[2] for p in t), max(t)[2]) if t else (None,) * 4
    want = {k: (sum(p[3] for p in t), *bar([p for p in t if not p[3]]), *bar(t), len(t)) for k, t in bars.items() if any(p[3] for p in t)}
    got = {(r.category, r.minute.replace(tzinfo=next(iter(bars))[1].tzinfo)): tuple(r)[2:] for r in late_bar_corrections(spark, small, parts).collect()}
    assert got == want and want


def test_corrected_bars_are_not_sent_around(spark, tmp_path, monkeypatch):
    sent, broadcast = [], F.broadcast

    def counted(table):
        sent.append(table.count())
        return broadcast(table)

    monkeypatch.setattr(F, "broadcast", counted)
    line = "concat('l2update,A-B,buy,', id, ',1,2026-03-04 10:', lpad(id % 50, 2, '0'), ':00')"
    writer = BarWriter(f"{tmp_path}/bars")
    writer(spark.range(50).selectExpr("id AS line_id", f"{line} AS line"), 0)
    writer(spark.range(50, 90).selectExpr("id AS line_id", f"{line} AS line"), 1)
    bars = {r.minute.minute: (r.n_late, r.old_close, r.close, r.n_ticks) for r in corrected_bars(spark, f"{tmp_path}/bars").collect()}
    assert bars == {m: (1, float(m), float(m + 50), 2) for m in range(40)}
    assert sent and max(sent) == 1


def test_a_part_arrives_all_at_once(spark, tmp_path, monkeypatch):
    seen, landing = [], f"{tmp_path}/landing"

    def watched(session, name, to):
        seen.append(spark.read.option("recursiveFileLookup", True).schema("id bigint").parquet(landing).count())
        rename(session, name, to)

    monkeypatch.setattr(entry_points, "rename", watched)
    for _ in entry_points.arrivals(spark, spark.range(0, 90, 1, 4), "id", landing, 3):
        pass
    assert seen == [0, 30, 60] and spark.read.option("recursiveFileLookup", True).parquet(landing).count() == 90
