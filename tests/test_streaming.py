"""Streaming jobs equal the batch jobs, whatever the micro-batch split, and
continue from their checkpoint after a restart without losing or repeating
rows."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_match
from tickstats.plans import capture_jobs, feed_jobs, text_jobs, topic_jobs
from tickstats.sources.tables import read_table
from tickstats.streaming import jobs


def _split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, with
    rising modification times so a file stream reads them in that order."""
    key = F.col(order_col)
    if dict(df.dtypes)[order_col] == "timestamp":
        key = F.unix_micros(key)
    df = df.withColumn("__o", key)
    bounds = df.approxQuantile("__o", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("__o") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("__o") <= edges[i + 1])
        tmp = os.path.join(folder, f"_tmp{i}")
        part.drop("__o").coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"part-{i:03d}.parquet")
        os.replace(os.path.join(tmp, src), dst)
        t = time.time() - 1000 + i
        os.utime(dst, (t, t))
        paths.append(dst)
    return paths


def _run_once(query):
    query.awaitTermination()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickstats-test-")


def test_file_stream_equals_batch_with_restart(spark, small, scratch):
    lines = read_table(spark, small, "tick_lines")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split_into_files(lines, "line_id", 4, staged)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for batch_files in (files[:2], files[2:]):
        for f in batch_files:
            os.replace(f, os.path.join(src, os.path.basename(f)))
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run_once(jobs.run_tick_stats(spark, "file", stream, output_path=out, checkpoint=ckpt,
                                      trigger={"availableNow": True}, console_rows=3))
    got = spark.read.parquet(out)
    assert got.select("batch").distinct().count() == 4
    act = {r["line_id"]: r.asDict() for r in got.collect()}
    exp = {r["line_id"]: r.asDict() for r in capture_jobs.capture_tick_stats(spark, small).collect()}
    assert_rows_match(act, exp, ["category", "event_time", "idx", "mean", "components", "moving_average"])
    quarantined = spark.read.parquet(os.path.join(out, "_quarantine")).count()
    assert quarantined == capture_jobs.invalid_capture_lines(spark, small).count()


def test_rerun_of_a_batch_does_not_duplicate(spark, small, scratch):
    lines = read_table(spark, small, "tick_lines", ["line_id", "line"])
    out = os.path.join(scratch, "out")
    writer = jobs.KeyedStatsBatchWriter(
        jobs.capture_stats_prepare, keys=["category"], order=["line_id"], value="price_text",
        block=lambda: F.lit(0).cast("long"), output_columns=["line_id", *jobs.STATS_COLUMNS],
        quarantine_columns=["line_id", "reason"], output_path=out,
        state_path=os.path.join(scratch, "state"))
    writer(lines.filter("line_id <= 1000"), 0)
    writer(lines.filter("line_id > 1000"), 1)
    writer(lines.filter("line_id > 1000"), 1)
    act = {r["line_id"]: r.asDict() for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(act)
    exp = {r["line_id"]: r.asDict() for r in capture_jobs.capture_tick_stats(spark, small).collect()}
    assert_rows_match(act, exp, ["idx", "mean", "components", "moving_average"])


def test_topic_stream_equals_batch(spark, small, scratch):
    records = read_table(spark, small, "topic_records")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(records, "timestamp", 3, src)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "out")
    _run_once(jobs.run_tick_stats(spark, "topic", stream, output_path=out, checkpoint=os.path.join(scratch, "ck"),
                                  trigger={"availableNow": True}))
    act = {(r["partition"], r["offset"]): r.asDict() for r in spark.read.parquet(out).collect()}
    exp = {(r["partition"], r["offset"]): r.asDict() for r in topic_jobs.topic_tick_stats(spark, small).collect()}
    assert_rows_match(act, exp, ["category", "idx", "mean", "components", "moving_average"])


def test_feed_capture_cap_across_batches(spark, small, scratch):
    frames = read_table(spark, small, "feed_frames")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(frames, "frame_id", 3, src)
    total = feed_jobs.capture_feed_ticks(spark, small).count()
    cap = total // 2
    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "out")
    _run_once(jobs.run_feed_capture(spark, "kafka", stream, output_path=out, checkpoint=os.path.join(scratch, "ck"),
                                    trigger={"availableNow": True}, cap=cap))
    act = {(r["frame_id"], r["pos"]): bytes(r["value"]) for r in spark.read.parquet(os.path.join(out, "topic")).collect()}
    exp = {(r["frame_id"], r["pos"]): bytes(r["value"]) for r in feed_jobs.capture_feed_topic(spark, small, cap).collect()}
    assert act == exp and 0 < len(act) < total


def test_feed_capture_files(spark, small, scratch):
    frames = read_table(spark, small, "feed_frames")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(frames, "frame_id", 2, src)
    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "out")
    _run_once(jobs.run_feed_capture(spark, "file", stream, output_path=out, checkpoint=os.path.join(scratch, "ck"),
                                    trigger={"availableNow": True}))
    act = {(r["frame_id"], r["pos"]): r["line"] for r in spark.read.parquet(os.path.join(out, "capture")).collect()}
    exp = {(r["frame_id"], r["pos"]): r["line"] for r in feed_jobs.capture_feed_ticks(spark, small).collect()}
    assert act == exp
    text = spark.read.text(os.path.join(out, "capture_text")).count()
    assert text == len(exp)
    bad = spark.read.parquet(os.path.join(out, "_quarantine")).count()
    assert bad == feed_jobs.invalid_frames(spark, small).count()


def test_series_streams(spark, small, scratch):
    lines = read_table(spark, small, "numeric_series")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(lines, "line_id", 3, src)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    total_path = os.path.join(scratch, "total")
    _run_once(jobs.run_series_total(stream, total_path, os.path.join(scratch, "ck1"), trigger={"availableNow": True}))
    got = spark.read.parquet(total_path).collect()[0]
    exp = text_jobs.series_mean_total(spark, small).collect()[0]
    assert got["n"] == exp["n"] and abs(got["mean"] - exp["mean"]) < 1e-9
    out = os.path.join(scratch, "running")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run_once(jobs.run_series_running_mean(stream, out, os.path.join(scratch, "ck2"), trigger={"availableNow": True}))
    act = {r["line_id"]: r.asDict() for r in spark.read.parquet(out).collect()}
    exp = {r["line_id"]: r.asDict() for r in text_jobs.series_running_mean(spark, small).collect()}
    assert_rows_match(act, exp, ["idx", "mean"])


def test_modes_and_windows_are_checked(spark, small):
    lines = read_table(spark, small, "tick_lines")
    with pytest.raises(ValueError):
        jobs.run_tick_stats(spark, "socket", lines, output_path="unused")
    with pytest.raises(ValueError):
        jobs.run_tick_stats(spark, "batch", lines, output_path="unused", window=0)
    with pytest.raises(ValueError):
        jobs.run_feed_capture(spark, "carrier-pigeon", lines)


def test_batch_mode_writes_final_rows(spark, small, scratch):
    lines = read_table(spark, small, "tick_lines", ["line_id", "line"])
    out = os.path.join(scratch, "results")
    final = jobs.run_tick_stats(spark, "batch", lines, output_path=out)
    written = spark.read.parquet(os.path.join(out, "run=batch"))
    assert written.count() == final.count() == capture_jobs.capture_final_stats(spark, small).count()


def test_live_series_stream(spark, small, scratch):
    lines = read_table(spark, small, "tick_lines")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(lines, "line_id", 2, src)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "live")
    _run_once(jobs.run_live_series(spark, stream, category="ETH-USD-sell", output_path=out,
                                   checkpoint=os.path.join(scratch, "ck"), trigger={"availableNow": True}))
    act = {r["line_id"]: r.asDict() for r in spark.read.parquet(out).collect()}
    exp = {r["line_id"]: r.asDict() for r in capture_jobs.live_category_series(spark, small).collect()}
    assert_rows_match(act, exp, ["idx", "mean", "moving_average", "event_time"])


def test_live_feed_stats_stream_equals_batch(spark, small, scratch):
    frames = read_table(spark, small, "feed_frames")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _split_into_files(frames, "frame_id", 3, src)
    total = feed_jobs.capture_feed_ticks(spark, small).count()
    for cap in (total // 3, 10**9):
        out = os.path.join(scratch, f"out{cap}")
        stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run_once(jobs.run_live_feed_stats(spark, stream, output_path=out, checkpoint=os.path.join(scratch, f"ck{cap}"),
                                           cap=cap, trigger={"availableNow": True}))
        act = {(r["frame_id"], r["pos"]): r.asDict() for r in spark.read.parquet(out).collect()}
        exp = {(r["frame_id"], r["pos"]): r.asDict() for r in feed_jobs.live_feed_stats(spark, small, cap=cap).collect()}
        assert_rows_match(act, exp, ["category", "event_time", "idx", "mean", "components", "moving_average"])


def test_file_mode_on_raw_capture_text(spark, small, scratch):
    lines = read_table(spark, small, "tick_lines").orderBy("line_id").collect()
    src = os.path.join(scratch, "capture")
    os.makedirs(src)
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(r["line"])
    for i, (name, body) in enumerate(sorted(files.items())):
        path = os.path.join(src, os.path.basename(name))
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(body) + "\n")
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
    out = os.path.join(scratch, "out")
    stream = jobs.capture_text_stream(spark, src, max_files_per_trigger=2)
    _run_once(jobs.run_tick_stats(spark, "file", stream, output_path=out, checkpoint=os.path.join(scratch, "ck"),
                                  trigger={"availableNow": True}))
    act = {r["line_id"]: r.asDict() for r in spark.read.parquet(out).collect()}
    exp = {r["line_id"]: r.asDict() for r in capture_jobs.capture_tick_stats(spark, small).collect()}
    assert_rows_match(act, exp, ["category", "event_time", "idx", "mean", "components", "moving_average"])


def test_topic_archive_resumes_without_gaps_or_repeats(spark, small, scratch):
    records = read_table(spark, small, "topic_records")
    staged = os.path.join(scratch, "staged")
    src = os.path.join(scratch, "src")
    os.makedirs(staged)
    os.makedirs(src)
    files = _split_into_files(records, "offset", 4, staged)
    archive, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    for part in (files[:2], files[2:]):
        for f in part:
            os.replace(f, os.path.join(src, os.path.basename(f)))
        stream = spark.readStream.schema(records.schema).parquet(src)
        _run_once(jobs.run_topic_archive(stream, archive, ckpt, trigger={"availableNow": True}))
    got = spark.read.parquet(archive)
    assert got.count() == records.count()
    assert got.select("topic", "partition", "offset").distinct().count() == records.count()
    nulls = got.filter(F.col("value").isNull()).count()
    assert nulls == records.filter(F.col("value").isNull()).count()


def test_series_total_entry_point(spark, small):
    from tickstats.streaming import entry_points
    got = entry_points.series_mean_total_stream(spark, small).collect()
    exp = text_jobs.series_mean_total(spark, small).collect()
    assert len(got) == 1 and got[0]["n"] == exp[0]["n"] and abs(got[0]["mean"] - exp[0]["mean"]) < 1e-9
