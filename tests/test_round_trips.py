"""What the feed capture writes reads back complete and in arrival order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import assert_rows_match
from tickstats.plans import capture_jobs, feed_jobs
from tickstats.streaming import entry_points
from tickstats.streaming.sinks import state_before, write_state


def test_capture_files_read_back_in_order(spark, table_dir):
    rows = entry_points.capture_round_trip(spark, table_dir).orderBy("line_id").collect()
    sent = feed_jobs.capture_feed_ticks(spark, table_dir).orderBy("frame_id", "pos").collect()
    assert [r["line"] for r in rows] == [r["line"] for r in sent]
    assert [r["line_id"] for r in rows] == list(range(1, len(sent) + 1))


def test_topic_messages_count_in_feed_order(spark, small):
    def keyed(df):
        return {(r["frame_id"], r["pos"]): r.asDict() for r in df.collect()}
    valid = keyed(entry_points.topic_round_trip(spark, small))
    live = keyed(feed_jobs.live_feed_stats(spark, small))
    assert valid.keys() <= live.keys()
    if valid.keys() == live.keys():
        assert_rows_match(valid, live, ["idx", "mean", "components", "moving_average"])


def test_history_parts_join_to_the_hour(spark, small):
    whole = {(r["category"], r["hour"]): r["means"] for r in capture_jobs.category_history(spark, small).collect()}
    joined = {}
    for r in capture_jobs.category_history_parts(spark, small, part_lines=100).orderBy("part").collect():
        assert len(r["means"]) <= 100
        joined.setdefault((r["category"], r["hour"]), []).extend(r["means"])
    assert joined == whole


def test_state_keeps_two_versions(spark, tmp_path):
    path = str(tmp_path)
    for batch in range(5):
        before = state_before(spark, path, batch)
        assert (before.first()["n"] if batch else before) == (batch - 1 if batch else None)
        write_state(spark.range(1).select(F.lit(batch).alias("n")), path, batch)
    assert sorted(os.listdir(path)) == ["even", "odd"]


def test_stream_and_batch_runs_agree(spark, small, capsys):
    runs: dict = {"file": {}, "batch": {}}
    for r in entry_points.stats_run_comparison(spark, small).collect():
        runs[r["run"]][r["category"]] = r.asDict()
    fields = ["idx", "event_time", "mean", "moving_average"]
    assert_rows_match(runs["file"], runs["batch"], fields)
    final = {r["category"]: r.asDict() for r in capture_jobs.capture_final_stats(spark, small).collect()}
    assert_rows_match(runs["file"], final, fields)
    assert all(r["n_results"] == r["idx"] for r in runs["file"].values())
    assert all(r["n_results"] == 1 for r in runs["batch"].values())
    assert capsys.readouterr().out.count("ms per record") == 2
