"""Merged result files: no row lost or repeated, however the stream is cut or a merge ends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickstats.operators import running
from tickstats.sources.files import read_all_files, read_result_files
from tickstats.sources.storage import file_names, remove
from tickstats.streaming import merging
from tickstats.streaming.entry_points import capture_round_trip, compacted_result_files, feed_capture_entry, late_bar_corrections, live_feed_delivery, stats_run_comparison, tick_stats_entry, topic_round_trip
from tickstats.streaming.merging import HourMerger, last_merge, read_results
from tickstats.streaming.sinks import write_batch

SCHEMA = "line_id bigint, idx bigint, run string, hour string"


def write(spark, path, batch, hours):
    """Four rows of each hour, numbered by batch."""
    ids = spark.range(batch * 100, batch * 100 + 4 * len(hours)).withColumn("k", F.col("id") % 100)
    rows = ids.select(F.col("id").alias("line_id"), "k", F.lit("file").alias("run"), F.get(F.array(*map(F.lit, hours)), (F.col("k") / 4).cast("int")).alias("hour"))
    write_batch(rows.withColumnRenamed("k", "idx"), path, batch, ["run", "hour"])
    return {r.line_id for r in ids.select(F.col("id").alias("line_id")).collect()}


def test_each_row_once_through_merges(spark, tmp_path):
    path = f"{tmp_path}/results"
    merger = HourMerger(path, SCHEMA, max_rows=10, every=100)
    seen, ids = set(), lambda: sorted(r.line_id for r in read_results(spark, path, SCHEMA).collect())
    for batch in range(9):
        seen |= write(spark, path, batch, ["h1", "h2"] if batch < 6 else ["h2", "h3"])
        merger.after_batch(spark, batch)
        begun = read_results(spark, path, SCHEMA)  # a reader that starts before the merge
        if batch in (3, 7):
            assert merger.merge(spark, batch, "h3") == 2
            assert sorted(r.line_id for r in begun.collect()) == sorted(seen)
        assert ids() == sorted(seen)
    write(spark, path, 3, ["h1", "h2"])  # a batch that is run again after it was merged
    assert ids() == sorted(seen)
    remove(spark, f"{path}-merges/{last_merge(spark, path)}/_SUCCESS")  # as if the last merge had been broken off
    seen |= write(spark, path, 9, ["h1", "h1"])
    merger.batches.add(9)
    assert merger.merge(spark, 9) == 3
    assert ids() == sorted(seen)
    files = read_results(spark, path, SCHEMA, "file").groupBy("hour", "file").count().collect()
    assert max(r["count"] for r in files) <= 10
    rows = {h: sum(r["count"] for r in files if r.hour == h) for h in ("h1", "h2", "h3")}
    assert {h: sum(r.hour == h for r in files) for h in rows} == {h: -(-n // 10) for h, n in rows.items()}
    assert merger.merge(spark, 9) == 0


def test_replaced_files_go(spark, tmp_path):
    path = f"{tmp_path}/results"
    merger = HourMerger(path, SCHEMA, every=4)
    for batch in range(24):
        write(spark, path, batch, ["h1", "h2" if batch < 20 else "h3"])
        merger.after_batch(spark, batch)
    left = [f for f in file_names(spark, path) + file_names(spark, f"{path}-merged") if "hour=h1" in f and f.endswith(".parquet")]
    assert len(left) < 12 and read_results(spark, path, SCHEMA).count() == 24 * 8


def test_statistics_merged_by_hour(spark, small):
    want = tick_stats_entry(spark, small).groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count("*").alias("n"), F.countDistinct("category").alias("c"), F.min("line_id").alias("a"), F.max("line_id").alias("b"))
    expected = {r.hour: (r.n, r.c, r.a, r.b, -(-r.n // 20)) for r in want.collect()}
    got = compacted_result_files(spark, small, parts=4, max_rows=20)
    assert {r.hour: tuple(r)[1:] for r in got.collect()} == expected


def test_hidden_files_are_read(spark, tmp_path):
    folder = f"{tmp_path}/results/file/2026-03-02--10"
    os.makedirs(folder)
    for name, lines in (("part-1", "a\nb\n"), (".part-0", "c\nd")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(lines)
    got = {(r.path, r.line) for r in read_result_files(spark, f"{tmp_path}/results").collect()}
    at = "results/file/2026-03-02--10"
    assert got == {(f"{at}/part-1", "a"), (f"{at}/part-1", "b"), (f"{at}/.part-0", "c"), (f"{at}/.part-0", "d")}
    table = f"{tmp_path}/table"
    spark.range(5).withColumn("k", F.lit("x")).repartition(1).write.partitionBy("k").parquet(table)
    part = next(n for n in os.listdir(f"{table}/k=x") if n.endswith(".parquet"))
    os.rename(f"{table}/k=x/{part}", f"{table}/k=x/.{part}")
    with open(f"{table}/k=x/.unfinished.parquet", "w") as f:
        f.write("PAR1")
    assert sorted(r.id for r in read_all_files(spark, table, "id bigint, k string").collect()) == [0, 1, 2, 3, 4]


@pytest.fixture(scope="module")
def without_rows(spark, small, tmp_path_factory):
    """Tables without rows, and a capture in which no line is valid."""
    folders = []
    for some in (False, True):
        at = str(tmp_path_factory.mktemp("tables"))
        for name in ("tick_lines", "feed_frames", "topic_records"):
            rows = spark.read.parquet(f"{small}/{name}.parquet").limit(3 if some else 0)
            for column in {"line", "payload"} & set(rows.columns):
                rows = rows.withColumn(column, F.lit("not valid"))
            rows.write.parquet(f"{at}/{name}.parquet")
        folders.append(at)
    return folders


@pytest.mark.parametrize("job", [tick_stats_entry, stats_run_comparison, feed_capture_entry, capture_round_trip, topic_round_trip, compacted_result_files,
                                 late_bar_corrections, live_feed_delivery])
def test_streaming_jobs_without_valid_rows(spark, without_rows, job):
    empty, invalid = (job(spark, folder) for folder in without_rows)
    assert empty.columns == invalid.columns and empty.count() == invalid.count() == 0


def test_merging_keeps_no_copy_of_the_rows(spark, tmp_path, monkeypatch):
    kept = []

    def counted(table):
        kept.append(table.count())
        return table

    for module in (merging, running):
        monkeypatch.setattr(module, "materialize", counted)
    path = f"{tmp_path}/results"
    merger = HourMerger(path, SCHEMA, max_rows=10, every=100)
    for batch in range(6):
        write(spark, path, batch, ["h1", "h2"])
        merger.after_batch(spark, batch)
        if batch in (3, 5):
            assert merger.merge(spark, batch) == 2
    assert read_results(spark, path, SCHEMA).count() == 48 and max(kept) <= 4 * 2  # hours by batch
