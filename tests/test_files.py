"""Text files read back with their line order."""

from __future__ import annotations

import os
import tempfile

from tickstats.sources.files import read_numbered_lines, with_line_ids


def test_numbered_lines_keep_file_and_line_order(spark):
    folder = tempfile.mkdtemp(prefix="tickstats-test-")
    # Made-up capture files; the second has no final newline and a blank line.
    files = {
        "ticks-000.data": "l2update,ETH-USD,buy,1.0,1,2024-01-01 10:00:01\nl2update,ETH-USD,buy,2.0,1,2024-01-01 10:00:02\n",
        "ticks-001.data": "l2update,ETH-EUR,sell,3.0,1,2024-01-01 10:00:03\n\nlast",
    }
    os.makedirs(os.path.join(folder, "capture"))
    for name, text in files.items():
        with open(os.path.join(folder, "capture", name), "w", encoding="utf-8") as f:
            f.write(text)
    lines = with_line_ids(read_numbered_lines(spark, folder))
    got = [r["line"] for r in lines.orderBy("line_id").collect()]
    expected = files["ticks-000.data"].rstrip("\n").split("\n") + files["ticks-001.data"].split("\n")
    assert got == expected
    assert [r["line_id"] for r in lines.orderBy("line_id").collect()] == list(range(1, len(expected) + 1))


def test_result_files_round_trip(spark, small):
    from pyspark.sql import functions as F

    from tickstats.operators.report import parse_result_lines
    from tickstats.plans import capture_jobs
    from tickstats.sources.files import read_result_files
    from tickstats.streaming.jobs import render_result_files

    out = os.path.join(tempfile.mkdtemp(prefix="tickstats-test-"), "results")
    stats = capture_jobs.tick_stats(capture_jobs.valid_ticks(spark, small)).withColumn("run", F.lit("file"))
    render_result_files(stats, out)
    report = parse_result_lines(read_result_files(spark, out))
    assert report.count() == stats.count()
    assert {r["run"] for r in report.select("run").distinct().collect()} == {"file"}
    got = sorted((r["category"], r["idx"], round(r["mean"], 6)) for r in report.collect())
    exp = sorted((r["category"], r["idx"], round(r["mean"], 6)) for r in stats.collect())
    assert got == exp


def test_line_order_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="tickstats-test-")
    names = ["a.txt", "b.txt"]
    expected = []
    for n in names:
        lines = [f"{n}-line-{i:04d}" + ("x" * (i % 7)) for i in range(400)]
        expected += lines
        with open(os.path.join(folder, n), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = with_line_ids(read_numbered_lines(spark, folder))
        assert df.select("file_name").distinct().count() == 2
        got = [r["line"] for r in df.orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
