"""File and console outputs of the report and word-count jobs."""

from __future__ import annotations

import os
import tempfile

from tickstats.plans import capture_jobs, report_jobs, text_jobs
from tickstats.streaming.jobs import render_result_files


def test_chart_series_replaces_only_present_pairs(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="tickstats-test-"), "series")
    first = report_jobs.write_chart_series(spark, small, path)
    n = first.count()
    assert spark.read.parquet(path).count() == n
    report_jobs.write_chart_series(spark, small, path)
    assert spark.read.parquet(path).count() == n
    pairs = {(r["category"], r["run"]) for r in spark.read.parquet(path).select("category", "run").distinct().collect()}
    assert pairs == {(r["category"], r["run"]) for r in first.select("category", "run").distinct().collect()}


def test_word_count_text_output(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="tickstats-test-"), "counts")
    counts = text_jobs.write_word_count(spark, small, out)
    lines = spark.read.text(out)
    assert lines.count() == counts.count()
    assert lines.filter(~lines.value.rlike(r"^\(.*,[0-9]+\)$")).count() == 0
    text_jobs.write_word_count(spark, small, None)


def test_result_files_read_back_as_report(spark, small):
    from pyspark.sql import functions as F
    out = os.path.join(tempfile.mkdtemp(prefix="tickstats-test-"), "results")
    stats = capture_jobs.tick_stats(capture_jobs.valid_ticks(spark, small)).withColumn("run", F.lit("file"))
    render_result_files(stats, out)
    back = spark.read.text(out)
    assert back.count() == stats.count()
    assert back.filter(~back.value.rlike(r"^\(.*\)$")).count() == 0


def test_print_run_timing(spark, small, capsys):
    report_jobs.print_run_timing(spark, small)
    assert "ms_per_record" in capsys.readouterr().out
