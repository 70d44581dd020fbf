"""The command line runs named jobs."""

from __future__ import annotations

import os
import tempfile

from tickstats.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"capture_tick_stats", "decode_frames", "word_count", "results_report", "topic_final_stats"} <= names
    assert "tick_stats" not in names


def test_job_writes_parquet(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="tickstats-test-"), "counts")
    assert main(["capture_line_counts", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run_timing", small]) == 0
