"""Physical plans: no Python in any batch job, and no window that puts all
rows of a key (or all rows) into one task."""

from __future__ import annotations

import re

import pytest

from tickstats.plans import capture_jobs, feed_jobs, report_jobs, text_jobs, topic_jobs

JOBS = [getattr(m, n) for m, names in [
    (capture_jobs, ["capture_tick_stats", "capture_final_stats", "moving_average_full_warmup", "periodic_snapshots",
                    "category_history", "late_capture_ticks", "capture_to_ticks", "result_line_render"]),
    (feed_jobs, ["decode_frames", "live_feed_stats", "feed_final_stats", "capture_cap_admission", "invalid_frames"]),
    (topic_jobs, ["topic_tick_stats", "topic_final_stats", "invalid_topic_records"]),
    (report_jobs, ["results_report", "run_timing"]),
    (text_jobs, ["word_count", "series_running_mean"]),
] for n in names]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan), plan


@pytest.mark.parametrize("job", [capture_jobs.capture_tick_stats, topic_jobs.topic_tick_stats,
                                 feed_jobs.live_feed_stats], ids=lambda j: j.__name__)
def test_row_windows_are_blocked(spark, small, job):
    plan = _plan(job(spark, small))
    row_windows = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)\)", plan)
    assert row_windows and all("__blk" in w for w in row_windows), row_windows
