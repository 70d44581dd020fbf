"""Chart points against a point-at-a-time version."""

from __future__ import annotations

import math
from collections import defaultdict

from tickstats.plans.report_jobs import chart_points, results_report


def test_points(spark, table_dir, tmp_path):
    series = defaultdict(list)
    for r in results_report(spark, table_dir).collect():
        for measure in ("mean", "moving_average"):
            value = r[measure]
            if r.event_time is not None and value is not None and math.isfinite(value):
                series[r.run, r.category, measure].append((r.event_time, value, r.line_id))
    want = set()
    for key, points in series.items():
        times = [p[0] for p in points]
        span = (max(times) - min(times)) // (times[0] - times[0]).resolution + 1
        pixels = defaultdict(list)
        for t, value, line in points:
            pixels[(t - min(times)) // (t - t).resolution * 640 // span].append((t, value, line))
        for pixel, some in pixels.items():
            kept = {min(some, key=lambda p: (p[0], p[2])), max(some, key=lambda p: (p[0], p[2])), min(some, key=lambda p: (p[1], p[2])), min(some, key=lambda p: (-p[1], p[2]))}
            want |= {(*key, p[2], pixel, p[0], p[1]) for p in kept}
    path = str(tmp_path / "points")
    assert {tuple(r) for r in chart_points(spark, table_dir, path).collect()} == want
    names = ["run", "category", "measure", "line_id", "pixel", "event_time", "value"]
    chart_points(spark, table_dir, path)
    assert spark.read.parquet(path).select(*names).count() == len(want)
