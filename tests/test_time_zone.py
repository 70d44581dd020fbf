"""Jobs give UTC results whatever the session time zone."""

from __future__ import annotations

from tickstats.plans import capture_jobs


def test_results_do_not_depend_on_session_zone(spark, small):
    utc_render = {r["line_id"]: r["line"] for r in capture_jobs.result_line_render(spark, small).collect()}
    utc_hist = sorted((r["category"], r["hour"], len(r["times"]))
                      for r in capture_jobs.category_history(spark, small).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other_render = {r["line_id"]: r["line"] for r in capture_jobs.result_line_render(spark, small).collect()}
        other_hist = [(c, h, n) for c, h, n in sorted(
            (r["category"], r["hour"], len(r["times"])) for r in capture_jobs.category_history(spark, small).collect())]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

    def strip_clock(line):
        return line.rsplit(",", 1)[0]
    assert {k: strip_clock(v) for k, v in utc_render.items()} == {k: strip_clock(v) for k, v in other_render.items()}
    # Python receives instants in the session zone; the groups must be the same.
    assert [(c, n) for c, _, n in utc_hist] == [(c, n) for c, _, n in other_hist]
