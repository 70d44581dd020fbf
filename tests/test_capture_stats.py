"""Capture statistics jobs against the row-at-a-time model."""

from __future__ import annotations

from datetime import timedelta

from tests import models
from tests.helpers import assert_rows_match, read_pandas
from tickstats.plans import capture_jobs


def _model_rows(root):
    lines = read_pandas(root, "tick_lines")
    return models.capture_rows(list(zip(lines.line_id, lines.line)))


def _by_line(df):
    return {r["line_id"]: r.asDict() for r in df.collect()}


def test_capture_tick_stats(spark, table_dir):
    rows = _model_rows(table_dir)
    exp = models.keyed_stats(rows)
    exp = {k: dict(v, category=v["key"]) for k, v in exp.items()}
    act = _by_line(capture_jobs.capture_tick_stats(spark, table_dir))
    assert_rows_match(act, exp, ["category", "idx", "mean", "components", "moving_average",
                                 "event_time"])


def test_full_warmup(spark, table_dir):
    exp = models.keyed_stats(_model_rows(table_dir), warmup="full")
    act = _by_line(capture_jobs.moving_average_full_warmup(spark, table_dir))
    assert_rows_match(act, exp, ["idx", "mean", "components", "moving_average"])


def test_final_stats_equal_last_rows(spark, table_dir):
    rows = _model_rows(table_dir)
    per_row = models.keyed_stats(rows)
    last = {}
    for lid, key, _, _ in rows:
        last[key] = dict(per_row[lid], last_line_id=lid)
    act = {r["category"]: r.asDict() for r in capture_jobs.capture_final_stats(spark, table_dir).collect()}
    assert_rows_match(act, last, ["last_line_id", "idx", "mean", "components", "moving_average",
                                  "event_time"])


def test_snapshots_and_live_series(spark, table_dir):
    rows = _model_rows(table_dir)
    per_row = models.keyed_stats(rows)
    snaps = {k: v for k, v in per_row.items() if v["idx"] % 50 == 0}
    act = _by_line(capture_jobs.periodic_snapshots(spark, table_dir))
    assert_rows_match(act, snaps, ["idx", "mean", "moving_average"])
    live = {k: v for k, v in per_row.items() if v["key"] == "ETH-USD-sell"}
    act = _by_line(capture_jobs.live_category_series(spark, table_dir))
    assert_rows_match(act, live, ["idx", "mean", "moving_average", "event_time"])
    assert capture_jobs.live_category_series(spark, table_dir, category="NO-SUCH").count() == 0


def test_registry_and_late_rows(spark, table_dir):
    rows = _model_rows(table_dir)
    first, count, max_seen, late = {}, {}, {}, {}
    for lid, key, _, t in rows:
        first.setdefault(key, lid)
        count[key] = count.get(key, 0) + 1
        if key in max_seen and t < max_seen[key]:
            late[lid] = dict(category=key, max_seen=max_seen[key],
                             lag_us=(max_seen[key] - t) // timedelta(microseconds=1))
        max_seen[key] = max(max_seen.get(key, t), t)
    order = sorted(first, key=first.get)
    exp = {k: dict(ordinal=i + 1, first_line_id=first[k], n_lines=count[k]) for i, k in enumerate(order)}
    act = {r["category"]: r.asDict() for r in capture_jobs.category_registry(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["ordinal", "first_line_id", "n_lines"])
    act = _by_line(capture_jobs.late_capture_ticks(spark, table_dir))
    assert_rows_match(act, late, ["category", "max_seen", "lag_us"])


def test_category_history(spark, table_dir):
    rows = _model_rows(table_dir)
    per_row = models.keyed_stats(rows)
    exp = {}
    for lid, key, _, t in rows:
        hour = t.replace(minute=0, second=0, microsecond=0)
        g = exp.setdefault((key, hour), dict(times=[], means=[], moving_averages=[]))
        g["times"].append(t)
        g["means"].append(per_row[lid]["mean"])
        g["moving_averages"].append(per_row[lid]["moving_average"])
    act = {(r["category"], r["hour"]): r.asDict()
           for r in capture_jobs.category_history(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["times", "means", "moving_averages"])


def test_invalid_lines_and_typed_ticks(spark, table_dir):
    lines = read_pandas(table_dir, "tick_lines")
    exp_bad, exp_ok = {}, {}
    for lid, fn, line in zip(lines.line_id, lines.file_name, lines.line):
        reason, f = models.capture_reason(line)
        if reason:
            exp_bad[lid] = dict(reason=reason, line=line, file_name=fn)
        elif models.fits_18_8(f[3]):
            exp_ok[lid] = dict(product_id=f[1], side=f[2], price=f[3])
    act = _by_line(capture_jobs.invalid_capture_lines(spark, table_dir))
    assert_rows_match(act, exp_bad, ["reason", "line", "file_name"])
    act = {k: dict(v, price=None if v["price"] is None else v["price"])
           for k, v in _by_line(capture_jobs.capture_to_ticks(spark, table_dir)).items()}
    assert set(act) == set(exp_ok)
    for k, v in exp_ok.items():
        assert act[k]["product_id"] == v["product_id"] and act[k]["side"] == v["side"]
        assert float(act[k]["price"]) == float(v["price"])


def test_line_counts(spark, table_dir):
    lines = read_pandas(table_dir, "tick_lines")
    g = lines.groupby("file_name").line_id.agg(["count", "min", "max"])
    exp = {fn: dict(n_lines=int(r["count"]), first_line_id=int(r["min"]), last_line_id=int(r["max"]))
           for fn, r in g.iterrows()}
    act = {r["file_name"]: r.asDict() for r in capture_jobs.capture_line_counts(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["n_lines", "first_line_id", "last_line_id"])


def test_odd_capture_lines(spark):
    from pyspark.sql import functions as F

    from tickstats.operators import capture
    # Made-up capture lines around the validity rules.
    rows = [
        (1, "l2update,ETH-USD,sell,3152.41,0.5,2026-03-02 10:00:01.123456"),
        (2, "l2update,ETH-USD,sell,-1,0,2026-03-02 10:00:02\r"),
        (3, "l2update,ETH-USD,sell,3152.,0.5,2026-03-02 10:00:03"),
        (4, "l2update,ETH-USD,sell, 12.5,0.5,2026-03-02 10:00:04"),
        (5, "l2update,ETH-USD,sell,12.5,0.5,2026-02-30 10:00:05"),
        (6, "l2update,ETH-USD,sell,12.5,0.5,2026-03-02 10:00:06.1234567"),
        (7, "type,product_id,side,price,size,time"),
        (8, "\r"),
        (9, None),
        (10, "l2update,ETH-USD,sell,12.5,n/a,2026-03-02 10:00:10,extra"),
        (11, "l2update,ETH-USD,sell,12345678901.5,1,2026-03-02 10:00:11"),
        (12, "l2update,ETH-USD"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string").withColumn("file_name", F.lit("f"))
    reasons = {r["line_id"]: r["reason"] for r in capture.parse_capture_lines(df).collect()}
    assert reasons == {1: None, 2: None, 3: "bad_price", 4: "bad_price", 5: "bad_time", 6: "bad_time",
                       7: "bad_price", 8: "blank", 9: "blank", 10: None, 11: None, 12: "too_few_fields"}
    typed = {r["line_id"]: r for r in capture.capture_to_ticks(df).collect()}
    assert set(typed) == {1, 2, 10}
    assert typed[10]["size"] is None and str(typed[2]["price"]) == "-1.00000000"
