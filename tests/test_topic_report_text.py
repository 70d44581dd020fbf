"""Topic, report, word and series jobs against plain-Python answers."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

from tests import models
from tests.helpers import assert_rows_match, read_pandas
from tickstats.operators import report, words
from tickstats.plans import capture_jobs, report_jobs, text_jobs, topic_jobs


def _topic_model(root):
    t = read_pandas(root, "topic_records")
    t = t[t.topic == "l2-ticks"]
    valid, bad = [], {}
    for rec in t.itertuples():
        key = (rec.partition, rec.offset)
        if rec.value is None:
            bad[key] = "null_value"
            continue
        try:
            text = bytes(rec.value).decode("utf-8")
        except UnicodeDecodeError:
            bad[key] = "not_utf8"
            continue
        f = text.split(",")
        if len(f) != 6:
            bad[key] = "field_count"
        elif not (models.fits_18_8(f[3]) and models.fits_18_8(f[4])):
            bad[key] = "bad_number"
        elif models.parse_time(f[5]) is None:
            bad[key] = "bad_time"
        else:
            valid.append(((rec.timestamp, rec.partition, rec.offset), f))
    valid.sort(key=lambda v: v[0])
    return valid, bad


def test_topic_jobs(spark, table_dir):
    valid, bad = _topic_model(table_dir)
    act = {(r["partition"], r["offset"]): r["reason"] for r in topic_jobs.invalid_topic_records(spark, table_dir).collect()}
    assert act == bad
    rows = [((o[1], o[2]), f"{f[1]}-{f[2]}", Decimal(f[3]), models.parse_time(f[5])) for o, f in valid]
    per_row = models.keyed_stats(rows)
    act = {(r["partition"], r["offset"]): r.asDict() for r in topic_jobs.topic_tick_stats(spark, table_dir).collect()}
    exp = {k: dict(v, category=v["key"]) for k, v in per_row.items()}
    assert_rows_match(act, exp, ["category", "idx", "mean", "components", "moving_average", "event_time"])
    last = {}
    for k, key, _, _ in rows:
        last[key] = dict(per_row[k], last_partition=k[0], last_offset=k[1])
    act = {r["category"]: r.asDict() for r in topic_jobs.topic_final_stats(spark, table_dir).collect()}
    assert_rows_match(act, last, ["last_partition", "last_offset", "idx", "mean", "moving_average", "event_time"])
    typed = {(r["partition"], r["offset"]): r for r in topic_jobs.topic_to_ticks(spark, table_dir).collect()}
    assert set(typed) == {(o[1], o[2]) for o, _ in valid}


PATTERN = re.compile(report.RESULT_LINE_PATTERN)


def _report_model(root):
    r = read_pandas(root, "result_lines")
    out = {}
    for lid, path, line in zip(r.line_id, r.path, r.line):
        text = line[:-1] if line.endswith("\r") else line
        m = PATTERN.match(text)
        if not m:
            continue
        g = m.groups()

        def num(s, cast=float):
            try:
                return cast(s)
            except ValueError:
                return None
        ma = num(g[5])
        out[lid] = dict(run=path.split("/")[1], category=g[0], mean=num(g[1]), idx=num(g[3], int),
                        moving_average=None if ma == -1 else ma, clock_seconds=num(g[6]))
    return out


def test_results_report_and_timing(spark, table_dir):
    exp = _report_model(table_dir)
    act = {r["line_id"]: r.asDict() for r in report_jobs.results_report(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["run", "category", "mean", "idx", "moving_average", "clock_seconds"])
    runs = {}
    for v in exp.values():
        runs.setdefault(v["run"], []).append(v["clock_seconds"])
    exp_t = {}
    for run, clocks in runs.items():
        c = [x for x in clocks if x is not None]
        el = max(c) - min(c)
        exp_t[run] = dict(n_records=len(clocks), elapsed_seconds=el, ms_per_record=el / len(clocks) * 1000)
    act = {r["run"]: r.asDict() for r in report_jobs.run_timing(spark, table_dir).collect()}
    assert_rows_match(act, exp_t, ["n_records", "elapsed_seconds", "ms_per_record"])
    first = {}
    for lid in sorted(exp):
        v = exp[lid]
        first.setdefault((v["run"], v["category"]), [lid, 0])[1] += 1
    exp_c = {}
    for run in runs:
        keys = sorted((k for k in first if k[0] == run), key=lambda k: first[k][0])
        for i, k in enumerate(keys):
            exp_c[k] = dict(ordinal=i + 1, first_line_id=first[k][0], n_lines=first[k][1])
    act = {(r["run"], r["category"]): r.asDict() for r in report_jobs.distinct_result_categories(spark, table_dir).collect()}
    assert_rows_match(act, exp_c, ["ordinal", "first_line_id", "n_lines"])


def test_rendered_lines_read_back(spark, table_dir):
    rendered = capture_jobs.result_line_render(spark, table_dir)
    stats = {r["line_id"]: r for r in capture_jobs.capture_tick_stats(spark, table_dir).collect()}
    for r in rendered.collect():
        m = PATTERN.match(r["line"])
        assert m, r["line"]
        s = stats[r["line_id"]]
        g = m.groups()
        assert g[0] == s["category"] and int(g[3]) == s["idx"] == r["idx"]
        assert abs(float(g[1]) - s["mean"]) <= 1e-6 * abs(s["mean"])
        assert g[2] == s["event_time"].strftime("%Y-%m-%d %H:%M:%S.%f")
        ma = float(g[5])
        assert (s["moving_average"] is None and ma == -1) or abs(ma - s["moving_average"]) <= 1e-6 * abs(ma)
        assert len(g[4].split(",")) == 10


def test_words(spark, table_dir):
    t = read_pandas(table_dir, "text_lines")
    exp = Counter(w for line in t.line for w in models.split_words(line))
    act = {r["word"]: r["count"] for r in text_jobs.word_count(spark, table_dir).collect()}
    assert act == dict(exp)
    toks = {(r["line_id"], r["pos"]): r["token"] for r in text_jobs.tokenize_lines(spark, table_dir).collect()}
    assert toks == {(lid, i): w for lid, line in zip(t.line_id, t.line) for i, w in enumerate(line.split())}


def test_separator_characters(spark):
    # Every separator Python's str.split() knows, between made-up words.
    seps = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0        　"
    line = "a" + "b".join(seps) + "c,​d"
    df = spark.createDataFrame([(1, line), (2, ""), (3, "  　 ")], "line_id long, line string")
    got = [r["token"] for r in words.tokenize(df).orderBy("line_id", "pos").collect()]
    assert got == line.split()


def test_series(spark, table_dir):
    s = read_pandas(table_dir, "numeric_series")
    num = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    n, total, exp = 0, Decimal(0), {}
    for lid, line in sorted(zip(s.line_id, s.line)):
        f = line.split(",")
        if len(f) < 2:
            continue
        v = f[1].strip(" ")
        if not num.fullmatch(v) or abs(float(v)) == float("inf"):
            continue
        n += 1
        total += Decimal(v)
        exp[lid] = dict(idx=n, mean=float(total) / n)
    act = {r["line_id"]: r.asDict() for r in text_jobs.series_running_mean(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["idx", "mean"])
    row = text_jobs.series_mean_total(spark, table_dir).collect()[0]
    assert row["n"] == n and abs(row["mean"] - float(total) / n) < 1e-9
