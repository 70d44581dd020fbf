"""Loading capture files once each, with lasting numbers of product-sides."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import models
from tests.helpers import read_pandas
from tickstats.plans import capture_jobs
from tickstats.sources.loads import load_files, loaded_ticks, stored
from tickstats.sources.storage import remove


def expected(table_dir):
    lines = read_pandas(table_dir, "tick_lines")
    first = lines.groupby("file_name").line_id.min()
    place = {f: n for n, (_, f) in enumerate(sorted((i, f) for f, i in first.items()), 1)}
    valid = {i: (key, price) for i, key, price, _ in models.capture_rows(list(zip(lines.line_id, lines.line)))}
    numbers, want = {}, {}
    for _, i, file in sorted((place[f], i, f) for i, f in zip(lines.line_id, lines.file_name)):
        if i in valid:
            key, price = valid[i]
            want[i] = (file, place[file], numbers.setdefault(key, len(numbers) + 1), key, float(price))
    return want


def rows(df):
    return {r.line_id: (r.file_name, r.load_no, r.category_id, r.category, r.price) for r in df.collect()}


def test_two_runs(spark, table_dir):
    assert rows(capture_jobs.incremental_tick_load(spark, table_dir)) == expected(table_dir)


def test_broken_and_repeated_loads(spark, small, tmp_path):
    want, store = expected(small), str(tmp_path)
    lines = spark.read.parquet(f"{small}/tick_lines.parquet").withColumn("file_name", F.concat("file_name", (F.col("line_id") / 400).cast("int").cast("string")))
    names = [r[0] for r in lines.groupBy("file_name").agg(F.min("line_id").alias("a")).orderBy("a").collect()]
    assert load_files(lines.filter(F.col("file_name").isin(names[:2])), store) == 2
    before = rows(loaded_ticks(spark, store))
    assert load_files(lines.filter(F.col("file_name").isin(names[:2])), store) == 0
    assert load_files(lines.filter(F.col("file_name").isin(names[1:3])), store) == 1
    remove(spark, f"{store}/files/2/_SUCCESS")  # as if the second load had been broken off
    assert rows(loaded_ticks(spark, store)) == before
    assert load_files(lines, store) == len(names) - 2 and load_files(lines, store) == 0
    got = rows(loaded_ticks(spark, store))
    assert {i: v[2:] for i, v in got.items()} == {i: v[2:] for i, v in want.items()}
    assert stored(spark, store, "invalid").count() == lines.count() - len(got)
