"""Result files of the statistics job: rendering lines and reading them back.

A result line is ``(category,mean,time,idx,(c1,...,cN),moving_average,clock)``
with the trailing-value buffer padded on the left with -1 and -1 standing for
a missing moving average. Files live under ``results/<run>/<hour>/<file>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickstats.functions.text import strip_trailing_cr, utc_text

# Pattern of one result line; group 5, the value buffer, is not read back.
RESULT_LINE_PATTERN = r"^\(([^,]*),([^,]*),([^,]*),([^,]*),\(([^)]*)\),([^,]*),([^,]*)\)$"
# Placeholder for missing values in result lines.
MISSING = -1.0


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """One row per matching line: ``line_id``, ``run``, ``category``,
    ``event_time``, ``idx``, ``mean``, ``moving_average`` (NULL for -1) and
    ``clock_seconds``. Lines that do not match, such as a line cut short in a
    file still being written, are skipped; unparseable fields become NULL."""
    text = strip_trailing_cr(F.col("line"))
    x = lines.withColumn("__t", text).filter(F.col("__t").rlike(RESULT_LINE_PATTERN))

    def g(i: int):
        return F.regexp_extract("__t", RESULT_LINE_PATTERN, i)

    ma = g(6).try_cast("double")
    return x.select(
        "line_id",
        F.get(F.split("path", "/"), 1).alias("run"),
        g(1).alias("category"),
        F.concat(g(3), F.lit("Z")).try_cast("timestamp").alias("event_time"),
        g(4).try_cast("bigint").alias("idx"),
        g(2).try_cast("double").alias("mean"),
        F.when(ma != F.lit(MISSING), ma).alias("moving_average"),
        g(7).try_cast("double").alias("clock_seconds"))


def run_timing(report: DataFrame) -> DataFrame:
    """Per run: records, elapsed clock seconds and milliseconds per record."""
    t = report.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_records"),
        (F.max("clock_seconds") - F.min("clock_seconds")).alias("elapsed_seconds"))
    return t.withColumn("ms_per_record",
                        F.col("elapsed_seconds") / F.col("n_records") * F.lit(1000.0))


def distinct_categories(report: DataFrame) -> DataFrame:
    """Per run and category: first line, 1-based first-seen ordinal, lines."""
    c = report.groupBy("run", "category").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("run").orderBy("first_line_id")
    return c.select("run", "category", F.row_number().over(w).cast(LongType()).alias("ordinal"),
                    "first_line_id", "n_lines")


def chart_series(report: DataFrame) -> DataFrame:
    """``(event_time, mean, moving_average)`` series per category and run,
    ready to be written partitioned by category and run."""
    return report.select("category", "run", "line_id", "event_time", "mean", "moving_average")


def render_result_lines(stats: DataFrame, window: int = 10, clock=None) -> DataFrame:
    """Result-file text of per-row statistics.

    ``stats`` has ``category``, ``mean``, ``event_time``, ``idx``,
    ``components`` and ``moving_average``. ``clock`` is the processing clock
    in seconds (default: the query's start time).
    """
    clock = clock if clock is not None else (F.unix_micros(F.current_timestamp()) / F.lit(1e6))
    pad = F.array_repeat(F.lit(MISSING), F.greatest(F.lit(window) - F.size("components"), F.lit(0)))
    buf = F.array_join(F.transform(F.concat(pad, F.col("components")), lambda c: c.cast("string")), ",")
    ma = F.coalesce(F.col("moving_average"), F.lit(MISSING))
    line = F.concat(
        F.lit("("), F.col("category"), F.lit(","), F.col("mean").cast("string"), F.lit(","),
        utc_text(F.col("event_time")), F.lit(","),
        F.col("idx").cast("string"), F.lit(",("), buf, F.lit("),"), ma.cast("string"), F.lit(","),
        F.format_string("%.6f", clock), F.lit(")"))
    return stats.withColumn("line", line)


def chart_points(report: DataFrame, width: int = 640) -> DataFrame:
    """The points of each run's and category's series that a chart of ``width`` pixels can show.

    Series are ``mean`` and ``moving_average`` over ``event_time``. Of the points in
    a pixel column the first, last, lowest and highest stay, so every line keeps its
    ends, its extremes and its look, in at most four times ``width`` points. Among
    equals the smallest line_id stays, as the last point the largest.
    """
    series = ["run", "category", "measure"]
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("mean", "moving_average")])
    points = report.filter("event_time is not null").select("run", "category", "line_id", "event_time", F.inline(measures))
    points = points.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    micros = F.unix_micros("event_time")
    # Two aggregations merge within tasks; a window would sort a whole series in one.
    spans = points.groupBy(*series).agg(F.min(micros).alias("t0"), F.max(micros).alias("t1"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in series]
    placed = points.alias("p").join(spans.alias("s"), same).select("p.*", F.expr(f"cast((unix_micros(event_time) - t0) * {width} div (t1 - t0 + 1) as int)").alias("pixel"))
    point = F.struct("line_id", "event_time", "value")
    kept = placed.groupBy(*series, "pixel").agg(
        F.min_by(point, F.struct("event_time", "line_id")).alias("first"), F.max_by(point, F.struct("event_time", "line_id")).alias("last"),
        F.min_by(point, F.struct("value", "line_id")).alias("low"), F.min_by(point, F.struct(-F.col("value"), "line_id")).alias("high"))
    return kept.select("run", "category", "measure", "pixel", F.inline(F.array_distinct(F.array("first", "last", "low", "high")))).select(
        "run", "category", "measure", "line_id", "pixel", "event_time", "value")
