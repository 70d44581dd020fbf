"""Jobs over the statistics job's result files (``result_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import report
from tickstats.session import checkpoint_dir
from tickstats.sources.tables import read_table


def _report(spark: SparkSession, root: str) -> DataFrame:
    return report.parse_result_lines(read_table(spark, root, "result_lines", ["line_id", "path", "line"]))


def results_report(spark: SparkSession, root: str) -> DataFrame:
    """Every matching result line of every run as typed statistics."""
    return _report(spark, root)


def run_timing(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed clock seconds and milliseconds per record for each run."""
    return report.run_timing(_report(spark, root))


def distinct_result_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories of each run in first-seen order."""
    return report.distinct_categories(_report(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """The (event_time, mean, moving_average) series of every category and
    run, in line order: the data behind the report's charts."""
    return report.chart_series(_report(spark, root))


def print_run_timing(spark: SparkSession, root: str) -> DataFrame:
    """Print elapsed seconds and milliseconds per record of every run."""
    timing = run_timing(spark, root)
    timing.orderBy("run").show(truncate=False)
    return timing


def write_chart_series(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the (event_time, mean, moving_average) series of each category
    and run under ``path``, partitioned by category and run.

    Dynamic partition overwrite replaces only the (category, run) pairs
    present in this report and leaves other pairs' earlier output in place.
    Rows are sorted by line within each file, the order the chart draws.
    """
    series = report.chart_series(_report(spark, root))
    _write_per_chart(series, path)
    return series


def _write_per_chart(series: DataFrame, path: str) -> None:
    # A busy category and run is split over several tasks and files.
    (series.hint("rebalance", "category", "run").sortWithinPartitions("category", "run", "line_id")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("category", "run").parquet(path))


def chart_points(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write what charts of 640 pixels show of each category and run, replacing
    that pair's earlier points under ``path`` (by default a new folder)."""
    path = path or f"{checkpoint_dir(spark)}/chart-points-{uuid.uuid4()}"
    points = report.chart_points(_report(spark, root))
    _write_per_chart(points, path)
    return points
