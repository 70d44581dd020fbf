"""Jobs over the headerless tick capture (``tick_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.operators import capture, keyed, markets, report
from tickstats.operators.averages import forecast_errors
from tickstats.operators.running import block_of_sequence, final_stats, running_stats
from tickstats.session import checkpoint_dir
from tickstats.sources.loads import load_files, loaded_ticks
from tickstats.sources.tables import read_table

# Rows of consecutive line ids windowed together; bounds the rows of one key
# a single task sorts, however skewed the keys are.
LINE_BLOCK = 1 << 20
# Product-side charted by the live series by default.
DEFAULT_LIVE_CATEGORY = "ETH-USD-sell"


def _lines(spark: SparkSession, root: str, columns=("line_id", "line")) -> DataFrame:
    return read_table(spark, root, "tick_lines", list(columns))


def valid_ticks(spark: SparkSession, root: str) -> DataFrame:
    return capture.valid_capture_ticks(_lines(spark, root))


def tick_stats(ticks: DataFrame, window: int = 10, warmup: str = "skip_first") -> DataFrame:
    return running_stats(ticks, ["category"], ["line_id"], "price_text",
                         block=block_of_sequence("line_id", LINE_BLOCK), window=window,
                         warmup=warmup)


def capture_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed tick table of the capture with arrival-order columns."""
    return capture.capture_to_ticks(_lines(spark, root, ("line_id", "file_name", "line")))


def invalid_capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Capture lines the statistics job cannot read, with the first reason."""
    return capture.invalid_capture_lines(_lines(spark, root, ("line_id", "file_name", "line")))


def capture_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per capture file."""
    return capture.capture_line_counts(_lines(spark, root, ("line_id", "file_name")))


def capture_tick_stats(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Per-line running count, mean and moving average of the capture."""
    out = tick_stats(valid_ticks(spark, root), window)
    return out.select("line_id", "category", "event_time", "idx", "mean", "components",
                      "moving_average")


def capture_final_stats(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Batch mode: the last running statistics of each product-side."""
    out = final_stats(valid_ticks(spark, root), ["category"], ["line_id"], "price_text",
                      window=window, last=["line_id", "event_time"])
    return out.select("category", F.col("line_id").alias("last_line_id"), "event_time", "idx",
                      "mean", "components", "moving_average")


def moving_average_full_warmup(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Per-line statistics whose moving average includes the key's first price."""
    out = tick_stats(valid_ticks(spark, root), window, warmup="full")
    return out.select("line_id", "category", "idx", "mean", "components", "moving_average")


def periodic_snapshots(spark: SparkSession, root: str, every: int = 50, window: int = 10) -> DataFrame:
    """Running statistics at every ``every``-th valid line of each product-side."""
    out = keyed.snapshots(tick_stats(valid_ticks(spark, root), window), every)
    return out.select("line_id", "category", "event_time", "idx", "mean", "moving_average")


def live_category_series(spark: SparkSession, root: str, category: str = DEFAULT_LIVE_CATEGORY,
                         window: int = 10) -> DataFrame:
    """Mean and moving-average series of one product-side."""
    ticks = valid_ticks(spark, root).filter(F.col("category") == category)
    out = tick_stats(ticks, window)
    return out.select("line_id", "event_time", "idx", "mean", "moving_average")


def category_registry(spark: SparkSession, root: str) -> DataFrame:
    """Product-sides with first-seen ordinal and valid line count."""
    return keyed.category_registry(valid_ticks(spark, root))


def category_history(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Per product-side and hour, the ordered times, means and moving averages."""
    return keyed.hourly_history(tick_stats(valid_ticks(spark, root), window))


def category_history_parts(spark: SparkSession, root: str, window: int = 10, part_lines: int = 1 << 16) -> DataFrame:
    """``category_history`` with each hour split by ranges of ``part_lines`` line
    ids, so that no row grows with the traffic of its hour."""
    return keyed.hourly_history(tick_stats(valid_ticks(spark, root), window),
                                part=block_of_sequence("line_id", part_lines))


def late_capture_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines whose time is earlier than one already seen for their key."""
    return keyed.late_rows(valid_ticks(spark, root), block=block_of_sequence("line_id", LINE_BLOCK))


def result_line_render(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Per-line statistics rendered as result-file lines."""
    out = report.render_result_lines(tick_stats(valid_ticks(spark, root), window), window)
    return out.select("line_id", "category", "idx", "line")


def capture_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of every product-side of the capture."""
    return capture.minute_bars(_lines(spark, root))


def moving_average_lengths(spark: SparkSession, root: str, lengths: tuple[int, ...] = (10, 100, 1_000, 10_000, 100_000)) -> DataFrame:
    """How far moving averages of each length miss a product-side's next price."""
    return forecast_errors(valid_ticks(spark, root), ["category"], ["line_id"], "price_text", lengths,
                           block=block_of_sequence("line_id", LINE_BLOCK))


def incremental_tick_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the capture into a new tick table in two runs: the earlier half of its
    files, then all of them, of which only the later half is new."""
    store = f"{checkpoint_dir(spark)}/tick-store-{uuid.uuid4()}"
    lines = _lines(spark, root, ("line_id", "file_name", "line"))
    files = lines.groupBy("file_name").agg(F.min("line_id").alias("first"))
    earlier = files.withColumn("half", F.ntile(2).over(Window.orderBy("first", "file_name"))).filter("half = 1")
    load_files(lines.join(earlier, "file_name", "left_semi"), store)
    load_files(lines, store)
    return loaded_ticks(spark, store)


def implied_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Dollars per euro implied by every euro price of the capture."""
    return markets.implied_rates(_lines(spark, root))


def price_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which product-sides' prices move together, hour by hour."""
    return markets.price_correlations(_lines(spark, root))


def minute_bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The usual chart indicators of every product-side's minute bars."""
    return markets.bar_indicators(_lines(spark, root))
