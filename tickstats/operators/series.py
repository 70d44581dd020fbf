"""Global running mean of the value column of headerless CSV series files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.once import with_columns_once
from tickstats.functions.text import SERIES_NUMBER_PATTERN, csv_fields, double_beyond_decimal, exact_decimal, field
from tickstats.operators.running import block_of_sequence, running_stats


def parse_series(lines: DataFrame) -> DataFrame:
    """Add ``value_text`` (second field, spaces trimmed), ``valid`` and
    ``value`` (the text of a valid value). Headers, blank lines, one-field lines and values such as
    NA, nan or '-' are not valid."""
    x = with_columns_once(lines, {"value_text": F.trim(field(csv_fields(F.col("line")), 2))})
    dbl = F.col("value_text").try_cast("double")
    valid = (F.coalesce(F.col("value_text").rlike(SERIES_NUMBER_PATTERN), F.lit(False))
             & ~F.coalesce(F.isnan(dbl) | (F.abs(dbl) == F.lit(float("inf"))), F.lit(True)))
    x = with_columns_once(x, {"valid": valid})
    return x.withColumn("value", F.when(F.col("valid"), F.col("value_text")))


def series_running_mean(lines: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """One row per valid line: count and mean of all valid values so far."""
    x = parse_series(lines).filter("valid").select("line_id", "value")
    y = running_stats(x, [], ["line_id"], "value", block=block_of_sequence("line_id", block_size),
                      window=None)
    return y.select("line_id", "idx", "mean")


def series_total(lines: DataFrame) -> DataFrame:
    """One row: number of valid lines and the mean of their values."""
    return series_sums(lines).select("n", total_mean())


def series_sums(lines: DataFrame) -> DataFrame:
    """One row: number of valid lines, exact sum of their values, and the sum
    of those beyond the exact type."""
    return parse_series(lines).filter("valid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_decimal(F.col("value"))).alias("total"),
        F.sum(double_beyond_decimal(F.col("value"))).alias("beyond"))


def total_mean() -> Column:
    """Mean of the values summed by ``series_sums``; NULL without values."""
    total = F.coalesce(F.col("total").cast("double"), F.lit(0.0)) + F.coalesce("beyond", F.lit(0.0))
    return F.when(F.col("n") > 0, total / F.col("n").cast("double")).alias("mean")
