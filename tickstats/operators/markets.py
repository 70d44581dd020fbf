"""Comparing and charting prices of the tick capture: implied exchange rates, correlations, indicators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.capture import minute_bars, parse_capture_lines
from tickstats.operators.running import block_of_time, running_max_before

#: Bars that the slow and fast exponential averages and the strength index look back on.
FAST, SLOW, STRENGTH = 12, 26, 14


def implied_rates(lines: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """For each euro price, the latest dollar price of the same asset and side, and the rate between them.

    Both prices are put in order of time, and a running maximum by time carries the
    dollar price forward. It is taken by blocks of time, so a busy asset is spread
    over many tasks.
    """
    x = parse_capture_lines(lines).filter(F.col("reason").isNull() & F.col("product_id").rlike("(?s)-(EUR|USD)$"))
    euro, price = F.col("product_id").endswith("-EUR"), F.col("price_text").try_cast("double")
    x = x.select("line_id", F.expr("substring(product_id, 1, length(product_id) - 4)").alias("base"), "side", "event_time", price.alias("price"), euro.alias("euro"),
                 F.when(~euro, F.struct("event_time", "line_id", price.alias("price"))).alias("usd"))
    # Dollar prices come first among equal times.
    found = running_max_before(x, ["base", "side"], ["event_time", "euro", "line_id"], "usd", block=block_of_time("event_time", block_seconds), name="last")
    return found.filter("euro").select(
        "line_id", "base", "side", "event_time", F.col("price").alias("eur_price"), F.col("last.line_id").alias("usd_line_id"), F.col("last.event_time").alias("usd_time"),
        F.col("last.price").alias("usd_price"), F.when(F.col("price") != 0, F.col("last.price") / F.col("price")).alias("rate"))


def price_correlations(lines: DataFrame, least_hours: int = 3) -> DataFrame:
    """Pearson correlation of hourly price changes for every pair of product-sides.

    Ticks are reduced to one close per product-side and hour before anything is
    paired, so pairs grow with the number of product-sides, not of ticks.
    """
    ticks = parse_capture_lines(lines).filter(F.col("reason").isNull()).select(
        "category", F.date_trunc("hour", "event_time").alias("hour"), F.struct("event_time", "line_id").alias("at"), F.col("price_text").try_cast("double").alias("price"))
    closes = ticks.filter("price > 0").groupBy("category", "hour").agg(F.max_by("price", "at").alias("close"))
    w = Window.partitionBy("category").orderBy("hour")
    follows = F.lag("hour").over(w) == F.col("hour") - F.expr("interval 1 hour")
    changes = closes.withColumn("change", F.when(follows, F.col("close") / F.lag("close").over(w) - 1)).filter("change is not null")
    a, b = (changes.select("hour", F.col("category").alias(f"category_{s}"), F.col("change").alias(s)) for s in "ab")
    pairs = a.join(b, "hour").filter("category_a < category_b").groupBy("category_a", "category_b").agg(
        F.count("*").alias("n_hours"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"), *[(F.min(s) == F.max(s)).alias(f"flat_{s}") for s in "ab"])
    correlation = F.when(~F.col("flat_a") & ~F.col("flat_b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    return pairs.filter(F.col("n_hours") >= least_hours).select("category_a", "category_b", "n_hours", correlation.alias("correlation"))


def _indicators(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("minute", ignore_index=True)
    close, change = bars["close"], bars["close"].diff()
    for n in (FAST, SLOW):
        bars[f"ema_{n}"] = close.ewm(alpha=2 / (n + 1), adjust=False).mean()
    gain, loss = change.clip(lower=0), -change.clip(upper=0)
    smoothed = []
    for moves in (gain, loss):
        later = moves.iloc[STRENGTH:].copy()
        if len(later):
            later.iloc[0] = moves.iloc[1 : STRENGTH + 1].mean()
        smoothed.append(later.ewm(alpha=1 / STRENGTH, adjust=False).mean())
    total = smoothed[0] + smoothed[1]
    bars[f"rsi_{STRENGTH}"] = (100 * smoothed[0] / total.where(total != 0)).reindex(bars.index)
    return bars


def bar_indicators(lines: DataFrame) -> DataFrame:
    """Exponential averages over 12 and 26 minute bars and the 14-bar relative strength index.

    Each value follows from the one before, so a product-side's bars are worked
    through in one task; there are at most 1,440 a day, however many ticks.
    """
    schema = f"category string, minute timestamp, close double, ema_{FAST} double, ema_{SLOW} double, rsi_{STRENGTH} double"
    found = minute_bars(lines).select("category", "minute", "close").groupBy("category").applyInPandas(_indicators, schema)
    return found.withColumn(f"rsi_{STRENGTH}", F.nanvl(f"rsi_{STRENGTH}", F.lit(None).cast("double")))
