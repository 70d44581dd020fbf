"""Running statistics per key in arrival order, planned for skewed keys.

For each key with values x1..xn in arrival order, row n gets::

    idx            = n
    mean           = (x1 + ... + xn) / n
    components     = last ``window`` values of x2..xn (``warmup="skip_first"``)
                     or of x1..xn (``warmup="full"``), oldest first
    moving_average = sum(components) / window when n > window (skip_first)
                     or n >= window (full), else NULL

A plain ``Window.partitionBy(key)`` would put every row of a key into one
task, and one product-side may hold a third of all ticks. The plan here cuts
each key's rows into *blocks* of consecutive arrival order (a monotone block
column supplied by the caller, such as ``line_id div 1048576``):

1. rows are shuffled once on ``(key, block)`` and windowed inside each block,
   so a task never holds more than one block of one key;
2. each block is summarised (row count, exact sum, last ``window`` values);
3. a window over the small summary table gives, per block, the count, sum
   and trailing values of all earlier blocks of the key;
4. that prefix is joined back on ``(key, block)`` (the big side is already
   partitioned that way) and added to the in-block results.

Sums are exact decimals, so results do not depend on how rows are split into
blocks, partitions or micro-batches; values that do not fit the decimal type
are summed beside them as doubles. Values are numbers or numerals as text. Key
columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import LongType

from tickstats.functions.text import TOTAL_DECIMAL, double_beyond_decimal, exact_decimal
from tickstats.operators.sizing import materialize

BLOCK = "__blk"
WARMUPS = ("skip_first", "full")
# Block id of carried state, placed before every real block.
STATE_BLOCK = -(2**62)


def check_window(window: int | None) -> None:
    if window is not None and (not isinstance(window, int) or window < 1):
        raise ValueError(f"moving-average window must be an integer >= 1, got {window!r}")


def _check_warmup(warmup: str) -> None:
    if warmup not in WARMUPS:
        raise ValueError(f"warmup must be one of {WARMUPS}, got {warmup!r}")


def block_of_sequence(col: str, size: int = 1 << 20) -> Column:
    """Block id for an integer arrival sequence: ``col div size``."""
    return F.floor(F.col(col) / F.lit(size)).cast(LongType())


def block_of_time(col: str, seconds: int = 60) -> Column:
    """Block id for a timestamp arrival order: fixed-width time buckets."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast(LongType())


def _with_values(df: DataFrame, value: str) -> DataFrame:
    """Add ``value`` as a double for the windows, and for the sums as an exact
    decimal or, where it has none, as a double."""
    v = F.col(value)
    return (df.withColumn("__d", v.cast("double"))
              .withColumn("__v", F.coalesce(exact_decimal(v), F.lit(0)))
              .withColumn("__x", F.coalesce(double_beyond_decimal(v), F.lit(0.0))))


def _sums() -> list[Column]:
    return [F.sum("__v").cast(TOTAL_DECIMAL).alias("__bs"), F.sum("__x").alias("__bx")]


def _mean(total: Column, beyond: Column, n: Column) -> Column:
    return (total.cast("double") + beyond) / n.cast("double")


def _moving_average(comps: Column, ready: Column, window: int) -> Column:
    total = F.aggregate(comps, F.lit(0.0), lambda a, b: a + b)
    return F.when(ready, total / F.lit(float(window)))


def _last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array, in order."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _prefix(summary: DataFrame, keys: Sequence[str], window: int | None,
            skip_first: bool) -> DataFrame:
    """Per block, totals of every earlier block of its key.

    ``summary`` has keys, BLOCK, ``__bc`` (rows), ``__bs`` and ``__bx`` (sums) and, with a
    window, ``__bt`` (the block's last ``window`` values, oldest first).
    Adds ``__cb``, ``__sb``, ``__sx`` and ``__tb`` (trailing values before the block,
    already without the key's first value under skip_first) and ``__bt_adj``.
    """
    ws = Window.partitionBy(*keys).orderBy(BLOCK)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    out = (summary
           .withColumn("__cb", F.coalesce(F.sum("__bc").over(before), F.lit(0)).cast(LongType()))
           .withColumn("__sb", F.coalesce(F.sum("__bs").over(before),
                                          F.lit(0)).cast(TOTAL_DECIMAL))
           .withColumn("__sx", F.coalesce(F.sum("__bx").over(before), F.lit(0.0))))
    if window is not None:
        if skip_first:
            # The key's first value is in the tail of its first block only
            # when that block has no more than `window` rows.
            first_in_tail = (F.col("__cb") == 0) & (F.col("__bc") <= window) & ~F.col("__state")
            out = out.withColumn("__bt_adj", F.when(first_in_tail, F.slice("__bt", 2, window))
                                 .otherwise(F.col("__bt")))
        else:
            out = out.withColumn("__bt_adj", F.col("__bt"))
        # Every earlier block holds at least one value, except possibly the
        # key's first, so window + 1 blocks always cover the last `window`.
        prev = ws.rowsBetween(-(window + 1), -1)
        out = out.withColumn("__tb", _last_n(F.flatten(F.collect_list("__bt_adj").over(prev)), window))
    return out


def _state_as_summary(state: DataFrame, keys: Sequence[str], window: int | None) -> DataFrame:
    cols = [F.col(k) for k in keys] + [
        F.lit(STATE_BLOCK).cast(LongType()).alias(BLOCK),
        F.col("count").cast(LongType()).alias("__bc"),
        F.col("total").cast(TOTAL_DECIMAL).alias("__bs"),
        F.col("beyond").alias("__bx"),
    ]
    if window is not None:
        cols.append(F.col("tail").alias("__bt"))
    return state.select(*cols, F.lit(True).alias("__state"))


def block_input(df: DataFrame, keys: Sequence[str], value: str, block: Column) -> DataFrame:
    """Rows with their block id and values, hash-partitioned by (key, block):
    the one shuffle of the blocked plan."""
    return _with_values(df.withColumn(BLOCK, block), value).repartition(*keys, BLOCK)


def running_stats(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *,
                  block: Column, window: int | None = 10, warmup: str = "skip_first",
                  state: DataFrame | None = None, return_state: bool = False,
                  reuse_input: bool = True):
    """Add ``idx``, ``mean`` and, with a window, ``components`` and
    ``moving_average`` to every row of ``df``.

    ``order`` lists the columns giving arrival order (ascending, unique per
    key); ``block`` is a LONG column that never decreases along that order.
    ``state`` optionally carries, per key, ``count``, ``total``, ``beyond``
    and ``tail`` of rows seen before ``df`` (used by the streaming job); with
    ``return_state=True`` the function also returns that state after ``df``.

    The rows are read twice, for the block summaries and for the final
    join. With ``reuse_input`` the rows are shuffled on (key, block) once and
    written to the checkpoint folder for both reads; otherwise Spark scans,
    parses and shuffles the input a second time.
    """
    check_window(window)
    _check_warmup(warmup)
    x = block_input(df, keys, value, block)
    if reuse_input:
        x = materialize(x)
    return running_stats_on_blocks(x, keys, order, window=window, warmup=warmup, state=state,
                                   return_state=return_state)


def running_stats_on_blocks(x: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                            window: int | None = 10, warmup: str = "skip_first",
                            state: DataFrame | None = None, return_state: bool = False):
    """``running_stats`` on the output of ``block_input``; the caller decides
    whether to keep that input for the two passes."""
    check_window(window)
    _check_warmup(warmup)
    keys = list(keys)
    skip_first = warmup == "skip_first"
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    x = (x.withColumn("__r", F.row_number().over(w).cast(LongType()))
          .withColumn("__cum", F.sum("__v").over(so_far).cast(TOTAL_DECIMAL))
          .withColumn("__cumx", F.sum("__x").over(so_far)))
    aggs = [F.count(F.lit(1)).alias("__bc"), *_sums()]
    if window is not None:
        x = x.withColumn("__win", F.collect_list("__d").over(w.rowsBetween(1 - window, 0)))
        aggs.append(F.max_by("__win", "__r").alias("__bt"))
    # Summaries come from the windowed rows, which are already partitioned by
    # (key, block): no second exchange, and the input is scanned once.
    summary = x.groupBy(*keys, BLOCK).agg(*aggs).withColumn("__state", F.lit(False))
    if state is not None:
        summary = summary.unionByName(_state_as_summary(state, keys, window))
    prefix = _prefix(summary, keys, window, skip_first)
    join_cols = ["__cb", "__sb", "__sx"] + (["__tb"] if window is not None else [])
    y = _join_blocks(x, prefix.filter(~F.col("__state")), keys, join_cols)
    idx = (F.col("__cb") + F.col("__r")).cast(LongType())
    y = (y.withColumn("idx", idx)
          .withColumn("mean", _mean(F.col("__sb") + F.col("__cum"), F.col("__sx") + F.col("__cumx"), idx)))
    if window is not None:
        first_in_window = (F.col("__cb") == 0) & (F.col("__r") <= window)
        win = (F.when(first_in_window, F.slice("__win", 2, window)).otherwise(F.col("__win"))
               if skip_first else F.col("__win"))
        comps = _last_n(F.concat("__tb", win), window)
        ready = (F.col("idx") > window) if skip_first else (F.col("idx") >= window)
        y = (y.withColumn("components", comps)
              .withColumn("moving_average", _moving_average(F.col("components"), ready, window)))
    y = y.drop(BLOCK, "__v", "__x", "__d", "__r", "__cum", "__cumx", "__win", *join_cols)
    if not return_state:
        return y
    return y, _state_after(prefix, keys, window)


def _join_blocks(x: DataFrame, prefix: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Join per-block prefix columns onto the rows of each block.

    Plain equality on the columns that the rows are partitioned by, so that a
    summary too large to broadcast does not make Spark shuffle the rows again.
    """
    renamed = prefix.select(*[F.col(k).alias(f"__p_{k}") for k in keys],
                            F.col(BLOCK).alias("__p_blk"), *cols)
    cond = [x[k] == renamed[f"__p_{k}"] for k in keys] + [x[BLOCK] == renamed["__p_blk"]]
    out = x.join(renamed, cond, "inner")
    return out.drop(*[f"__p_{k}" for k in keys], "__p_blk")


def _state_after(prefix: DataFrame, keys: Sequence[str], window: int | None) -> DataFrame:
    """Per key: rows, totals and trailing values after every block."""
    last = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc())
    p = prefix.withColumn("__rk", F.row_number().over(last)).filter(F.col("__rk") == 1)
    cols = [F.col(k) for k in keys] + [
        (F.col("__cb") + F.col("__bc")).cast(LongType()).alias("count"),
        (F.col("__sb") + F.col("__bs")).cast(TOTAL_DECIMAL).alias("total"),
        (F.col("__sx") + F.col("__bx")).alias("beyond"),
    ]
    if window is not None:
        cols.append(_last_n(F.concat("__tb", "__bt_adj"), window).alias("tail"))
    return p.select(*cols)


def final_stats(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *,
                window: int = 10, warmup: str = "skip_first", last: Sequence[str] = ()) -> DataFrame:
    """One row per key equal to the ``running_stats`` row of its last row.

    Returns keys, ``last`` columns of the key's last row in arrival order,
    ``idx``, ``mean``, ``components`` and ``moving_average``.

    The input is read once. Every task reduces its rows to a summary per key:
    their number, their exact sum and the last ``window`` values by arrival
    order. Only these summaries are shuffled and merged, so a key's size
    doesn't matter.
    """
    _check_warmup(warmup)
    return stats_of_summaries(key_summaries(df, keys, order, value, window=window, last=last), keys, window=window, warmup=warmup, last=last)


def key_summaries(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *,
                  window: int = 10, last: Sequence[str] = ()) -> DataFrame:
    """Per key, what its final statistics need: see ``final_stats``."""
    check_window(window)
    position = [F.col(c) for c in order]
    return _with_values(df, value).groupBy(*keys).agg(
        F.count(F.lit(1)).cast(LongType()).alias("idx"), *_sums(),
        F.max(F.struct(*position, *[F.col(c).alias(f"__l_{c}") for c in last])).alias("__last"),
        InternalFunction.collect_top_k(F.struct(*position, F.col("__d")), window, False).alias("__t"))


def merge_summaries(summaries: DataFrame, keys: Sequence[str], window: int = 10) -> DataFrame:
    """One summary per key of several, whose rows may overlap in arrival order."""
    latest = F.sort_array(F.flatten(F.collect_list("__t")), asc=False)
    return summaries.groupBy(*keys).agg(
        F.sum("idx").alias("idx"), F.sum("__bs").cast(TOTAL_DECIMAL).alias("__bs"), F.sum("__bx").alias("__bx"),
        F.max("__last").alias("__last"), F.slice(latest, 1, window).alias("__t"))


def stats_of_summaries(summaries: DataFrame, keys: Sequence[str], *, window: int = 10, warmup: str = "skip_first",
                       last: Sequence[str] = ()) -> DataFrame:
    """``final_stats`` of rows that ``key_summaries`` has reduced."""
    skip_first = warmup == "skip_first"
    tail = F.transform(F.sort_array("__t"), lambda t: t["__d"])
    if skip_first:
        tail = F.when(F.col("idx") <= window, F.slice(tail, 2, window)).otherwise(tail)
    ready = (F.col("idx") > window) if skip_first else (F.col("idx") >= window)
    out = (summaries.withColumn("mean", _mean(F.col("__bs"), F.col("__bx"), F.col("idx")))
                    .withColumn("components", tail)
                    .withColumn("moving_average", _moving_average(F.col("components"), ready, window)))
    return out.select(*keys, *[F.col("__last")[f"__l_{c}"].alias(c) for c in last],
                      "idx", "mean", "components", "moving_average")


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *,
                       block: Column, name: str = "max_before") -> DataFrame:
    """Add the largest ``value`` among earlier rows of the same key.

    Same blocked plan as ``running_stats``: an in-block running maximum plus
    the maximum of all earlier blocks, which merges map-side.
    """
    keys = list(keys)
    x = df.withColumn(BLOCK, block)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("__inmax", F.max(value).over(w))
    summary = x.groupBy(*keys, BLOCK).agg(F.max(value).alias("__bm"))
    ws = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.withColumn("__pm", F.max("__bm").over(ws))
    y = _join_blocks(x, prefix, keys, ["__pm"])
    return (y.withColumn(name, F.greatest("__pm", "__inmax"))
             .drop(BLOCK, "__inmax", "__pm"))


def prefix_sum(df: DataFrame, order: Sequence[str], value: str, *, block: Column,
               name: str = "sum_before", reuse_input: bool = True) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows in global ``order``.

    A global running sum has no key to spread work over, so it is computed
    per block of the order and shifted by the totals of earlier blocks, which
    are summed on a table with one row per block. As in ``running_stats``,
    ``reuse_input`` shuffles the rows on their block once and keeps them for
    both passes.
    """
    x = df.withColumn(BLOCK, block).repartition(BLOCK)
    if reuse_input:
        x = materialize(x)
    w = Window.partitionBy(BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("__in", F.coalesce(F.sum(value).over(w), F.lit(0)))
    summary = x.groupBy(BLOCK).agg(F.sum(value).alias("__bs"))
    ws = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.withColumn("__ps", F.coalesce(F.sum("__bs").over(ws), F.lit(0)))
    y = _join_blocks(x, prefix, [], ["__ps"])
    return y.withColumn(name, (F.col("__ps") + F.col("__in")).cast(LongType())).drop(BLOCK, "__in", "__ps")
