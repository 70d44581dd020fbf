"""Per-row keyed running statistics over a stream.

Streaming DataFrames reject row-based windows, and one key of a skewed
stream must not be pinned to one task. Each micro-batch is therefore run
through the same blocked batch plan as the batch jobs, starting from the
per-key state (count, exact total, trailing values) left by the previous
micro-batch. State is a small table next to the
query checkpoint, so a restart continues exactly where the last committed
micro-batch ended, and the per-row output equals the batch job's whenever
micro-batches arrive in arrival order.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.text import hour_folder
from tickstats.operators.running import block_input, check_window, running_stats_on_blocks
from tickstats.streaming.merging import HourMerger
from tickstats.streaming.sinks import state_before, write_batch, write_state


class KeyedStatsBatchWriter:
    """A ``foreachBatch`` function computing per-row statistics with state.

    ``prepare`` turns a raw micro-batch into rows with a ``reason`` column
    (NULL for rows that count) plus the key, order, value and ``event_time``
    columns; rows with a reason go to the quarantine folder.
    """

    def __init__(self, prepare: Callable[[DataFrame], DataFrame], *, keys: Sequence[str],
                 order: Sequence[str], value: str, block: Callable[[], Column],
                 output_columns: Sequence[str], quarantine_columns: Sequence[str],
                 output_path: str, state_path: str, quarantine_path: str | None = None,
                 run: str = "stream", window: int | None = 10, warmup: str = "skip_first",
                 console_rows: int = 0, merger: HourMerger | None = None):
        check_window(window)
        self.prepare = prepare
        self.keys, self.order, self.value, self.block = list(keys), list(order), value, block
        self.output_columns, self.quarantine_columns = list(output_columns), list(quarantine_columns)
        self.output_path, self.state_path, self.quarantine_path = output_path, state_path, quarantine_path
        self.run, self.window, self.warmup, self.console_rows = run, window, warmup, console_rows
        self.merger = merger

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(self.prepare(batch), batch_id)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Quarantine, statistics, output and new state of one micro-batch."""
        spark = rows.sparkSession
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        blocks = None
        try:
            if self.quarantine_path:
                write_batch(rows.filter(F.col("reason").isNotNull()).select(*self.quarantine_columns),
                            self.quarantine_path, batch_id)
            # Only what the statistics need is shuffled, not the text of the line.
            needed = {*self.keys, *self.order, self.value, *self.output_columns}
            valid = rows.filter(F.col("reason").isNull()).select(*[c for c in rows.columns if c in needed])
            blocks = block_input(valid, self.keys, self.value, self.block()).persist(
                StorageLevel.MEMORY_AND_DISK)
            state = state_before(spark, self.state_path, batch_id)
            out, new_state = running_stats_on_blocks(blocks, self.keys, self.order, window=self.window,
                                                     warmup=self.warmup, state=state, return_state=True)
            out = (out.select(*self.output_columns)
                      .withColumn("run", F.lit(self.run))
                      .withColumn("hour", hour_folder(F.col("event_time"))))
            # Few files per hour, yet a busy hour is split over several tasks.
            write_batch(out.hint("rebalance", F.col("run"), F.col("hour")), self.output_path, batch_id, ["run", "hour"])
            write_state(new_state, self.state_path, batch_id)
            if self.merger:
                self.merger.after_batch(spark, batch_id)
            if self.console_rows:
                written = spark.read.parquet(self.output_path).filter(F.col("batch") == batch_id)
                written.orderBy(*self.order).show(self.console_rows, truncate=False)
        finally:
            if blocks is not None:
                blocks.unpersist()
            rows.unpersist()


def state_path_for(checkpoint: str) -> str:
    return os.path.join(checkpoint, "keyed_state")
