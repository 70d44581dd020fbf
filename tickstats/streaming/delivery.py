"""Counting a topic's messages once each, while they arrive.

A topic hands out messages of one feed in any order across its partitions, and
again after its writer was stopped while sending. Both don't matter here: a
message is known by its place in the feed, which its headers carry, and the
statistics of a key are merged from summaries, whatever order these come in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickstats.functions.text import is_numeral
from tickstats.operators import topic
from tickstats.operators.running import check_window, key_summaries, merge_summaries, stats_of_summaries
from tickstats.streaming.sinks import state_before, write_batch, write_state

#: Columns of a message that a topic hands out, as far as they are used here.
MESSAGE_SCHEMA = "key binary, value binary, headers array<struct<key:string,value:binary>>"
ORDER, LAST = ["frame_id", "pos"], ["frame_id", "pos", "event_time"]
#: How long after a message its writer may send it again.
RESENT_WITHIN = "1 hour"


def message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written to a folder instead of a broker, as a stream with a broker's columns."""
    files = spark.readStream.option("ignoreMissingFiles", True).schema(MESSAGE_SCHEMA).parquet(folder)
    return files.select(F.lit(topic.TICK_TOPIC).alias("topic"), F.col("_metadata.file_modification_time").alias("timestamp"), "key", "value", "headers")


class DeliveryWriter:
    """``foreachBatch`` function that adds a micro-batch of messages to the statistics per product-side.

    The summaries after the last two micro-batches are kept, so a micro-batch that
    is run again starts from those before it. Invalid messages go to a quarantine folder.
    """

    def __init__(self, output_path: str, window: int = 10):
        check_window(window)
        self.last_batch: int | None = None
        self.state_path, self.quarantine_path, self.window = os.path.join(output_path, "state"), os.path.join(output_path, "_quarantine"), window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = topic.parse_topic_records(batch, is_number=is_numeral).persist()
        try:
            write_batch(rows.filter("reason is not null").select("frame_id", "pos", "reason", "value"), self.quarantine_path, batch_id)
            valid = rows.filter("reason is null").withColumn("category", F.concat("product_id", F.lit("-"), "side"))
            new = key_summaries(valid, ["category"], ORDER, "price_text", window=self.window, last=LAST)
            old = state_before(batch.sparkSession, self.state_path, batch_id)
            write_state(merge_summaries(new if old is None else old.unionByName(new), ["category"], self.window), self.state_path, batch_id)
            self.last_batch = batch_id
        finally:
            rows.unpersist()

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Final statistics per product-side after the last micro-batch."""
        if self.last_batch is None:
            nothing = spark.createDataFrame([], "frame_id bigint, pos int, category string, event_time timestamp, price_text string")
            summaries = key_summaries(nothing, ["category"], ORDER, "price_text", window=self.window, last=LAST)
        else:
            summaries = state_before(spark, self.state_path, self.last_batch + 1)
        return stats_of_summaries(summaries, ["category"], window=self.window, last=LAST)


def run_delivery_stats(messages: DataFrame, writer: DeliveryWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow a topic and keep the statistics of its messages, each place in the feed counted once."""
    placed = topic.with_feed_position(messages).withWatermark("timestamp", RESENT_WITHIN)
    once = placed.dropDuplicatesWithinWatermark(ORDER)
    return (once.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName("delivery-stats")
                .trigger(**(trigger or {"processingTime": "1 second"})).start())


class BatchTimes(StreamingQueryListener):
    """Rows and seconds of every micro-batch of the session's streaming queries."""

    SCHEMA = "query string, run_id string, batch_id bigint, n_rows bigint, seconds double, ended timestamp"

    def __init__(self):
        self.rows: dict[tuple[str, int], tuple] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.rows[str(p.runId), p.batchId] = (p.name, str(p.runId), p.batchId, p.numInputRows, p.batchDuration / 1000, p.timestamp)

    def onQueryTerminated(self, event) -> None:
        pass

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Append what has been noted so far to a table, and forget it."""
        rows, self.rows = list(self.rows.values()), {}
        text = self.SCHEMA.replace("ended timestamp", "ended string")
        spark.createDataFrame(rows, text).withColumn("ended", F.to_timestamp("ended")).write.mode("append").parquet(path)
        return spark.read.schema(self.SCHEMA).parquet(path)
