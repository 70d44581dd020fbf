"""The long-running jobs: tick statistics by mode, feed capture by purpose,
topic archive and the streaming series total."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.functions.text import hour_folder, is_numeral, utc_time
from tickstats.operators import capture, feed, report, series, topic
from tickstats.operators.running import block_of_sequence, block_of_time, check_window, final_stats
from tickstats.sources.files import located_lines, number_lines, with_line_ids
from tickstats.streaming.keyed import KeyedStatsBatchWriter, state_path_for
from tickstats.streaming.merging import HourMerger
from tickstats.streaming.sinks import count_before, write_batch, write_count

TICK_STATS_KINDS = ("topic", "file", "batch")
CAPTURE_PURPOSES = ("kafka", "file", "classic")
STATS_COLUMNS = ["category", "event_time", "idx", "mean", "components", "moving_average"]
_STATS = "category string, event_time timestamp, idx bigint, mean double, components array<double>, moving_average double"
#: Columns of the result files by mode, with the folders that hold them.
RESULT_SCHEMAS = {"file": f"line_id bigint, {_STATS}, run string, hour string",
                  "topic": f"partition int, offset bigint, {_STATS}, run string, hour string",
                  "batch": _STATS.replace("category string,", "category string, last_line_id bigint,") + ", run string, hour string"}


def _start(writer, stream: DataFrame, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "1 second"}))
    return w.queryName(name).start()


def capture_stats_prepare(batch: DataFrame) -> DataFrame:
    """Capture lines of a micro-batch with validity and statistics input."""
    return capture.parse_capture_lines(batch)


def topic_stats_prepare(batch: DataFrame) -> DataFrame:
    """Topic records of a micro-batch with validity and statistics input."""
    p = topic.parse_topic_records(batch, is_number=is_numeral)
    return p.withColumn("category", F.concat("product_id", F.lit("-"), "side"))


def run_tick_stats(spark: SparkSession, kind: str, source: DataFrame, *, output_path: str,
                   checkpoint: str | None = None, window: int = 10, trigger: dict | None = None,
                   console_rows: int = 0, block_size: int = 1 << 20, block_seconds: int = 1,
                   merger: HourMerger | None = None):
    """Run the statistics job in one of three modes.

    * ``"file"``: ``source`` streams capture lines, either numbered
      (``line_id``, ``line``) or raw text files from ``capture_text_stream``;
      every valid line gets its running statistics, in arrival order.
    * ``"topic"``: ``source`` streams tick topic records (Kafka schema),
      ordered by broker timestamp, partition and offset.
    * ``"batch"``: ``source`` is a batch DataFrame of capture lines; one final
      row per product-side is written and returned.

    Results go to ``output_path`` partitioned by run and hour; invalid input
    goes to ``<output_path>/_quarantine``. Streaming modes return the started
    query, whose checkpoint (``checkpoint``) lets a restart continue without
    losing or repeating rows. With a ``merger`` the ``file`` mode also merges the
    small files of past hours; ``merging.read_results`` reads them.
    """
    if kind not in TICK_STATS_KINDS:
        raise ValueError(f"kind must be one of {TICK_STATS_KINDS}, got {kind!r}")
    check_window(window)
    quarantine = os.path.join(output_path, "_quarantine")
    if kind == "batch":
        rows = capture.parse_capture_lines(source)
        rows.filter(F.col("reason").isNotNull()).select("line_id", "reason", "line") \
            .write.mode("overwrite").parquet(os.path.join(quarantine, "run=batch"))
        out = final_stats(rows.filter(F.col("reason").isNull()), ["category"], ["line_id"],
                          "price_text", window=window, last=["line_id", "event_time"])
        out = out.select("category", F.col("line_id").alias("last_line_id"), "event_time", "idx",
                         "mean", "components", "moving_average")
        (out.withColumn("hour", hour_folder(F.col("event_time")))
            .write.mode("overwrite").partitionBy("hour").parquet(os.path.join(output_path, "run=batch")))
        return out
    if checkpoint is None:
        raise ValueError("streaming modes need a checkpoint location")
    if kind == "file" and "line_id" not in source.columns:
        writer = TextCaptureStatsWriter(output_path=output_path, checkpoint=checkpoint, window=window,
                                        console_rows=console_rows, block_size=block_size)
    elif kind == "file":
        writer = KeyedStatsBatchWriter(
            capture_stats_prepare, keys=["category"], order=["line_id"], value="price_text",
            block=lambda: block_of_sequence("line_id", block_size),
            output_columns=["line_id", *STATS_COLUMNS], quarantine_columns=["line_id", "reason", "line"],
            output_path=output_path, state_path=state_path_for(checkpoint), quarantine_path=quarantine,
            run="file", window=window, console_rows=console_rows, merger=merger)
    else:
        writer = KeyedStatsBatchWriter(
            topic_stats_prepare, keys=["category"], order=topic.TOPIC_ORDER, value="price_text",
            block=lambda: block_of_time("timestamp", block_seconds),
            output_columns=["partition", "offset", *STATS_COLUMNS],
            quarantine_columns=["partition", "offset", "reason"],
            output_path=output_path, state_path=state_path_for(checkpoint), quarantine_path=quarantine,
            run="topic", window=window, console_rows=console_rows)
        source = source.filter(F.col("topic") == topic.TICK_TOPIC)
    return _start(writer, source, checkpoint, trigger, f"tick-stats-{kind}")


class CaptureBatchWriter:
    """``foreachBatch`` function of the feed capture.

    ``purpose="file"`` appends capture lines: Parquet with ``frame_id`` and
    ``pos`` (arrival order kept) and text parts range-partitioned in arrival
    order. ``purpose="kafka"`` sends ticks of admitted frames as unkeyed
    messages, applying the cap across micro-batches through the sent count
    stored per batch id; without a broker address the messages land in a
    topic-shaped Parquet folder. Rejected frames go to the quarantine folder.
    """

    def __init__(self, purpose: str, output_path: str, checkpoint: str, *, cap: int | None = None,
                 products=feed.SUBSCRIBED_PRODUCTS, bootstrap_servers: str | None = None,
                 topic_name: str = topic.TICK_TOPIC):
        self.purpose, self.output_path, self.checkpoint = purpose, output_path, checkpoint
        self.cap, self.products = cap, products
        self.bootstrap_servers, self.topic_name = bootstrap_servers, topic_name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            d = feed.frame_reason(feed.decode_payloads(batch))
            write_batch(d.filter(F.col("reason").isNotNull()).select("frame_id", "reason", "payload"),
                        os.path.join(self.output_path, "_quarantine"), batch_id)
            counted = feed.counted_frames(batch, self.products)
            if self.purpose == "file":
                ticks = feed.frame_ticks(counted).select("frame_id", "pos", "line")
                write_batch(ticks, os.path.join(self.output_path, "capture"), batch_id)
                (ticks.repartitionByRange("frame_id", "pos").sortWithinPartitions("frame_id", "pos")
                      .select("line").write.mode("overwrite").text(
                          os.path.join(self.output_path, "capture_text", f"batch={batch_id:012d}")))
                return
            sent_path = os.path.join(self.checkpoint, "sent_count")
            sent_before = count_before(spark, sent_path, batch_id)
            msgs = feed.topic_messages(counted, None if self.cap is None else self.cap - sent_before)
            msgs = msgs.persist()
            sent_now = msgs.count()
            if self.bootstrap_servers:
                from tickstats.sources.kafka import write_topic
                write_topic(msgs, self.bootstrap_servers, self.topic_name)
            else:
                write_batch(msgs, os.path.join(self.output_path, "topic"), batch_id)
            write_count(spark, sent_before + sent_now, sent_path, batch_id)
            msgs.unpersist()
        finally:
            batch.unpersist()


def run_feed_capture(spark: SparkSession, purpose: str, frames: DataFrame, *, output_path: str | None = None,
                     checkpoint: str | None = None, trigger: dict | None = None, cap: int | None = None,
                     bootstrap_servers: str | None = None) -> StreamingQuery:
    """Route a stream of feed frames by ``purpose``.

    ``"kafka"`` publishes ticks to the tick topic, up to ``cap`` if given, ``"file"`` appends
    capture lines and ``"classic"`` prints raw frames to the console.
    """
    if purpose not in CAPTURE_PURPOSES:
        raise ValueError(f"purpose must be one of {CAPTURE_PURPOSES}, got {purpose!r}")
    if purpose == "classic":
        w = frames.select("frame_id", "payload").writeStream.format("console").option("truncate", False)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.trigger(**(trigger or {"processingTime": "1 second"})).start()
    if output_path is None or checkpoint is None:
        raise ValueError("the kafka and file purposes need an output path and a checkpoint")
    writer = CaptureBatchWriter(purpose, output_path, checkpoint, cap=cap,
                                bootstrap_servers=bootstrap_servers)
    return _start(writer, frames, checkpoint, trigger, f"feed-capture-{purpose}")


def run_topic_archive(records: DataFrame, archive_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append every topic record, undecoded, to a Parquet archive once a second.

    The query checkpoint holds the archived offsets, so a restart resumes
    after the last archived record without gaps or repeats.
    """
    cols = records.select("topic", "partition", "offset", "timestamp", "key", "value")
    return (cols.writeStream.format("parquet").option("path", archive_path)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())


class SeriesTotalWriter:
    """``foreachBatch`` function replacing the single (n, mean) result row."""

    def __init__(self, output_path: str):
        self.output_path = output_path

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        out = totals.select("n", series.total_mean())
        out.coalesce(1).write.mode("overwrite").parquet(self.output_path)


def run_series_total(series_lines: DataFrame, output_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Streaming count and mean of the valid series values, updated per trigger.

    Count and exact sum are streaming aggregates kept in the state store, so
    the result does not depend on how lines are split into micro-batches and
    a restart from the checkpoint never counts a line twice.
    """
    return (series.series_sums(series_lines).writeStream.outputMode("complete").foreachBatch(SeriesTotalWriter(output_path))
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "1 second"})).start())


def run_series_running_mean(series_lines: DataFrame, output_path: str, checkpoint: str,
                            trigger: dict | None = None, console_rows: int = 0) -> StreamingQuery:
    """Streaming global running count and mean, one result per valid line."""
    def prepare(batch: DataFrame) -> DataFrame:
        p = series.parse_series(batch)
        return (p.withColumn("reason", F.when(~F.col("valid"), F.lit("invalid_value")))
                 .withColumn("event_time", F.lit(None).cast("timestamp")))

    writer = KeyedStatsBatchWriter(
        prepare, keys=[], order=["line_id"], value="value",
        block=lambda: block_of_sequence("line_id"), output_columns=["line_id", "idx", "mean", "event_time"],
        quarantine_columns=["line_id", "line"], output_path=output_path,
        state_path=state_path_for(checkpoint), quarantine_path=os.path.join(output_path, "_quarantine"),
        run="series", window=None, console_rows=console_rows)
    return _start(writer, series_lines, checkpoint, trigger, "series-running-mean")


def render_result_files(stats: DataFrame, path: str, window: int = 10) -> None:
    """Write per-row statistics as result-file text lines by run and hour,
    replacing earlier lines of the same runs and hours."""
    lines = report.render_result_lines(stats, window)
    (lines.withColumn("hour", hour_folder(F.col("event_time")))
          .select("run", "hour", "line").hint("rebalance", F.col("run"), F.col("hour"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "hour").text(path))


def run_live_series(spark: SparkSession, source: DataFrame, *, category: str, output_path: str,
                    checkpoint: str, window: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Append the mean and moving-average series of one product-side to a
    table on a fixed processing-time trigger (default every second).

    The category filter is applied before the statistics, so only that
    product-side's lines are shuffled and kept in state.
    """
    check_window(window)

    def prepare(batch: DataFrame) -> DataFrame:
        p = capture.parse_capture_lines(batch)
        return p.filter(F.col("reason").isNotNull() | (F.col("category") == category))

    writer = KeyedStatsBatchWriter(
        prepare, keys=["category"], order=["line_id"], value="price_text",
        block=lambda: block_of_sequence("line_id"),
        output_columns=["line_id", "event_time", "idx", "mean", "moving_average"],
        quarantine_columns=["line_id", "reason", "line"], output_path=output_path,
        state_path=state_path_for(checkpoint), run="live", window=window)
    return _start(writer, source, checkpoint, trigger, f"live-series-{category}")


class LiveFeedStatsWriter(KeyedStatsBatchWriter):
    """``foreachBatch`` function from feed frames straight to statistics.

    Each micro-batch is decoded, capped with the count of ticks admitted by
    earlier micro-batches (stored per batch id), and run through the keyed
    statistics with carried state. Ticks whose price is not a numeral go to
    the quarantine folder.
    """

    def __init__(self, *, output_path: str, checkpoint: str, window: int = 10,
                 cap: int | None = None, console_rows: int = 0, block_size: int = 1 << 20):
        super().__init__(
            None, keys=["category"], order=["frame_id", "pos"], value="price_text",
            block=lambda: block_of_sequence("frame_id", block_size),
            output_columns=["frame_id", "pos", *STATS_COLUMNS],
            quarantine_columns=["frame_id", "pos", "reason"], output_path=output_path,
            state_path=state_path_for(checkpoint), quarantine_path=os.path.join(output_path, "_quarantine"),
            run="live", window=window, console_rows=console_rows)
        self.cap, self.sent_path = cap, os.path.join(checkpoint, "sent_count")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sent_before = count_before(spark, self.sent_path, batch_id)
        counted = feed.counted_frames(batch).persist()
        try:
            admitted = feed.within_cap(counted, None if self.cap is None else self.cap - sent_before)
            ticks = feed.frame_ticks(admitted)
            rows = (ticks.withColumn("reason", F.when(~is_numeral(F.col("price_text")), F.lit("bad_price")))
                         .withColumn("category", F.concat("product_id", F.lit("-"), "side"))
                         .withColumn("event_time", utc_time(F.col("time_text"))))
            self.process(rows, batch_id)
            sent_now = feed.frame_sizes(admitted).agg(F.coalesce(F.sum("n_ticks"), F.lit(0))).first()[0]
            write_count(spark, sent_before + sent_now, self.sent_path, batch_id)
        finally:
            counted.unpersist()


def run_live_feed_stats(spark: SparkSession, frames: DataFrame, *, output_path: str, checkpoint: str,
                        window: int = 10, cap: int | None = None, trigger: dict | None = None,
                        console_rows: int = 0) -> StreamingQuery:
    """Ingest and statistics as one streaming job: feed frames in, per-tick
    running count, mean and moving average per product-side out, by run and
    hour, restartable from ``checkpoint``."""
    check_window(window)
    writer = LiveFeedStatsWriter(output_path=output_path, checkpoint=checkpoint, window=window, cap=cap,
                                 console_rows=console_rows)
    return _start(writer, frames, checkpoint, trigger, "live-feed-stats")


def capture_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture text files arriving in ``folder`` as a stream of located lines."""
    r = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.text(folder).select(*located_lines())


class TextCaptureStatsWriter(KeyedStatsBatchWriter):
    """The ``file`` mode on raw capture text files.

    Lines of a micro-batch are numbered in (file, position) order and
    continue the line count of earlier micro-batches, kept per batch id, so
    ``line_id`` is the arrival position across the whole capture.
    """

    def __init__(self, *, output_path: str, checkpoint: str, window: int = 10, console_rows: int = 0,
                 block_size: int = 1 << 20):
        super().__init__(
            capture_stats_prepare, keys=["category"], order=["line_id"], value="price_text",
            block=lambda: block_of_sequence("line_id", block_size),
            output_columns=["line_id", *STATS_COLUMNS], quarantine_columns=["line_id", "reason", "line"],
            output_path=output_path, state_path=state_path_for(checkpoint),
            quarantine_path=os.path.join(output_path, "_quarantine"), run="file", window=window,
            console_rows=console_rows)
        self.count_path = os.path.join(checkpoint, "line_count")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = count_before(spark, self.count_path, batch_id)
        kept = with_line_ids(number_lines(batch)).persist()
        try:
            lines = kept.withColumn("line_id", F.col("line_id") + F.lit(before))
            self.process(self.prepare(lines.select("line_id", "line")), batch_id)
            write_count(spark, before + lines.count(), self.count_path, batch_id)
        finally:
            kept.unpersist()
