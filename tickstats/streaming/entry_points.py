"""Run the streaming jobs once over a folder of tables.

Each function replays a table as a file stream with an ``availableNow``
trigger, lets the job write its output into a new folder under the session's
shared checkpoint folder, and returns that output read back.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.functions.text import is_numeral
from tickstats.operators import topic
from tickstats.operators.running import block_of_sequence, prefix_sum
from tickstats.operators.sizing import materialize
from tickstats.session import checkpoint_dir
from tickstats.sources.files import read_all_files
from tickstats.sources.storage import rename
from tickstats.sources.tables import read_table, table_path
from tickstats.streaming import jobs
from tickstats.streaming.bars import BarWriter, corrected_bars, run_minute_bars
from tickstats.streaming.delivery import MESSAGE_SCHEMA, BatchTimes, DeliveryWriter, message_files, run_delivery_stats
from tickstats.streaming.jobs import RESULT_SCHEMAS
from tickstats.streaming.merging import HourMerger, read_results, read_written
from tickstats.streaming.sinks import stream_table


CAPTURE_SCHEMA = "frame_id bigint, pos int, line string"
TOPIC_SCHEMA = "frame_id bigint, pos int, key binary, value binary"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` in the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def _replay(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return stream_table(spark, table_path(root, name), schema)


def _write_stats(spark: SparkSession, root: str, kind: str, window: int) -> str:
    """Run the statistics job in mode ``kind`` to its end; the folder of its results."""
    run = new_run_folder(spark, "tick-stats")
    out = os.path.join(run, "results")
    if kind == "batch":
        jobs.run_tick_stats(spark, "batch", read_table(spark, root, "tick_lines", ["line_id", "line"]),
                            output_path=out, window=window)
        return out
    source = _replay(spark, root, "tick_lines" if kind == "file" else "topic_records")
    q = jobs.run_tick_stats(spark, kind, source, output_path=out, checkpoint=os.path.join(run, "checkpoint"),
                            window=window, trigger={"availableNow": True})
    q.awaitTermination()
    return out


def tick_stats_entry(spark: SparkSession, root: str, kind: str = "file", window: int = 10) -> DataFrame:
    """Run the statistics job in mode ``kind`` and return its result rows.

    ``"file"`` replays the tick capture, ``"topic"`` the tick topic, both as
    streams; ``"batch"`` returns the final row per product-side.
    """
    out = read_written(spark, _write_stats(spark, root, kind, window), RESULT_SCHEMAS[kind])
    return out.drop("run", "hour") if kind == "batch" else out


def stats_run_comparison(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Run the statistics over the capture as a stream and as a batch, and
    compare the last result per product-side in what both runs wrote.

    Prints the seconds of each run and its milliseconds per result. Every file
    counts, also one left hidden by a writer that was stopped.
    """
    reports = []
    for kind in ("file", "batch"):
        begun = time.monotonic()
        out = _write_stats(spark, root, kind, window)
        seconds = time.monotonic() - begun
        last = F.max(F.struct("idx", "event_time", "mean", "moving_average")).alias("last")
        report = materialize(read_all_files(spark, out, RESULT_SCHEMAS[kind]).groupBy("category").agg(F.count("*").alias("n_results"), last))
        n = report.agg(F.sum("n_results")).first()[0] or 0
        print(f"run {kind}: {seconds:.1f} s, {1000 * seconds / max(n, 1):.3f} ms per record")
        reports.append(report.select(F.lit(kind).alias("run"), "category", "n_results", "last.*"))
    return reports[0].union(reports[1])


def _write_capture(spark: SparkSession, root: str, purpose: str) -> str:
    """Run the feed capture to its end; the folder of its output."""
    run = new_run_folder(spark, "feed-capture")
    out = os.path.join(run, "output")
    q = jobs.run_feed_capture(spark, purpose, _replay(spark, root, "feed_frames"), output_path=out,
                              checkpoint=os.path.join(run, "checkpoint"), trigger={"availableNow": True})
    q.awaitTermination()
    return out


def feed_capture_entry(spark: SparkSession, root: str, purpose: str = "kafka") -> DataFrame:
    """Run the feed capture with ``purpose`` over the feed frames and return
    what it sent (``"kafka"``), wrote (``"file"``) or printed (``"classic"``)."""
    out = _write_capture(spark, root, purpose)
    if purpose == "classic":
        return read_table(spark, root, "feed_frames", ["frame_id", "received_at", "payload"])
    sub, columns = ("topic", TOPIC_SCHEMA) if purpose == "kafka" else ("capture", CAPTURE_SCHEMA)
    return read_written(spark, os.path.join(out, sub), columns)


def capture_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Capture the feed to files and read every file back as numbered capture
    lines, ready to be replayed by the statistics job.

    ``line_id`` counts the lines from 1 in arrival order, however the stream
    was cut into batches and files.
    """
    folder = _write_capture(spark, root, "file")
    lines = read_written(spark, os.path.join(folder, "capture"), CAPTURE_SCHEMA, "file_name").withColumn("n", F.lit(1))
    numbered = prefix_sum(lines, ["frame_id", "pos"], "n", block=block_of_sequence("frame_id"),
                          name="before", reuse_input=False)
    return numbered.select((F.col("before") + 1).alias("line_id"), "file_name", "line")


def topic_round_trip(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Publish every feed tick as a topic message and run the statistics on the
    messages in feed order; invalid ones go to a quarantine folder."""
    messages = read_written(spark, os.path.join(_write_capture(spark, root, "kafka"), "topic"), MESSAGE_SCHEMA)
    sent = topic.with_feed_position(messages.withColumn("topic", F.lit(topic.TICK_TOPIC)))
    invalid = topic.parse_topic_records(sent, is_number=is_numeral).filter("reason is not null")
    invalid.select("frame_id", "pos", "reason", "value").write.parquet(
        os.path.join(new_run_folder(spark, "topic-round-trip"), "_quarantine"))
    return topic.feed_order_stats(sent, window).select(
        "frame_id", "pos", "category", "event_time", "idx", "mean", "components", "moving_average")


def arrivals(spark: SparkSession, table: DataFrame, order: str, folder: str, parts: int) -> Iterator[int]:
    """Add a table to a landing folder in ``parts`` ranges of ``order``, one per step.

    All files of a part appear at once, so that a running stream never takes
    some of them before others and sees rows out of order.
    """
    first, last = table.agg(F.min(order), F.max(order)).first()
    parts = parts if first is not None else 1
    step = 0 if first is None else (last - first) // parts + 1
    for k in range(parts):
        low = None if first is None else first + k * step
        rows = table if low is None else table.filter(F.col(order).between(low, low + step - 1))
        rows.write.parquet(f"{folder}/_part-{k}")
        rename(spark, f"{folder}/_part-{k}", f"{folder}/part-{k}")
        yield k


def _landed(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    """The rows of ``arrivals`` as a stream."""
    return spark.readStream.schema(table.schema).option("recursiveFileLookup", True).parquet(folder)


def compacted_result_files(spark: SparkSession, root: str, parts: int = 6, max_rows: int = 100_000) -> DataFrame:
    """Run the statistics over a capture that arrives in ``parts``, merging past
    hours as it goes and all hours at its end; report each hour's merged files."""
    run = new_run_folder(spark, "merged-results")
    out, landing = os.path.join(run, "results"), os.path.join(run, "landing")
    lines = read_table(spark, root, "tick_lines", ["line_id", "line"])
    merger = HourMerger(out, RESULT_SCHEMAS["file"], max_rows=max_rows, every=3)
    query = None
    for _ in arrivals(spark, lines, "line_id", landing, parts):
        if query is None:
            query = jobs.run_tick_stats(spark, "file", _landed(spark, lines, landing), output_path=out,
                                        checkpoint=os.path.join(run, "checkpoint"), trigger={"processingTime": "0 seconds"}, merger=merger)
        query.processAllAvailable()
    query.stop()
    merger.merge(spark, max(merger.batches, default=0))
    rows = read_results(spark, out, RESULT_SCHEMAS["file"], "file")
    hour = F.to_timestamp("hour", "yyyy-MM-dd--HH").alias("hour")
    return rows.groupBy(hour).agg(
        F.count("*").alias("n_results"), F.countDistinct("category").alias("n_categories"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"), F.countDistinct("file").alias("n_files"))


def late_bar_corrections(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Publish minute bars of a capture that arrives in ``parts``, and list the
    bars that late ticks corrected, before and after."""
    run = new_run_folder(spark, "minute-bars")
    landing, out = os.path.join(run, "landing"), os.path.join(run, "bars")
    lines, query = read_table(spark, root, "tick_lines", ["line_id", "line"]), None
    for _ in arrivals(spark, lines, "line_id", landing, parts):
        if query is None:
            query = run_minute_bars(_landed(spark, lines, landing), BarWriter(out), os.path.join(run, "checkpoint"), {"processingTime": "0 seconds"})
        query.processAllAvailable()
    query.stop()
    return corrected_bars(spark, out)


def live_feed_delivery(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Publish the feed and count its messages with two live jobs at once, and
    compare what was sent with what was counted.

    The feed arrives in ``parts``; after each, one of the jobs is stopped, while
    the other goes on, and resumed from its checkpoint. Rows and seconds of every
    micro-batch of both go to the table ``batches`` of the run's folder.
    """
    run = new_run_folder(spark, "delivery")
    landing, out, trigger = os.path.join(run, "landing"), os.path.join(run, "sent"), {"processingTime": "0 seconds"}
    frames = read_table(spark, root, "feed_frames")
    writer, times = DeliveryWriter(os.path.join(run, "counted")), BatchTimes()

    def publish() -> StreamingQuery:
        return jobs.run_feed_capture(spark, "kafka", _landed(spark, frames, landing), output_path=out,
                                     checkpoint=os.path.join(run, "publishing"), trigger=trigger)

    def count() -> StreamingQuery:
        return run_delivery_stats(message_files(spark, os.path.join(out, "topic")), writer, os.path.join(run, "counting"), trigger)

    spark.streams.addListener(times)
    sender = counter = None
    try:
        for k in arrivals(spark, frames, "frame_id", landing, parts):
            if sender is None:
                read_written(spark, os.path.join(out, "topic"), MESSAGE_SCHEMA).limit(0).write.parquet(os.path.join(out, "topic", "batch=-1"))
                sender, counter = publish(), count()
            elif k % 2:
                sender.stop()
                sender = publish()
            else:
                counter.stop()
                counter = count()
            sender.processAllAvailable()
        counter.processAllAvailable()
    finally:
        for query in filter(None, (sender, counter)):
            query.stop()
        spark.streams.removeListener(times)
    times.write(spark, os.path.join(run, "batches"))
    messages = read_written(spark, os.path.join(out, "topic"), MESSAGE_SCHEMA).withColumn("topic", F.lit(topic.TICK_TOPIC))
    valid = topic.topic_stats_input(topic.with_feed_position(messages), ["frame_id", "pos"])
    sent = valid.groupBy("category").agg(F.count("*").alias("n_sent"))
    counted = writer.statistics(spark)
    return sent.join(counted, "category", "full").select(
        "category", "n_sent", "idx", "mean", "moving_average", F.col("frame_id").alias("last_frame_id"), F.col("pos").alias("last_pos"), "event_time")


def topic_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every topic record and return the archive."""
    run = new_run_folder(spark, "topic-archive")
    archive = os.path.join(run, "archive")
    q = jobs.run_topic_archive(_replay(spark, root, "topic_records"), archive,
                               os.path.join(run, "checkpoint"), trigger={"availableNow": True})
    q.awaitTermination()
    return read_written(spark, archive, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def series_mean_total_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming series total and return its result row."""
    run = new_run_folder(spark, "series-total")
    out = os.path.join(run, "total")
    q = jobs.run_series_total(_replay(spark, root, "numeric_series"), out, os.path.join(run, "checkpoint"),
                              trigger={"availableNow": True})
    q.awaitTermination()
    return spark.read.parquet(out).select(F.col("n").cast("long"), "mean")
