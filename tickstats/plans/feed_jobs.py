"""Jobs over the raw feed frames (``feed_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import book, book_audit, feed
from tickstats.sources.tables import read_table

FRAME_COLUMNS = ["frame_id", "received_at", "payload"]


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_frames", FRAME_COLUMNS)


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every feed payload decoded into typed frame fields."""
    return feed.decode_frames(_frames(spark, root))


def invalid_frames(spark: SparkSession, root: str) -> DataFrame:
    """Feed frames the capture rejects, with the reason."""
    return feed.invalid_frames(_frames(spark, root))


def capture_feed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Capture lines of the subscribed products, one per book change."""
    ticks = feed.frame_ticks(feed.counted_frames(_frames(spark, root)))
    return ticks.select("frame_id", "pos", "line")


def active_level2_products(spark: SparkSession, root: str) -> DataFrame:
    subs = read_table(spark, root, "feed_subscriptions", ["product_id", "channel", "active"])
    return subs.filter((F.col("channel") == "level2") & F.col("active")).select("product_id")


def feed_subscription_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Capture lines for the products with an active level2 subscription."""
    counted = feed.counted_frames(_frames(spark, root), active_level2_products(spark, root))
    return feed.frame_ticks(counted).select("frame_id", "pos", "line")


def capture_cap_admission(spark: SparkSession, root: str, cap: int = feed.CAPTURE_CAP) -> DataFrame:
    """Ticks before each counted frame and whether the capture cap admits it."""
    return feed.cap_admission(feed.counted_frames(_frames(spark, root)), cap)


def capture_feed_topic(spark: SparkSession, root: str, cap: int = feed.CAPTURE_CAP) -> DataFrame:
    """Topic messages of the capped capture: unkeyed UTF-8 CSV ticks."""
    return feed.topic_messages(feed.counted_frames(_frames(spark, root)), cap).drop("headers")


def flatten_feed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks of every l2update change of every product."""
    return feed.flatten_feed_ticks(_frames(spark, root))


def feed_final_stats(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Final statistics per product-side straight from the feed, no cap."""
    ticks = feed.frame_ticks(feed.counted_frames(_frames(spark, root)))
    out = feed.feed_final_stats(ticks, window)
    return out.select("category", F.col("frame_id").alias("last_frame_id"),
                      F.col("pos").alias("last_pos"), "event_time", "idx", "mean", "moving_average")


def live_feed_stats(spark: SparkSession, root: str, window: int = 10,
                    cap: int = feed.CAPTURE_CAP) -> DataFrame:
    """Per-tick statistics of the capped feed, as ingest and statistics run
    together."""
    ticks = feed.frame_ticks(feed.within_cap(feed.counted_frames(_frames(spark, root)), cap))
    out = feed.feed_tick_stats(ticks, window)
    return out.select("frame_id", "pos", "category", "event_time", "idx", "mean", "components",
                      "moving_average")


def order_book_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and ask of a product's order book after every message that changes it."""
    return book.best_quotes(_frames(spark, root))


def book_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order books rebuilt from updates against each later snapshot, to find lost updates."""
    return book_audit.snapshot_audit(_frames(spark, root))
