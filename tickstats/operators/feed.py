"""Level-2 feed messages: decoding, validation, flattening and the capture cap.

A feed frame is one JSON message as received, with its arrival sequence
``frame_id``. Only ``l2update`` frames carry book changes; each change is a
list ``[side, price, size]`` of strings. Flattening gives one tick per change
in list order, so arrival order is ``(frame_id, pos)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tickstats.functions.json import (accept_repeated_members, as_string, is_list, is_string_list, list_items, member,
                                      parse_json_object, string_member)
from tickstats.functions.once import with_columns_once
from tickstats.functions.text import (is_numeral, iso_to_space_time, to_tick_decimal,
                                      utc_time)
from tickstats.operators.running import block_of_sequence, final_stats, prefix_sum, running_stats

# Products the feed client subscribes to on the level2 channel.
SUBSCRIBED_PRODUCTS = ("ETH-USD", "ETH-EUR")
# Ticks the topic producer sends before it stops admitting frames.
CAPTURE_CAP = 741_023
L2UPDATE = "l2update"


def _entry_ok(e):
    """A change entry usable for capture: a list of at least three strings."""
    items = list_items(e)
    return F.coalesce(items.isNotNull() & (F.size(items) >= 3) & is_string_list(items), F.lit(False))


def decode_payloads(frames: DataFrame) -> DataFrame:
    """Add the decoded frame fields to every frame.

    Adds ``parsed`` (payload is one JSON object), ``type``, ``product_id`` and
    ``time`` (top-level string members, else NULL), ``__entries`` (the changes
    member as ARRAY<VARIANT> when it is a list) and ``__changes_is_list``.
    """
    accept_repeated_members(frames.sparkSession)
    x = with_columns_once(frames, {"__v": parse_json_object(F.col("payload"))})
    v = F.col("__v")
    x = with_columns_once(x, {
        "parsed": v.isNotNull(), "type": string_member(v, "type"),
        "product_id": string_member(v, "product_id"), "time": string_member(v, "time"),
        "__changes": member(v, "changes")})
    x = with_columns_once(x, {"__changes_is_list": is_list(F.col("__changes"))})
    return (with_columns_once(x, {"__entries": F.when(F.col("__changes_is_list"),
                                                       list_items(F.col("__changes")))})
            .drop("__v", "__changes"))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Typed frame fields for every frame, NULL fields where parsing fails.

    ``changes`` is kept only when it is a list whose entries are all lists of
    strings.
    """
    d = decode_payloads(frames)
    all_string_lists = F.forall("__entries", lambda e: F.coalesce(
        list_items(e).isNotNull() & is_string_list(list_items(e)), F.lit(False)))
    changes = F.when(F.coalesce(all_string_lists, F.lit(False)),
                     F.transform("__entries", lambda e: F.transform(list_items(e), as_string)))
    return d.select("frame_id", "received_at", "parsed", "type", "product_id", "time",
                    changes.alias("changes"))


def frame_reason(d: DataFrame) -> DataFrame:
    """Add ``reason``: why the capture rejects a decoded frame, else NULL.

    Frames of other types or without a type are not failures.
    """
    l2 = F.coalesce(F.col("type") == L2UPDATE, F.lit(False))
    missing = (F.col("product_id").isNull() | ~F.col("__changes_is_list") | F.col("time").isNull())
    bad_change = F.coalesce(F.exists("__entries", lambda e: ~_entry_ok(e)), F.lit(False))
    reason = (F.when(~F.col("parsed"), F.lit("not_json"))
               .when(l2 & missing, F.lit("missing_field"))
               .when(l2 & bad_change, F.lit("bad_change")))
    return with_columns_once(d, {"reason": reason})


def invalid_frames(frames: DataFrame) -> DataFrame:
    """Frames the capture rejects, with the first failing check."""
    return (frame_reason(decode_payloads(frames))
            .filter(F.col("reason").isNotNull())
            .select("frame_id", "reason", "payload"))


def counted_frames(frames: DataFrame, products: Sequence[str] | DataFrame = SUBSCRIBED_PRODUCTS
                   ) -> DataFrame:
    """Valid ``l2update`` frames of the selected products.

    ``products`` is a list of product ids or a DataFrame with a
    ``product_id`` column (joined as a semi-join). Keeps ``frame_id``,
    ``product_id``, ``time`` and ``__entries``; repeated frames stay repeated.
    """
    d = frame_reason(decode_payloads(frames))
    d = d.filter((F.col("type") == L2UPDATE) & F.col("reason").isNull())
    if isinstance(products, DataFrame):
        d = d.join(products.select("product_id").distinct(), on="product_id", how="left_semi")
    else:
        d = d.filter(F.col("product_id").isin(list(products)))
    return d.select("frame_id", "product_id", "time", "__entries")


def frame_ticks(counted: DataFrame) -> DataFrame:
    """One tick per change of counted frames, in list order.

    Columns: ``frame_id``, ``pos`` (0-based), ``product_id``, ``side``,
    ``price_text``, ``size_text``, ``time_text`` (feed time with 'T' turned
    into a space and 'Z' removed) and ``line``, the headerless capture line.
    """
    t = counted.select("frame_id", "product_id", "time",
                       F.posexplode("__entries").alias("pos", "__e"))
    items = list_items(F.col("__e"))
    t = (t.withColumn("side", as_string(F.get(items, 0)))
          .withColumn("price_text", as_string(F.get(items, 1)))
          .withColumn("size_text", as_string(F.get(items, 2)))
          .withColumn("time_text", iso_to_space_time(F.col("time"))))
    line = F.concat(F.lit(L2UPDATE + ","), F.col("product_id"), F.lit(","), F.col("side"), F.lit(","),
                    F.col("price_text"), F.lit(","), F.col("size_text"), F.lit(","), F.col("time_text"))
    return t.withColumn("line", line).select("frame_id", "pos", "product_id", "side", "price_text",
                                             "size_text", "time_text", "line")


def frame_sizes(counted: DataFrame) -> DataFrame:
    """``frame_id`` and ``n_ticks`` of counted frames, all that the cap needs."""
    return counted.select("frame_id", F.size("__entries").cast(LongType()).alias("n_ticks"))


def cap_admission(counted: DataFrame, cap: int, block_size: int = 1 << 20) -> DataFrame:
    """Per counted frame: ``n_ticks``, ``ticks_before`` and ``admitted``.

    A frame is admitted while fewer than ``cap`` ticks were sent before it;
    frames are never split, so the total may overshoot.
    """
    x = prefix_sum(frame_sizes(counted), ["frame_id"], "n_ticks", name="ticks_before",
                   block=block_of_sequence("frame_id", block_size))
    return x.withColumn("admitted", F.col("ticks_before") < cap).select(
        "frame_id", "n_ticks", "ticks_before", "admitted")


def within_cap(counted: DataFrame, cap: int | None = None, block_size: int = 1 << 20) -> DataFrame:
    """Counted frames that ``cap_admission`` admits; all of them without a cap.

    Admitted frames are a prefix in ``frame_id`` order. Tick counts per block
    of frame ids tell in which block it ends, and that block's frames tell
    where, so the frames themselves are only filtered by id.
    """
    if cap is None:
        return counted
    sizes = frame_sizes(counted).withColumn("block", block_of_sequence("frame_id", block_size))
    blocks = sizes.groupBy("block").agg(F.sum("n_ticks").alias("n"))
    end = (blocks.withColumn("total", F.sum("n").over(Window.orderBy("block")))
           .filter(F.col("total") >= cap).orderBy("block").first())
    if end is None:
        return counted
    earlier = Window.orderBy("frame_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_ticks").over(earlier), F.lit(0)) + (end["total"] - end["n"])
    last = (sizes.filter(F.col("block") == end["block"]).withColumn("before", before)
            .filter(F.col("before") < cap).agg(F.max("frame_id")).first()[0])
    return counted.filter(F.lit(False) if last is None else F.col("frame_id") <= last)


def topic_messages(counted: DataFrame, cap: int | None = None) -> DataFrame:
    """Ticks of admitted frames as unkeyed topic messages (UTF-8 CSV).

    A topic keeps no order across partitions, so the headers of a message tell
    its place in the feed; ``topic.with_feed_position`` reads them.
    """
    header = lambda name: F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))
    return frame_ticks(within_cap(counted, cap)).select(
        "frame_id", "pos", F.lit(None).cast(BinaryType()).alias("key"),
        F.encode("line", "UTF-8").alias("value"), F.array(header("frame_id"), header("pos")).alias("headers"))


def flatten_feed_ticks(frames: DataFrame) -> DataFrame:
    """Every change with at least three items of every ``l2update`` frame,
    any product, as a typed tick with ``frame_id`` and ``pos``."""
    d = decode_payloads(frames).filter((F.col("type") == L2UPDATE) & F.col("__changes_is_list"))
    t = d.select("frame_id", "product_id", "time", F.posexplode("__entries").alias("pos", "__e"))
    items = list_items(F.col("__e"))
    t = t.filter(F.coalesce(F.size(items) >= 3, F.lit(False)))
    return t.select("frame_id", "pos", "product_id",
                    as_string(F.get(items, 0)).alias("side"),
                    to_tick_decimal(as_string(F.get(items, 1))).alias("price"),
                    to_tick_decimal(as_string(F.get(items, 2))).alias("size"),
                    utc_time(iso_to_space_time(F.col("time"))).alias("event_time"))


def stats_input(ticks: DataFrame) -> DataFrame:
    """Feed ticks ready for statistics: numeral prices only, with category,
    UTC ``event_time`` and ``price_text``."""
    return (ticks.filter(is_numeral(F.col("price_text")))
                 .select("frame_id", "pos",
                         F.concat("product_id", F.lit("-"), "side").alias("category"),
                         utc_time(F.col("time_text")).alias("event_time"), "price_text"))


def feed_tick_stats(ticks: DataFrame, window: int = 10, block_size: int = 1 << 20) -> DataFrame:
    """Per-tick running count, mean and moving average per product-side."""
    x = stats_input(ticks)
    return running_stats(x, ["category"], ["frame_id", "pos"], "price_text",
                         block=block_of_sequence("frame_id", block_size), window=window)


def feed_final_stats(ticks: DataFrame, window: int = 10) -> DataFrame:
    """Last running statistics per product-side over feed ticks."""
    x = stats_input(ticks)
    return final_stats(x, ["category"], ["frame_id", "pos"], "price_text",
                       window=window, last=["frame_id", "pos", "event_time"])
