"""Order books rebuilt from the feed, and their best prices.

A ``snapshot`` frame replaces a product's book, an ``l2update`` frame sets the
size at some of its prices. A level is one number, twice the price in units of
1e-8 plus 1 on the sell side, so books are compared as integers.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.json import accept_repeated_members, as_string, list_items, member, parse_json_object, string_member
from tickstats.functions.once import with_columns_once
from tickstats.functions.text import TICK_DECIMAL, to_tick_decimal
from tickstats.operators.running import block_of_sequence
from tickstats.operators.sizing import materialize

UNITS = 10**8


def _units(text: Column) -> Column:
    return F.when(~text.startswith("-"), (to_tick_decimal(text) * F.lit(UNITS)).cast("long"))


def _entries(items: Column, first: int, sell) -> Column:
    """Level and size of each list entry, whose price stands at ``first``."""
    def entry(e: Column) -> Column:
        fields = list_items(e)
        price, size = (_units(as_string(F.get(fields, first + k))) for k in (0, 1))
        return F.struct((price * 2 + sell(fields)).alias("level"), size.alias("size"))
    return F.transform(items, entry)


def book_frames(frames: DataFrame) -> DataFrame:
    """Frames that change a book: frame_id, received_at, product_id, ``snapshot`` and ``entries``.

    A frame without a product or its lists, or with any entry that is not a
    side, price and size, is left out whole.
    """
    accept_repeated_members(frames.sparkSession)
    x = with_columns_once(frames, {"v": parse_json_object(F.col("payload"))})
    v = F.col("v")
    x = with_columns_once(x, {"type": string_member(v, "type"), "product_id": string_member(v, "product_id"),
                              **{name: list_items(member(v, name)) for name in ("bids", "asks", "changes")}})
    x = x.filter(F.col("type").isin("snapshot", "l2update") & F.col("product_id").isNotNull())
    side = lambda fields: F.when(as_string(F.get(fields, 0)) == "buy", 0).when(as_string(F.get(fields, 0)) == "sell", 1)
    lists = F.concat(_entries(F.col("bids"), 0, lambda _: F.lit(0)), _entries(F.col("asks"), 0, lambda _: F.lit(1)))
    snapshot = F.col("type") == "snapshot"
    x = with_columns_once(x, {"snapshot": snapshot, "entries": F.when(snapshot, lists).otherwise(_entries(F.col("changes"), 1, side))})
    whole = ~F.exists("entries", lambda e: e["level"].isNull() | e["size"].isNull())
    return x.filter(F.col("entries").isNotNull() & whole).select("frame_id", "received_at", "product_id", "snapshot", "entries")


def carried_levels(frames: DataFrame) -> DataFrame:
    """The levels that each product's book holds when a later ``block`` of its frames begins.

    Each level's last size per block is kept up to the block that sets it again
    or holds a snapshot, so only books are repeated, never frames.
    """
    changes = frames.select("product_id", "block", "frame_id", "snapshot", F.posexplode_outer("entries").alias("pos", "e"))
    last = materialize(changes.groupBy("product_id", "block", F.col("e.level").alias("level")).agg(
        F.max_by("e.size", F.struct("frame_id", "pos")).alias("size"), F.max("frame_id").alias("set_at"),
        F.max(F.when(F.col("snapshot"), F.col("frame_id"))).alias("reset")))
    product = Window.partitionBy("product_id")
    later = product.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = (last.groupBy("product_id", "block").agg(F.max("reset").alias("reset"))
              .withColumn("nth", F.row_number().over(product.orderBy("block")))
              .withColumn("end", F.coalesce(F.min(F.when(F.col("reset").isNotNull(), F.col("nth"))).over(later),
                                            F.count("*").over(product).cast("int"))))
    blocks = materialize(blocks)
    again = F.lead("nth").over(Window.partitionBy("product_id", "level").orderBy("nth"))
    held = (last.filter("level is not null").drop("reset").join(blocks, ["product_id", "block"])
            .withColumn("end", F.least("end", again))
            .filter("size > 0 and end > nth and (reset is null or set_at >= reset)"))
    held = held.select("product_id", "level", "size", F.explode(F.sequence(F.col("nth") + 1, F.col("end"))).alias("nth"))
    return held.join(blocks.select("product_id", "nth", "block"), ["product_id", "nth"]).select("product_id", "block", "level", "size")


def replay_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Best levels after each frame of one product's block; -1 where a side is empty."""
    rows = rows.sort_values(["carried", "frame_id"], ascending=[False, True])
    sizes: dict[int, int] = {}
    heaps: tuple[list[int], list[int]] = ([], [])
    quotes = []
    for carried, snapshot, levels, amounts in zip(rows["carried"], rows["snapshot"], rows["levels"], rows["sizes"]):
        if snapshot:
            sizes, heaps = {}, ([], [])
        for level, size in zip(levels.tolist(), amounts.tolist()):
            if size == 0:
                sizes.pop(level, None)
                continue
            if level not in sizes:
                heappush(heaps[level % 2], level if level % 2 else -level)
            sizes[level] = size
        if carried:
            continue
        quote = []
        for heap in heaps:
            while heap and abs(heap[0]) not in sizes:
                heappop(heap)
            quote += [abs(heap[0]) // 2, sizes[abs(heap[0])]] if heap else [-1, -1]
        quotes.append(quote)
    frames = rows.loc[~rows["carried"], ["frame_id", "received", "product_id"]].reset_index(drop=True)
    names = ["best_bid", "bid_size", "best_ask", "ask_size"]
    return frames.join(pd.DataFrame(quotes, columns=names, dtype="int64"))


def best_quotes(frames: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Highest buy and lowest sell price, with sizes, after every frame that changes a book.

    Each product's frames are replayed in blocks of ``block_size`` frame ids at
    once, each from the book it begins with, so a busy product is spread over
    many tasks. The feed is read twice: for those books and for the replay.
    """
    frames = book_frames(frames).withColumn("block", block_of_sequence("frame_id", block_size))
    changes = frames.select("product_id", "block", F.lit(False).alias("carried"), "frame_id", F.unix_micros("received_at").alias("received"),
                            "snapshot", F.col("entries.level").alias("levels"), F.col("entries.size").alias("sizes"))
    begun = carried_levels(frames).select("product_id", "block", F.lit(True), F.lit(0), F.lit(0), F.lit(False), F.array("level"), F.array("size"))
    names = ["best_bid", "bid_size", "best_ask", "ask_size"]
    schema = "frame_id bigint, received bigint, product_id string, " + ", ".join(f"{n} bigint" for n in names)
    quotes = changes.union(begun).groupBy("product_id", "block").applyInPandas(replay_block, schema)
    price = lambda n: F.when(F.col(n) >= 0, F.col(n).cast("decimal(20,0)") / F.lit(UNITS)).cast(TICK_DECIMAL).alias(n)
    return quotes.select("frame_id", F.timestamp_micros("received").alias("received_at"), "product_id", *map(price, names))
