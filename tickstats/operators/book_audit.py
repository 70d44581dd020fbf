"""Order books rebuilt from updates, compared with the snapshots that follow.

A book that differs from the next snapshot of its product has lost updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.book import book_frames
from tickstats.operators.running import block_of_sequence
from tickstats.operators.sizing import materialize


def with_previous_snapshot(frames: DataFrame, block_size: int) -> DataFrame:
    """Add ``previous``, the product's latest snapshot before each frame.

    Frames are ordered inside blocks of frame ids only; a table with one row
    per product and block carries the latest snapshot from block to block.
    """
    x = materialize(frames.withColumn("block", block_of_sequence("frame_id", block_size)))
    taken = F.max(F.when(F.col("snapshot"), F.col("frame_id")))
    before = lambda *keys: Window.partitionBy("product_id", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = (x.groupBy("product_id", "block").agg(taken.alias("latest"))
               .withColumn("carried", F.max("latest").over(before("block"))).drop("latest"))
    inside = x.withColumn("inside", taken.over(before("block", "frame_id")))
    return (inside.join(carried, ["product_id", "block"])
            .withColumn("previous", F.coalesce("inside", "carried")).drop("block", "inside", "carried"))


def snapshot_audit(frames: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Each snapshot with an earlier one of its product, against the book just before it.

    Counts the snapshot's levels (``n_levels``), those the book lacks
    (``n_missing``), the book's other levels (``n_extra``), levels of another
    size (``n_changed``) and the updates since the earlier snapshot
    (``n_updates``). ``frames`` needs frame_id, received_at and payload;
    messages that are not whole are skipped, as for ``best_quotes``.

    The last size of a level between two snapshots is an aggregate, so no book
    is replayed and no product's messages meet in one task.
    """
    x = with_previous_snapshot(book_frames(frames).drop("received_at"), block_size)
    snapshot = F.col("snapshot")
    # A snapshot begins one book and is what the book before it should have become.
    begun = F.struct(F.col("frame_id").alias("since"), F.lit(False).alias("target"))
    grown = F.struct(F.col("previous").alias("since"), snapshot.alias("target"))
    x = (x.withColumn("role", F.explode(F.when(snapshot, F.array(begun, grown)).otherwise(F.array(grown))))
         .select("role.*", "frame_id", "product_id", "snapshot", F.posexplode_outer("entries").alias("pos", "e"))
         .filter("since is not null"))
    order = F.struct("frame_id", "pos")
    size = lambda wanted: F.coalesce(F.max_by("e.size", F.when(wanted, order)), F.lit(0))
    first = F.coalesce("pos", F.lit(0)) == 0
    levels = x.groupBy("since", "product_id", F.col("e.level").alias("level")).agg(
        size(~F.col("target")).alias("book"), size(F.col("target")).alias("listed"),
        F.max(F.when(F.col("target"), F.col("frame_id"))).alias("frame_id"),
        F.count_if(~snapshot & first).alias("updates"))
    held, listed = F.col("book") > 0, F.col("listed") > 0
    return (levels.groupBy("since", "product_id").agg(
                F.max("frame_id").alias("frame_id"), F.sum("updates").alias("n_updates"), F.count_if(listed).alias("n_levels"),
                F.count_if(listed & ~held).alias("n_missing"), F.count_if(held & ~listed).alias("n_extra"),
                F.count_if(held & listed & (F.col("book") != F.col("listed"))).alias("n_changed"))
            .filter("frame_id is not null")
            .select("frame_id", "product_id", F.col("since").alias("previous_frame_id"), "n_updates", "n_levels", "n_missing", "n_extra", "n_changed"))
