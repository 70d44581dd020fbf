"""Cutting a corpus into shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 16
#: Cells of the text hash: the atomic groups of the partition, at most this many.
CELLS = 1 << 17
#: Row groups of a shard that are numbered by themselves.
BINS = 4096


def smallest_capacity_cuts(sizes: list[int], parts: int) -> list[int]:
    """Ends of at most ``parts`` contiguous runs whose largest sum is smallest."""

    def cut(capacity: int) -> list[int]:
        ends, load = [], 0
        for i, size in enumerate(sizes):
            if load + size > capacity:
                ends.append(i)
                load = 0
            load += size
        return [*ends, len(sizes)]

    low, high = max([0, *sizes, -(-sum(sizes) // parts)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cut(middle)) <= parts:
            high = middle
        else:
            low = middle + 1
    return cut(low)


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """Add size, shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard).

    Documents are ordered by a hash of their text in ``cells`` cells, so equal
    texts stay together; shards are runs of cells, cut at the smallest capacity
    that ``shards`` runs can keep. Only the cells' sizes reach the driver. Needs
    ``doc_id`` and ``text``; input columns of the three new names are replaced.
    A null text counts as empty, and a row's size is its UTF-8 bytes plus one.
    """
    own = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    cell = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(cells))
    weights = {r[0]: r[1] for r in docs.groupBy(cell).agg(F.sum(size)).collect()}
    order = sorted(weights)
    ends = smallest_capacity_cuts([weights[c] for c in order], shards)
    shard = sum([(cell > order[e - 1]).cast("int") for e in ends[:-1]], F.lit(0))
    bin_ = F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).cast("int")
    # One struct keeps the working columns apart from the input's.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), size.alias("size"), shard.alias("shard"), bin_.alias("bin"))
    counts = rows.groupBy("shard", "bin").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bin")) - F.col("count")
    starts = counts.select("shard", "bin", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("row.doc_id")) - 1
    # At most shards * BINS rows are broadcast.
    numbered = rows.withColumn("within", within).join(F.broadcast(starts), ["shard", "bin"])
    return numbered.select("row.*", "size", "shard", (F.col("start") + F.col("within")).alias("slot"))


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document, in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = shard_by_bytes(docs.select("doc_id", "text", crc.alias("text_crc32")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
