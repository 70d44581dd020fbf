"""Comparing the members of groups, however large, and joining their links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.sizing import materialize

PLACE = ["group", "low", "high"]


def pair_blocks(rows: DataFrame, member: str, most: int) -> DataFrame:
    """Deal the rows of each ``group`` so that any two meet in one block.

    A group of more than ``most`` rows is split into chunks of about that size
    by a hash of ``member``; each pair of chunks (columns low and high) is a
    block of its own, to which a row goes once for each other chunk. Column
    ``chunk`` names the row's own. Groups of one row are left out, and no pair
    of rows is ever written out.
    """
    counts = rows.groupBy("group").agg(F.count("*").alias("rows")).filter("rows > 1")
    chunks = F.ceil(F.col("rows") / most).cast("int")
    dealt = rows.join(counts, "group").withColumn("chunk", F.pmod(F.xxhash64(member), chunks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    return dealt.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other", "rows")


def side_by_side(dealt: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows of a block next to each other in one partition, as ``whole_blocks`` needs them.

    ``tasks`` sets the number of partitions, for blocks that take more work than their size tells.
    """
    return dealt.repartition(*([tasks] if tasks else []), *PLACE).sortWithinPartitions(*PLACE)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches that may end inside one."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        place = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in PLACE])
        cuts = np.flatnonzero((np.diff(place) != 0).any(0)) + 1
        table = pa.Table.from_batches([batch])
        if rest and any(rest[0][c][0].as_py() != batch[c][0].as_py() for c in PLACE):
            yield pa.concat_tables(rest)
            rest = []
        for a, b in zip([0, *cuts], cuts):
            yield pa.concat_tables([*rest, table.slice(a, b - a)])
            rest = []
        rest.append(table.slice(cuts[-1] if len(cuts) else 0))
    if rest:
        yield pa.concat_tables(rest)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that links reach from each of ``n`` items."""
    root = np.arange(n)
    while len(left):
        before = root.copy()
        least = np.minimum(root[left], root[right])
        for side in (left, right):
            np.minimum.at(root, side, least)
            np.minimum.at(root, before[side], least)
        root = root[root]
        if (root == before).all():
            break
    return root


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id that links reach: id, component.

    Alternates two steps until nothing changes: larger neighbours of an id move
    to the smallest id around it, then smaller ones do. The rounds grow with the
    logarithm of the chains' length; each round's table is written to the shared
    checkpoint folder.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("b", "a"))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(around, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").filter("b != m").select("b", "m")
        edges = small.union(below).toDF("a", "b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
