"""Finding embeddings that nearly point the same way, by the pigeonhole principle in rotated subspaces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tickstats.llm.pairs import components, local_components, pair_blocks, side_by_side, whole_blocks
from tickstats.llm.textcodes import mix
from tickstats.operators.sizing import materialize

SIMILARITY = 0.93
PARTS = 2
#: Numbers in the vectors of a chunk; two chunks are compared by one task.
CHUNK_NUMBERS = 1 << 22
#: Numbers for which a task of its own is worth while.
TASK_NUMBERS = 1 << 17
#: Pairs that a task looks at in one step.
STEP_PAIRS = 1 << 22
#: Links that a task keeps before it replaces them by the sets they join.
MOST_LINKS = 1 << 21


def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal matrix, which spreads differences over all parts."""
    values = mix(np.arange(1, size * size + 1, dtype=np.uint64)) >> np.uint64(11)
    return np.linalg.qr(values.reshape(size, size) / 2.0**52 - 1)[0]


def _unit_vectors(raw: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length scaled to length 1, and which of them have a direction."""
    x = raw.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(raw), -1)
    largest = np.abs(x).max(1, initial=0)
    some = (largest > 0) & (largest < np.inf)
    x = x[some] / largest[some, None]  # keeps squares of very large and small numbers finite
    return x / np.sqrt((x * x).sum(1, keepdims=True)), some


class _Subspaces:
    """Unit vectors rotated and split into parts, to find the pairs that are close in one of them."""

    def __init__(self, x: np.ndarray, similarity: float, parts: int):
        size = -(-x.shape[1] // parts) * parts
        turned = np.pad(x, ((0, 0), (0, size - x.shape[1]))) @ rotation(size)
        self.share = np.float32(2 * (1 - similarity) / parts + 1e-5)  # more than single precision can be wrong by
        self.sides = []
        for here in np.split(turned.astype(np.float32), parts, axis=1):
            square, one = (here * here).sum(1, keepdims=True), np.ones((len(x), 1), np.float32)
            self.sides.append((np.hstack([here, square, one]), np.hstack([-2 * here, one, square]).T.copy()))

    def near(self, rows: slice, others: slice) -> np.ndarray:
        """Which pairs are within their share of the squared distance in some part."""
        found = [left[rows] @ right[:, others] <= self.share for left, right in self.sides]
        return np.logical_or.reduce(found)


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fewer links that join the same rows and columns: rows with columns, and rows with rows."""
    columns, first = np.flatnonzero(linked.any(0)), linked.argmax(0)
    shared = [np.flatnonzero(np.bincount(first[row])) for row in linked]
    return first[columns], columns, np.repeat(np.arange(len(linked)), [len(s) for s in shared]), np.concatenate(shared)


def _links(x: np.ndarray, split: int | None, similarity: float, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """How many others each unit vector is linked to, and the smallest index that links reach.

    All are compared with each other or, given ``split``, the first so many with the rest.
    """
    n, spaces = len(x), _Subspaces(x, similarity, parts)
    n_left = n if split is None else split
    count, left, right = np.zeros(n, np.int64), [np.arange(0)], [np.arange(0)]
    step = max(1, STEP_PAIRS // n)
    for a in range(0, n_left, step):
        b, c = min(a + step, n_left), a if split is None else split
        near = spaces.near(slice(a, b), slice(c, n))
        if split is None:
            near = np.triu(near, 1)
        if np.count_nonzero(near) * 100 < near.size:
            i, j = np.nonzero(near)
            linked = (x[a + i] * x[c + j]).sum(1) >= similarity
            i, j = a + i[linked], c + j[linked]
            count += np.bincount(i, minlength=n) + np.bincount(j, minlength=n)
            left.append(i)
            right.append(j)
        else:
            near &= x[a:b] @ x[c:].T >= similarity
            count[a:b] += near.sum(1)
            count[c:] += near.sum(0)
            i, j, k, m = _spanning(near)
            left += [a + i, a + k]
            right += [c + j, a + m]
        if sum(map(len, left)) > MOST_LINKS:
            left, right = [np.arange(n)], [local_components(n, np.concatenate(left), np.concatenate(right))]
    return count, local_components(n, np.concatenate(left), np.concatenate(right))


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, parts: int = PARTS, most: int | None = None) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``similarity``.

    Needs an integer ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored. Returns one row per input row: vec_id,
    n_links, component_id (the smallest vec_id that links reach) and kept
    (whether that is the row itself). Vectors that are null, zero or hold a null
    or non-finite number, and rows without label or id, link with nothing, as do
    vectors of different length. Of rows that repeat a vec_id, one counts.

    The vectors of a label are dealt to chunks of ``most`` rows (by default as
    many as hold ``CHUNK_NUMBERS``), and every two chunks meet in a task. There
    unit vectors are rotated and split into ``parts``. Two that are close enough
    are within their share of the squared distance in some part; pairs found so
    are decided by the cosine of the whole vectors. A vector is sent once for
    each chunk of its label, never once for each part or pair.
    """
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType(), vectors.schema["embedding"].dataType.containsNull)
    numbers = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    own = vectors.filter("vec_id is not null and label is not null and size(embedding) > 0")
    labels = materialize(own.groupBy("label").agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("size")))
    longest = labels.agg(F.max("size")).first()[0] or 1
    most = most or max(1, CHUNK_NUMBERS // longest)
    chunks = F.ceil(F.col("rows") / most)
    blocks, sent = labels.agg(F.sum(chunks * (chunks + 1) / 2), F.sum(F.col("rows") * chunks)).first()
    tasks = 1 + int(min(blocks or 0, (sent or 0) * longest / TASK_NUMBERS))
    own = own.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("string").alias("label"), numbers.alias("embedding"))).alias("v"))
    own = own.select(F.col("vec_id").cast("long"), F.xxhash64("v.label", F.size("v.embedding")).alias("group"), "v.embedding")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            rows = rows.sort_by([("chunk", "ascending"), ("vec_id", "ascending")])
            x, some = _unit_vectors(rows["embedding"])
            ids, low, high = rows["vec_id"].to_numpy()[some], rows["low"][0].as_py(), rows["high"][0].as_py()
            if not len(ids):
                continue
            split = None if low == high else int((rows["chunk"].to_numpy()[some] == low).sum())
            count, root = _links(x, split, similarity, parts)
            some = count > 0
            yield pa.record_batch([pa.array(v[some], pa.int64()) for v in (ids, count, ids[root])], names=["a", "links", "b"])

    found = materialize(side_by_side(pair_blocks(own, "vec_id", most), tasks).mapInArrow(link, "a bigint, links bigint, b bigint"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    joined = vectors.select("vec_id").join(links, F.col("vec_id") == F.col("a"), "left").join(components(found), F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and survival of every embedding among those of its label."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
