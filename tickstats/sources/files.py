"""Text files with recoverable line order.

Capture, series and verse files are plain text. Spark reads lines in
parallel, so the arrival order is rebuilt from where each line was read:
the file (files are named in arrival order), the start of the file split
that holds the line, and ``monotonically_increasing_id``, which rises with
the line's position inside its split. Lines are counted per split, the
counts are summed over a table of one row per split, and each line's
position in its file is that offset plus its rank inside the split, so no
file is ever held in one record or one task.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickstats.session import checkpoint_dir
from tickstats.sources.storage import copy, exists, file_names

#: Put before the name of a copied file that was hidden.
SHOWN = "shown-"


def read_numbered_lines(spark: SparkSession, path: str, *, recursive: bool = True) -> DataFrame:
    """Lines of every file under ``path`` as ``file_name``, ``line_no`` (0-based
    in its file) and ``line``. A final newline does not produce an extra line."""
    return number_lines(spark.read.option("recursiveFileLookup", recursive).text(path).select(*located_lines()))


def located_lines() -> list:
    """Columns of a text scan (batch or stream) that locate each line."""
    return [F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("__split"),
            F.col("value").alias("line")]


def number_lines(located: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` from located lines of a batch."""
    raw = located.withColumn("__seq", F.monotonically_increasing_id())
    in_split = Window.partitionBy("file_name", "__split").orderBy("__seq")
    ranked = raw.withColumn("__rank", F.row_number().over(in_split) - 1)
    per_split = ranked.groupBy("file_name", "__split").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "__split",
                               F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    return (ranked.join(offsets, on=["file_name", "__split"])
                  .select("file_name", (F.col("__off") + F.col("__rank")).cast(LongType()).alias("line_no"),
                          "line"))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a global ``line_id`` in (file_name, line_no) order.

    Line counts per file are summed over a table of one row per file, so
    only that small table is ordered globally.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (lines.join(offsets, on="file_name")
                 .withColumn("line_id", (F.col("__off") + F.col("line_no") + 1).cast(LongType()))
                 .drop("__off"))


def hidden_files(spark: SparkSession, folder: str) -> str | None:
    """Copies of the files below ``folder`` whose names begin with a dot, under names
    that Spark's readers don't skip; None without such files.

    Only files that their writers have not finished are named so, few at any time.
    """
    hidden = [name for name in file_names(spark, folder) if os.path.basename(name).startswith(".") and "/_" not in f"/{name}"]
    if not hidden:
        return None
    copies = f"{checkpoint_dir(spark)}/hidden-{uuid.uuid4()}"
    for name in hidden:
        at, file = os.path.split(name)
        copy(spark, f"{folder}/{name}", "/".join(filter(None, [copies, at, SHOWN + file])))
    return copies


def read_all_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A partitioned Parquet table with every file below its folder, hidden ones too.

    A hidden file that has no footer yet holds no rows that can be read.
    """
    parts = [spark.createDataFrame([], schema)]
    for at in (folder if exists(spark, folder) else None, hidden_files(spark, folder)):
        if at:
            parts.append(spark.read.option("ignoreCorruptFiles", at != folder).schema(schema).parquet(at).select(*parts[0].columns))
    return reduce(DataFrame.unionByName, parts)


def read_result_files(spark: SparkSession, results_root: str) -> DataFrame:
    """Result files under ``results_root`` as ``line_id``, ``path``, ``line``.

    ``path`` is ``results/<run>/<hour>/<file>``; folders written by Spark as
    ``run=<run>`` and ``hour=<hour>`` are given as plain names. Files still being
    written, whose names begin with a dot, are read as far as they go.
    """
    located = [spark.read.option("recursiveFileLookup", True).text(folder).select(*located_lines())
               for folder in (results_root, hidden_files(spark, results_root)) if folder]
    located = [d.withColumn("file_name", F.regexp_replace("file_name", f"/{SHOWN}([^/]*)$", "/$1")) for d in located]
    lines = with_line_ids(number_lines(reduce(DataFrame.unionAll, located)))
    tail = F.slice(F.split("file_name", "/"), -3, 3)
    plain = F.transform(tail, lambda seg: F.regexp_replace(seg, "^(run|hour)=", ""))
    return lines.select("line_id", F.concat(F.lit("results/"), F.array_join(plain, "/")).alias("path"),
                        "line")
