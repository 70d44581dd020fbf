"""Merging the many small result files of a stream into few, hour by hour.

The statistics job writes every micro-batch into folders of its own, so an hour
ends up in as many files as batches touched it. ``HourMerger`` rewrites hours
that the stream has left behind. What has been merged stands in a small table,
written last: a merge counts once that table is complete, and a merge that was
broken off is done again under the same version. ``read_results`` reads merged
rows by this table and adds the rows of later batches, so that a reader sees
every row exactly once before, during and after a merge.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstats.operators.sizing import materialize
from tickstats.sources.storage import exists, folder_names, remove

#: Hours with merged files: where they lie and the last micro-batch in them.
MERGES = "run string, hour string, version bigint, through bigint"
#: Spans of the arrival order per file of merged rows, at least.
SPANS = 16


def read_written(spark: SparkSession, path: str, schema: str, file_column: str | None = None) -> DataFrame:
    """Columns of a Parquet table that a job has written; no rows if it had nothing to write.

    ``file_column`` adds the path of each row's file.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {file_column} string" if file_column else schema)
    file = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names, *file)


def last_merge(spark: SparkSession, path: str) -> int:
    """The version of the last complete merge of the results in ``path``; 0 if there is none."""
    found = [int(v) for v in folder_names(spark, f"{path}-merges") if v.isdigit()]
    return max((v for v in found if exists(spark, f"{path}-merges/{v}/_SUCCESS")), default=0)


def _parts(spark: SparkSession, path: str, schema: str, file_column: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The table of merges, its merged rows, and rows of batches that came later.

    The table has one row per run and hour. It becomes part of the filters on
    folder names, so that replaced files are not even listed for reading.
    """
    merges = read_written(spark, f"{path}-merges/{last_merge(spark, path)}", MERGES)
    rows = merges.collect()

    def known(column: str) -> Column:
        values = json.dumps({f"{r.run}/{r.hour}": r[column] for r in rows})
        return F.try_element_at(F.from_json(F.lit(values), "map<string,bigint>"), F.concat_ws("/", "run", "hour"))

    merged = read_written(spark, f"{path}-merged", f"{schema}, version bigint", file_column)
    late = read_written(spark, path, f"{schema}, batch bigint", file_column)
    return merges, merged.filter(F.col("version") == known("version")), late.filter(F.col("batch") > F.coalesce(known("through"), F.lit(-1)))


def read_results(spark: SparkSession, path: str, schema: str, file_column: str | None = None) -> DataFrame:
    """Every result row once, from merged files where there are any.

    ``schema`` names the columns of the results, ``run`` and ``hour`` included;
    ``file_column`` adds the path of each row's file.
    """
    _, merged, late = _parts(spark, path, schema, file_column)
    return merged.drop("version").unionByName(late.drop("batch"))


class HourMerger:
    """Merges the results that a stream writes to ``path`` into files of at most ``max_rows`` rows.

    Replaced files stay until the next merge, for readers that have begun with
    them. Then those go that this object's own stream wrote; files from before a
    restart stay, unread.
    """

    def __init__(self, path: str, schema: str, order: str = "line_id", max_rows: int = 100_000, every: int = 10):
        self.path, self.schema, self.order, self.max_rows, self.every = path, schema, order, max_rows, every
        self.batches: set[int] = set()
        self.versions: set[int] = set()
        self.replaced: list[str] = []

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Take note of a batch that is written; after every few, merge the hours before the newest."""
        self.batches.add(batch_id)
        if (batch_id + 1) % self.every == 0:
            newest = read_written(spark, self.path, f"{self.schema}, batch bigint").agg(F.max("hour")).first()[0]
            self.merge(spark, batch_id, newest)

    def merge(self, spark: SparkSession, last_batch: int, before: str | None = None) -> int:
        """Merge the hours ``before`` a given one, or all, with rows from batches up to ``last_batch``.

        An hour merged earlier is merged again if late rows have come. Returns the
        number of hours merged.
        """
        version = last_merge(spark, self.path) + 1
        merges, merged, late = _parts(spark, self.path, self.schema)
        late = late.filter(F.col("batch") <= last_batch)
        if before is not None:
            late = late.filter(F.col("hour") < before)
        batches = materialize(late.select("run", "hour", "batch").distinct())
        due = batches.select("run", "hour").distinct()
        n_hours = due.count()
        if not n_hours:
            return 0
        # One row per hour: sent to the rows, so that those of other hours are not read.
        old = merged.join(F.broadcast(due), ["run", "hour"], "left_semi")
        self._write(old.drop("version").unionByName(late.drop("batch")), version)
        through = F.lit(last_batch).cast("long")
        kept = merges.join(due, ["run", "hour"], "left_anti")
        done = kept.unionByName(due.select("run", "hour", F.lit(version).cast("long").alias("version"), through.alias("through")))
        done.coalesce(1).write.mode("overwrite").parquet(f"{self.path}-merges/{version}")
        for folder in self.replaced:
            remove(spark, folder)
        self.versions.add(version)
        places = [(self.path, "batch", self.batches, batches), (f"{self.path}-merged", "version", self.versions, merges.join(due, ["run", "hour"], "left_semi").select("run", "hour", "version"))]
        self.replaced = [self._folder(place, number, *r) for place, number, own, rows in places for r in rows.collect() if r[2] in own]
        return n_hours

    def _folder(self, place: str, number: str, run: str, hour: str, value: int) -> str:
        ends = [f"run={run}", f"hour={hour}"]
        return "/".join([place, *ends, f"batch={value}"] if number == "batch" else [place, f"version={value}", *ends])

    def _cuts(self, rows: DataFrame) -> DataFrame:
        """Where in arrival order the second and later files of an hour begin, as an array per hour.

        Rows are counted by short spans of the order; only those of spans in which
        a file begins are numbered one by one.
        """
        hour, size = ["run", "hour"], self.max_rows
        places = rows.select(*hour, F.col(self.order).alias("at"), F.floor(F.col(self.order) / max(1, size // SPANS)).alias("span"))
        earlier = Window.partitionBy(*hour).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
        spans = places.groupBy(*hour, "span").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        last = F.floor((F.col("before") + F.col("n") - 1) / size)
        split = materialize(spans.filter((last > 0) & (last > F.floor((F.col("before") - 1) / size))).drop("n"))
        number = F.col("before") + F.row_number().over(Window.partitionBy(*hour, "span").orderBy("at")) - 1
        begins = places.join(F.broadcast(split), [*hour, "span"]).withColumn("number", number).filter((F.col("number") > 0) & (F.col("number") % size == 0))
        return begins.groupBy(*hour).agg(F.collect_list("at").alias("__cuts"))

    def _write(self, rows: DataFrame, version: int) -> None:
        """Write the rows of each hour in arrival order, in as few files as ``max_rows`` allows.

        One hour may hold a third of all rows, so each file is written by itself.
        """
        file = F.size(F.filter(F.coalesce("__cuts", F.array().cast("array<bigint>")), lambda at: at <= F.col(self.order)))
        placed = rows.join(F.broadcast(self._cuts(rows)), ["run", "hour"], "left").withColumn("__file", file).drop("__cuts").repartition("run", "hour", "__file")
        (placed.sortWithinPartitions("run", "hour", self.order).drop("__file").withColumn("version", F.lit(version))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", self.max_rows)
               .partitionBy("version", "run", "hour").parquet(f"{self.path}-merged"))
