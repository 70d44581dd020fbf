"""Loading capture files into a tick table, file by file and each only once.

A store is a folder with four tables, to which every load adds a part of its own:
``ticks`` (valid lines), ``invalid`` (the others, with the reason), ``categories``
(numbers of product-sides) and ``files`` (what has been loaded). The part of
``files`` is written last. Until it is complete the load doesn't count, and the
next one writes the same parts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.operators.capture import parse_capture_lines
from tickstats.operators.sizing import broadcast_if_small, materialize
from tickstats.sources.storage import exists, folder_names

SCHEMAS = {
    "ticks": "line_id bigint, file_name string, load_no bigint, category string, event_time timestamp, price double",
    "invalid": "line_id bigint, file_name string, reason string, line string",
    "categories": "category_id bigint, category string",
    "files": "file_name string, load_no bigint",
}
#: Files and product-sides that are sent to every executor at most.
BROADCAST_ROWS = 1_000_000


def _complete_loads(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(n) for n in folder_names(spark, f"{store}/files") if n.isdigit() and exists(spark, f"{store}/files/{n}/_SUCCESS"))


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store as far as loads are complete."""
    parts = [f"{store}/{table}/{n}" for n in _complete_loads(spark, store)]
    return spark.read.schema(SCHEMAS[table]).parquet(*parts) if parts else spark.createDataFrame([], SCHEMAS[table])


def load_files(lines: DataFrame, store: str) -> int:
    """Load the files among ``lines`` (line_id, file_name, line) that the store doesn't hold yet.

    Files count in order of their smallest line_id. A product-side gets the next
    free number with its first valid line and keeps it. Returns the number of
    files loaded.
    """
    spark = lines.sparkSession
    load = max(_complete_loads(spark, store), default=0) + 1
    write = lambda df, table: df.write.mode("overwrite").parquet(f"{store}/{table}/{load}")
    known = stored(spark, store, "files")
    new = materialize(lines.groupBy("file_name").agg(F.min("line_id").alias("first")).join(known, "file_name", "left_anti"))
    n_files = new.count()
    if not n_files:
        return 0
    before = known.agg(F.coalesce(F.max("load_no"), F.lit(0))).first()[0]
    # One row per file, so a single task can number them.
    files = new.select("file_name", (F.row_number().over(Window.orderBy("first", "file_name")) + F.lit(before)).cast("long").alias("load_no"))
    files = broadcast_if_small(files, BROADCAST_ROWS)
    rows = parse_capture_lines(lines.join(files, "file_name"))
    write(rows.filter("reason is null").select("line_id", "file_name", "load_no", "category", "event_time", F.col("price_text").cast("double").alias("price")), "ticks")
    write(rows.filter("reason is not null").select("line_id", "file_name", "reason", "line"), "invalid")
    registered = stored(spark, store, "categories")
    seen = spark.read.schema(SCHEMAS["ticks"]).parquet(f"{store}/ticks/{load}").groupBy("category").agg(F.min(F.struct("load_no", "line_id")).alias("first"))
    given = registered.agg(F.coalesce(F.max("category_id"), F.lit(0))).first()[0]
    number = F.row_number().over(Window.orderBy("first")) + F.lit(given)
    write(seen.join(registered, "category", "left_anti").select(number.cast("long").alias("category_id"), "category"), "categories")
    write(files, "files")
    return n_files


def loaded_ticks(spark: SparkSession, store: str) -> DataFrame:
    """All ticks of the store with the numbers of their product-sides."""
    categories = broadcast_if_small(stored(spark, store, "categories"), BROADCAST_ROWS)
    return stored(spark, store, "ticks").join(categories, "category").select(
        "line_id", "file_name", "load_no", "category_id", "category", "event_time", "price")
