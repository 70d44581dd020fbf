"""Idempotent micro-batch writes and small versioned state tables.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id. Writing each batch into its own ``batch=<id>`` partition with
dynamic partition overwrite makes the re-run replace, not duplicate, its
output, which gives exactly-once files on top of the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | tuple = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``path``, replacing an earlier
    attempt of the same batch."""
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch").format(fmt).save(path))


def _state_folder(path: str, batch_id: int) -> str:
    return f"{path}/{'odd' if batch_id % 2 else 'even'}"


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the state left by a micro-batch.

    Two folders take turns: the new state replaces that of the batch before
    last, while the last one stays for a re-run of this batch.
    """
    df.write.mode("overwrite").parquet(_state_folder(path, batch_id))


def state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """State left by the micro-batch before ``batch_id``; None for the first."""
    return spark.read.parquet(_state_folder(path, batch_id - 1)) if batch_id else None


def count_before(spark: SparkSession, path: str, batch_id: int) -> int:
    """A count kept with ``write_count`` up to the micro-batch before ``batch_id``."""
    state = state_before(spark, path, batch_id)
    return state.first()["n"] if state is not None else 0


def write_count(spark: SparkSession, n: int, path: str, batch_id: int) -> None:
    write_state(spark.createDataFrame([(n,)], "n long"), path, batch_id)


def stream_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table (a single file or a folder of parts) as a file stream.

    A file stream source lists a folder; a glob that names the one file lets a
    single-file table be replayed the same way.
    """
    import os
    if os.path.isfile(path):
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    return spark.readStream.schema(schema).parquet(path)
