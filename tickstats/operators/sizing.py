"""Size-checked broadcasting and materialising of small intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut lineage.

    Used for small summaries that several later steps read, so the large
    input behind them is scanned once; a lost executor re-reads the written
    table instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The table is written first, so counting it does not recompute its input;
    above the bound the join falls back to a shuffle join.
    """
    df = materialize(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
