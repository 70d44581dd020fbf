"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes a filter below the projection that defines its columns and
substitutes each column by its defining expression. When a validity filter
reads several fields of one parse (a JSON document, a split line), the
parse then runs once per reference in the filter and once more in the
projection. Columns produced by a generator cannot be substituted, so
emitting the parsed fields from ``inline`` of a one-element array computes
them once per row while keeping the plan inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
