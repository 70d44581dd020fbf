"""Strict JSON checks on feed payloads using Spark's VARIANT type.

``from_json`` turns any scalar into a string and keeps partly bad input, so
it cannot tell ``"5"`` from ``5``; parsing to VARIANT keeps the JSON types,
which ``schema_of_variant`` reports.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects name a member twice, the last one counts; otherwise Spark reads them as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    The VARIANT parser stops after the first complete value and ignores what
    follows, so the text is parsed as the first of two list items: the second
    is still there only when ``text`` is a single JSON value with nothing but
    whitespace around it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.get(items, 0)
    single_object = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == "end") & json_type(first).startswith("OBJECT")
    return F.when(F.coalesce(single_object, F.lit(False)), first)


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, ARRAY<...>, OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def member(v: Column, name: str) -> Column:
    """Top-level member ``name`` of a JSON object as VARIANT (NULL if absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def string_member(v: Column, name: str) -> Column:
    """Top-level member ``name`` when it is a JSON string, else NULL."""
    m = member(v, name)
    return F.when(json_type(m) == "STRING", F.variant_get(m, "$", "string"))


def is_list(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def list_items(v: Column) -> Column:
    """Items of a JSON list as ARRAY<VARIANT>, NULL when ``v`` is not a list."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_string_list(items: Column) -> Column:
    """True when every item of an ARRAY<VARIANT> is a JSON string."""
    return F.forall(items, lambda i: F.coalesce(json_type(i) == "STRING", F.lit(False)))


def as_string(v: Column) -> Column:
    """A VARIANT as text when it is a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))
