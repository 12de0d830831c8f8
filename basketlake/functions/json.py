"""Exact typing of JSON fields through Spark's VARIANT type.

``from_json`` into a string field turns a JSON number into its text, which hides wrong
kinds. Parsing into VARIANT keeps each value's JSON kind, so a field can be accepted only
when it really is an integer, a string holding one, or a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_variant(text: Column) -> Column:
    """JSON text to VARIANT; invalid JSON gives null."""
    return F.try_parse_json(text)


def field(v: Column, name: str) -> Column:
    """A member of a VARIANT object as VARIANT (null when missing)."""
    return F.variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: BIGINT, STRING, DECIMAL(..), DOUBLE, BOOLEAN, VOID (JSON null),
    OBJECT<..>, ARRAY<..>; null when the value is missing."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string"))


def as_integer(v: Column, target: T.DataType = T.LongType(), allow_text: bool = True) -> Column:
    """A JSON integer, or a string holding a whole number, cast to ``target``; else null.

    Values out of ``target``'s range give null.
    """
    k = kind(v)
    from_int = F.when(k == "BIGINT", F.try_variant_get(v, "$", target.simpleString()))
    if not allow_text:
        return from_int
    text = F.trim(F.variant_get(v, "$", "string"))
    from_text = F.when((k == "STRING") & text.rlike("^[+-]?[0-9]+$"), text.try_cast(target))
    return F.coalesce(from_int, from_text)


def elements(v: Column, path: str = "$") -> Column:
    """Array members of a VARIANT value as ``array<variant>`` (null when not an array)."""
    return F.when(is_array(F.variant_get(v, path, "variant")),
                  F.try_variant_get(v, path, "array<variant>"))
