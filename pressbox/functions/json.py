"""Strict JSON checks for raw request bodies and stream records.

Spark's JSON readers accept a first value and ignore what follows it, so
'{"a":1}{"a":2}' would parse.  The text is therefore read as the only element of an
array and again as the first of two: text left after the value, even a closing
bracket, makes one of the two lengths wrong.  ``try_parse_json`` then tells the value's kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def single_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, white space around it allowed."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def is_single_object(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is exactly one JSON object (only white space may follow).

    ``parsed`` may pass an already computed ``try_parse_json(text)``.
    """
    kind = F.schema_of_variant(F.try_parse_json(text) if parsed is None else parsed)
    return F.coalesce(single_value(text) & kind.startswith("OBJECT"), F.lit(False))


def field_kind(variant: Column, path: str) -> Column:
    """Variant type name of a field, e.g. 'STRING', 'BIGINT', 'OBJECT<...>'; null when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_integer_field(variant: Column, path: str) -> Column:
    return F.coalesce(field_kind(variant, path).isin(_INTEGER_KINDS), F.lit(False))


def is_string_field(variant: Column, path: str) -> Column:
    return F.coalesce(field_kind(variant, path) == "STRING", F.lit(False))
