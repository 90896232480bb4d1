"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def unescape_html(col: Column) -> Column:
    """Decode HTML 4 named and numeric character references.

    Uses the commons-text decoder that ships with Spark, so the work stays in
    the JVM.  Spark marks ``reflect`` nondeterministic; apply it after filters.
    """
    return F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), col)


def strip_control(col: Column) -> Column:
    """Remove every character of Unicode category C (controls, format, ...)."""
    return F.regexp_replace(col, r"\p{C}", "")


def clean_title(col: Column) -> Column:
    """Feed and lookup titles: decode entities, then drop category C characters."""
    return strip_control(unescape_html(col))


def trim_trailing_space(col: Column) -> Column:
    return F.regexp_replace(col, r"\s+$", "")


def url_decode_or_keep(col: Column) -> Column:
    """URL-decode ('+' to space, %XX as UTF-8); keep the text when an escape is invalid."""
    return F.coalesce(F.try_url_decode(col), col)
