"""Row routing that keeps per-row parsing single.

A filter written above a projection is pushed below it by the optimizer,
with the projection's expressions substituted into the condition.  When the
projection parses text (JSON, CSV), every reference in the condition then
parses the row again.  Routing rows through a generator instead (``inline``
of a one-element array kept or emptied by the condition) leaves the parse in
its projection, evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.where(condition).select(*columns)``, evaluated after the row's projection."""
    return df.select(F.inline(F.filter(F.array(F.struct(*columns)), lambda _: condition)))
