"""Dashboard aggregates over a fact table of donation projects.

Each chart is a grouping of the same facts; all of them come from single
scans with map-side partial aggregation, so a dominant state or month costs
no more than any other value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKDOWN_DIMENSIONS = ["resource_type", "poverty_level", "school_state"]


def month_of(date_posted: Column) -> Column:
    """First day of the month of the yyyy-MM-dd date in the text's first 10 characters."""
    return F.trunc(F.try_to_date(F.substring(date_posted, 1, 10), "yyyy-MM-dd"), "month")


def donations(col: str = "total_donations") -> Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def monthly_counts(facts: DataFrame) -> DataFrame:
    """(month, projects); a null date is its own group."""
    return facts.groupBy(month_of(F.col("date_posted")).alias("month")).agg(F.count(F.lit(1)).alias("projects"))


def dimension_breakdown(facts: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """(dimension, value, projects, total_donations) for every value of every dimension, null included."""
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return (facts.select(F.inline(cells), donations().alias("_d"))
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("projects"), F.sum("_d").alias("total_donations")))


def dashboard_totals(facts: DataFrame) -> DataFrame:
    """One row: projects, total donations, the largest state total, first and last month."""
    month = month_of(F.col("date_posted"))
    per_state = facts.groupBy("school_state").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(donations()).alias("_sum"),
        F.min(month).alias("_first"), F.max(month).alias("_last"))
    return per_state.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_donations"),
        F.max("_sum").alias("max_state_donations"),
        F.min("_first").alias("first_month"),
        F.max("_last").alias("last_month"),
    )


class Filter:
    """A dashboard filter on one dimension: a value, a set of values, or a range [lo, hi)."""

    def __init__(self, value=None, values: Sequence | None = None, lo=None, hi=None):
        self.value, self.values, self.lo, self.hi = value, values, lo, hi

    def test(self, col: Column) -> Column:
        if self.values is not None:
            cond = col.isin(list(self.values))
        elif self.value is not None:
            cond = col == F.lit(self.value)
        else:
            cond = F.lit(True)
            if self.lo is not None:
                cond = cond & (col >= F.lit(self.lo))
            if self.hi is not None:
                cond = cond & (col < F.lit(self.hi))
        # A null value fails any filter on its dimension.
        return F.coalesce(cond, F.lit(False))


DEFAULT_FILTERS = {
    "resource_type": Filter(values=["Books", "Technology"]),
    "month": Filter(lo=dt.date(2021, 1, 1), hi=dt.date(2023, 1, 1)),
    "poverty_level": Filter(value="highest poverty"),
}
CROSS_FILTER_DIMENSIONS = ["month", "resource_type", "poverty_level", "school_state"]


def cross_filter(facts: DataFrame, filters: dict[str, Filter] | None = None,
                 dimensions: Sequence[str] = CROSS_FILTER_DIMENSIONS) -> DataFrame:
    """(dimension, value, projects, total_donations) with cross-filtering.

    Each dimension's groups count rows passing every filter except that
    dimension's own; every value present in the table keeps a row, with 0
    when filtered empty.  A final row (dimension 'all', value null) counts
    rows passing all filters.  One scan: each row carries one pass flag per
    filter and is counted under every dimension with the flags it must obey.
    """
    filters = DEFAULT_FILTERS if filters is None else filters
    base = facts.withColumn("month", month_of(F.col("date_posted"))).withColumn("_d", donations())
    flags = {d: f.test(F.col(d)) for d, f in filters.items()}

    def passes(skip: str | None) -> Column:
        cond = F.lit(True)
        for d, flag in flags.items():
            if d != skip:
                cond = cond & flag
        return cond

    def text(d: str) -> Column:
        c = F.col(d)
        return F.date_format(c, "yyyy-MM-dd") if d == "month" else c.cast("string")

    cells = [F.struct(F.lit(d).alias("dimension"), text(d).alias("value"), passes(d).alias("_pass"))
             for d in dimensions]
    cells.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"),
                          passes(None).alias("_pass")))
    return (base.select(F.inline(F.array(*cells)), "_d")
            .groupBy("dimension", "value")
            .agg(F.count_if("_pass").alias("projects"),
                 F.sum(F.when(F.col("_pass"), F.col("_d")).otherwise(F.lit(0.0))).alias("total_donations")))


def table_summary(table: DataFrame, id_column: str, total_column: str) -> DataFrame:
    """One row: row count, sum of ``total_column`` (null if all null) and one sample id."""
    return table.agg(F.count(F.lit(1)).alias("row_count"), F.sum(total_column).alias("donations_total"),
                     F.any_value(id_column, ignoreNulls=True).alias("sample_project_id"))
