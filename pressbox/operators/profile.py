"""Type profile of raw report cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.sources.traffic_report import HEADER_LINE, report_cells, split_fields, FIELD_NAMES

_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cell_type(cell: Column) -> Column:
    """First match of Boolean ('true', 'false', '1', '0'), Integer (only digits, empty included),
    Float (decimal or exponent number, optional sign), else String; null cells are 'Null'."""
    return (F.when(cell.isNull(), F.lit("Null"))
            .when(cell.isin("true", "false", "1", "0"), F.lit("Boolean"))
            .when(cell.rlike(r"^\p{Nd}*$"), F.lit("Integer"))
            .when(cell.rlike(_FLOAT), F.lit("Float"))
            .otherwise(F.lit("String")))


def profile_column_types(lines: DataFrame) -> DataFrame:
    """(column, type, cells): how many page-row cells of each header column look like each type."""
    _, header_fields = split_fields(F.col("line"))
    names = F.array(*[F.struct(F.lit(i + 1).alias("position"), header_fields.getField(n).alias("column"))
                      for i, n in enumerate(FIELD_NAMES)])
    headers = lines.where(F.col("line_no") == HEADER_LINE).select("file_name", F.inline(names))
    typed = report_cells(lines).withColumn("type", cell_type(F.col("cell")))
    counts = typed.groupBy("file_name", "position", "type").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(headers, ["file_name", "position"], "left")
            .groupBy("column", "type").agg(F.sum("_n").cast("bigint").alias("cells")))
