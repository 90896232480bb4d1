"""Contiguous shards of nearly equal byte size.

Rows keep the order in which they are stored.  Each input partition adds up its bytes and rows; the
running sums of these totals place every partition in the whole, and every row within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.llm.storage import stored

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut ``docs`` into ``shards`` runs of rows at equal targets of bytes.

    One row per input row: the id; ``size``, UTF-8 bytes of the text plus one; ``text_crc32``; ``shard`` (from 0);
    ``slot``, its place in the shard, gapless from 0.  A shard's size is off the mean by less than the
    largest text.  Null texts have size 1 and the checksum of the empty text; repeated rows are placed each.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "shard-sizes")
    parts = rows.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    # One row per partition: the only place where all of the input is in one order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("bytes_ahead"),
                         F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_ahead"))
    total = rows.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("part").orderBy("at")
    middle = F.col("bytes_ahead") + F.sum("size").over(inside) - F.col("size") / 2
    placed = rows.join(parts, "part").select(
        "id", "size", "text_crc32", F.least(F.lit(shards - 1), F.floor(middle / F.lit(total) * shards)).cast("int").alias("shard"),
        (F.col("rows_ahead") + F.row_number().over(inside) - 1).alias("place"))
    placed = stored(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
