"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(folds)


def known_labels(labels: DataFrame, label: str, folds: int | None = None, held_out: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Ids and 0/1 ``label`` of all labelled documents but those whose fold is ``held_out``.

    Rows without an id or a label are left out; an id labelled twice takes its larger label.
    """
    rows = labels.select(id_column, F.col(label).cast("int").alias("label")).where(F.col(id_column).isNotNull() & F.col("label").isin(0, 1))
    if folds:
        rows = rows.where(id_remainder(id_column, folds) != held_out)
    return rows.groupBy(id_column).agg(F.max("label").alias("label"))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int, folds: int | None = None,
                       held_out: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Text and 0/1 ``label`` of at most ``limit`` labelled documents, chosen by the hash of their ids.

    With ``folds``, documents whose fold is ``held_out`` never take part.  Rows without an
    id or a label are left out; an id labelled twice takes its larger label.  At most
    ``limit`` (id, label) pairs are broadcast, so the documents are filtered where they
    are read and no text is shuffled.
    """
    chosen = (known_labels(labels, label, folds, held_out, id_column).withColumnRenamed(id_column, "_id")
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    return (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), "_id").select("text", "label"))
