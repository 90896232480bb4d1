"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pressbox.sinks.workspace import new_run_folder


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` to a fresh folder that all executors share and read it back.

    The lineage ends there: a lost executor costs no recomputation of what came before.
    """
    path = new_run_folder(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
