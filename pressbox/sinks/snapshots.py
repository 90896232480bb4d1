"""Stored tables as immutable Parquet versions.

A table is a folder of versions ``v000001``, ``v000002`` ...  A version that is being read is never overwritten,
a stopped write leaves no marker and is ignored (the next write takes a number after it), and applying
the same batch twice yields the same content, so reruns and restarts are harmless.

A keyed table is divided into buckets by the hash of its key.  An upsert reads and writes only the buckets that its
batch touches; the version's ``manifest`` names for every bucket the folder that holds it now, which may belong to
an earlier version.  The manifest is written last and makes the version valid.  With a transactional table format
the same operation is a ``MERGE INTO``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.sinks.workspace import write_through

_PREFIX = "v"
_MANIFEST = "manifest"
_BUCKET = "_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, table_path: str, complete: bool = True) -> list[int]:
    fs, jpath = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    found = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            marks = [jvm.org.apache.hadoop.fs.Path(status.getPath(), m) for m in ("_SUCCESS", f"{_MANIFEST}/_SUCCESS")]
            if not complete or any(fs.exists(m) for m in marks):
                found.append(int(name[1:]))
    return sorted(found)


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{_PREFIX}{version:06d}"


def _next_path(spark: SparkSession, table_path: str) -> str:
    """Path of a version after every existing one, those of stopped writes included."""
    return _version_path(table_path, max(_versions(spark, table_path, complete=False), default=0) + 1)


def current_path(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest complete version, or None for a table never written."""
    versions = _versions(spark, table_path)
    return _version_path(table_path, versions[-1]) if versions else None


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest content of a table, or None if it was never written."""
    path = current_path(spark, table_path)
    if path is None:
        return None
    manifest = _manifest(spark, path)
    return _read_buckets(spark, table_path, manifest) if manifest else spark.read.parquet(path)


class _Manifest(NamedTuple):
    """Number of buckets, the table's columns, and the folder of each bucket that has rows."""

    buckets: int
    schema: StructType
    folders: dict[int, str]


def _manifest(spark: SparkSession, version_path: str) -> _Manifest | None:
    path = f"{version_path}/{_MANIFEST}"
    if not path_exists(spark, path):
        return None
    found = spark.read.schema(_MANIFEST_SCHEMA).parquet(path).collect()
    return _Manifest(found[0].buckets, StructType.fromJson(json.loads(found[0].columns)), {r.bucket: r.folder for r in found if r.folder})


_MANIFEST_SCHEMA = "buckets int, columns string, bucket int, folder string"


def _read_buckets(spark: SparkSession, table_path: str, manifest: _Manifest, wanted: set[int] | None = None) -> DataFrame:
    folders = [f"{table_path.rstrip('/')}/{folder}" for bucket, folder in sorted(manifest.folders.items()) if wanted is None or bucket in wanted]
    return spark.read.schema(manifest.schema).parquet(*folders) if folders else spark.createDataFrame([], manifest.schema)


def _write_buckets(spark: SparkSession, rows: DataFrame, table_path: str, buckets: int, kept: dict[int, str]) -> DataFrame:
    """Write ``rows`` (with their bucket) as the next version, which keeps the buckets in ``kept`` where they are."""
    version = _next_path(spark, table_path)
    rows.repartition(buckets, _BUCKET).write.mode("errorifexists").partitionBy(_BUCKET).parquet(f"{version}/rows")
    fs, folder = _fs(spark, f"{version}/rows")
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    written = {int(name.partition("=")[2]): f"{version.rpartition('/')[2]}/rows/{name}" for name in names}
    manifest = _Manifest(buckets, rows.drop(_BUCKET).schema, kept | written)
    columns = manifest.schema.json()
    entries = [(buckets, columns, None, None)] + [(buckets, columns, *entry) for entry in manifest.folders.items()]
    spark.createDataFrame(entries, _MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{version}/{_MANIFEST}")
    return _read_buckets(spark, table_path, manifest)


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """Reduce ``df`` to one row per key, deterministically.

    ``prefer`` orders the candidates (first wins); remaining ties are broken by
    every other column, so the choice never depends on partitioning.
    """
    others = [c for c in df.columns if c not in keys]
    order = list(prefer or []) + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    keys: Sequence[str],
    prefer: Sequence[Column] | None = None,
    unique: bool = False,
    newer: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``table_path``; return the new content.

    A batch row replaces a stored row with an equal key (nulls compare equal)
    and new keys are added.  Within the batch one row per key survives, chosen
    by ``prefer`` and then by the remaining columns; pass ``unique=True`` when
    the batch already has one row per key.

    With ``newer`` (version columns such as a fetch time), a stored row is
    replaced only by a batch row whose version is at least as high, so
    batches may be applied in any order and any number of times.
    """
    if not unique:
        batch = one_row_per_key(batch, keys, prefer)
    path = current_path(spark, table_path)
    if path is None:
        # As many buckets as the session has shuffle partitions, so each is one task's work.
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return _write_buckets(spark, batch.withColumn(_BUCKET, _bucket(keys, buckets)), table_path, buckets, {})
    manifest, whole = _manifest(spark, path), None
    if manifest is None:  # a table that was written as a whole is divided now
        whole = spark.read.parquet(path)
        manifest = _Manifest(int(spark.conf.get("spark.sql.shuffle.partitions")), whole.schema, {})
    # The batch is read twice: for its buckets, and for its rows.
    batch = write_through(batch.select(*[F.col(f.name).cast(f.dataType) for f in manifest.schema]), "upsert-batch")
    bucket = _bucket(keys, manifest.buckets)
    touched = {row[0] for row in batch.select(bucket).distinct().collect()}
    stored = _read_buckets(spark, table_path, manifest, touched) if whole is None else whole
    if newer:
        both = stored.withColumn("_src", F.lit(0)).unionByName(batch.withColumn("_src", F.lit(1)))
        order = [F.desc(c) for c in newer] + [F.desc("_src")]
        merged = one_row_per_key(both, keys, order).drop("_src")
    else:
        incoming = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = [stored[k].eqNullSafe(incoming[f"_k_{k}"]) for k in keys]
        merged = stored.join(incoming, cond, "left_anti").unionByName(batch)
    kept = {number: folder for number, folder in manifest.folders.items() if number not in touched}
    return _write_buckets(spark, merged.withColumn(_BUCKET, bucket), table_path, manifest.buckets, kept)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def replace(spark: SparkSession, df: DataFrame, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table's content with ``df`` by writing its next version; return the new content.

    Earlier versions stay on disk untouched; readers take the newest
    complete version, so the content is replaced without deleting anything.
    """
    target = _next_path(spark, table_path)
    df.write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target)


def read_current(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame | None:
    path = current_path(spark, table_path)
    return spark.read.format(fmt).load(path) if path else None


def write_text_folder(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Replace the content of the text folder ``path`` with one line per row; return the lines.

    ``lines`` must have a single string column.  Each write is a new version
    of the folder, so content is replaced, never appended to.
    """
    return replace(spark, lines, path, fmt="text")
