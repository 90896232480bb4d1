"""Stream sources delivering (topic, partition, offset, key, value, timestamp) records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
EVENT_TOPICS = ["events-web", "events-app"]


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] = EVENT_TOPICS,
                  starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topics``; key and value become text.  Needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def file_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files under ``path`` (a folder or a glob), read as a stream.

    Each file is picked up once; progress lives in the query's checkpoint.
    """
    schema = spark.read.parquet(path).select(*RECORD_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*RECORD_COLUMNS)


def file_requests(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collector requests (received_at, remote_addr, body) landed as Parquet files, read as a stream."""
    schema = spark.read.parquet(path).select("received_at", "remote_addr", "body").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("received_at", "remote_addr", "body")
