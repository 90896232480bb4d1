"""The tracker's event export: one record per event, with a properties object.

The export is read with a declared schema (never inferred), and its
properties are flattened to typed columns named for what they hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Export property name -> column name, in the column order of flattened rows.
PROPERTY_COLUMNS = [
    ("title", "title"),
    ("distinct_id", "user_id"),
    ("time", "time"),
    ("$region", "region"),
    ("$city", "city"),
    ("mp_country_code", "country_code"),
    ("category", "category"),
    ("from", "from_url"),
    ("which", "event_destination"),
    ("where", "screen_location"),
    ("$referring_domain", "referring_domain"),
    ("$browser", "browser"),
    ("$browser_version", "browser_version"),
    ("$os", "os"),
    ("device", "device"),
    ("$device", "device_type"),
]

PROPERTIES_SCHEMA = StructType(
    [StructField(name, LongType() if name == "time" else StringType()) for name, _ in PROPERTY_COLUMNS]
)
EXPORT_SCHEMA = StructType([StructField("event", StringType()), StructField("properties", PROPERTIES_SCHEMA)])

# Columns of a flattened export row.
EXPORT_COLUMNS = ["title", "user_id", "event", "time", "region", "city", "country_code", "category", "from_url",
                  "event_destination", "screen_location", "referring_domain", "browser", "browser_version", "os",
                  "device", "device_type"]

# The twelve columns of a stored site event.
EVENT_COLUMNS = EXPORT_COLUMNS[:12]
EVENT_KEY = ["title", "user_id", "event", "time"]

# The nine columns of a user profile.
USER_COLUMNS = ["user_id", "browser", "browser_version", "region", "city", "country_code", "os", "device",
                "device_type"]


def load_event_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load raw export records (``event``, ``properties``) with the declared schema.

    ``fmt`` is ``parquet`` for saved tables or ``json`` for the tracker's
    JSON-lines files.
    """
    return spark.read.schema(EXPORT_SCHEMA).format(fmt).load(path)


def flatten_export(raw: DataFrame) -> DataFrame:
    """One typed row per export record; values copied unchanged (time 0 kept)."""
    props = F.col("properties")
    by_name = {column: props.getField(prop) for prop, column in PROPERTY_COLUMNS}
    by_name["event"] = F.col("event")
    return raw.select(*[by_name[c].alias(c) for c in EXPORT_COLUMNS])


def read_event_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return flatten_export(load_event_export(spark, path, fmt))


def field_list(lines: str) -> list[tuple[str, str]]:
    """(source field, column name) pairs from text lines ``field,column``; blank lines are skipped."""
    pairs = [line.strip().rsplit(",", 1) for line in lines.splitlines() if line.strip()]
    return [(field.strip(), column.strip()) for field, column in pairs]


def project_fields(raw: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Distinct rows of the configured fields, for records with a non-empty title.

    A dot in a field leads into a struct.  Values and types are copied unchanged.
    """
    def source(field: str) -> Column:
        outer, *inner = field.split(".")
        return reduce(lambda column, name: column.getField(name), inner, F.col(f"`{outer}`"))

    return raw.where(source("properties.title") != "").select(*[source(f).alias(c) for f, c in fields]).distinct()
