"""Implicit ratings of articles by readers, and integer ids for both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions import calendar
from pressbox.functions.hashing import string_hash_low_bits
from pressbox.functions.text import trim_trailing_space

# Score of each tracked event name; any other event scores 0 and so lowers a rating.
EVENT_SCORES = {"Desktop PVs": 1.0, "Mobile PVs": 1.0, "itemClick": 4.0, "shareClick": 8.0}

_PART_SHIFT = 33
_LOCAL_MASK = (1 << _PART_SHIFT) - 1


def event_score(event: Column, scores: dict[str, float] | None = None) -> Column:
    scores = scores or EVENT_SCORES
    table = F.create_map(*[x for k, v in scores.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(table, event), F.lit(0.0))


def decayed_ratings(activity: DataFrame, as_of: int, decay: bool = True,
                    scores: dict[str, float] | None = None) -> DataFrame:
    """(user_id, title, rating) per reader and article.

    Trailing white space is removed from user and title first.  Each event's
    score is weighted by w = 1 / (1 + age in whole days at ``as_of``) and the
    rating is sum(score * w) / sum(w); with ``decay=False`` every weight is 1
    and the rating is the plain mean score.  Two sums per key, combined
    map-side.
    """
    weight = (F.lit(1.0) / (F.lit(1.0) + calendar.age_days(F.col("time"), as_of))) if decay else F.lit(1.0)
    return (activity
            .select(trim_trailing_space(F.col("user_id")).alias("user_id"),
                    trim_trailing_space(F.col("title")).alias("title"),
                    event_score(F.col("event"), scores).alias("_score"),
                    weight.alias("_w"))
            .groupBy("user_id", "title")
            .agg((F.sum(F.col("_score") * F.col("_w")) / F.sum("_w")).alias("rating")))


def dense_ids(values: DataFrame, column: str) -> DataFrame:
    """(value, idx): the distinct non-null values of ``column`` numbered 0.. in code-point order.

    A distributed global sort assigns each value a partition and a position
    within it; the per-partition counts (one row per partition) give each
    partition's offset.  The sorted, tagged values are checkpointed to the
    shared checkpoint folder first, so ids are fixed before they are counted
    and do not depend on partitioning.
    """
    from pressbox.sinks.workspace import checkpoint_root

    checkpoint_root(values.sparkSession)
    ordered = (values.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
               .distinct().orderBy("value"))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PART_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: a size bound known before the join.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select("value", (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))).alias("idx"))


def lookup_ids(df: DataFrame, column: str, ids: DataFrame, out: str) -> DataFrame:
    """Attach the id of ``column``; text absent from the dictionary gets -1."""
    d = ids.select(F.col("value").alias("_v"), F.col("idx").alias(out))
    return (df.join(d, df[column] == F.col("_v"), "left").drop("_v")
            .withColumn(out, F.coalesce(F.col(out), F.lit(-1).cast("bigint"))))


def lookup_values(df: DataFrame, column: str, ids: DataFrame, out: str) -> DataFrame:
    """Attach the text of id ``column``; an id absent from the dictionary gets ''."""
    d = ids.select(F.col("idx").alias("_i"), F.col("value").alias(out))
    return (df.join(d, df[column] == F.col("_i"), "left").drop("_i")
            .withColumn(out, F.coalesce(F.col(out), F.lit(""))))


def encode_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with dense user_idx and item_idx; also returns both dictionaries."""
    users = dense_ids(ratings, "user_id")
    items = dense_ids(ratings, "title")
    encoded = lookup_ids(lookup_ids(ratings, "user_id", users, "user_idx"), "title", items, "item_idx")
    return encoded.select("user_id", "title", "user_idx", "item_idx", "rating"), users, items


def hashed_ids(ratings: DataFrame, bits: int = 23) -> DataFrame:
    """(kind, value, id): hashed ids of users ('user') and titles ('item').

    The id is the low ``bits`` bits of the 32-bit polynomial string hash;
    different values may share an id.
    """
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("value"))
    items = ratings.select(F.lit("item").alias("kind"), F.col("title").alias("value"))
    both = users.unionByName(items).where(F.col("value").isNotNull()).distinct()
    return both.withColumn("id", string_hash_low_bits(F.col("value"), bits))


def user_vectors(encoded: DataFrame) -> DataFrame:
    """(user_idx, items): each reader's ratings as (item_idx, rating) sorted by item_idx.

    A reader's list is bounded by the number of articles.
    """
    entry = F.struct(F.col("item_idx"), F.col("rating"))
    return encoded.groupBy("user_idx").agg(F.array_sort(F.collect_list(entry)).alias("items"))
