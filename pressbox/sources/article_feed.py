"""Saved pages of the publisher's paged article feed.

Each body is '{"posts": [...]}' with up to 100 posts.  Bodies that are not
exactly one JSON object with a 'posts' array go to quarantine with their
offset and fetch time; the other pages are still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pressbox.functions.json import is_single_object

POST_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ["postid", "title", "link", "author", "pubon", "s_heading"]]
    + [StructField("category", ArrayType(StringType())), StructField("tags", ArrayType(StringType())),
       StructField("content", StringType())]
)
FEED_SCHEMA = StructType([StructField("posts", ArrayType(POST_SCHEMA))])
POST_FIELDS = [f.name for f in POST_SCHEMA.fields]


def read_article_feed(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed pages into post rows and quarantined pages.

    ``pages`` has request_offset, fetched_at and body.  Returns ``(posts,
    quarantine)``: one post row per element of a valid page, with its 0-based
    position; quarantine rows carry request_offset, fetched_at and reason.
    """
    body = F.col("body")
    posts_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.posts", "variant"))
    reason = (
        F.when(~is_single_object(body), F.lit("body is not one JSON object"))
        .when(~F.coalesce(posts_kind.startswith("ARRAY"), F.lit(False)), F.lit("no posts array"))
    )
    checked = pages.withColumn("reason", reason)
    posts = (
        checked.where(F.col("reason").isNull())
        .select("request_offset", "fetched_at",
                F.posexplode(F.from_json(body, FEED_SCHEMA).getField("posts")).alias("position", "post"))
        .select("request_offset", "fetched_at", F.col("position").cast("int"),
                *[F.col("post").getField(n).alias(n) for n in POST_FIELDS])
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("request_offset", "fetched_at", "reason")
    return posts, quarantine
