"""Recommender jobs: reader activity to ratings, similarities and related articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.functions import calendar
from pressbox.operators import events as ev
from pressbox.operators import ratings as rt
from pressbox.operators import recommend as rec
from pressbox.operators import similarity as sim
from pressbox.plans.reporting import _store, ingest_site_events, site_event_rows
from pressbox.plans.settings import AS_OF, WINDOW_END, WINDOW_START
from pressbox.sinks.snapshots import replace, upsert
from pressbox.sinks.workspace import checkpoint_root


def activity_window(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                    end: str = WINDOW_END) -> DataFrame:
    """Site events with a reader and title inside [start, end]; the bounds reach the scan."""
    return ev.activity_window(site_event_rows(spark, data_dir), start, end)


def decayed_ratings(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return rt.decayed_ratings(activity_window(spark, data_dir), as_of)


def plain_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings as the plain mean of event scores (no age decay)."""
    return rt.decayed_ratings(activity_window(spark, data_dir), AS_OF, decay=False)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, _, _ = rt.encode_ids(decayed_ratings(spark, data_dir))
    return encoded


def hashed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.hashed_ids(decayed_ratings(spark, data_dir))


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_vectors(encode_ids(spark, data_dir))


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_cosine(decayed_ratings(spark, data_dir))


def item_cosine_sampled(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return sim.item_cosine_sampled(decayed_ratings(spark, data_dir), threshold)


def item_factors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return rec.item_factors(decayed_ratings(spark, data_dir), k)


def latent_item_similarity(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return rec.latent_item_similarity(item_factors(spark, data_dir, k))


def top_similar_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    candidates = rec.latent_similarity_stage(k)(decayed_ratings(spark, data_dir))
    return rec.top_similar_items(candidates, WINDOW_START, WINDOW_END)


def _stored_activity(spark: SparkSession, data_dir: str, store: str | None, start: str, end: str) -> DataFrame:
    """Activity of the window from all loads in the store, this export's included; without a store, from the export."""
    if store is None:
        return activity_window(spark, data_dir, start, end)
    return ev.activity_window(ingest_site_events(spark, data_dir, store), start, end)


def _related(spark: SparkSession, data_dir: str, similarity_stage: rec.SimilarityStage, start: str, end: str,
             as_of: int, store: str | None) -> DataFrame:
    activity = _stored_activity(spark, data_dir, store, start, end)
    store = _store(spark, store)
    result = rec.related_articles(activity, start, end, rec.decayed_rating_stage(as_of), similarity_stage)
    return upsert(spark, result, f"{store}/related_articles", ["title", "start_date", "end_date"], unique=True)


def related_articles(spark: SparkSession, data_dir: str, start: str = WINDOW_START, end: str = WINDOW_END,
                     as_of: int = AS_OF, k: int = 100, store: str | None = None) -> DataFrame:
    """Whole recommender: window, decayed ratings, rank-k latent cosine, top ten per article."""
    return _related(spark, data_dir, rec.latent_similarity_stage(k), start, end, as_of, store)


def related_articles_item_cosine(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                                 end: str = WINDOW_END, as_of: int = AS_OF, store: str | None = None) -> DataFrame:
    """Recommender with the exact co-reader cosine as its similarity stage."""
    return _related(spark, data_dir, lambda ratings: sim.item_cosine(ratings, closest=10), start, end, as_of, store)


def related_articles_sampled(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                             end: str = WINDOW_END, as_of: int = AS_OF, threshold: float = 0.3,
                             store: str | None = None) -> DataFrame:
    """Recommender with the sampled (DIMSUM) cosine, for very large reader sets."""
    def stage(ratings: DataFrame) -> DataFrame:
        return sim.item_cosine_sampled(ratings, threshold, closest=10)

    return _related(spark, data_dir, stage, start, end, as_of, store)


def reader_recommendations(spark: SparkSession, data_dir: str, as_of: int = AS_OF, store: str | None = None) -> DataFrame:
    """Ten unread articles per reader, from the reader's ratings and the exact co-reader similarity."""
    activity = _stored_activity(spark, data_dir, store, WINDOW_START, WINDOW_END)
    ratings = rt.decayed_ratings(activity, as_of).transform(_kept)
    result = rec.reader_recommendations(ratings, sim.item_cosine(ratings))
    return replace(spark, result, f"{_store(spark, store)}/reader_recommendations")


def _kept(table: DataFrame) -> DataFrame:
    """``table`` written to the shared checkpoint folder, for results that several later steps read."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def recommender_evaluation(spark: SparkSession, data_dir: str, start: str = WINDOW_START, last_training_day: str = "2025-03-21",
                           first_test_day: str = "2025-03-22", end: str = WINDOW_END, k: int = 100) -> DataFrame:
    """How often each recommender, trained on the earlier weeks, suggests what readers read in the last one."""
    as_of = calendar.epoch_seconds(last_training_day) + calendar.SECONDS_PER_DAY
    ratings = rt.decayed_ratings(activity_window(spark, data_dir, start, last_training_day), as_of).transform(_kept)
    held_out = rec.held_out_pairs(ratings, activity_window(spark, data_dir, first_test_day, end)).transform(_kept)
    readers = held_out.select("user_id").distinct()
    theirs = ratings.join(readers, "user_id", "left_semi").transform(_kept)
    latent = rec.latent_item_similarity(rec.item_factors(ratings, k))
    return rec.evaluation(held_out, {
        "item_cosine": rec.reader_recommendations(theirs, sim.item_cosine(ratings)),
        "latent": rec.reader_recommendations(theirs, latent),
        "popular": rec.popular_recommendations(ratings, readers)})


# Reference SQL (DuckDB, over the raw tables as views) stating what some jobs above return.

ACTIVITY_WINDOW_SQL = """
SELECT DISTINCT properties.distinct_id AS user_id, properties.title AS title, event, properties."time" AS "time"
FROM event_export
WHERE properties.title IS NOT NULL AND properties.title <> ''
  AND properties.distinct_id IS NOT NULL AND properties.distinct_id <> '' AND event IS NOT NULL
  AND properties."time" >= 1740787200 AND properties."time" < 1743206400
"""

_SCORED_ACTIVITY_SQL = f"""
SELECT regexp_replace(user_id, '\\s+$', '') AS user_id, regexp_replace(title, '\\s+$', '') AS title,
       CASE event WHEN 'Desktop PVs' THEN 1.0 WHEN 'Mobile PVs' THEN 1.0 WHEN 'itemClick' THEN 4.0
                  WHEN 'shareClick' THEN 8.0 ELSE 0.0 END AS score,
       1.0 / (1.0 + greatest(floor((1743206400 - "time") / 86400), 0)) AS w
FROM ({ACTIVITY_WINDOW_SQL})
"""

DECAYED_RATINGS_SQL = f"""
SELECT user_id, title, sum(score * w) / sum(w) AS rating FROM ({_SCORED_ACTIVITY_SQL}) GROUP BY 1, 2
"""

PLAIN_RATINGS_SQL = f"""
SELECT user_id, title, avg(score) AS rating FROM ({_SCORED_ACTIVITY_SQL}) GROUP BY 1, 2
"""

ITEM_COSINE_SQL = f"""
WITH r AS (SELECT * FROM ({DECAYED_RATINGS_SQL}) WHERE rating <> 0),
     n AS (SELECT title, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY title)
SELECT a.title, b.title AS other_title, sum(a.rating * b.rating) / (na.norm * nb.norm) AS similarity
FROM r a JOIN r b ON a.user_id = b.user_id AND a.title < b.title
JOIN n na ON na.title = a.title JOIN n nb ON nb.title = b.title
GROUP BY a.title, b.title, na.norm, nb.norm
"""

ENCODE_IDS_SQL = f"""
WITH r AS ({DECAYED_RATINGS_SQL}),
     u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM r)),
     i AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS item_idx FROM (SELECT DISTINCT title FROM r))
SELECT r.user_id, r.title, CAST(u.user_idx AS BIGINT) AS user_idx, CAST(i.item_idx AS BIGINT) AS item_idx,
       r.rating
FROM r JOIN u USING (user_id) JOIN i USING (title)
"""

READER_RECOMMENDATIONS_SQL = f"""
WITH r AS (SELECT * FROM ({DECAYED_RATINGS_SQL})), s AS (SELECT * FROM ({ITEM_COSINE_SQL})),
     sides AS (SELECT title, other_title, similarity FROM s UNION ALL SELECT other_title, title, similarity FROM s),
     scores AS (SELECT r.user_id, b.other_title AS title, round(sum(r.rating * b.similarity), 6) AS score
                FROM r JOIN sides b USING (title) GROUP BY 1, 2),
     unread AS (SELECT * FROM scores ANTI JOIN r USING (user_id, title) WHERE score > 0)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, title) AS INTEGER) AS rank, title, score
FROM unread QUALIFY rank <= 10
"""
