"""Ingestion and reporting jobs: events, users, traffic, articles and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.operators import articles as art
from pressbox.operators import events as ev
from pressbox.operators import ranking
from pressbox.operators import reports
from pressbox.operators import traffic as tr
from pressbox.operators import visits
from pressbox.plans.settings import AS_OF, SITE_ORIGIN
from pressbox.sinks.snapshots import path_exists, read_snapshot, upsert, write_text_folder
from pressbox.sinks.workspace import new_run_folder
from pressbox.sources import article_feed, event_export, traffic_report, url_responses
from pressbox.sources.tables import read_table, table_path


def _store(spark: SparkSession, store: str | None) -> str:
    return store or new_run_folder(spark, "store")


def _quarantine(spark: SparkSession, rows: DataFrame, store: str, name: str) -> None:
    """Append rejected rows to the store's quarantine folder for ``name``, but for those it holds already."""
    path = f"{store}/quarantine/{name}"
    if path_exists(spark, path):
        rows = rows.subtract(spark.read.schema(rows.schema).parquet(path))
    rows.write.mode("append").parquet(path)


# ---------------------------------------------------------------- events, users

def read_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker export flattened to typed columns, read with the declared schema."""
    return event_export.read_event_export(spark, table_path(data_dir, "event_export"))


#: Source field and column name of each output column of ``project_configured_fields``.
EVENT_FIELDS = """
properties.title,title
properties.distinct_id,user_id
event,event
properties.time,time
properties.which,click_target
properties.$browser,browser
properties.$os,os
properties.$device,device_type
"""


def project_configured_fields(spark: SparkSession, data_dir: str, fields: str = EVENT_FIELDS) -> DataFrame:
    """Distinct rows of the export fields that ``fields`` lists, one ``field,column`` line per output column."""
    return event_export.project_fields(read_table(spark, data_dir, "event_export"), event_export.field_list(fields))


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.project_events(read_event_export(spark, data_dir))


def site_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load of the export into an empty site_events table stores."""
    return ev.one_event_per_key(project_events(spark, data_dir))


def ingest_site_events(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the export into the site_events table (upsert by event key); return its content."""
    return load_events(spark, read_event_export(spark, data_dir), _store(spark, store))


def load_events(spark: SparkSession, export_rows: DataFrame, store: str) -> DataFrame:
    """Add export rows to the stored site_events table; return all that it holds."""
    batch = ev.one_event_per_key(ev.project_events(export_rows))
    return upsert(spark, batch, f"{store}/site_events", event_export.EVENT_KEY, unique=True)


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.project_users(read_event_export(spark, data_dir))


def ingest_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One profile per user from the user's latest event, upserted into the users table.

    The table keeps the time of that event, so an older export never replaces a newer profile.
    """
    store = _store(spark, store)
    batch = ev.latest_user_profiles(read_event_export(spark, data_dir))
    return upsert(spark, batch, f"{store}/users", ["user_id"], unique=True, newer=["last_seen"]).drop("last_seen")


def scan_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored site events, six columns, null text as '' and null numbers as 0."""
    stored = ingest_site_events(spark, data_dir, store)
    return ev.fill_missing(stored, ["title", "user_id", "event", "time", "city", "category"])


def enrich_calendar(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    rows = site_event_rows(spark, data_dir).select("title", "user_id", "event", "time")
    return ev.enrich_calendar(rows, as_of)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_type_counts(site_event_rows(spark, data_dir))


def daily_article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and UTC day: desktop and mobile views, clicks, shares, all events, readers."""
    return ev.daily_engagement(site_event_rows(spark, data_dir))


def top_values_by_frequency(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top referring domains of each article title."""
    top = ranking.top_values_by_frequency(site_event_rows(spark, data_dir), "title", "referring_domain", k)
    return top.select("title", "top_values")


# ---------------------------------------------------------------- traffic

def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_report_lines").select("file_name", "line_no", "line")


def read_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = traffic_report.read_traffic_report(_report_lines(spark, data_dir))
    return rows


def canonicalize_urls(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    return tr.canonicalize_urls(read_traffic_report(spark, data_dir), origin)


def read_url_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_responses.read_url_metadata(read_table(spark, data_dir, "url_responses"))


def _resolved_rows(spark: SparkSession, data_dir: str, origin: str) -> DataFrame:
    return tr.resolve_traffic_urls(read_traffic_report(spark, data_dir), read_url_metadata(spark, data_dir), origin)


def resolve_traffic_urls(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    return _resolved_rows(spark, data_dir, origin).select("file_name", "line_no", "url", "title", "category")


def traffic_rollup(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    return tr.traffic_rollup(_resolved_rows(spark, data_dir, origin))


def ingest_traffic_report(spark: SparkSession, data_dir: str, store: str | None = None,
                          origin: str = SITE_ORIGIN) -> DataFrame:
    """Report text to the traffic table: parse, quarantine, resolve, roll up, upsert by key."""
    return load_traffic(spark, _report_lines(spark, data_dir), read_url_metadata(spark, data_dir), _store(spark, store), origin)


def load_traffic(spark: SparkSession, lines: DataFrame, url_metadata: DataFrame, store: str,
                 origin: str = SITE_ORIGIN) -> DataFrame:
    """Add the page rows of report lines to the stored traffic table; return all that it holds."""
    # Both outputs come from one parse of the lines, kept for the two writes.
    checked = traffic_report.check_report_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejected = traffic_report.split_checked(checked)
        _quarantine(spark, rejected, store, "traffic_report_lines")
        resolved = tr.resolve_traffic_urls(rows, url_metadata, origin)
        return upsert(spark, tr.traffic_rollup(resolved), f"{store}/traffic", tr.TRAFFIC_KEY, unique=True)
    finally:
        checked.unpersist()


def join_traffic_events(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    return tr.join_traffic_events(traffic_rollup(spark, data_dir, origin), site_event_rows(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str, store: str | None = None,
                   origin: str = SITE_ORIGIN) -> DataFrame:
    """Flagship report: ingest events and traffic, then upsert category statistics."""
    store = _store(spark, store)
    events = ingest_site_events(spark, data_dir, store)
    traffic = ingest_traffic_report(spark, data_dir, store, origin)
    stats = reports.category_stats(traffic, events).select(*reports.CATEGORY_STATS_COLUMNS)
    return upsert(spark, stats, f"{store}/category_stats", reports.CATEGORY_KEY, unique=True)


def category_report(spark: SparkSession, exports: str, report_files: str, responses: DataFrame, store: str,
                    origin: str = SITE_ORIGIN) -> DataFrame:
    """Load new raw files into the store, then report category statistics over everything stored so far.

    ``exports`` holds the tracker's JSON-lines files, ``report_files`` one text file per page report, and
    ``responses`` the saved article lookups.  Loading the same files again changes nothing.
    """
    events = load_events(spark, event_export.read_event_export(spark, exports, "json"), store)
    lines = traffic_report.read_report_lines(spark, report_files)
    traffic = load_traffic(spark, lines, url_responses.read_url_metadata(responses), store, origin)
    return reports.category_stats(traffic, events).select(*reports.CATEGORY_STATS_COLUMNS)


def title_coverage(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    """Rows per article title in events, articles and traffic: titles that miss one drop out of the reports."""
    return reports.title_coverage(site_event_rows(spark, data_dir), article_rows(spark, data_dir),
                                  traffic_rollup(spark, data_dir, origin))


def visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entrances, bounce rate, exit rate and time on page per article, from the publisher's own events."""
    return visits.visit_metrics(site_event_rows(spark, data_dir))


# ---------------------------------------------------------------- articles

def _feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses").select("request_offset", "fetched_at", "body")


def read_article_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, _ = article_feed.read_article_feed(_feed_pages(spark, data_dir))
    return posts


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.clean_articles(read_article_feed(spark, data_dir)).drop("position")


def article_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load of the feed into an empty articles table stores."""
    return art.latest_articles(art.clean_articles(read_article_feed(spark, data_dir))).drop("fetched_at")


def ingest_article_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Feed pages to the articles table: quarantine bad pages, latest fetch wins, upsert by post_id."""
    store = _store(spark, store)
    posts, rejected = article_feed.read_article_feed(_feed_pages(spark, data_dir))
    _quarantine(spark, rejected, store, "feed_responses")
    batch = art.latest_articles(art.clean_articles(posts))
    return upsert(spark, batch, f"{store}/articles", ["post_id"], unique=True, newer=["fetched_at"]).drop("fetched_at")


def upsert_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every parseable feed fetch into a table keyed by postid.

    Each fetch is a batch; a later fetch replaces earlier rows of the same
    post and within a fetch the later position wins.  The merge keeps the
    row with the highest (fetched_at, position), so applying the batches in
    one pass, one by one, or any batch again gives the same table.
    """
    store = _store(spark, store)
    pid = F.col("postid")
    posts = (read_article_feed(spark, data_dir).where(pid.isNotNull() & (pid != ""))
             .select("postid", "title", "request_offset", "fetched_at", "position"))
    prefer = [F.desc("fetched_at"), F.desc("position"), F.desc("request_offset")]
    table = upsert(spark, posts, f"{store}/feed_posts", ["postid"], prefer=prefer,
                   newer=["fetched_at", "position", "request_offset"])
    return table.select("postid", "title", "request_offset", "fetched_at")


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.extract_article_text(article_rows(spark, data_dir))


def write_text(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write article titles as a text folder, replacing its content; return the lines read back."""
    target = target or new_run_folder(spark, "titles")
    titles = article_rows(spark, data_dir).where(F.col("title") != "").select("title")
    return write_text_folder(spark, titles, target)


# ---------------------------------------------------------------- tag report

def join_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_tag_events(article_rows(spark, data_dir), site_event_rows(spark, data_dir))


def tag_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Tag report: ingest articles and events, then upsert the per-tag lists."""
    store = _store(spark, store)
    events = ingest_site_events(spark, data_dir, store)
    articles = ingest_article_feed(spark, data_dir, store)
    stats = reports.tag_stats(articles, events)
    return upsert(spark, stats, f"{store}/tag_stats", ["tag"], unique=True)


def tag_stats_by_period(spark: SparkSession, data_dir: str, store: str | None = None,
                        origin: str = SITE_ORIGIN) -> DataFrame:
    """Tag report per traffic report period, for week-over-week comparison of reading habits."""
    store = _store(spark, store)
    events = ingest_site_events(spark, data_dir, store)
    articles = ingest_article_feed(spark, data_dir, store)
    periods = ingest_traffic_report(spark, data_dir, store, origin).select("start_date", "end_date")
    stats = reports.tag_stats_by_period(articles, events, periods)
    return upsert(spark, stats, f"{store}/tag_stats_by_period", ["tag", "start_date", "end_date"], unique=True)


def reporting_run(spark: SparkSession, data_dir: str, store: str | None = None,
                  origin: str = SITE_ORIGIN) -> DataFrame:
    """The whole reporting run: ingest events, users, traffic, articles; then both reports.

    Every table is an upserted snapshot, so a rerun after a stop, or a second
    complete run, writes the same tables.  Returns (table_name, rows).
    """
    store = _store(spark, store)
    events = ingest_site_events(spark, data_dir, store)
    users = ingest_users(spark, data_dir, store)
    traffic = ingest_traffic_report(spark, data_dir, store, origin)
    articles = ingest_article_feed(spark, data_dir, store)
    cat = upsert(spark, reports.category_stats(traffic, events).select(*reports.CATEGORY_STATS_COLUMNS),
                 f"{store}/category_stats", reports.CATEGORY_KEY, unique=True)
    tags = upsert(spark, reports.tag_stats(articles, events), f"{store}/tag_stats", ["tag"], unique=True)
    counts = [("site_events", events.count()), ("users", users.count()), ("traffic", traffic.count()),
              ("articles", articles.count()), ("category_stats", cat.count()), ("tag_stats", tags.count())]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# Reference SQL (DuckDB, over the raw tables as views) stating what some jobs above return.

_EXPORT_ROWS_SQL = """
  SELECT properties.title AS title, properties.distinct_id AS user_id, event, properties."time" AS "time",
         properties."$region" AS region, properties."$city" AS city, properties.mp_country_code AS country_code,
         properties.category AS category, properties."from" AS from_url, properties.which AS event_destination,
         properties."where" AS screen_location, properties."$referring_domain" AS referring_domain,
         properties."$browser" AS browser, properties."$browser_version" AS browser_version,
         properties."$os" AS os, properties.device AS device, properties."$device" AS device_type
  FROM event_export
"""

READ_EVENT_EXPORT_SQL = _EXPORT_ROWS_SQL

PROJECT_EVENTS_SQL = f"""
SELECT DISTINCT title, user_id, event, "time", region, city, country_code, category, from_url,
       event_destination, screen_location, referring_domain
FROM ({_EXPORT_ROWS_SQL})
WHERE title IS NOT NULL AND title <> '' AND user_id IS NOT NULL AND event IS NOT NULL
"""

# Keys of the stored site events: one row per (title, user_id, event, time).
SITE_EVENT_KEYS_SQL = f"""
SELECT DISTINCT title, user_id, event, "time" FROM ({PROJECT_EVENTS_SQL})
"""

# The stored site events: per key, the row smallest in the remaining columns (nulls first).
SITE_EVENT_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY title, user_id, event, "time"
           ORDER BY region NULLS FIRST, city NULLS FIRST, country_code NULLS FIRST, category NULLS FIRST,
                    from_url NULLS FIRST, event_destination NULLS FIRST, screen_location NULLS FIRST,
                    referring_domain NULLS FIRST) AS rn
  FROM ({PROJECT_EVENTS_SQL}))
WHERE rn = 1
"""

SCAN_TABLE_SQL = f"""
SELECT coalesce(title, '') AS title, coalesce(user_id, '') AS user_id, coalesce(event, '') AS event,
       coalesce("time", 0) AS "time", coalesce(city, '') AS city, coalesce(category, '') AS category
FROM ({SITE_EVENT_ROWS_SQL})
"""

EVENT_TYPE_COUNTS_SQL = f"""
SELECT title,
       CAST(count(*) FILTER (WHERE event = 'Desktop PVs') AS BIGINT) AS desktop_views,
       CAST(count(*) FILTER (WHERE event = 'Mobile PVs') AS BIGINT) AS mobile_views,
       CAST(count(*) FILTER (WHERE event = 'itemClick') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event = 'shareClick') AS BIGINT) AS shares,
       CAST(count(*) AS BIGINT) AS events
FROM ({SITE_EVENT_KEYS_SQL})
GROUP BY title
"""

DAILY_ARTICLE_ENGAGEMENT_SQL = f"""
SELECT title, CAST(to_timestamp("time") AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE event = 'Desktop PVs') AS BIGINT) AS desktop_views,
       CAST(count(*) FILTER (WHERE event = 'Mobile PVs') AS BIGINT) AS mobile_views,
       CAST(count(*) FILTER (WHERE event = 'itemClick') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event = 'shareClick') AS BIGINT) AS shares,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS readers
FROM ({SITE_EVENT_KEYS_SQL})
WHERE "time" IS NOT NULL AND "time" <> 0
GROUP BY 1, 2
"""

ENRICH_CALENDAR_SQL = f"""
SELECT title, user_id, event, "time",
       CASE WHEN "time" <> 0 THEN CAST(to_timestamp("time") AT TIME ZONE 'UTC' AS DATE) END AS event_date,
       CASE WHEN "time" <> 0 THEN dayname(to_timestamp("time") AT TIME ZONE 'UTC') END AS weekday,
       CASE WHEN "time" <> 0 THEN CAST(floor((("time" % 86400) + 86400) % 86400 / 3600) AS INTEGER) END AS hour,
       CASE WHEN "time" <> 0 THEN CAST(floor((("time" % 86400) + 86400) % 86400 / 120) AS INTEGER) END AS slot,
       CASE WHEN "time" <> 0 THEN CAST(greatest(floor((1743206400 - "time") / 86400), 0) AS BIGINT) END
         AS age_days
FROM ({SITE_EVENT_KEYS_SQL})
"""

PROJECT_USERS_SQL = f"""
SELECT DISTINCT user_id, browser, browser_version, region, city, country_code, os, device, device_type
FROM ({_EXPORT_ROWS_SQL})
WHERE user_id IS NOT NULL
"""

INGEST_USERS_SQL = f"""
SELECT user_id, browser, browser_version, region, city, country_code, os, device, device_type
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY user_id
           ORDER BY "time" DESC NULLS LAST, browser NULLS FIRST, browser_version NULLS FIRST, region NULLS FIRST,
                    city NULLS FIRST, country_code NULLS FIRST, os NULLS FIRST, device NULLS FIRST,
                    device_type NULLS FIRST) AS rn
  FROM ({_EXPORT_ROWS_SQL})
  WHERE user_id IS NOT NULL
)
WHERE rn = 1
"""

TOP_REFERRING_DOMAINS_SQL = f"""
WITH counts AS (
  SELECT title, referring_domain AS value, count(*) AS n
  FROM ({SITE_EVENT_ROWS_SQL})
  WHERE referring_domain IS NOT NULL AND referring_domain <> ''
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY n DESC, value) AS rn FROM counts
)
SELECT title, list(value ORDER BY rn) AS top_values FROM ranked WHERE rn <= 3 GROUP BY title
"""

PROJECT_CONFIGURED_FIELDS_SQL = """
SELECT DISTINCT properties.title AS title, properties.distinct_id AS user_id, event, properties."time" AS "time",
       properties.which AS click_target, properties."$browser" AS browser, properties."$os" AS os,
       properties."$device" AS device_type
FROM event_export WHERE properties.title <> ''
"""

VISIT_METRICS_SQL = f"""
WITH e AS (SELECT title, user_id, event, "time" FROM ({SITE_EVENT_ROWS_SQL}) WHERE user_id <> '' AND "time" <> 0),
     gaps AS (SELECT *, "time" - lag("time") OVER (PARTITION BY user_id ORDER BY "time") > 1800 AS opens FROM e),
     numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY "time") AS visit FROM gaps),
     views AS (SELECT title, "time",
                      row_number() OVER v AS place, count(*) OVER (PARTITION BY user_id, visit) AS size, lead("time") OVER v AS next
               FROM numbered WHERE event IN ('Desktop PVs', 'Mobile PVs')
               WINDOW v AS (PARTITION BY user_id, visit ORDER BY "time", title, event))
SELECT title, count(*) AS views, count(*) FILTER (WHERE place = 1) AS entrances,
       coalesce(count(*) FILTER (WHERE size = 1) / nullif(count(*) FILTER (WHERE place = 1), 0), 0) AS bounce_rate,
       count(*) FILTER (WHERE place = size) / count(*) AS exit, coalesce(avg((next - "time") / 60), 0) AS avg_time_per_page
FROM views GROUP BY title
"""
