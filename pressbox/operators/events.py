"""Site events and user profiles from the tracker export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pressbox.functions import calendar
from pressbox.sources.event_export import EVENT_COLUMNS, EVENT_KEY, USER_COLUMNS

MAX_LONG = 9223372036854775807

# Event names the tracker sends for desktop views, mobile views, clicks and shares.
DESKTOP_VIEW = "Desktop PVs"
MOBILE_VIEW = "Mobile PVs"
ITEM_CLICK = "itemClick"
SHARE_CLICK = "shareClick"


def project_events(export_rows: DataFrame) -> DataFrame:
    """The twelve event columns of usable rows, each distinct row once.

    A row is usable when its title is neither null nor empty (a title of
    spaces is kept) and its user and event are not null.
    """
    title = F.col("title")
    usable = title.isNotNull() & (title != "") & F.col("user_id").isNotNull() & F.col("event").isNotNull()
    return export_rows.where(usable).select(*EVENT_COLUMNS).distinct()


def one_event_per_key(events: DataFrame) -> DataFrame:
    """One row per (title, user_id, event, time): the smallest of the candidates.

    A min aggregate rather than a window, so duplicates collapse map-side
    before the shuffle and the choice never depends on partitioning.
    """
    others = [c for c in EVENT_COLUMNS if c not in EVENT_KEY]
    return (events.groupBy(*EVENT_KEY).agg(F.min(F.struct(*others)).alias("_row"))
            .select(*EVENT_KEY, *[F.col("_row").getField(c).alias(c) for c in others]))


def project_users(export_rows: DataFrame) -> DataFrame:
    """Distinct nine-column user profiles of rows that name a user."""
    return export_rows.where(F.col("user_id").isNotNull()).select(*USER_COLUMNS).distinct()


def latest_user_profiles(export_rows: DataFrame) -> DataFrame:
    """One profile per user with its time (``last_seen``), from the user's row with the greatest time.

    Ties on time go to the smallest profile compared field by field, nulls
    first.  Time 0 counts as the oldest; a null time is older still.  One min
    aggregate over (negated time, profile), combined map-side.
    """
    profile = USER_COLUMNS[1:]
    newest_first = F.coalesce(-F.col("time"), F.lit(MAX_LONG)).alias("_neg_time")
    pick = F.min(F.struct(newest_first, *profile)).alias("_p")
    return (export_rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(pick)
            .select("user_id", *[F.col("_p").getField(c).alias(c) for c in profile],
                    F.nullif(-F.col("_p._neg_time"), F.lit(-MAX_LONG)).alias("last_seen")))


def enrich_calendar(events: DataFrame, as_of: int) -> DataFrame:
    """Add event_date, weekday, hour, slot and age_days (UTC); all null when time is missing."""
    time = F.col("time")
    known = calendar.present(time)
    return events.withColumns({
        "event_date": F.when(known, calendar.utc_date(time)),
        "weekday": F.when(known, calendar.weekday_name(time)),
        "hour": F.when(known, calendar.utc_hour(time)),
        "slot": F.when(known, calendar.utc_slot(time)),
        "age_days": F.when(known, calendar.age_days(time, as_of)),
    })


def event_type_counts(events: DataFrame, by: Sequence[str] = ("title",)) -> DataFrame:
    """Desktop views, mobile views, clicks and shares (exact names) and all events per key."""
    event = F.col("event")
    return events.groupBy(*by).agg(
        F.count_if(event == DESKTOP_VIEW).alias("desktop_views"),
        F.count_if(event == MOBILE_VIEW).alias("mobile_views"),
        F.count_if(event == ITEM_CLICK).alias("clicks"),
        F.count_if(event == SHARE_CLICK).alias("shares"),
        F.count(F.lit(1)).alias("events"),
    )


def daily_engagement(events: DataFrame) -> DataFrame:
    """Per (title, UTC day): the four counters, all events and distinct readers.

    Events without a known time are left out.  Readers are counted exactly:
    (title, day, user) is reduced map-side first, then counted per day.
    """
    time = F.col("time")
    dated = events.where(calendar.present(time) & F.col("title").isNotNull()).withColumn(
        "event_date", calendar.utc_date(time))
    event = F.col("event")
    per_user = dated.groupBy("title", "event_date", "user_id").agg(
        F.count_if(event == DESKTOP_VIEW).alias("d"), F.count_if(event == MOBILE_VIEW).alias("m"),
        F.count_if(event == ITEM_CLICK).alias("c"), F.count_if(event == SHARE_CLICK).alias("s"),
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("title", "event_date").agg(
        F.sum("d").cast("bigint").alias("desktop_views"), F.sum("m").cast("bigint").alias("mobile_views"),
        F.sum("c").cast("bigint").alias("clicks"), F.sum("s").cast("bigint").alias("shares"),
        F.sum("n").cast("bigint").alias("events"), F.count("user_id").alias("readers"))


def activity_window(events: DataFrame, start: str, end: str) -> DataFrame:
    """(user_id, title, event, time) of events with a user and title dated in [start, end] (UTC).

    The bounds are epoch-second literals on the raw time column, so they reach
    the Parquet scan as pushed filters.
    """
    lo = calendar.epoch_seconds(start)
    hi = calendar.epoch_seconds(end) + calendar.SECONDS_PER_DAY
    user, title, time = F.col("user_id"), F.col("title"), F.col("time")
    keep = (user.isNotNull() & (user != "") & title.isNotNull() & (title != "")
            & (time >= F.lit(lo)) & (time < F.lit(hi)))
    return events.where(keep).select("user_id", "title", "event", "time")


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``; null text reads as '' and null numbers as 0."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        kind = fields[c]
        if isinstance(kind, StringType):
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif isinstance(kind, NumericType):
            out.append(F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
