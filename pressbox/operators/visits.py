"""Reader visits rebuilt from tracked events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions import calendar
from pressbox.operators.events import DESKTOP_VIEW, MOBILE_VIEW

#: Seconds without any event after which a reader's next event opens a new visit.
VISIT_GAP = 1800


def page_views_of_visits(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """(title, first, last, minutes): every page view and its place in its visit.

    A visit is a longest run of one reader's events with at most ``gap`` seconds between neighbours; clicks and
    shares keep it going but are no views.  ``minutes`` is the time to the visit's next view, null for the last.
    Both windows read the same order, so the events are shuffled and sorted once.
    """
    user, time = F.col("user_id"), F.col("time")
    order = Window.partitionBy("user_id").orderBy("time", "title", "event")
    opened = (time - F.lag("time").over(order) > gap).cast("int")
    visits = (events.where((user != "") & calendar.present(time)).select("user_id", "title", "event", "time")
              .withColumn("_opened", F.coalesce(opened, F.lit(1)))
              .withColumn("_visit", F.sum("_opened").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    views = visits.where(F.col("event").isin(DESKTOP_VIEW, MOBILE_VIEW))
    visit = F.col("_visit")
    return views.select(
        "title",
        (~F.lag(visit).over(order).eqNullSafe(visit)).alias("first"),
        (~F.lead(visit).over(order).eqNullSafe(visit)).alias("last"),
        F.when(F.lead(visit).over(order) == visit, (F.lead(time).over(order) - time) / 60).alias("minutes"))


def visit_metrics(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Views, entrances, bounce rate, exit rate and minutes on page per article title."""
    first, last = F.col("first"), F.col("last")
    return page_views_of_visits(events, gap).groupBy("title").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(first).alias("entrances"),
        F.coalesce(F.try_divide(F.count_if(first & last), F.count_if(first)), F.lit(0.0)).alias("bounce_rate"),
        (F.count_if(last) / F.count(F.lit(1))).alias("exit"),
        F.coalesce(F.avg("minutes"), F.lit(0.0)).alias("avg_time_per_page"))
