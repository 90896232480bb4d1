"""Small inputs with answers worked out by hand, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pressbox.operators import dashboard, events, profile, ratings
from pressbox.sinks.snapshots import upsert

ORIGIN = "https://site.example"

# Made-up report text in the layout of a web-analytics page export.
REPORT = [
    "# ----------", "# Example site", "# Pages", "# 20150601-20150607", "# ----------", "",
    "Page,Views,Unique views,Avg time,Entrances,Bounce rate,Exit,Value",
    '/news/a/,"1,000",800,00:01:30,100,50.00%,20.00%,$1.00',
    "/news/a/?ref=x,500,400,00:02:30,300,10.00%,50.00%,$0.50",
    '"/news/b/ (copy)","1,234,567",1,00:00:10,0,<0.01%,1.00%,$0.00',
    "/news/c/,12,10,00:00:10,5,n/a,1.00%,$0.00",
    "/news/d/,12,10",
    ',"1,500","1,200",00:01:50,400,20.00%,30.00%,$1.50',
]


def report_lines(spark, name="f1.csv", lines=REPORT):
    return spark.createDataFrame([(name, i, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")


def test_calendar_fields(spark):
    df = spark.createDataFrame([(1433165430,), (0,), (None,)], "time bigint")
    rows = events.enrich_calendar(df, as_of=1433165430 + 86400 * 2 - 1).collect()
    first = rows[0]
    assert (first.event_date, first.weekday, first.hour, first.slot, first.age_days) == (
        dt.date(2015, 6, 1), "Monday", 13, 405, 1)
    assert all(r.event_date is None and r.age_days is None for r in rows[1:])


def test_profile_types(spark):
    cells = spark.createDataFrame([(c,) for c in ["1", "12", "", "-5", "1.5", "True", None]], "c string")
    got = [r.t for r in cells.select(profile.cell_type(F.col("c")).alias("t")).collect()]
    assert got == ["Boolean", "Integer", "Integer", "Float", "Float", "String", "Null"]


def test_ratings_decay(spark):
    as_of = 1743206400
    act = spark.createDataFrame([("u ", "t", "shareClick", as_of - 10), ("u", "t ", "Desktop PVs", as_of - 86400 - 10)],
                                "user_id string, title string, event string, time bigint")
    assert ratings.decayed_ratings(act, as_of).collect()[0].rating == pytest.approx(8.5 / 1.5)
    assert ratings.decayed_ratings(act, as_of, decay=False).collect()[0].rating == pytest.approx(4.5)


RATINGS = [("u1", "a", 1.0), ("u1", "b", 4.0), ("u1", "c", 0.0), ("u2", "a", 8.0), ("u2", "b", 1.0),
           ("u2", "c", 1.0), ("u3", "a", 0.0), ("u3", "b", 4.0), ("u3", "c", 8.0)]


def test_dense_and_hashed_ids(spark):
    df = spark.createDataFrame([("u2", "b", 1.0), ("u1", "a", 2.0), ("u1", "b", 0.0)], "user_id string, title string, rating double")
    encoded, users, items = ratings.encode_ids(df.repartition(3))
    assert sorted((r.user_id, r.user_idx) for r in users.select(F.col("value").alias("user_id"), F.col("idx").alias("user_idx")).collect()) == [("u1", 0), ("u2", 1)]
    missing = spark.createDataFrame([("zz",)], "user_id string")
    assert ratings.lookup_ids(missing, "user_id", users, "i").collect()[0].i == -1
    hashed = {(r.kind, r.value): r.id for r in ratings.hashed_ids(df).collect()}

    def java_hash(s):
        h = 0
        for i in range(0, len(s.encode("utf-16-be")), 2):
            h = (h * 31 + int.from_bytes(s.encode("utf-16-be")[i:i + 2], "big")) % (1 << 32)
        return h % (1 << 23)

    assert hashed[("user", "u1")] == java_hash("u1") and hashed[("item", "b")] == java_hash("b")


def test_cross_filter_keeps_emptied_groups(spark):
    facts = spark.createDataFrame([("2021-05-01 00:00:00", "x", "p", "s", 1.0), ("2021-05-01 00:00:00", "x", "q", "s", 2.0),
                                   ("2021-05-01 00:00:00", "y", "r", "s", None)],
                                  "date_posted string, resource_type string, poverty_level string, school_state string, total_donations double")
    filters = {"resource_type": dashboard.Filter(value="x")}
    got = {(r.dimension, r.value): r.projects for r in
           dashboard.cross_filter(facts, filters, ["resource_type", "poverty_level"]).collect()}
    assert got == {("resource_type", "x"): 2, ("resource_type", "y"): 1, ("poverty_level", "p"): 1,
                   ("poverty_level", "q"): 1, ("poverty_level", "r"): 0, ("all", None): 2}


def test_upsert_is_idempotent(spark, scratch):
    table = f"{scratch}/t"
    upsert(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), table, ["k"])
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    upsert(spark, batch, table, ["k"])
    final = upsert(spark, batch, table, ["k"])
    assert sorted(map(tuple, final.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_text_folder_is_replaced_not_appended(spark, scratch):
    from pressbox.sinks.snapshots import read_current, write_text_folder

    target = f"{scratch}/titles"
    write_text_folder(spark, spark.createDataFrame([("a",), ("b",)], "t string"), target)
    back = write_text_folder(spark, spark.createDataFrame([("c",)], "t string"), target)
    assert [r.value for r in back.collect()] == ["c"]
    assert [r.value for r in read_current(spark, target, "text").collect()] == ["c"]


def test_user_agent_rules_and_device_summary(spark):
    from pressbox.operators import enrich

    # Made-up user agents in the common browser formats.
    agents = {
        "iphone": "Mozilla/5.0 (iPhone; CPU iPhone OS 17_3 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
                  "Version/17.3 Mobile/15E148 Safari/604.1",
        "windows": "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
                   "Chrome/122.0.0.0 Safari/537.36",
        "tablet": "Mozilla/5.0 (Linux; Android 12; Tab P11) AppleWebKit/537.36 (KHTML, like Gecko) "
                  "Chrome/120.0.0.0 Safari/537.36",
        "bot": "curl/8.0",
    }
    events = spark.createDataFrame(
        [("p", "c1", agents["iphone"]), ("p", "c1", agents["iphone"]), ("p", "c2", agents["iphone"]),
         ("p", "c3", agents["windows"]), ("q", "c4", agents["tablet"]), ("q", "c5", agents["bot"]),
         ("q", "c6", None)],
        "product_id string, cookie_id string, user_agent string")
    kinds = {r.user_agent: (r.browser, r.os, r.device_type) for r in enrich.classify_user_agents(events).collect()}
    assert kinds[agents["iphone"]] == ("Mobile Safari", "iOS", "Mobile")
    assert kinds[agents["windows"]] == ("Chrome", "Windows", "Desktop")
    assert kinds[agents["tablet"]] == ("Chrome", "Android", "Tablet")
    assert kinds[agents["bot"]] == ("Other", "Other", "Others")
    summary = {(r.product_id, r.device_type): (r.events, r.readers)
               for r in enrich.device_summary(enrich.enrich_devices(events)).collect()}
    assert summary[("p", "Mobile")] == (3, 2) and summary[("p", "Desktop")] == (1, 1)
    assert summary[("q", "Tablet")] == (1, 1) and summary[("q", None)] == (1, 1)
