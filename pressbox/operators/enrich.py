"""Enrichment of event rows: devices from user agents, locations from addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.network import ipv4_to_long

# Ordered user-agent rules: the first matching pattern names the value.
BROWSER_RULES = [
    ("Edge", r"Edg(e|A|iOS)?/"), ("Samsung Internet", r"SamsungBrowser/"), ("Opera", r"(OPR|Opera)/"),
    ("Firefox", r"(Firefox|FxiOS)/"), ("Chrome", r"(Chrome|CriOS)/"), ("Mobile Safari", r"Mobile.*Safari/"),
    ("Safari", r"Safari/"), ("IE", r"(MSIE |Trident/)"),
]
BROWSER_VERSION = r"(?:Edg(?:e|A|iOS)?|SamsungBrowser|OPR|Opera|Firefox|FxiOS|Chrome|CriOS|Version|MSIE|rv)[/: ]([0-9]+(?:\.[0-9]+)?)"
OS_RULES = [
    ("iOS", r"(iPhone|iPad|iPod)"), ("Android", r"Android"), ("Windows", r"Windows"),
    ("Mac OS X", r"Mac OS X"), ("Chrome OS", r"CrOS"), ("Linux", r"Linux"),
]
OS_VERSION = r"(?:Android |Windows NT |OS |Mac OS X )([0-9]+(?:[._][0-9]+)*)"
DEVICE_RULES = [
    ("iPhone", r"iPhone"), ("iPad", r"iPad"), ("Android tablet", r"Android(?!.*Mobile)"),
    ("Android phone", r"Android.*Mobile"), ("Computer", r"(Windows|Macintosh|X11|CrOS)"),
]
# Device type: first match of Mobile, Tablet, Desktop, else Others.
DEVICE_TYPE_RULES = [
    ("Mobile", r"(iPhone|iPod|Android.*Mobile|Mobile)"), ("Tablet", r"(iPad|Tablet|Android)"),
    ("Desktop", r"(Windows|Macintosh|X11|CrOS)"),
]


def _first_match(ua: Column, rules: list[tuple[str, str]], default: str | None) -> Column:
    expr = F.lit(default)
    for name, pattern in reversed(rules):
        expr = F.when(ua.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def classify_user_agents(user_agents: DataFrame, column: str = "user_agent") -> DataFrame:
    """(user_agent, browser, browser_version, os, os_version, device, device_type) per distinct agent."""
    ua = F.col(column)
    distinct = user_agents.select(column).where(ua.isNotNull()).distinct()

    def extracted(pattern: str) -> Column:
        found = F.regexp_extract(ua, pattern, 1)
        return F.when(found != "", F.regexp_replace(found, "_", "."))

    return distinct.select(
        column,
        _first_match(ua, BROWSER_RULES, "Other").alias("browser"),
        extracted(BROWSER_VERSION).alias("browser_version"),
        _first_match(ua, OS_RULES, "Other").alias("os"),
        extracted(OS_VERSION).alias("os_version"),
        _first_match(ua, DEVICE_RULES, "Other").alias("device"),
        _first_match(ua, DEVICE_TYPE_RULES, "Others").alias("device_type"),
    )


def enrich_devices(events: DataFrame, column: str = "user_agent") -> DataFrame:
    """Events with device columns: agents are classified once each, then joined back."""
    return events.join(classify_user_agents(events, column), column, "left")


def device_summary(enriched: DataFrame) -> DataFrame:
    """Events and distinct readers (cookies) per product, device type, browser and OS.

    Events without a cookie count as events but name no reader.
    """
    keys = ["product_id", "device_type", "browser", "os"]
    per_reader = enriched.groupBy(*keys, "cookie_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_reader.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("events"),
                                         F.count_if(F.col("cookie_id") != "").alias("readers"))


PREFIX_BITS = 16


def locate_addresses(addresses: DataFrame, ranges: DataFrame, column: str = "ip") -> DataFrame:
    """(ip, region, city, country, latitude, longitude) for each distinct address.

    A range [ip_start, ip_end] matches when it contains the address; the
    narrowest match wins, ties by city, region (null first), latitude,
    longitude.  Ranges are listed under every /16 prefix they cover, so the
    lookup is an equi-join on the prefix plus a range filter, never a
    nested-loop join.  Non-IPv4 text and misses get nulls.
    """
    ips = (addresses.select(F.col(column).alias("ip")).where(F.col("ip").isNotNull()).distinct()
           .withColumn("_v", ipv4_to_long(F.col("ip"))))
    ips = ips.withColumn("_prefix", F.shiftright(F.col("_v"), PREFIX_BITS))
    r = ranges.select(
        F.col("ip_start"), F.col("ip_end"), "region", "city", "country", "latitude", "longitude",
        F.explode(F.sequence(F.shiftright("ip_start", PREFIX_BITS), F.shiftright("ip_end", PREFIX_BITS)))
        .alias("_rprefix"))
    cond = ((F.col("_prefix") == F.col("_rprefix")) & (F.col("_v") >= F.col("ip_start"))
            & (F.col("_v") <= F.col("ip_end")))
    matched = ips.join(r, cond, "left")
    best = F.min(F.struct((F.col("ip_end") - F.col("ip_start")).alias("_width"), "city", "region", "latitude",
                          "longitude", "country")).alias("_b")
    picked = matched.groupBy("ip").agg(best)
    return picked.select("ip", *[F.col("_b").getField(c).alias(c)
                                 for c in ["region", "city", "country", "latitude", "longitude"]])


def enrich_locations(events: DataFrame, ranges: DataFrame, column: str = "ip") -> DataFrame:
    """Events with region, city, country and coordinates of their address; no row dropped."""
    places = locate_addresses(events, ranges, column).withColumnRenamed("ip", "_ip")
    return events.join(places, events[column] == F.col("_ip"), "left").drop("_ip")
