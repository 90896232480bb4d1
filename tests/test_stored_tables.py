"""Stored tables after stopped writes and loads out of order, and strict parsers."""

import datetime as dt
import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox.functions.json import is_single_object
from pressbox.operators import enrich, spectral
from pressbox.plans import reporting
from pressbox.sinks.snapshots import upsert


def test_a_stopped_write_does_not_block_the_table(spark, scratch):
    table = f"{scratch}/table"
    upsert(spark, spark.createDataFrame([(1, "a")], "k int, v string"), table, ["k"])
    # What a stopped write leaves: a version folder without its success marker.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v000002")
    for _ in range(2):
        merged = upsert(spark, spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), table, ["k"])
        assert sorted(map(tuple, merged.collect())) == [(1, "b"), (2, "c")]


def test_older_exports_do_not_replace_newer_profiles(spark, data_root, scratch):
    export = spark.read.parquet(f"{data_root}/sf0.001/event_export.parquet")
    middle = export.select(F.median("properties.time")).first()[0]
    for name, rows in (("new", export.where(F.col("properties.time") > middle)), ("old", export.where(F.col("properties.time") <= middle))):
        rows.write.parquet(f"{scratch}/{name}/event_export.parquet")
    reporting.ingest_users(spark, f"{scratch}/new", f"{scratch}/store")
    both = reporting.ingest_users(spark, f"{scratch}/old", f"{scratch}/store")
    whole = reporting.ingest_users(spark, f"{data_root}/sf0.001")
    assert sorted(map(repr, both.collect())) == sorted(map(repr, whole.where("user_id is not null").collect()))


@pytest.mark.parametrize("text,ok", [('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1}] junk', False), ('{"a":1}{"a":2}', False),
                                     ('{"a":1},{"a":2}', False), ('{"a":1},1] junk', False), ("{'a':", False), ("[1]", False), ("", False)])
def test_exactly_one_json_object(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(is_single_object(F.col("t"))).first()[0] is ok


def test_events_without_a_cookie_name_no_reader(spark):
    rows = spark.createDataFrame([("p", "d", "b", "o", c) for c in ["r", "r", "", ""]], "product_id string, device_type string, browser string, os string, cookie_id string")
    assert tuple(enrich.device_summary(rows).select("events", "readers").first()) == (4, 1)


def test_rows_that_are_zero_but_for_rounding_are_dropped(spark):
    block = np.zeros((spectral.BLOCK, 2))
    block[[0, 1, 2]] = [[1.0, 0.0], [1e-15, 1e-16], [0.0, 0.5]]
    factor = spectral.Factor(spark.createDataFrame([(0, bytearray(block.tobytes()))], "b int, x binary"), 2)
    kept = spectral.unit_rows(factor, np.array([3.0, 1.0]), 3.0 * spectral.ZERO).collect()
    assert [(r.idx, r.loadings) for r in kept] == [(0, [1.0, 0.0]), (2, [0.0, 1.0])]


def test_address_ranges_nested_tied_and_missed(spark):
    ip = lambda a, b, c, d: ((a * 256 + b) * 256 + c) * 256 + d
    ranges = spark.createDataFrame([(ip(10, 1, 0, 0), ip(10, 1, 255, 255), "wide", "W"), (ip(10, 1, 5, 0), ip(10, 1, 5, 255), "narrow", "N")],
                                   "ip_start bigint, ip_end bigint, region string, city string").withColumns(
        {"country": F.lit("X"), "latitude": F.lit(1.0), "longitude": F.lit(2.0)})
    events = spark.createDataFrame([("10.1.5.9",), ("10.1.6.0",), ("10.2.0.1",), ("no address",)], "ip string")
    found = {r.ip: r.city for r in enrich.locate_addresses(events, ranges).collect()}
    assert found["10.1.5.9"] == "N" and found["10.1.6.0"] == "W" and found.get("10.2.0.1") is None


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    table = f"{scratch}/table"
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "k bigint, v string")
    upsert(spark, rows([*range(200), None], "old"), table, ["k"])
    folders = lambda version: {p.name for p in pathlib.Path(table, version, "rows").glob("_bucket=*")}
    assert len(folders("v000001")) == 8
    found = upsert(spark, rows([7, 1000], "new"), table, ["k"])
    assert 1 <= len(folders("v000002")) <= 2
    values = {r.k: r.v for r in found.collect()}
    assert found.count() == 202 and {k for k, v in values.items() if v == "new"} == {7, 1000} and None in values
    found = upsert(spark, rows([None], "new"), table, ["k"])
    assert found.count() == 202 and {r.k for r in found.where("v = 'new'").collect()} == {None, 7, 1000}
    assert upsert(spark, rows([], "new"), table, ["k"]).count() == 202
    rows([1, 2], "old").write.parquet(f"{scratch}/plain/v000001")
    assert sorted(map(tuple, upsert(spark, rows([2], "new"), f"{scratch}/plain", ["k"]).collect())) == [(1, "old"), (2, "new")]
    assert upsert(spark, rows([], "x"), f"{scratch}/empty", ["k"]).columns == ["k", "v"]
