"""Reports over stored tables, filled load by load from raw files; reports by author and title; live lists."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pressbox.plans import recommender, reporting
from pressbox.sources.event_export import field_list, project_fields
from pressbox.sources.tables import read_table
from tests.helpers import norm_rows


def write_raw_files(spark, data_dir, folder):
    """The tables as the feeds deliver them: JSON lines in two loads, and one text file per report."""
    export = read_table(spark, data_dir, "event_export")
    middle = export.select(F.median("properties.time")).first()[0]
    early = F.coalesce(F.col("properties.time") <= middle, F.lit(False))
    export.where(early).write.json(f"{folder}/exports/1")
    export.where(~early).write.json(f"{folder}/exports/2")
    files = defaultdict(list)
    for row in sorted(read_table(spark, data_dir, "traffic_report_lines").collect(), key=lambda r: r.line_no):
        files[row.file_name].append(row.line)
    reports = [("\n".join(lines),) for lines in files.values()]
    spark.createDataFrame(reports, "value string").write.option("maxRecordsPerFile", 1).text(f"{folder}/reports")


def test_report_over_loads_equals_the_report_over_everything(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    write_raw_files(spark, data_dir, scratch)
    responses = read_table(spark, data_dir, "url_responses")
    found = [reporting.category_report(spark, f"{scratch}/exports/{load}", f"{scratch}/reports", responses, f"{scratch}/store").collect()
             for load in (1, 2, 2)]
    whole = norm_rows(map(tuple, reporting.category_stats(spark, data_dir).collect()))
    assert whole and norm_rows(map(tuple, found[0])) != whole
    assert norm_rows(map(tuple, found[1])) == norm_rows(map(tuple, found[2])) == whole
    rejected = spark.read.parquet(f"{scratch}/store/quarantine/traffic_report_lines")
    assert rejected.count() == rejected.distinct().count() > 0


def test_recommendations_read_all_loads_of_the_store(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    export = read_table(spark, data_dir, "event_export")
    for name, half in (("a", 0), ("b", 1)):
        export.where(F.pmod(F.crc32("properties.title"), F.lit(2)).eqNullSafe(half)).write.parquet(f"{scratch}/{name}/event_export.parquet")
        found = recommender.reader_recommendations(spark, f"{scratch}/{name}", store=f"{scratch}/store")
    assert norm_rows(map(tuple, found.collect())) == norm_rows(map(tuple, recommender.reader_recommendations(spark, data_dir).collect()))


def test_title_coverage_adds_up(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = reporting.title_coverage(spark, data_dir).collect()
    want = [Counter(r.title for r in table.select("title").collect() if r.title) for table in (
        reporting.site_event_rows(spark, data_dir), reporting.article_rows(spark, data_dir), reporting.traffic_rollup(spark, data_dir))]
    assert {r.title: tuple(r)[1:] for r in rows} == {t: tuple(w[t] for w in want) for t in set().union(*want)}


def test_configured_fields(spark):
    rows = spark.createDataFrame([("e", ("t", 1)), ("f", ("t", 1)), ("e", ("", 2)), ("e", (None, 3)), ("e", (" ", 4))],
                                 "event string, properties struct<title: string, `$n`: int>")
    found = project_fields(rows, field_list("\nproperties.$n, number\nproperties.title,name\n"))
    assert found.columns == ["number", "name"] and sorted(map(tuple, found.collect())) == [(1, "t"), (4, " ")]
