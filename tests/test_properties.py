"""Properties: reruns change nothing, results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.operators import ratings
from pressbox.plans import reporting
from tests.helpers import norm_rows, spark_rows


def test_table_loads_are_idempotent(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    for job in (reporting.ingest_site_events, reporting.ingest_users, reporting.ingest_traffic_report,
                reporting.ingest_article_feed):
        first = norm_rows(spark_rows(job(spark, data_dir, scratch)))
        again = norm_rows(spark_rows(job(spark, data_dir, scratch)))
        assert first == again


def test_reporting_run_rerun_writes_the_same_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first = sorted(map(tuple, reporting.reporting_run(spark, data_dir, scratch).collect()))
    second = sorted(map(tuple, reporting.reporting_run(spark, data_dir, scratch).collect()))
    assert first == second and dict(first)["category_stats"] > 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abcé  ", min_size=0, max_size=4), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=7))
def test_dense_ids_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(parts)
    got = sorted(map(tuple, ratings.dense_ids(df, "v").collect()))
    distinct = sorted(set(values))
    assert got == [(v, i) for i, v in enumerate(distinct)]
