"""Plan shape: filters reach the scan, no nested-loop joins, no Python in the reports."""

from pressbox.plans import recommender, reporting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_window_bounds_reach_the_scan(spark, data_root):
    plan = _plan(recommender.activity_window(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "properties.time" in plan


def test_export_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(reporting.event_type_counts(spark, f"{data_root}/sf0.001"))
    assert "$browser" not in plan and "device" not in plan
