"""Dashboard jobs over the donation-projects fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.operators import dashboard as dash
from pressbox.operators import profile
from pressbox.sources.tables import read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donation_projects")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.monthly_counts(_facts(spark, data_dir))


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.dimension_breakdown(_facts(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.dashboard_totals(_facts(spark, data_dir))


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.cross_filter(_facts(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.table_summary(_facts(spark, data_dir), "project_id", "total_donations")


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_column_types(read_table(spark, data_dir, "traffic_report_lines"))


# Reference SQL (DuckDB, over the raw tables as views) stating what the jobs above return.

MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(date_posted, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE)
         AS month,
       CAST(count(*) AS BIGINT) AS projects
FROM donation_projects
GROUP BY 1
"""

DIMENSION_BREAKDOWN_SQL = """
SELECT 'resource_type' AS dimension, resource_type AS value, CAST(count(*) AS BIGINT) AS projects,
       sum(coalesce(total_donations, 0.0)) AS total_donations
FROM donation_projects GROUP BY resource_type
UNION ALL
SELECT 'poverty_level', poverty_level, CAST(count(*) AS BIGINT), sum(coalesce(total_donations, 0.0))
FROM donation_projects GROUP BY poverty_level
UNION ALL
SELECT 'school_state', school_state, CAST(count(*) AS BIGINT), sum(coalesce(total_donations, 0.0))
FROM donation_projects GROUP BY school_state
"""

DASHBOARD_TOTALS_SQL = """
WITH f AS (
  SELECT school_state, coalesce(total_donations, 0.0) AS d,
         CAST(date_trunc('month', CAST(try_strptime(substr(date_posted, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE)
           AS month
  FROM donation_projects
)
SELECT CAST(count(*) AS BIGINT) AS projects,
       sum(d) AS total_donations,
       (SELECT max(s) FROM (SELECT sum(d) AS s FROM f GROUP BY school_state)) AS max_state_donations,
       min(month) AS first_month,
       max(month) AS last_month
FROM f
"""

CROSS_FILTER_SQL = """
WITH f AS (
  SELECT resource_type, poverty_level, school_state, coalesce(total_donations, 0.0) AS d,
         CAST(date_trunc('month', CAST(try_strptime(substr(date_posted, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE)
           AS month
  FROM donation_projects
), flags AS (
  SELECT *,
         coalesce(resource_type IN ('Books', 'Technology'), false) AS f_rt,
         coalesce(month >= DATE '2021-01-01' AND month < DATE '2023-01-01', false) AS f_m,
         coalesce(poverty_level = 'highest poverty', false) AS f_pl
  FROM f
)
SELECT 'month' AS dimension, strftime(month, '%Y-%m-%d') AS value,
       CAST(count(*) FILTER (WHERE f_rt AND f_pl) AS BIGINT) AS projects,
       coalesce(sum(d) FILTER (WHERE f_rt AND f_pl), 0.0) AS total_donations
FROM flags GROUP BY month
UNION ALL
SELECT 'resource_type', resource_type, CAST(count(*) FILTER (WHERE f_m AND f_pl) AS BIGINT),
       coalesce(sum(d) FILTER (WHERE f_m AND f_pl), 0.0)
FROM flags GROUP BY resource_type
UNION ALL
SELECT 'poverty_level', poverty_level, CAST(count(*) FILTER (WHERE f_rt AND f_m) AS BIGINT),
       coalesce(sum(d) FILTER (WHERE f_rt AND f_m), 0.0)
FROM flags GROUP BY poverty_level
UNION ALL
SELECT 'school_state', school_state, CAST(count(*) FILTER (WHERE f_rt AND f_m AND f_pl) AS BIGINT),
       coalesce(sum(d) FILTER (WHERE f_rt AND f_m AND f_pl), 0.0)
FROM flags GROUP BY school_state
UNION ALL
SELECT 'all', NULL, CAST(count(*) FILTER (WHERE f_rt AND f_m AND f_pl) AS BIGINT),
       coalesce(sum(d) FILTER (WHERE f_rt AND f_m AND f_pl), 0.0)
FROM flags
"""
