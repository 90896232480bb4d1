"""pressbox: content analytics for web publishers on Apache Spark.

The library turns a publisher's raw feeds (tracker exports, web-analytics page
reports, article feeds, collector requests and live event streams) into the
tables a newsroom reads: engagement per category and tag, related articles,
term statistics and latent topics, and dashboard aggregates.

Layout:
    sources    typed readers for the raw inputs
    functions  column expressions shared by the operators
    operators  DataFrame -> DataFrame transformations
    sinks      keyed snapshot tables, text output, run folders
    plans      whole jobs taking (spark, data_dir)
    streaming  Structured Streaming versions of the capture and log jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
