import math

import duckdb

TABLES = ["event_export", "traffic_report_lines", "url_responses", "feed_responses", "stream_records",
          "collector_requests", "ip_ranges", "donation_projects", "article_corpus", "stop_words", "lemmas"]


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
