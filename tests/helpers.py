"""Shared helpers: DuckDB over the input tables, and multiset comparison of rows."""

import math
from collections import Counter

import duckdb

TABLES = ["fetch_runs", "api_pages", "landed_files", "brewery_records", "customer", "nation", "region", "documents"]

RAW_COLUMNS = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
               "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def raw_frame(spark, records):
    """A raw-record DataFrame from dicts; keys not given are null."""
    from strata.schema import RAW_SCHEMA
    rows = [tuple(r.get(c) for c in RAW_COLUMNS) for r in records]
    return spark.createDataFrame(rows, RAW_SCHEMA)
