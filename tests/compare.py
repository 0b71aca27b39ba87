"""Helpers to compare Spark results with DuckDB reference queries."""

import datetime as dt
import json
import math

import duckdb

TABLES = ["archive_records", "stored_readings", "live_payloads", "station_catalog", "model_registry"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 3)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _key(r):
    return tuple((x is None, 0 if isinstance(x, (int, float)) else 1,
                  (round(x, 3) if isinstance(x, float) else x) if isinstance(x, (int, float)) else
                  (str(x) if x is not None else "")) for x in r)


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql):
    got = rows_of([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    want = rows_of(res.fetchall())
    assert [d[0] for d in res.description] == spark_df.columns
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
