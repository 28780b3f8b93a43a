"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def duck_over(folder, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):  # a nested Spark row compares like a DuckDB struct
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return Counter(tuple(norm(x) for x in r) for r in res)


def assert_same(spark_df, con, sql):
    cols = spark_df.columns
    left, right = spark_rows(spark_df), duck_rows(con, sql, [f'"{c}"' for c in cols])
    missing, extra = right - left, left - right
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
