"""Run expected-result SQL with DuckDB and compare it with a Spark result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "cdr_messages",
    "cleaned_cdrs",
    "cleaned_cdrs_copy",
    "subscribers",
    "product_catalog",
    "rate_plans",
    "carrier_rates",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=15):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, digits=15) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql, digits=15) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql, digits=15):
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"spark-only {sum(only_spark.values())}: {list(only_spark)[:3]}; "
        f"duckdb-only {sum(only_duck.values())}: {list(only_duck)[:3]}"
    )
