"""Comparison helpers shared by the tests."""

import math

import duckdb
import pandas as pd

TABLES = ["review_lines", "tuning_trials", "factor_vectors", "scored_pairs"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(sorted(str(norm(x)) for x in v))
    if isinstance(v, dict):
        return tuple(sorted((k, str(norm(x))) for k, x in v.items()))
    if type(v).__name__ in ("datetime", "Timestamp"):
        t = pd.Timestamp(v)
        return str(t.tz_localize(None) if t.tzinfo else t)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    rel = con.sql(sql)
    return list(rel.columns), sorted(tuple(norm(x) for x in r) for r in rel.fetchall())
