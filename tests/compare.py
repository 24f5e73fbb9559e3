"""Helpers to compare Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def canon(v):
    """A hashable, order-stable form of a value (rows, lists and dicts nested)."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 9)
    if isinstance(v, int):
        return v
    return v


def _iso(c):
    """Timestamp to the text datetime.isoformat() gives, formatted by Spark (so
    year-1 values need no Python datetime)."""
    from pyspark.sql import functions as F
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when((F.unix_micros(c) % 1000000) == 0, whole).otherwise(frac)


def spark_rows(df, columns=None) -> list:
    from pyspark.sql import types as T
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    sel = [(_iso(df[c]).alias(c) if isinstance(types[c], T.TimestampType) else df[c]) for c in cols]
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.select(*sel).collect()), key=repr)


def duck_rows(con, sql: str, columns) -> list:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return sorted((tuple(canon(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols = df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:3]
        only_b = [r for r in b if r not in sa][:3]
        raise AssertionError(f"rows differ: spark {len(a)}, sql {len(b)}\nonly spark: {only_a}\nonly sql: {only_b}")
