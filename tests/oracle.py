"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(f"SELECT * FROM ({sql}) AS q")
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        if name not in columns:
            continue
        if str(typ).startswith("TIMESTAMP"):
            exprs.append(f"strftime(CAST(\"{name}\" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') AS \"{name}\"")
        else:
            exprs.append(f'"{name}"')
    ordered = sorted(exprs, key=lambda e: columns.index(e.split(" AS ")[-1].strip('"')) if " AS " in e else columns.index(e.strip('"')))
    rows = con.sql(f"SELECT {', '.join(ordered)} FROM ({sql}) AS q").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
