"""Helpers for comparing Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["genome_fasta", "interval_lines", "sample_sheet", "fastq_lines", "sam_lines", "gvcf_lines", "unit_ledger"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def assert_same(spark_df, con, sql: str):
    expected, cols = sql_rows(con, sql)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert set(cols) <= set(spark_df.columns), (cols, spark_df.columns)
    a, b = normalized(got, cols), normalized(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
