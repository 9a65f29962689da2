"""Comparison helpers: run SQL on DuckDB over the Parquet tables and compare rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "corpus_lines", "graph_records", "link_lines", "rank_sources", "search_requests",
    "imu_samples", "recording_lists", "count_updates",
]


def norm(v, digits=6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            # DuckDB hands SQL NULL doubles to pandas as NaN, so both read as missing
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "_fields"):
            return tuple(sorted((k, norm(x, digits)) for k, x in v))
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(tables_dir, sql, digits=6):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    pdf = con.execute(sql).df()
    return list(pdf.columns), sorted(
        (tuple(norm(x, digits) for x in r) for r in pdf.astype(object).itertuples(index=False, name=None)), key=repr
    )


def assert_same(df, tables_dir, sql, digits=6):
    cols, want = rows_of_duck(tables_dir, sql, digits)
    assert df.columns == cols
    got = rows_of_spark(df, digits)
    assert len(got) == len(want)
    assert got == want


def write_table(spark, tables_dir, name, rows, schema):
    """Write a small table the way the jobs expect it: ``<tables_dir>/<name>.parquet``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(tables_dir, f"{name}.parquet")
    )


CORPUS_SCHEMA = "path string, offset long, line string"


def write_corpus(spark, tables_dir, lines, path="f.txt"):
    """Lines of one file with byte offsets counted as UTF-8 with LF line ends."""
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line))
        offset += len(line.encode("utf-8")) + 1
    write_table(spark, tables_dir, "corpus_lines", rows, CORPUS_SCHEMA)
    return rows
