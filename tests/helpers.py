"""Shared test helpers: a plain-Python twin of the record parser and DuckDB runs."""

from __future__ import annotations

import collections
import math

import duckdb


def parse_line(line: str):
    """Line-by-line reference parser: (fields, field_count), None for blank lines."""
    s = line[:-1] if line.endswith("\r") else line
    if s == "":
        return None
    out, i = [], 0
    while i <= len(s):
        value = ""
        if s[i : i + 1] == '"':
            i += 1
            while i < len(s) and not (s[i] == '"' and s[i + 1 : i + 2] in ("", " ")):
                i += s[i] == "\\" and s[i + 1 : i + 2] in ('"', "\\")
                value += s[i]
                i += 1
            i += i < len(s)
        else:
            while i < len(s) and s[i] != " ":
                value += s[i]
                i += 1
        out.append(value or None)
        i += 1
    return (tuple((out + [None] * 6)[:6]), len(out))


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def spark_bag(df, cols=None):
    cols = cols or df.columns
    return bag(tuple(r) for r in df.select(*cols).collect())


def duckdb_bag(folder: str, sql: str, tables=("launch_requests", "landing_files", "feed_lines", "checkpoint_log", "output_listing", "delivered_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return bag(con.execute(sql).fetchall())


def format_record(fields) -> str:
    """Python twin of the canonical writer."""
    out = []
    for v in fields:
        if v is None:
            out.append("")
            continue
        t = v.strip(" \t\n\x0b\f\r")
        out.append('"' + t.replace("\\", "\\\\").replace('"', '\\"') + '"' if (" " in t or '"' in t) else t)
    return " ".join(out)
