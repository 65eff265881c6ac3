"""Helpers for comparing Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("chat_messages", "chat_exports", "ingest_manifest", "model_outputs", "score_store",
          "stop_words", "sentiment_lexicon")


def duckdb_with_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every corpus table registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    """A hashable, rounding-tolerant form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, other_rows, digits: int = 9, show: int = 5) -> str:
    """'' when both hold the same rows (as multisets), else a short report."""
    a, b = bag(spark_rows, digits), bag(other_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, other {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in other: {only_b}")
