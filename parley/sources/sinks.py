"""Writing results: committed table attempts, CSV and per-scope text files.

Nothing here overwrites or deletes.  Each write lands in a fresh attempt
folder and becomes visible only when a one-line commit record is appended
under ``<root>/_commits``; readers take the latest committed attempt per
key.  A write interrupted before its commit is never read, and rerunning a
job simply commits a newer attempt, so reruns and restarts neither lose
nor duplicate rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_ns", T.LongType()),
])


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in key) or "_"


def commit_attempt(df: DataFrame, root: str, key: str = "table", partition_by: Sequence[str] = (),
                   fmt: str = "parquet", options: dict | None = None, sort_by: Sequence[str] = (), tasks: int | None = None) -> str:
    """Write ``df`` as a new attempt of ``key`` under ``root`` and commit it.

    ``sort_by`` orders the rows within each folder of ``partition_by``.  ``tasks``
    write where folders are many and small, so that making them takes the time.
    """
    spark = df.sparkSession
    attempt = f"{root.rstrip('/')}/data/key={_safe(key)}/attempt={uuid.uuid4().hex}"
    if partition_by:
        # Rebalance on the partition keys: adaptive execution sizes the write
        # tasks, so each folder gets a few full files, not one per task.
        df = df.repartition(tasks, *partition_by) if tasks else df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(attempt)
    record = spark.createDataFrame([(key, attempt, time.time_ns())], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")
    return attempt


def committed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """The latest committed attempt of every key under ``root``."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits")
        latest = commits.groupBy("key").agg(F.max(F.struct("committed_ns", "attempt")).alias("c"))
        rows = latest.select("key", "c.attempt").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {r["key"]: r["attempt"] for r in rows}


def read_committed(spark: SparkSession, root: str, schema: T.StructType | str | None = None,
                   fmt: str = "parquet", options: dict | None = None,
                   exclude_keys: Sequence[str] = ()) -> DataFrame | None:
    """Union of the latest committed attempt of every key, or None if none.

    Keys in ``exclude_keys`` are left out, so a job restarting under its own
    key can read everything but its own earlier output.
    """
    paths = sorted(p for k, p in committed_attempts(spark, root).items() if k not in exclude_keys)
    if not paths:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)


def write_csv(df: DataFrame, root: str, key: str = "table") -> str:
    """Write ``df`` as CSV with a header and commit it as ``key``; returns the attempt.

    Values are written as they are (no trimming), quotes inside values are
    doubled and values with line breaks are quoted, so reading back with
    :func:`read_csv` returns the same rows.
    """
    return commit_attempt(df, root, key, fmt="csv", options=CSV_OPTIONS)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# Read-side marker for a quoted empty field, told apart from an unquoted
# (null) one and turned back into the empty string after parsing.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Read a committed CSV table back under its declared schema.

    Null and empty strings stay distinct: nulls were written as nothing and
    empty strings as a quoted empty field.
    """
    paths = sorted(committed_attempts(spark, root).values())
    return csv_rows(spark, paths, schema) if paths else None


def csv_rows(spark: SparkSession, paths: Sequence[str], schema: T.StructType, base: str | None = None) -> DataFrame:
    """Rows of written CSV attempts; with their ``base`` folder also the folders' keys, if the schema has them."""
    opts = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue=_EMPTY_MARK, **({"basePath": base} if base else {}))
    df = spark.read.options(**opts).schema(schema).csv(list(paths))
    fixes = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes)


def write_scope_texts(reports: DataFrame, root: str, by: Sequence[str], text_col: str = "report") -> str:
    """Write one plain-text file per scope, in folders named by the scope keys."""
    # Tasks put their files in place themselves: an attempt is read only once it is committed as a whole.
    return commit_attempt(reports.select(*by, text_col), root, partition_by=by, fmt="text",
                          options={"mapreduce.fileoutputcommitter.algorithm.version": "2"},
                          tasks=4 * reports.sparkSession.sparkContext.defaultParallelism)


def read_scope_texts(spark: SparkSession, root: str, by: Sequence[str]) -> DataFrame | None:
    """Read per-scope text files back whole: (scope keys..., report)."""
    schema = T.StructType([T.StructField("report", T.StringType())] +
                          [T.StructField(k, T.StringType()) for k in by])
    df = read_committed(spark, root, schema, fmt="text", options={"wholetext": "true"})
    if df is None:
        return None
    # The text writer ends every value with one line separator; drop it.
    return df.withColumn("report", F.regexp_replace("report", "\n\\z", ""))
