"""A stored table in buckets of whole chats, changed by replacing chats.

A chat belongs to one bucket, picked by a hash of its id.  Replacing chats
writes their new rows once and copies only what else lies in their buckets;
all other buckets stay as they are.  A version lists, for every bucket it
changed, the folders that hold the bucket's rows from then on.  Readers see
whole versions only, and older ones stay readable because nothing is
overwritten.

One writer at a time may change a store.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets of a new store.  A version never lists more entries than this.
BUCKETS = 256

BUCKET = "store_bucket"

VERSION_SCHEMA = (f"version long, committed_ns long, n_buckets int, {BUCKET} int, "
                  "folders array<string>, row_schema string")


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    """Every bucket change of every version, or None before the first one."""
    try:
        return spark.read.schema(VERSION_SCHEMA).json(f"{root.rstrip('/')}/_versions")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def store_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """Version number, time of commit and number of changed buckets, or None without a store."""
    log = _log(spark, root)
    return None if log is None else log.groupBy("version").agg(
        F.timestamp_micros(F.expr("max(committed_ns) div 1000")).alias("committed_at"), F.count(F.lit(1)).alias("changed_buckets"))


def _buckets(spark: SparkSession, root: str, version: int | None = None) -> list:
    """The newest entry of each bucket as of ``version``: at most one row a bucket."""
    log = _log(spark, root)
    if log is None:
        return []
    if version is not None:
        log = log.where(F.col("version") <= version)
    newest = log.groupBy(BUCKET).agg(F.max_by(F.struct("version", "n_buckets", "folders", "row_schema"), "version").alias("e"))
    return newest.select(BUCKET, "e.*").collect()


def _read(spark: SparkSession, entries: list) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(max(entries, key=lambda e: e.version).row_schema))
    folders = sorted(f for e in entries for f in e.folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The rows of the newest version, or of an older one; None where there is no such version."""
    entries = _buckets(spark, root, version)
    return _read(spark, entries) if entries else None


def _write(rows: DataFrame, folder: str, key: str, n_buckets: int) -> DataFrame:
    """Write rows into one folder a bucket and return them as written, bucket included."""
    placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int"))
    # Adaptive execution splits a bucket that holds a very large chat over several files.
    placed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)


def replace_chats(rows: DataFrame, root: str, base: DataFrame | None = None, key: str = "chat_id",
                  n_buckets: int = BUCKETS) -> int | None:
    """Let ``rows`` take the place of all stored rows of their chats; returns the new version.

    ``base`` holds the rows to start from where the store has no version yet,
    with the columns of ``rows``.  A null chat id is a chat like any other,
    and repeated rows stay repeated.  Without any rows to store nothing
    changes, and the result is None.  ``n_buckets`` counts for a new store only.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    entries = _buckets(spark, root)
    version = max((e.version for e in entries), default=0)
    n_buckets = entries[0].n_buckets if entries else n_buckets
    run = f"{root}/data/{uuid.uuid4().hex}"
    fresh = _write(rows, f"{run}/new", key, n_buckets)
    folders = {r[0]: [f"{run}/new/{BUCKET}={r[0]}"] for r in fresh.select(BUCKET).distinct().collect()}
    if entries:
        touched = [e for e in entries if e[BUCKET] in folders]
        base = _read(spark, touched) if touched else None
    if base is not None:
        chats = fresh.select(F.col(key).alias("_chat")).distinct()
        kept = base.select(*rows.columns).join(chats, F.col(key).eqNullSafe(F.col("_chat")), "left_anti")
        for r in _write(kept, f"{run}/kept", key, n_buckets).select(BUCKET).distinct().collect():
            folders.setdefault(r[0], []).append(f"{run}/kept/{BUCKET}={r[0]}")
    if not folders:
        return None
    if max((e.version for e in _buckets(spark, root)), default=0) != version:
        raise RuntimeError(f"another writer changed the store under {root}")
    now = time.time_ns()
    changes = [(version + 1, now, n_buckets, b, paths, rows.schema.json()) for b, paths in sorted(folders.items())]
    # One file, so a version appears as a whole or not at all.
    spark.createDataFrame(changes, VERSION_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_versions")
    return version + 1
