"""Loading the stored tables of a chat corpus from one folder of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.schema import EXPORT_SCHEMA


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the whole session when it has too few partitions.

    A table stored as a few large row groups scans into a few tasks, and
    every per-row step (regex parsing, cleaning, scoring) then runs on a few
    cores.  Such a scan is redistributed round-robin to the session's
    default parallelism; a scan that already has that many partitions, as
    any large table does, is left alone and costs no shuffle.  Filters and
    column pruning still reach the Parquet reader below the exchange.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if partitions >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    The scan stays lazy, so Catalyst prunes columns and pushes filters into
    the Parquet reader for whatever the caller selects.  ``spread_rows``
    applies :func:`spread` for tables whose rows carry heavy per-row work.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message store: one row per stored message."""
    return read_table(spark, tables_dir, "chat_messages", spread_rows=True)


def exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received export files, read under their declared schema."""
    return spread(
        spark.read.schema(EXPORT_SCHEMA)
        .parquet(f"{tables_dir.rstrip('/')}/chat_exports.parquet")
    )


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What earlier ingest runs processed."""
    return read_table(spark, tables_dir, "ingest_manifest")


def model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded classifier outputs per message."""
    return read_table(spark, tables_dir, "model_outputs", spread_rows=True)


def score_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier sentiment results keyed by text hash."""
    return read_table(spark, tables_dir, "score_store")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word lists."""
    return read_table(spark, tables_dir, "stop_words")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted sentiment lexicon."""
    return read_table(spark, tables_dir, "sentiment_lexicon")
