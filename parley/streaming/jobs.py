"""Streaming jobs: scoring, hourly counts, de-duplication and export ingest.

Every job takes the folder that files land in, a sink folder and a
checkpoint folder, and returns the started query.  With
``available_now=True`` the query drains what has landed and stops; the same
call later resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.operators import parse
from parley.operators import sentiment as S
from parley.schema import EXPORT_SCHEMA, MESSAGE_STORE_SCHEMA, PARSED_COLUMNS
from parley.sources import exports as EX
from parley.sources import sinks
from parley.streaming.common import (batch_key, changelog_writer, file_stream, read_changelog,
                                     set_state_store)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_scoring(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                  lexicon: S.Lexicon, max_files_per_trigger: int | None = None,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Score arriving messages and append each to the scored table once.

    Scoring is a per-row projection; the file sink's commit log and the
    checkpoint make every input row land exactly once across restarts.
    """
    rows = file_stream(spark, landing, MESSAGE_STORE_SCHEMA, max_files_per_trigger)
    scored = S.score_messages(rows, lexicon)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(writer, available_now, interval).start(sink)


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    """The scored table written by :func:`start_scoring`."""
    return spark.read.parquet(sink)


def start_activity_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Keep message counts per (chat, hour) current from arriving rows.

    A streaming aggregation without a watermark: a row landing any time
    after its hour still updates that hour, and state holds one counter per
    (chat, hour), the size of the result itself.
    """
    set_state_store(spark)
    rows = file_stream(spark, landing, MESSAGE_STORE_SCHEMA, max_files_per_trigger)
    counts = rows.where(F.col("ts").isNotNull()).groupBy(
        "chat_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n_messages"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(changelog_writer(sink))
    return _trigger(writer, available_now, interval).start()


def read_activity_counts(spark: SparkSession, sink: str) -> DataFrame | None:
    """Current hourly counts maintained by :func:`start_activity_counts`."""
    table = read_changelog(spark, sink, ["chat_id", "hour_start"])
    return None if table is None else table.select("chat_id", "hour_start", "n_messages")


DEDUPE_KEY = ["chat_id", "ts", "author", "message"]


def start_dedupe(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Keep one copy per (chat, ts, author, message) of arriving rows.

    State per message identity holds the best copy so far (smallest msg_seq,
    then earliest loaded_at), so a better copy arriving later replaces the
    one already emitted, however far apart they land.
    """
    set_state_store(spark)
    rows = file_stream(spark, landing, MESSAGE_STORE_SCHEMA, max_files_per_trigger)
    best = rows.groupBy(*DEDUPE_KEY).agg(F.min(F.struct("msg_seq", "loaded_at")).alias("_k"))
    out = best.select("chat_id", F.col("_k.msg_seq").alias("msg_seq"), "ts", "author", "message",
                      F.col("_k.loaded_at").alias("loaded_at"))
    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(changelog_writer(sink))
    return _trigger(writer, available_now, interval).start()


def read_deduped(spark: SparkSession, sink: str) -> DataFrame | None:
    """The de-duplicated table maintained by :func:`start_dedupe`."""
    table = read_changelog(spark, sink, DEDUPE_KEY)
    return None if table is None else table.select(
        "chat_id", "msg_seq", "ts", "author", "message", "loaded_at")


def _ingest_batch(sink: str, date_order: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("chat_id", "export_id",
                                F.col("received_at").cast("timestamp_ntz").alias("received_at"))
        latest = EX.latest_exports(batch)
        parsed = parse.parse_exports(EX.decode_exports(latest), date_order).select(*PARSED_COLUMNS)
        key = batch_key(batch_id)
        sinks.commit_attempt(parsed, f"{sink}/rows", key=key)
        sinks.commit_attempt(versions, f"{sink}/versions", key=key)
    return write


def start_export_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        interval: str = "1 minute", date_order: str = "dmy") -> StreamingQuery:
    """Parse arriving export files and keep each chat's newest export current.

    Each micro-batch parses the newest export per chat in it and commits the
    rows together with every export's (chat, id, received_at).  The current
    table keeps, per chat, only the rows of its newest export overall, so a
    later file replaces a chat's earlier rows even when it parses to nothing.
    """
    files = file_stream(spark, landing, EXPORT_SCHEMA, max_files_per_trigger)
    writer = files.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_ingest_batch(sink, date_order))
    return _trigger(writer, available_now, interval).start()


def _latest_snapshot(spark: SparkSession, sink: str) -> str | None:
    """Batch key of the newest complete snapshot (rows and versions both committed)."""
    rows = sinks.committed_attempts(spark, f"{sink}/snapshot_rows")
    versions = sinks.committed_attempts(spark, f"{sink}/snapshot_versions")
    common = sorted(set(rows) & set(versions))
    return common[-1] if common else None


def _after(spark: SparkSession, root: str, upto: str | None) -> list[str]:
    return sorted(p for k, p in sinks.committed_attempts(spark, root).items() if upto is None or k > upto)


def _resolved(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame] | None:
    upto = _latest_snapshot(spark, sink)
    version_paths = _after(spark, f"{sink}/versions", upto)
    row_paths = _after(spark, f"{sink}/rows", upto)
    if upto is not None:
        version_paths.insert(0, sinks.committed_attempts(spark, f"{sink}/snapshot_versions")[upto])
        row_paths.insert(0, sinks.committed_attempts(spark, f"{sink}/snapshot_rows")[upto])
    if not version_paths:
        return None
    versions = spark.read.parquet(*version_paths)
    current = versions.groupBy("chat_id").agg(
        F.max(F.struct("received_at", "export_id")).alias("_v")
    ).select("chat_id", F.col("_v.export_id").alias("export_id"), F.col("_v.received_at").alias("received_at"))
    # Every batch commits its rows before its versions, so rows exist here.
    rows = spark.read.parquet(*row_paths).join(
        current.select("chat_id", "export_id"), ["chat_id", "export_id"], "left_semi").select(*PARSED_COLUMNS)
    return rows, current


def read_ingested(spark: SparkSession, sink: str) -> DataFrame | None:
    """The message table maintained by :func:`start_export_ingest`.

    Reads the newest snapshot (see :func:`compact_ingested`) plus the
    batches committed after it, keeping per chat only its newest export.
    """
    resolved = _resolved(spark, sink)
    return None if resolved is None else resolved[0]


def compact_ingested(spark: SparkSession, sink: str) -> str | None:
    """Snapshot the current table so readers skip the batches before it.

    The snapshot holds the resolved rows and one version row per chat, both
    committed under the newest batch key; a reader uses a snapshot only when
    both halves are committed, so an interrupted compaction changes nothing.
    Returns the batch key the snapshot covers.
    """
    committed = sinks.committed_attempts(spark, f"{sink}/versions")
    if not committed:
        return None
    upto = max(committed)
    rows, current = _resolved(spark, sink)
    sinks.commit_attempt(rows, f"{sink}/snapshot_rows", key=upto)
    sinks.commit_attempt(current.select("chat_id", "export_id", "received_at"),
                         f"{sink}/snapshot_versions", key=upto)
    return upto
