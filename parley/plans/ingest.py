"""Ingest: received export files to the message table, incrementally.

``parse_latest_exports`` is the upload-to-table transformation.  The
writing jobs around it commit every output as a new attempt (see
:mod:`parley.sources.sinks`), so a rerun or a restart after a stop yields
the same table with no chat missing or repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import once
from parley.operators import parse
from parley.operators.rankings import rank_participants
from parley.schema import MANIFEST_SCHEMA, PARSED_COLUMNS
from parley.sources import exports as EX
from parley.sources import sinks, store


def parse_latest_exports(exports: DataFrame, date_order: str = "dmy") -> DataFrame:
    """Messages of each chat's newest export, with calendar fields.

    Identical re-uploads of a chat add nothing: only the newest file counts.
    Exports that decode to blank text or parse to nothing give no rows.
    """
    latest = EX.latest_exports(exports)
    parsed = parse.parse_exports(EX.decode_exports(latest), date_order)
    return parsed.select(*PARSED_COLUMNS)


def export_fingerprints(exports: DataFrame) -> DataFrame:
    """(export_id, chat_id, file_name, received_at, content_hash) per export."""
    _, text = EX.decode_content("content")
    return exports.select(
        "export_id", "chat_id", "file_name",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        EX.content_hash(text).alias("content_hash"),
    )


def _diagnosis(text: Column, layout: Column) -> Column:
    """struct<layout, reason> of an export without messages.

    ``reason`` is ``blank`` for empty or white-space text, ``no_stamp`` for a
    line-parsed export in which no line opens a message, else ``no_valid_rows``.
    """
    reason = (
        F.when(layout == "blank", "blank")
        .when((layout == "fallback") & (F.size(parse.line_pieces(text)) == 0), "no_stamp")
        .otherwise("no_valid_rows")
    )
    return F.struct(layout.alias("layout"), reason.alias("reason"))


def quarantine_exports(exports: DataFrame) -> DataFrame:
    """Every received export that parses to no rows, with the reason.

    Decided within each export's own row, so no text is joined or shuffled.
    Exports with messages are dropped inside the exploded array: a plain
    filter would move below the step that spreads the files over all cores.
    """
    encoding, text = EX.decode_content("content")
    found = once(text, lambda t: once(parse.layout_of(t), lambda layout: F.when(
        F.coalesce(F.size(parse.messages_of(t, layout)), F.lit(0)) <= 0, _diagnosis(t, layout))))
    return exports.select("export_id", "chat_id", "file_name", encoding.alias("encoding"),
                          F.inline(F.filter(F.array(found), lambda d: d.isNotNull())))


def _manifest_rows(fingerprints: DataFrame, processed_at) -> DataFrame:
    return fingerprints.select(
        "chat_id", "file_name", "content_hash",
        (F.lit(processed_at).cast("timestamp_ntz") if processed_at is not None
         else F.localtimestamp()).alias("processed_at"),
    )


def ingest_exports(exports: DataFrame, table_root: str, manifest_root: str, quarantine_root: str,
                   processed_at=None, date_order: str = "dmy") -> DataFrame:
    """Parse every chat's newest export and commit the message table.

    Writes the messages partitioned by year, one manifest row per chat
    (chat_id, file_name, content hash) and the quarantined exports, then
    returns the committed message table.
    """
    spark = exports.sparkSession
    latest = EX.latest_exports(exports)
    encoding, text = EX.decode_content("content")
    # Parse, manifest and quarantine all read the decoded newest exports;
    # keep them (spilling to disk) instead of decoding every file three times.
    decoded = latest.select(
        "export_id", "chat_id", "file_name",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        encoding.alias("encoding"), text.alias("text"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = parse.parse_exports(decoded, date_order).select(*PARSED_COLUMNS)
        sinks.commit_attempt(parsed, table_root, partition_by=("year",))
        table = read_message_table(spark, table_root, parsed.schema)
        prints = decoded.select("chat_id", "file_name", EX.content_hash("text").alias("content_hash"))
        sinks.commit_attempt(_manifest_rows(prints, processed_at), manifest_root, key="ingest")
        empty = decoded.join(table.select("export_id").distinct(), "export_id", "left_anti")
        quarantined = empty.withColumn("_found", once(parse.layout_of("text"), lambda layout: _diagnosis(F.col("text"), layout)))
        sinks.commit_attempt(quarantined.select("export_id", "chat_id", "file_name", "encoding", "_found.*"),
                             quarantine_root, key="ingest")
    finally:
        decoded.unpersist()
    return table


def read_message_table(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """The committed message table in its column order; with its ``schema``, also one without rows."""
    table = sinks.read_committed(spark, table_root, schema)
    if table is None:
        raise FileNotFoundError(f"no committed message table under {table_root}")
    return table.select(*PARSED_COLUMNS)


def read_manifest(spark: SparkSession, base: DataFrame, manifest_root: str,
                  exclude_run: str | None = None) -> DataFrame:
    """The given manifest plus every committed addition under ``manifest_root``.

    ``exclude_run`` leaves out one run's own additions, so that run can be
    restarted and decide again exactly what it decided the first time.
    """
    extra = sinks.read_committed(spark, manifest_root, MANIFEST_SCHEMA,
                                 exclude_keys=(exclude_run,) if exclude_run else ())
    rows = base.select(*MANIFEST_SCHEMA.fieldNames())
    return rows if extra is None else rows.unionByName(extra)


def new_latest_exports(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each chat's newest export when its fingerprint is not in the manifest."""
    latest = EX.latest_exports(exports)
    prints = export_fingerprints(latest)
    seen = manifest.select("chat_id", F.lower("content_hash").alias("content_hash")).distinct()
    return prints.join(seen, ["chat_id", "content_hash"], "left_anti")


def incremental_ingest(exports: DataFrame, manifest: DataFrame, out_root: str, manifest_root: str,
                       run_id: str, processed_at=None, date_order: str = "dmy") -> DataFrame:
    """Parse only chats whose newest export is new, and record them.

    The output and the manifest additions are committed under ``run_id``: a
    restart of the same run replaces its own earlier attempt instead of
    adding to it, and a later run sees this run's manifest rows.
    """
    spark = exports.sparkSession
    known = read_manifest(spark, manifest, manifest_root, exclude_run=run_id)
    fresh = new_latest_exports(exports, known)
    chosen = exports.join(fresh.select("export_id"), "export_id", "left_semi")
    parsed = parse.parse_exports(EX.decode_exports(chosen), date_order).select(*PARSED_COLUMNS)
    sinks.commit_attempt(parsed, out_root, key=run_id)
    sinks.commit_attempt(_manifest_rows(fresh, processed_at), manifest_root, key=run_id)
    attempt = sinks.committed_attempts(spark, out_root)[run_id]
    return spark.read.parquet(attempt).select(*PARSED_COLUMNS)


def merge_chat_messages(stored: DataFrame, parsed: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert parsed exports into the store, replacing whole chats.

    Every stored row of a chat that appears in ``parsed`` is dropped and the
    parsed rows take its place, stamped with their export's ``received_at``.
    Other chats pass through unchanged.  Merging the same rows again gives
    the same table.
    """
    received = exports.select("export_id", F.col("received_at").cast("timestamp_ntz").alias("loaded_at"))
    fresh = parsed.join(received, "export_id").select(
        "chat_id", "msg_seq", "ts", "author", "message", "loaded_at",
        F.lit(True).alias("from_export"))
    # Adaptive execution broadcasts the chat list once its size is measured.
    chats = parsed.select("chat_id").distinct()
    kept = stored.join(chats, "chat_id", "left_anti").select(
        "chat_id", "msg_seq", "ts", "author", "message", "loaded_at",
        F.lit(False).alias("from_export"))
    return kept.unionByName(fresh)


def update_message_store(messages: DataFrame, exports: DataFrame, root: str, date_order: str = "dmy") -> DataFrame:
    """Replace re-exported chats in the bucketed store under ``root`` and return its rows.

    The store starts from ``messages``.  Later runs parse only newest exports
    that it doesn't hold yet, and rewrite only the buckets of their chats.
    ``from_export`` tells rows of exports from those the store started with.
    """
    spark = exports.sparkSession
    newest = exports
    current = store.read_store(spark, root)
    if current is not None:
        best = EX.latest_exports(exports.select("chat_id", "export_id", "received_at"))
        held = current.where(F.col("export_id").isNotNull()).select("export_id").distinct()
        newest = exports.join(best.join(held, "export_id", "left_anti").select("export_id"), "export_id", "left_semi")
    received = exports.select("export_id", F.col("received_at").cast("timestamp_ntz").alias("loaded_at"))
    fresh = parse_latest_exports(newest, date_order).join(received, "export_id").select(*STORED_COLUMNS)
    start = messages.withColumn("export_id", F.lit(None).cast("long")).select(*STORED_COLUMNS)
    store.replace_chats(fresh, root, base=start)
    rows = store.read_store(spark, root)
    rows = start if rows is None else rows
    return rows.withColumn("from_export", F.col("export_id").isNotNull()).drop("export_id")


STORED_COLUMNS = ("chat_id", "msg_seq", "ts", "author", "message", "loaded_at", "export_id")


def export_top_participants(exports: DataFrame, k: int = 10) -> DataFrame:
    """Who talks most in each chat, straight from the newest export files."""
    return rank_participants(parse_latest_exports(exports), ("chat_id",), k)
