"""The complete history of a chat from all exports ever received of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import parse
from parley.sources import exports as EX


def combine_exports(exports: DataFrame, date_order: str = "dmy") -> DataFrame:
    """Every message that any export of a chat holds, whether overlapping, cut short or deleted since.

    Messages with equal time, author and text in one export are copies
    (``copy_no`` from 1); the history keeps as many as the export with the
    most.  ``n_exports`` counts the exports that hold a copy, and
    ``first_export_id`` is the earliest received of them.  ``in_latest`` is false
    for what the chat's newest export no longer holds.
    """
    message = ["chat_id", "ts", "author", "message"]
    parsed = parse.parse_exports(EX.decode_exports(exports), date_order)
    copies = parsed.groupBy(*message, "export_id").agg(F.count(F.lit(1)).alias("n"))
    received = exports.select("export_id", "received_at")
    newest = EX.latest_exports(received.join(exports.select("export_id", "chat_id"), "export_id")).select("export_id", F.lit(True).alias("newest"))
    held = copies.join(received, "export_id").join(newest, "export_id", "left")
    return held.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).groupBy(*message, "copy_no").agg(
        F.count(F.lit(1)).alias("n_exports"), F.min_by("export_id", F.struct("received_at", "export_id")).alias("first_export_id"),
        F.coalesce(F.bool_or("newest"), F.lit(False)).alias("in_latest"))
