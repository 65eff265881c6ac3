"""Row filters: scope, system authors, placeholders, duplicates, windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import has_placeholder, not_system
from parley.operators.parse import drop_oversize

__all__ = [
    "select_participant", "exclude_system", "exclude_placeholders", "drop_oversize",
    "dedupe_messages", "trailing_window", "check_messages", "validate_messages", "with_ts",
]


def select_participant(messages: DataFrame, name: str | None = None) -> DataFrame:
    """One participant's rows by exact display name, or every row for None."""
    if name is None:
        return messages
    return messages.where(F.col("author") == F.lit(name))


def exclude_system(messages: DataFrame) -> DataFrame:
    """Drop rows written by the system pseudo-authors; null authors stay."""
    return messages.where(not_system("author"))


def exclude_placeholders(messages: DataFrame) -> DataFrame:
    """Drop whole messages containing a media or deletion placeholder."""
    return messages.where(~has_placeholder("message"))


def with_ts(messages: DataFrame) -> DataFrame:
    """Rows that have a timestamp."""
    return messages.where(F.col("ts").isNotNull())


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (chat_id, ts, author, message), nulls equal to nulls.

    The kept copy has the smallest ``msg_seq``, then the earliest
    ``loaded_at``.  Written as a hash aggregation, so copies are combined
    map-side before the shuffle and no window sorts the raw rows.
    """
    key = ["chat_id", "ts", "author", "message"]
    best = messages.groupBy(*key).agg(
        F.min("msg_seq").alias("msg_seq"),
        F.min_by("loaded_at", copy_order()).alias("loaded_at"),
    )
    return best.select("chat_id", "msg_seq", "ts", "author", "message", "loaded_at")


def copy_order(seq="msg_seq", loaded="loaded_at"):
    """(msg_seq, loaded_at) packed into one decimal that sorts like the pair.

    A null ``loaded_at`` sorts first, as in a struct comparison.  One
    decimal keeps the aggregation hash-based (a struct minimum is not).
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {loaded})")
    low = F.coalesce(micros, F.lit(-(1 << 62))).cast("decimal(38,0)") + F.lit(1 << 62).cast("decimal(38,0)")
    return F.col(seq).cast("decimal(38,0)") * F.lit(str(1 << 63)).cast("decimal(38,0)") + low


def trailing_window(messages: DataFrame, days: int = 30, by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Rows within ``days`` of their scope's latest message (bound inclusive).

    The latest timestamp is aggregated per scope and joined back, so a busy
    chat is never gathered into one window partition.
    """
    by = list(by)
    dated = with_ts(messages)
    bounds = dated.groupBy(*by).agg(
        (F.max("ts") - F.make_dt_interval(F.lit(days))).alias("window_start")
    )
    if not by:
        # One bound for the whole corpus: join it on a constant key.
        dated, bounds, by = dated.withColumn("_all", F.lit(0)), bounds.withColumn("_all", F.lit(0)), ["_all"]
    # One row per scope.  Adaptive execution broadcasts it once its measured
    # size is known to be small, and otherwise splits a skewed chat's rows
    # across tasks, so a chat holding a third of all rows is never one task.
    joined = dated.join(bounds, by).where(F.col("ts") >= F.col("window_start"))
    return joined.drop("_all")


# Rules a stored message must pass, in the order they are checked.
VALIDATION_RULES = (
    "ts_missing", "year_out_of_range", "message_missing", "message_length",
    "author_missing", "author_length", "author_control_chars",
)


def check_messages(messages: DataFrame, as_of_year: int) -> DataFrame:
    """De-duplicated rows with the first rule they fail in ``failed_rule``; null for valid rows.

    A valid row has a timestamp in 2009..``as_of_year`` + 1, a message of 1
    to 5,000 characters and an author of 1 to 50 characters without CR, LF or
    tab.
    """
    year = F.year("ts")
    rule = (
        F.when(F.col("ts").isNull(), "ts_missing")
        .when((year < 2009) | (year > as_of_year + 1), "year_out_of_range")
        .when(F.col("message").isNull(), "message_missing")
        .when(~F.length("message").between(1, 5000), "message_length")
        .when(F.col("author").isNull(), "author_missing")
        .when(~F.length("author").between(1, 50), "author_length")
        .when(F.col("author").rlike("[\r\n\t]"), "author_control_chars")
    )
    return dedupe_messages(messages).withColumn("failed_rule", rule)


def validate_messages(messages: DataFrame, as_of_year: int) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of :func:`check_messages`; valid ones come ordered by chat_id, ts, msg_seq."""
    checked = check_messages(messages, as_of_year)
    valid = checked.where(F.col("failed_rule").isNull()).drop("failed_rule").orderBy("chat_id", "ts", "msg_seq")
    return valid, checked.where(F.col("failed_rule").isNotNull())


# Reference SQL (DuckDB) for the filters, as stated above.
_MESSAGE_COLS = "chat_id, msg_seq, ts, author, message, loaded_at"

SELECT_ALL_PARTICIPANTS_SQL = f"SELECT {_MESSAGE_COLS} FROM chat_messages"

EXCLUDE_SYSTEM_SQL = f"""
SELECT {_MESSAGE_COLS} FROM chat_messages
WHERE author IS NULL OR author NOT IN ('group_notification', 'Group notification', 'System')
"""

EXCLUDE_PLACEHOLDERS_SQL = f"""
SELECT {_MESSAGE_COLS} FROM chat_messages
WHERE message IS NULL OR NOT (
  contains(lower(message), '<media omitted>') OR contains(lower(message), 'image omitted')
  OR contains(lower(message), 'video omitted') OR contains(lower(message), 'audio omitted')
  OR contains(lower(message), 'document omitted')
  OR contains(lower(message), 'this message was deleted'))
"""

DROP_OVERSIZE_SQL = f"""
SELECT {_MESSAGE_COLS} FROM chat_messages
WHERE length(message) < 10000 AND length(author) < 100
"""

DEDUPE_MESSAGES_SQL = f"""
SELECT {_MESSAGE_COLS} FROM chat_messages
QUALIFY row_number() OVER (PARTITION BY chat_id, ts, author, message ORDER BY msg_seq, loaded_at) = 1
"""

TRAILING_WINDOW_30_DAYS_SQL = """
WITH b AS (SELECT chat_id, max(ts) - INTERVAL 30 DAY AS window_start
           FROM chat_messages WHERE ts IS NOT NULL GROUP BY chat_id)
SELECT m.chat_id, m.msg_seq, m.ts, m.author, m.message, b.window_start
FROM chat_messages m JOIN b USING (chat_id)
WHERE m.ts IS NOT NULL AND m.ts >= b.window_start
"""
