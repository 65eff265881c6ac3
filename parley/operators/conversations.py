"""How people talk with each other: answers, waits, sessions and texts passed between chats.

Neighbouring messages are found day by day (or silence by silence) and one
short row per day carries what the next day needs, so a chat that holds a
large part of all messages is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.operators.filters import dedupe_messages, exclude_placeholders, exclude_system, with_ts


def _minutes(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60e6


def with_preceding(messages: DataFrame) -> DataFrame:
    """Each participant's messages with what was said before them.

    Repeated messages count once.  ``before`` is the author of the chat's
    message directly before (by ts, msg_seq, author), and ``heard`` the time
    of the latest earlier message by anyone else; null where there is none.
    """
    rows = dedupe_messages(exclude_system(with_ts(messages)).where(F.col("author").isNotNull())).select(
        "chat_id", "ts", "msg_seq", "author", F.to_date("ts").alias("_day")).where("chat_id IS NOT NULL AND _day IS NOT NULL")
    order = F.struct("ts", "msg_seq", "author")
    in_day = Window.partitionBy("chat_id", "_day").orderBy("ts", "msg_seq", "author")
    near = rows.withColumns({"before": F.lag("author").over(in_day), "_before_ts": F.lag("ts").over(in_day)})
    # All messages of an unbroken run by one author were last answered before the run.
    near = near.withColumn("heard", F.last(
        F.when(F.col("before") != F.col("author"), F.col("_before_ts")), ignorenulls=True).over(in_day))
    days = near.groupBy("chat_id", "_day").agg(
        F.max("ts").alias("_ts"), F.max_by("author", order).alias("_author"), F.max_by("heard", order).alias("_heard"))
    by_day = Window.partitionBy("chat_id").orderBy("_day")
    days = days.withColumns({"_last_author": F.lag("_author").over(by_day), "_last_ts": F.lag("_ts").over(by_day)})
    others = F.coalesce("_heard", F.when(F.col("_last_author") != F.col("_author"), F.col("_last_ts")))
    days = days.withColumn("_others", F.last(others, ignorenulls=True).over(by_day))
    days = days.select("chat_id", "_day", "_last_author", "_last_ts", F.lag("_others").over(by_day).alias("_last_others"))
    earlier = F.when(F.col("_last_author") != F.col("author"), F.col("_last_ts")).otherwise(F.col("_last_others"))
    return near.join(days, ["chat_id", "_day"]).select(
        "chat_id", "ts", "msg_seq", "author", F.coalesce("before", "_last_author").alias("before"),
        F.coalesce("heard", earlier).alias("heard"))


def reply_latency(messages: DataFrame) -> DataFrame:
    """Median minutes from the latest message by someone else to each participant's own."""
    waits = with_preceding(messages).where(F.col("heard").isNotNull())
    return waits.groupBy("chat_id", "author").agg(
        F.count(F.lit(1)).alias("n_waits"), F.median(_minutes("heard", "ts")).alias("median_minutes"))


def reply_network(messages: DataFrame) -> DataFrame:
    """How often each participant answers each other one, and the share of their answers.

    A message answers the author of the message directly before it.
    """
    replies = with_preceding(messages).where(F.col("before") != F.col("author")).groupBy(
        "chat_id", "author", F.col("before").alias("answered_author")).agg(F.count(F.lit(1)).alias("n_replies"))
    mine = F.sum("n_replies").over(Window.partitionBy("chat_id", "author"))
    return replies.withColumn("percent", 100.0 * F.col("n_replies") / mine)


def conversation_sessions(messages: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Conversations of each chat, split where nobody wrote for more than ``gap_hours``.

    Messages are first summed by stretches as long as the gap, which no
    silence can split, so only these sums are put in order.
    """
    rows = dedupe_messages(exclude_system(with_ts(messages)))
    gap = int(gap_hours * 3600e6)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    # (ts, msg_seq) as one number, which keeps its minimum in hash aggregation.
    place = micros.cast("decimal(18,0)") * F.lit(str(1 << 63)).cast("decimal(19,0)") + F.col("msg_seq")
    talk = rows.groupBy("chat_id", F.floor(micros / gap).alias("_part"), "author").agg(
        F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.count(F.lit(1)).alias("_n"),
        F.min(place.cast("decimal(38,0)")).alias("_place"))
    parts = talk.groupBy("chat_id", "_part").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    in_order = Window.partitionBy("chat_id").orderBy("_part")
    silence = F.timestamp_diff("MICROSECOND", F.lag("_to").over(in_order), F.col("_from"))
    parts = parts.withColumn("_starts", F.when(silence <= gap, 0).otherwise(1))
    parts = parts.select("chat_id", "_part", F.sum("_starts").over(in_order).alias("session_no"))
    first = F.min(F.struct("_place", F.col("author").isNull().alias("_unnamed"), "author"))
    sessions = talk.join(parts, ["chat_id", "_part"]).groupBy("chat_id", "session_no").agg(
        F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"), F.sum("_n").alias("n_messages"),
        F.count_distinct("author").alias("n_participants"), first.alias("_first"))
    return sessions.select("chat_id", "session_no", "started_at", "ended_at",
                           _minutes("started_at", "ended_at").alias("length_minutes"),
                           "n_messages", "n_participants", F.col("_first.author").alias("starter"))


def forwarded_messages(messages: DataFrame) -> DataFrame:
    """Texts found in at least two chats, with their spread and first appearance.

    Texts are compared as :func:`parley.functions.text.clean_text` leaves
    them.  Counts are made per chat first, so a greeting that everyone sends
    reaches the last step as one row a chat.
    """
    rows = exclude_placeholders(exclude_system(with_ts(messages))).select(
        "chat_id", "ts", X.clean_text("message").alias("clean_text")).where(F.col("clean_text") != "")
    per_chat = rows.groupBy("clean_text", "chat_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    return per_chat.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("n_chats"), F.sum("_n").alias("n_messages"), F.min("_from").alias("first_ts"),
        F.max("_to").alias("last_ts"), F.min_by("chat_id", F.struct("_from", "chat_id")).alias("first_chat_id"),
    ).where(F.col("n_chats") > 1)


# Reference SQL (DuckDB) for the above.
_PEOPLE = """
p AS (SELECT chat_id, ts, author, min(msg_seq) AS msg_seq FROM chat_messages
      WHERE ts IS NOT NULL AND author NOT IN ('group_notification', 'Group notification', 'System')
      GROUP BY chat_id, ts, author, message)
"""

REPLY_LATENCY_SQL = f"""
WITH {_PEOPLE},
     o AS (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY ts, msg_seq, author) AS i FROM p),
     w AS (SELECT b.chat_id, b.author, b.i, (epoch_us(b.ts) - epoch_us(max(a.ts))) / 60e6 AS minutes
           FROM o b JOIN o a ON a.chat_id = b.chat_id AND a.i < b.i AND a.author <> b.author
           GROUP BY b.chat_id, b.author, b.i, b.ts)
SELECT chat_id, author, count(*) AS n_waits, median(minutes) AS median_minutes FROM w GROUP BY ALL
"""

REPLY_NETWORK_SQL = f"""
WITH {_PEOPLE},
     o AS (SELECT *, lag(author) OVER (PARTITION BY chat_id ORDER BY ts, msg_seq, author) AS b FROM p),
     r AS (SELECT chat_id, author, b AS answered_author, count(*) AS n FROM o WHERE b <> author GROUP BY ALL)
SELECT chat_id, author, answered_author, n, 100.0 * n / sum(n) OVER (PARTITION BY chat_id, author) FROM r
"""

CONVERSATION_SESSIONS_SQL = """
WITH d AS (SELECT chat_id, ts, author, min(msg_seq) AS msg_seq FROM chat_messages
           WHERE ts IS NOT NULL
             AND (author IS NULL OR author NOT IN ('group_notification', 'Group notification', 'System'))
           GROUP BY chat_id, ts, author, message),
     g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY chat_id ORDER BY ts) > INTERVAL 6 HOUR, true) AS s FROM d),
     n AS (SELECT *, sum(CAST(s AS INT)) OVER (PARTITION BY chat_id ORDER BY ts) AS session_no FROM g)
SELECT chat_id, CAST(session_no AS BIGINT), min(ts), max(ts), (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6,
       count(*), count(DISTINCT author), list(author ORDER BY ts, msg_seq, author NULLS LAST)[1]
FROM n GROUP BY chat_id, session_no
"""


def _forwarded_sql() -> str:
    from parley.operators.enrich import NORMALIZE_TEXT_SQL
    from parley.operators.filters import EXCLUDE_PLACEHOLDERS_SQL

    cleaned = NORMALIZE_TEXT_SQL.replace("SELECT chat_id, msg_seq,", "SELECT chat_id, ts, author,").replace(
        "FROM chat_messages", f"FROM ({EXCLUDE_PLACEHOLDERS_SQL})")
    return f"""
WITH c AS ({cleaned})
SELECT clean_text, count(DISTINCT chat_id) AS n_chats, count(*) AS n_messages, min(ts), max(ts),
       list(chat_id ORDER BY ts, chat_id)[1] AS first_chat_id
FROM c
WHERE ts IS NOT NULL AND clean_text <> ''
  AND (author IS NULL OR author NOT IN ('group_notification', 'Group notification', 'System'))
GROUP BY clean_text HAVING count(DISTINCT chat_id) > 1
"""


FORWARDED_MESSAGES_SQL = _forwarded_sql()
