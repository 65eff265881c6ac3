"""Per-message enrichment: calendar, media, links, emoji, text and tokens.

Every operator here is a projection or a generator over the message rows;
none shuffles.  ``message_features`` computes them all in one scan so that
aggregates downstream never clean the same text twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.functions.calendar import calendar_columns, hour_period
from parley.functions import patterns as P
from parley.functions.patterns import WS
from parley.operators.common import bounded_broadcast


def add_calendar(messages: DataFrame) -> DataFrame:
    """Calendar fields of ``ts`` for rows that have one."""
    return messages.where(F.col("ts").isNotNull()).withColumns(calendar_columns("ts"))


def add_hour_period(messages: DataFrame, padded: bool = True) -> DataFrame:
    """The one-hour bucket ``HH-HH`` of ``ts`` for rows that have one."""
    return messages.where(F.col("ts").isNotNull()).withColumn(
        "period", hour_period(F.hour("ts"), padded))


def flag_media(messages: DataFrame, exact: bool = False) -> DataFrame:
    """How many kinds of media placeholder each message carries.

    ``exact`` counts a message only when it is nothing but a placeholder.
    """
    return messages.select("chat_id", "msg_seq", X.media_kinds("message", exact).alias("media_kinds"))


def extract_links(messages: DataFrame) -> DataFrame:
    """One row per shared link, ``pos`` its order within the message."""
    return messages.select(
        "chat_id", "msg_seq", F.posexplode(X.links("message")).alias("pos", "link"))


def extract_emojis(messages: DataFrame) -> DataFrame:
    """One row per emoji code point, ``pos`` its order within the message."""
    return messages.select(
        "chat_id", "msg_seq", F.posexplode(X.emojis("message")).alias("pos", "emoji"))


def normalize_text(messages: DataFrame) -> DataFrame:
    """The cleaned text behind every word statistic."""
    return messages.select("chat_id", "msg_seq", X.clean_text("message").alias("clean_text"))


def token_array(mode: str = "words", messages: DataFrame | None = None):
    """Tokens of each message: cleaned words, or raw white-space pieces."""
    if mode == "words":
        return X.word_tokens(X.cleaned(messages))
    if mode == "whitespace":
        return F.filter(F.split(F.coalesce(F.col("message"), F.lit("")), f"{WS}+", -1),
                        lambda t: t != "")
    raise ValueError(f"mode must be 'words' or 'whitespace', not {mode!r}")


def tokenize(messages: DataFrame, mode: str = "words", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word with its 0-based position in the message."""
    return messages.select(
        "chat_id", "msg_seq", *keep, F.posexplode(token_array(mode, messages)).alias("pos", "word"))


def build_stopwords(stop_words: DataFrame) -> DataFrame:
    """The distinct stop words of every list, lower-cased and split on spaces."""
    pieces = F.split(F.lower(F.col("word")), f"{WS}+", -1)
    return (
        stop_words.select(F.explode(pieces).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, min_length: int = 3) -> DataFrame:
    """Tokens of at least ``min_length`` characters that are not stop words.

    The stop list is broadcast when counting it proves it small; otherwise
    the anti-join shuffles.
    """
    kept = tokens.where(F.length("word") >= min_length)
    return kept.join(bounded_broadcast(stopwords.select("word")), "word", "left_anti").select(
        *[c for c in tokens.columns])


def message_features(messages: DataFrame, scored_columns: dict | None = None) -> DataFrame:
    """One enrichment scan: word, media, link and emoji counts per message.

    ``scored_columns`` maps output names to sentiment expressions to add in
    the same projection.
    """
    cols = {
        "is_system": F.coalesce(X.is_system("author"), F.lit(False)),
        "n_words": F.size(X.word_tokens(X.clean_text("message"))),
        "media_kinds": X.media_kinds("message"),
        "n_links": F.size(X.links("message")),
        "n_emoji": F.size(X.emojis("message")),
        "has_placeholder": X.has_placeholder("message"),
    }
    if scored_columns:
        cols.update(scored_columns)
    return messages.withColumns(cols)


# Reference SQL (DuckDB) for the enrichment operators, as stated above.
# DuckDB's regex engine takes the same classes as the Spark patterns.
_WS = f"[{P.WS_CHARS}]"
_CLEAN = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(message, '')), "
    "'<media omitted>', '', 'g'), 'image omitted', '', 'g'), 'video omitted', '', 'g'), "
    "'audio omitted', '', 'g'), 'document omitted', '', 'g'), 'this message was deleted', '', 'g'), "
    f"'{P.URL_RE}', '', 'g'), '{P.NON_WORD_RE}', ' ', 'g'), '{_WS}+', ' ', 'g'))"
)

ADD_CALENDAR_SQL = """
SELECT chat_id, msg_seq, ts, CAST(ts AS DATE) AS only_date, CAST(year(ts) AS INT) AS year,
       CAST(month(ts) AS INT) AS month_num, monthname(ts) AS month, CAST(day(ts) AS INT) AS day,
       dayname(ts) AS day_name, CAST(hour(ts) AS INT) AS hours, CAST(minute(ts) AS INT) AS minute
FROM chat_messages WHERE ts IS NOT NULL
"""

ADD_HOUR_PERIOD_SQL = """
SELECT chat_id, msg_seq, ts,
       lpad(CAST(hour(ts) AS VARCHAR), 2, '0') || '-' || lpad(CAST((hour(ts) + 1) % 24 AS VARCHAR), 2, '0')
         AS period
FROM chat_messages WHERE ts IS NOT NULL
"""

FLAG_MEDIA_SQL = """
SELECT chat_id, msg_seq, CAST(
  CAST(contains(lower(coalesce(message, '')), '<media omitted>') AS INT)
  + CAST(contains(lower(coalesce(message, '')), 'image omitted') AS INT)
  + CAST(contains(lower(coalesce(message, '')), 'video omitted') AS INT)
  + CAST(contains(lower(coalesce(message, '')), 'audio omitted') AS INT)
  + CAST(contains(lower(coalesce(message, '')), 'document omitted') AS INT) AS INT) AS media_kinds
FROM chat_messages
"""

BUILD_STOPWORDS_SQL = f"""
SELECT DISTINCT w AS word FROM (
  SELECT unnest(regexp_split_to_array(lower(word), '{_WS}+')) AS w FROM stop_words)
WHERE w <> ''
"""

NORMALIZE_TEXT_SQL = f"SELECT chat_id, msg_seq, {_CLEAN} AS clean_text FROM chat_messages"

TOKENIZE_SQL = f"""
WITH c AS (SELECT chat_id, msg_seq, {_CLEAN} AS t FROM chat_messages),
     s AS (SELECT chat_id, msg_seq, string_split(t, ' ') AS w FROM c WHERE t <> '')
SELECT chat_id, msg_seq, CAST(generate_subscripts(w, 1) - 1 AS INT) AS pos, unnest(w) AS word FROM s
"""

REMOVE_STOPWORDS_SQL = f"""
WITH t AS ({TOKENIZE_SQL}), sw AS ({BUILD_STOPWORDS_SQL})
SELECT chat_id, msg_seq, pos, word FROM t
WHERE length(word) > 2 AND word NOT IN (SELECT word FROM sw)
"""

EXTRACT_EMOJIS_SQL = f"""
WITH e AS (SELECT chat_id, msg_seq, regexp_extract_all(coalesce(message, ''), '{P.emoji_class()}') AS x
           FROM chat_messages)
SELECT chat_id, msg_seq, CAST(generate_subscripts(x, 1) - 1 AS INT) AS pos, unnest(x) AS emoji
FROM e WHERE len(x) > 0
"""
