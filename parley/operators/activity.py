"""Activity aggregates: totals, ratios, timelines, histograms and peaks.

Each one is a single hash aggregation on its scope keys (partial
aggregation runs before the shuffle, so a busy chat costs one row per task),
plus at most one more aggregation over the already-small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.functions.calendar import PERIODS, hour_period, iso_weekday, month_name, weekday_name
from parley.operators.common import zero_filled
from parley.operators.filters import exclude_system, select_participant, with_ts
from parley.schema import WEEKDAYS


def _scoped(messages: DataFrame, author: str | None) -> DataFrame:
    return with_ts(select_participant(messages, author))


def stat_columns(messages: DataFrame | None = None) -> list:
    """Aggregates behind the headline totals."""
    return [
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.size(X.word_tokens(X.cleaned(messages)))).cast("long").alias("n_words"),
        F.sum(X.media_kinds("message")).cast("long").alias("n_media"),
        F.sum(F.size(X.links("message"))).cast("long").alias("n_links"),
    ]


def chat_stats(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Messages, words, media and links per scope; system rows included."""
    return _scoped(messages, author).groupBy(*by).agg(*stat_columns(messages))


def stat_ratios(messages: DataFrame, by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Share of messages, words per message, media and links per 100.

    One row per (scope, author) with ``overall`` false, plus one overall row
    per scope with a null author.  The per-author totals are aggregated once
    and the overall row is summed from them, not from the raw rows.
    """
    by = list(by)
    per_author = with_ts(messages).groupBy(*by, "author").agg(*stat_columns(messages))
    overall = per_author.groupBy(*by).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_messages", "n_words", "n_media", "n_links")]
    ).select(*by, F.lit(None).cast("string").alias("author"), F.lit(True).alias("overall"),
             "n_messages", "n_words", "n_media", "n_links")
    people = per_author.where(F.col("author").isNotNull()).select(
        *by, "author", F.lit(False).alias("overall"), "n_messages", "n_words", "n_media", "n_links")
    rows = people.unionByName(overall)
    chat_total = F.sum(F.when(F.col("overall"), F.col("n_messages"))).over(Window.partitionBy(*by))
    n = F.col("n_messages").cast("double")
    return rows.select(
        *by, "author", "overall", "n_messages",
        (100.0 * n / chat_total).alias("percent_of_chat"),
        (F.col("n_words") / n).alias("words_per_message"),
        (100.0 * F.col("n_media") / n).alias("media_per_100"),
        (100.0 * F.col("n_links") / n).alias("links_per_100"),
    )


def monthly_timeline(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Messages per calendar month, labelled like March-2024."""
    counted = _scoped(messages, author).groupBy(
        *by, F.year("ts").alias("year"), F.month("ts").alias("month_num")
    ).agg(F.count(F.lit(1)).alias("n_messages"))
    return counted.select(
        *by, "year", "month_num", month_name(F.col("month_num")).alias("month"), "n_messages",
        F.format_string("%s-%04d", month_name(F.col("month_num")), F.col("year")).alias("label"),
    )


def daily_timeline(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Messages per calendar day; silent days are absent."""
    return _scoped(messages, author).groupBy(*by, F.to_date("ts").alias("only_date")).agg(
        F.count(F.lit(1)).alias("n_messages"))


def participant_timelines(messages: DataFrame) -> DataFrame:
    """Messages per month and per day of every participant, in one pass.

    ``grain`` is 'month' or 'day' and ``period_start`` the first day.  Days
    are counted first and months summed from them.
    """
    people = exclude_system(with_ts(messages)).where(F.col("author").isNotNull())
    days = people.groupBy("chat_id", "author", F.to_date("ts").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    periods = F.array(F.struct(F.lit("day").alias("grain"), F.col("_day").alias("period_start")),
                      F.struct(F.lit("month").alias("grain"), F.trunc("_day", "month").alias("period_start")))
    counts = days.select("chat_id", "author", "_n", F.inline(periods)).groupBy(
        "chat_id", "author", "grain", "period_start").agg(F.sum("_n").alias("n_messages"))
    month = F.format_string("%s-%04d", month_name(F.month("period_start")), F.year("period_start"))
    return counts.withColumn("label", F.when(F.col("grain") == "month", month).otherwise(
        F.col("period_start").cast("string")))


def weekday_activity(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None,
                     dense: bool = True) -> DataFrame:
    """Messages per weekday, Monday (1) to Sunday (7).

    ``dense`` lists all seven days with zeros; otherwise only observed days,
    busiest first.
    """
    counts = _scoped(messages, author).groupBy(*by, iso_weekday("ts").alias("day_index")).agg(
        F.count(F.lit(1)).alias("n_messages"))
    if dense:
        counts = zero_filled(counts, by, "day_index", list(range(1, 8)))
    out = counts.withColumn(
        "day_name", F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_index")))
    out = out.select(*by, "day_index", "day_name", "n_messages")
    return out if dense else out.orderBy(*by, F.desc("n_messages"), "day_index")


def month_activity(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None,
                   dense: bool = True) -> DataFrame:
    """Messages per month of the year pooled over years, January to December."""
    counts = _scoped(messages, author).groupBy(*by, F.month("ts").alias("month_num")).agg(
        F.count(F.lit(1)).alias("n_messages"))
    if dense:
        counts = zero_filled(counts, by, "month_num", list(range(1, 13)))
    return counts.select(*by, "month_num", month_name(F.col("month_num")).alias("month"), "n_messages")


def hourly_activity(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Messages per hour of day, all 24 hours with zeros."""
    counts = _scoped(messages, author).groupBy(*by, F.hour("ts").alias("hours")).agg(
        F.count(F.lit(1)).alias("n_messages"))
    return zero_filled(counts, by, "hours", list(range(24)))


def activity_heatmap(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Weekday by hour-bucket counts of non-null messages, all 168 cells."""
    cell = F.concat_ws("|", weekday_name("ts"), hour_period(F.hour("ts")))
    counts = _scoped(messages, author).groupBy(*by, cell.alias("_cell")).agg(
        F.count("message").alias("n_messages"))
    domain = [f"{d}|{p}" for d in WEEKDAYS for p in PERIODS]
    filled = zero_filled(counts, by, "_cell", domain)
    return filled.select(
        *by, F.substring_index("_cell", "|", 1).alias("day_name"),
        F.substring_index("_cell", "|", -1).alias("period"), "n_messages")


def peak_activity(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Busiest weekday (ties: alphabetical) and busiest hour (ties: smallest).

    Both histograms are built in the same aggregation as fixed-size count
    arrays, and the first maximum of each array is the answer.
    """
    alpha_days = sorted(WEEKDAYS)
    day = weekday_name("ts")
    hour = F.hour("ts")
    agg = _scoped(messages, author).groupBy(*by).agg(
        F.array(*[F.count_if(day == d) for d in alpha_days]).alias("_d"),
        F.array(*[F.count_if(hour == h) for h in range(24)]).alias("_h"),
    )
    return agg.select(
        *by,
        F.element_at(F.array(*[F.lit(d) for d in alpha_days]),
                     F.array_position("_d", F.array_max("_d")).cast("int")).alias("peak_day"),
        (F.array_position("_h", F.array_max("_h")) - 1).cast("int").alias("peak_hour"),
    )


def participants(messages: DataFrame, by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Distinct real participants per scope, sorted by name code points."""
    people = exclude_system(messages).where(F.col("author").isNotNull())
    return people.select(*by, "author").distinct().orderBy(*by, "author")


def corpus_overview(messages: DataFrame) -> DataFrame:
    """One row of pooled totals over the whole corpus."""
    dated = with_ts(messages)
    per_chat = dated.groupBy("chat_id").agg(
        *stat_columns(messages),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    people = (
        exclude_system(dated).where(F.col("author").isNotNull())
        .select("chat_id", "author").distinct()
        .groupBy("chat_id").agg(F.count(F.lit(1)).alias("_people"))
    )
    joined = per_chat.join(people, "chat_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.coalesce(F.sum("_people"), F.lit(0)).cast("long").alias("n_participants"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_messages", "n_words", "n_media", "n_links")],
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def participant_profiles(messages: DataFrame, sentiment_score=None,
                         by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """One profile row per (scope, author) in a single aggregation.

    ``sentiment_score`` is a column expression scoring each row (for
    example from :func:`parley.operators.sentiment.lexicon_sentiment`); the
    input must already carry the columns it refers to.
    """
    rows = exclude_system(with_ts(messages)).where(F.col("author").isNotNull())
    hour = F.hour("ts")
    aggs = stat_columns(messages) + [
        F.sum(F.size(X.emojis("message"))).cast("long").alias("n_emoji"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
        F.array(*[F.count_if(hour == h) for h in range(24)]).alias("_h"),
    ]
    if sentiment_score is not None:
        aggs.append(F.avg(sentiment_score).alias("mean_sentiment"))
    agg = rows.groupBy(*by, "author").agg(*aggs)
    agg = agg.withColumn("peak_hour", (F.array_position("_h", F.array_max("_h")) - 1).cast("int"))
    cols = [*by, "author", "n_messages", "n_words", "n_media", "n_links", "n_emoji",
            "first_ts", "last_ts", "active_days", "peak_hour"]
    if sentiment_score is not None:
        cols.append("mean_sentiment")
    return agg.select(*cols)


__all__ = [
    "chat_stats", "stat_ratios", "monthly_timeline", "daily_timeline", "weekday_activity",
    "participant_timelines", "month_activity", "hourly_activity", "activity_heatmap", "peak_activity", "participants",
    "corpus_overview", "participant_profiles",
]


# Reference SQL (DuckDB) for the per-chat activity views, as stated above.
_DATED = "(SELECT * FROM chat_messages WHERE ts IS NOT NULL)"
_SYSTEM_LIST = "('group_notification', 'Group notification', 'System')"

DAILY_TIMELINE_SQL = f"""
SELECT chat_id, CAST(ts AS DATE) AS only_date, count(*) AS n_messages
FROM {_DATED} GROUP BY ALL
"""

MONTHLY_TIMELINE_SQL = f"""
SELECT chat_id, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num,
       monthname(ts) AS month, count(*) AS n_messages,
       monthname(ts) || '-' || lpad(CAST(year(ts) AS VARCHAR), 4, '0') AS label
FROM {_DATED} GROUP BY ALL
"""

PARTICIPANT_TIMELINES_SQL = f"""
WITH m AS (SELECT chat_id, author, CAST(ts AS DATE) AS d FROM {_DATED} WHERE author NOT IN {_SYSTEM_LIST})
SELECT chat_id, author, 'day', d, count(*), strftime(d, '%Y-%m-%d') FROM m GROUP BY ALL
UNION ALL
SELECT chat_id, author, 'month', CAST(date_trunc('month', d) AS DATE), count(*), strftime(date_trunc('month', d), '%B-%Y')
FROM m GROUP BY ALL
"""

WEEKDAY_ACTIVITY_SQL = f"""
WITH chats AS (SELECT DISTINCT chat_id FROM {_DATED}),
     days AS (SELECT CAST(i AS INT) AS day_index, dayname(DATE '2024-01-01' + CAST(i - 1 AS INT)) AS day_name
              FROM range(1, 8) t(i)),
     c AS (SELECT chat_id, isodow(ts) AS d, count(*) AS n FROM {_DATED} GROUP BY ALL)
SELECT chats.chat_id, days.day_index, days.day_name, coalesce(c.n, 0) AS n_messages
FROM chats CROSS JOIN days LEFT JOIN c ON c.chat_id = chats.chat_id AND c.d = days.day_index
"""

MONTH_ACTIVITY_SQL = f"""
WITH chats AS (SELECT DISTINCT chat_id FROM {_DATED}),
     months AS (SELECT CAST(i AS INT) AS month_num, monthname(make_date(2024, CAST(i AS INT), 1)) AS month
                FROM range(1, 13) t(i)),
     c AS (SELECT chat_id, month(ts) AS m, count(*) AS n FROM {_DATED} GROUP BY ALL)
SELECT chats.chat_id, months.month_num, months.month, coalesce(c.n, 0) AS n_messages
FROM chats CROSS JOIN months LEFT JOIN c ON c.chat_id = chats.chat_id AND c.m = months.month_num
"""

HOURLY_ACTIVITY_SQL = f"""
WITH chats AS (SELECT DISTINCT chat_id FROM {_DATED}),
     hours AS (SELECT CAST(i AS INT) AS hours FROM range(0, 24) t(i)),
     c AS (SELECT chat_id, hour(ts) AS h, count(*) AS n FROM {_DATED} GROUP BY ALL)
SELECT chats.chat_id, hours.hours, coalesce(c.n, 0) AS n_messages
FROM chats CROSS JOIN hours LEFT JOIN c ON c.chat_id = chats.chat_id AND c.h = hours.hours
"""

ACTIVITY_HEATMAP_SQL = f"""
WITH chats AS (SELECT DISTINCT chat_id FROM {_DATED}),
     days AS (SELECT dayname(DATE '2024-01-01' + CAST(i AS INT)) AS day_name FROM range(0, 7) t(i)),
     hours AS (SELECT CAST(i AS INT) AS h FROM range(0, 24) t(i)),
     c AS (SELECT chat_id, dayname(ts) AS day_name, hour(ts) AS h, count(message) AS n
           FROM {_DATED} GROUP BY ALL)
SELECT chats.chat_id, days.day_name,
       lpad(CAST(hours.h AS VARCHAR), 2, '0') || '-' || lpad(CAST((hours.h + 1) % 24 AS VARCHAR), 2, '0')
         AS period,
       coalesce(c.n, 0) AS n_messages
FROM chats CROSS JOIN days CROSS JOIN hours
LEFT JOIN c ON c.chat_id = chats.chat_id AND c.day_name = days.day_name AND c.h = hours.h
"""

PEAK_ACTIVITY_SQL = f"""
WITH d AS (SELECT chat_id, dayname(ts) AS day_name, count(*) AS n FROM {_DATED} GROUP BY ALL),
     h AS (SELECT chat_id, hour(ts) AS hr, count(*) AS n FROM {_DATED} GROUP BY ALL),
     pd AS (SELECT chat_id, day_name FROM d
            QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, day_name) = 1),
     ph AS (SELECT chat_id, hr FROM h
            QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, hr) = 1)
SELECT pd.chat_id, pd.day_name AS peak_day, CAST(ph.hr AS INT) AS peak_hour
FROM pd JOIN ph USING (chat_id)
"""

PARTICIPANTS_SQL = f"""
SELECT DISTINCT chat_id, author FROM chat_messages
WHERE author IS NOT NULL AND author NOT IN {_SYSTEM_LIST}
ORDER BY chat_id, author
"""
