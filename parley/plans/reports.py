"""Reports: one readable text and one wide analysis row per scope.

Every section is a small per-scope aggregate (totals, top-k lists of
bounded length, peaks and sentiment), joined on the scope keys; no section
gathers a scope's raw messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.calendar import iso_weekday, month_name
from parley.operators import activity, rankings
from parley.operators import sentiment as S
from parley.operators.filters import exclude_system, select_participant, with_ts


def _listing(df: DataFrame, by: list[str], line: Column, name: str) -> DataFrame:
    """Fold ranked rows into one numbered text block per scope."""
    return df.groupBy(*by).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("l")))),
                        lambda r: F.concat(r["rank"].cast("string"), F.lit(". "), r["l"])),
            "\n").alias(name))


def summary_report(messages: DataFrame, stopwords: DataFrame, scored: DataFrame | None = None,
                   by: Sequence[str] = ("chat_id",), author: str | None = None,
                   n_participants: int = 5, n_words: int = 10, n_emoji: int = 5) -> DataFrame:
    """(scope keys..., report): a plain-text summary per scope.

    Totals, words per message, the busiest participants (when the scope is
    not a single participant), the busiest day and hour, top words and emoji,
    and the sentiment summary when ``scored`` is given.  Empty sections are
    left out.
    """
    by = list(by)
    stats = activity.chat_stats(messages, by, author)
    peak = activity.peak_activity(messages, by, author)
    words = rankings.top_words(messages, stopwords, n_words, by, author)
    emoji = rankings.emoji_counts(messages, by, author, n_emoji)
    parts = [
        _listing(words, by, F.concat(F.col("word"), F.lit(": "), F.col("frequency").cast("string"),
                                     F.lit(" times")), "_words"),
        _listing(emoji, by, F.concat(F.col("emoji"), F.lit(": "), F.col("n").cast("string"),
                                     F.lit(" times")), "_emoji"),
    ]
    if author is None:
        people = rankings.top_participants(messages, by, n_participants)
        parts.append(_listing(people, by, F.concat(
            F.col("author"), F.lit(": "), F.format_number("n_messages", 0), F.lit(" messages ("),
            F.format_number("percent", 2), F.lit("%)")), "_people"))
    report = stats.join(peak, by, "left")
    for part in parts:
        report = report.join(part, by, "left")
    if scored is not None:
        senti = S.sentiment_summary(
            scored if author is None else scored.where(F.col("author") == author), by)
        report = report.join(senti.select(
            *by, *[F.col(c).alias(f"_s_{c}") for c in senti.columns if c not in by]), by, "left")

    def section(title: str, body: Column) -> Column:
        return F.when(body.isNotNull() & (body != ""), F.concat(F.lit(f"\n{title}\n"), body, F.lit("\n")))

    n = F.col("n_messages")
    wpm = F.when(n > 0, F.col("n_words") / n).otherwise(F.lit(0.0))
    header = F.concat(
        F.lit("Chat summary\n"),
        F.lit("Scope: "), F.concat_ws(" / ", *[F.col(c).cast("string") for c in by]) if by else F.lit("all chats"),
        F.lit("\n" if author is None else f" / {author}\n"),
        F.lit("\nTotals\n"),
        F.lit("Messages: "), F.format_number("n_messages", 0), F.lit("\n"),
        F.lit("Words: "), F.format_number("n_words", 0), F.lit("\n"),
        F.lit("Media shared: "), F.format_number("n_media", 0), F.lit("\n"),
        F.lit("Links shared: "), F.format_number("n_links", 0), F.lit("\n"),
        F.lit("Words per message: "), F.format_number(wpm, 1), F.lit("\n"),
    )
    peaks = F.concat(F.lit("Busiest day: "), F.col("peak_day"), F.lit("\nBusiest hour: "),
                     F.format_string("%02d:00", F.col("peak_hour")))
    sections = [header]
    if author is None:
        sections.append(section("Most active participants", F.col("_people")))
    sections += [section("Activity", peaks), section("Top words", F.col("_words")),
                 section("Top emoji", F.col("_emoji"))]
    if scored is not None:
        senti_text = F.concat(
            F.lit("Positive: "), F.format_number("_s_n_positive", 0), F.lit(" ("),
            F.format_number("_s_pct_positive", 1), F.lit("%)\nNeutral: "),
            F.format_number("_s_n_neutral", 0), F.lit(" ("), F.format_number("_s_pct_neutral", 1),
            F.lit("%)\nNegative: "), F.format_number("_s_n_negative", 0), F.lit(" ("),
            F.format_number("_s_pct_negative", 1), F.lit("%)\nMean score: "),
            F.format_number("_s_mean_score", 3), F.lit("\nVerdict: "), F.col("_s_verdict"))
        sections.append(section("Sentiment", senti_text))
    return report.select(*by, F.concat_ws("", *sections).alias("report"))


def participant_reports(messages: DataFrame, stopwords: DataFrame, scored: DataFrame,
                        n_words: int = 10, n_emoji: int = 5) -> DataFrame:
    """Figures and a readable report for every participant of every chat, in one run.

    Dated messages count.  Word and emoji lists are in rank order and empty
    when there is nothing to list; their sections are then left out.
    """
    by = ["chat_id", "author"]

    def people(df: DataFrame) -> DataFrame:
        return exclude_system(with_ts(df)).where(F.col("author").isNotNull())

    def listed(df: DataFrame, field: str, name: str) -> DataFrame:
        return df.groupBy(*by).agg(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", field))), lambda s: s[field]).alias(name))

    own = people(messages)
    mood = ["pct_positive", "pct_neutral", "pct_negative", "mean_score", "verdict"]
    rows = activity.chat_stats(own, by).join(activity.peak_activity(own, by), by)
    rows = rows.join(S.sentiment_summary(people(scored), by).select(*by, *mood), by)
    rows = rows.join(listed(rankings.top_words(own, stopwords, n_words, by), "word", "top_words"), by, "left")
    rows = rows.join(listed(rankings.emoji_counts(own, by, k=n_emoji), "emoji", "top_emoji"), by, "left")
    rows = rows.withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in ("top_words", "top_emoji")})
    rows = rows.withColumn("words_per_message", F.col("n_words") / F.col("n_messages"))

    def line(title: str, value: Column) -> Column:
        return F.concat(F.lit(f"{title}: "), value)

    def listing(title: str, name: str) -> Column:
        return F.when(F.size(name) > 0, line(title, F.array_join(name, ", ")))

    report = F.concat_ws(
        "\n", line("Participant", F.col("author")), line("Chat", F.col("chat_id")),
        *[line(title, F.format_number(c, 0)) for title, c in (
            ("Messages", "n_messages"), ("Words", "n_words"), ("Media shared", "n_media"), ("Links shared", "n_links"))],
        line("Words per message", F.format_number("words_per_message", 1)),
        line("Busiest day", F.col("peak_day")), line("Busiest hour", F.format_string("%02d:00", "peak_hour")),
        listing("Top words", "top_words"), listing("Top emoji", "top_emoji"),
        *[line(title, F.concat(F.format_number(c, 1), F.lit("%"))) for title, c in (
            ("Positive", "pct_positive"), ("Neutral", "pct_neutral"), ("Negative", "pct_negative"))],
        line("Mean score", F.format_number("mean_score", 3)), line("Verdict", F.col("verdict")))
    return rows.select(*by, "n_messages", "n_words", "n_media", "n_links", "words_per_message", "peak_day", "peak_hour",
                       "top_words", "top_emoji", *mood, report.alias("report"))


def calendar_sections(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Both timelines, the weekday, month and hour histograms and the heatmap, in one row per scope.

    Messages are read once and counted by day and hour; every section is
    summed from those counts, of which a scope has at most 24 a day.
    ``heatmap`` has a list of 24 hours for each weekday from Monday and, like
    the other histograms, zeros where nothing was written.
    """
    by = list(by)
    hours = with_ts(select_participant(messages, author)).groupBy(
        *by, F.to_date("ts").alias("_day"), F.hour("ts").alias("_hour")
    ).agg(F.count(F.lit(1)).alias("_n"), F.count("message").alias("_written"))
    day, hour, n = F.col("_day"), F.col("_hour"), F.col("_n")
    weekday = iso_weekday("_day")
    cells = [("day", F.unix_date(day), n),
             ("month", F.year(day) * 12 + F.month(day) - 1, n), ("weekday", weekday, n),
             ("month of year", F.month(day), n), ("hour", hour, n), ("cell", weekday * 24 + hour, F.col("_written"))]
    sums = hours.select(*by, F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), key.cast("int").alias("key"), count.alias("n"))
        for section, key, count in cells]))).groupBy(*by, "section", "key").agg(F.sum("n").alias("n"))
    lists = sums.groupBy(*by).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("section") == section, F.struct("key", "n")))).alias(section)
        for section, _, _ in cells])

    def filled(section: str, keys: Sequence[int]) -> Column:
        found = F.map_from_entries(section)
        return F.array(*[F.coalesce(F.try_element_at(found, F.lit(k)), F.lit(0)) for k in keys])

    def month(c: Column) -> Column:
        year, number = F.floor(c["key"] / 12).cast("int"), (c["key"] % 12 + 1).cast("int")
        return F.struct(year.alias("year"), number.alias("month_num"), c["n"].alias("n_messages"),
                        F.format_string("%s-%04d", month_name(number), year).alias("label"))

    return lists.select(
        *by,
        F.transform("month", month).alias("monthly_timeline"),
        F.transform("day", lambda c: F.struct(F.date_from_unix_date(c["key"]).alias("only_date"),
                                              c["n"].alias("n_messages"))).alias("daily_timeline"),
        filled("weekday", range(1, 8)).alias("by_weekday"),
        filled("month of year", range(1, 13)).alias("by_month"),
        filled("hour", range(24)).alias("by_hour"),
        F.transform(F.sequence(F.lit(1), F.lit(7)), lambda d: F.transform(
            F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(
                F.try_element_at(F.map_from_entries("cell"), d * 24 + h), F.lit(0)))).alias("heatmap"))


def chat_analysis(messages: DataFrame, stopwords: DataFrame, scored: DataFrame,
                  by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """One wide row per scope with every analysis of the dashboard.

    Totals, peaks, both timelines, the weekday, month and hour histograms,
    the heatmap, the busiest participants, top words, the word cloud, top
    emoji, sentiment counts and verdict, and the sentiment trend with its
    daily means.  Lists run in the order of their day or rank.
    """
    by = list(by)
    stats = activity.chat_stats(messages, by, author)
    peak = activity.peak_activity(messages, by, author)

    calendar = calendar_sections(messages, by, author)

    def top(df: DataFrame, fields: list[str], name: str) -> DataFrame:
        return df.groupBy(*by).agg(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", *fields))),
            lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))

    people = top(rankings.top_participants(messages, by, 10), ["author", "n_messages", "percent"],
                 "top_participants")
    words = top(rankings.top_words(messages, stopwords, 25, by, author), ["word", "frequency"],
                "top_words")
    emoji = top(rankings.emoji_counts(messages, by, author, 10), ["emoji", "n"], "top_emoji")
    cloud = top(rankings.word_cloud_weights(messages, stopwords, by=by, author=author),
                ["word", "frequency", "weight"], "word_cloud")
    senti_src = select_participant(scored, author)

    def folded(df: DataFrame, name: str) -> DataFrame:
        return df.select(*by, F.struct(*[c for c in df.columns if c not in by]).alias(name))

    senti = folded(S.sentiment_summary(senti_src, by), "sentiment")
    trend = folded(S.sentiment_trends(senti_src, by=by), "sentiment_trend")
    means = S.sentiment_over_time(senti_src, by=by, per_author=False).groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("only_date", "mean_score", "n_messages"))).alias("sentiment_by_day"))
    out = stats.join(peak, by, "left")
    for part in (calendar, words, cloud, emoji, senti, trend, means):
        out = out.join(part, by, "left")
    if author is None:
        out = out.join(people, by, "left")
    # A scope without words, emoji or participants gets an empty list, not null.
    lists = {f.name: F.coalesce(F.col(f.name), F.array().cast(f.dataType))
             for f in out.schema.fields if f.name in ("top_words", "word_cloud", "top_emoji", "top_participants", "sentiment_by_day")}
    return out.withColumns(lists)
