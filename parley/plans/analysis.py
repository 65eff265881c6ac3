"""The whole analysis of received exports, kept up to date chat by chat.

A run parses and scores the chats whose newest export has a text (or word
lists) that no earlier run analysed, and writes their rows of every table.  The
ledger says which run holds each chat; it is committed last, so a run shows in
all tables at once or not at all.  Readers take a chat's rows from its own run
only: replacing one chat touches no other one's files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import activity, parse, rankings
from parley.operators import sentiment as S
from parley.plans import ingest, reports
from parley.sources import exports as EX
from parley.sources import sinks

LEDGER_SCHEMA = "chat_id string, content_hash string, words_hash string, run string, analyzed_ns long"

#: Columns of the messages as downloaded in CSV.
CSV_COLUMNS = ("chat_id", "msg_seq", "ts", "author", "message", "only_date", "year", "month_num", "month", "day",
               "day_name", "hours", "minute", "period", "sentiment_label", "sentiment_score")

#: Tables made from the scored messages and the stop words.
TABLES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "monthly_timeline": lambda m, stop: activity.monthly_timeline(m),
    "daily_timeline": lambda m, stop: activity.daily_timeline(m),
    "weekday_activity": lambda m, stop: activity.weekday_activity(m),
    "month_activity": lambda m, stop: activity.month_activity(m),
    "hourly_activity": lambda m, stop: activity.hourly_activity(m),
    "activity_heatmap": lambda m, stop: activity.activity_heatmap(m),
    "top_participants": lambda m, stop: rankings.top_participants(m),
    "top_words": rankings.top_words,
    "word_cloud_weights": rankings.word_cloud_weights,
    "emoji_counts": lambda m, stop: rankings.emoji_counts(m),
    "emoji_share": lambda m, stop: rankings.emoji_share(m),
    "sentiment_distribution": lambda m, stop: S.sentiment_distribution(m),
    "sentiment_over_time": lambda m, stop: S.sentiment_over_time(m),
    "sentiment_trends": lambda m, stop: S.sentiment_trends(m),
    "sentiment_detail": lambda m, stop: S.sentiment_detail(m),
    "reports": lambda m, stop: reports.summary_report(m, stop, m),
}

#: Tables written at the same time.
WRITERS = 4


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The latest run of every chat, with the fingerprints of what it analysed."""
    entries = sinks.read_committed(spark, f"{out}/ledger", LEDGER_SCHEMA)
    if entries is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    latest = F.max(F.struct("analyzed_ns", "content_hash", "words_hash", "run")).alias("last")
    return entries.groupBy("chat_id").agg(latest).select("chat_id", "last.content_hash", "last.words_hash", "last.run", "last.analyzed_ns")


def read_analysis(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One table of the analysis: the rows of every chat's latest run."""
    paths = sorted(sinks.committed_attempts(spark, f"{out}/{table}").values())
    if not paths:
        raise FileNotFoundError(f"no {table} under {out}")
    if table == "messages_csv":
        schema = sinks.read_committed(spark, f"{out}/messages").select(*CSV_COLUMNS).schema.add("key", "string").add("attempt", "string")
        rows = sinks.csv_rows(spark, paths, schema, f"{out}/{table}/data")
    else:
        rows = spark.read.option("basePath", f"{out}/{table}/data").parquet(*paths)
    current = read_ledger(spark, out).select("chat_id", F.col("run").alias("key"))
    return rows.join(current, ["chat_id", "key"], "left_semi").drop("key", "attempt")


def fingerprint(*tables: DataFrame) -> str:
    """A value that changes with the rows of small tables, but not with their order."""
    sums = [t.agg(F.sum(F.xxhash64(*sorted(t.columns)).cast("decimal(38,0)")).alias("h"), F.count(F.lit(1)).alias("n")).first() for t in tables]
    return "-".join(f"{row['h']}:{row['n']}" for row in sums)


def overview(messages: DataFrame, written: Callable[[str], DataFrame]) -> DataFrame:
    """One row for each chat: totals, peaks, mood and the first of each ranking, taken from the ``written`` tables."""
    first = {"top_participants": ("author", "top_participant"), "top_words": ("word", "top_word"), "emoji_counts": ("emoji", "top_emoji")}
    found = activity.chat_stats(messages).join(activity.peak_activity(messages), "chat_id", "left")
    found = found.join(activity.participants(messages).groupBy("chat_id").agg(F.count(F.lit(1)).alias("n_participants")), "chat_id", "left")
    found = found.join(S.sentiment_summary(messages).select("chat_id", "mean_score", "verdict"), "chat_id", "left")
    for table, (column, name) in first.items():
        found = found.join(written(table).where("rank = 1").select("chat_id", F.col(column).alias(name)), "chat_id", "left")
    return found.select("chat_id", "n_messages", "n_words", "n_media", "n_links", F.coalesce("n_participants", F.lit(0)).alias("n_participants"),
                        "top_participant", "peak_day", "peak_hour", "top_word", "top_emoji", "mean_score", "verdict")


def changed_chats(exports: DataFrame, ledger: DataFrame, words_hash: str) -> DataFrame:
    """The newest export of each chat whose text or word lists differ from those last analysed."""
    prints = ingest.export_fingerprints(EX.latest_exports(exports)).select("chat_id", "export_id", "content_hash")
    seen = ledger.where(F.col("words_hash") == words_hash).select("chat_id", "content_hash")
    return prints.join(seen, ["chat_id", "content_hash"], "left_anti")


def analyze_exports(exports: DataFrame, stopwords: DataFrame, lexicon: DataFrame, out: str, date_order: str = "dmy") -> DataFrame:
    """Bring every table under ``out`` up to date with the newest exports; returns the overview of all chats.

    Chats whose newest export has an unchanged text keep their rows, and if no
    chat changed nothing is parsed, scored or written.  A chat whose new text
    parses to no rows has none in any table.
    """
    spark = exports.sparkSession
    words_hash = fingerprint(stopwords, lexicon)
    changed = changed_chats(exports, read_ledger(spark, out), words_hash).persist()
    try:
        if not changed.isEmpty() or not sinks.committed_attempts(spark, f"{out}/ledger"):
            analyze_chats(exports.join(changed.select("export_id"), "export_id", "left_semi"),
                          changed.withColumn("words_hash", F.lit(words_hash)), stopwords, lexicon, out, date_order)
    finally:
        changed.unpersist()
    return read_analysis(spark, out, "overview")


def analyze_chats(exports: DataFrame, changed: DataFrame, stopwords: DataFrame, lexicon: DataFrame, out: str, date_order: str) -> None:
    """Parse and score the ``exports``, write all their tables as a new run and enter the ``changed`` chats in the ledger."""
    spark = exports.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    parsed = parse.parse_exports(EX.decode_exports(exports), date_order)
    base = parsed.select("chat_id", "msg_seq", "ts", "author", "message", *CSV_COLUMNS[5:14])
    scored = S.score_messages(base, S.Lexicon(lexicon))
    stored = spark.read.parquet(sinks.commit_attempt(scored, f"{out}/messages", key=run))
    messages = stored.drop(*CSV_COLUMNS[5:14])

    def write(table: str, rows: DataFrame) -> None:
        sinks.commit_attempt(rows, f"{out}/{table}", key=run)

    def written(table: str) -> DataFrame:
        return spark.read.parquet(sinks.committed_attempts(spark, f"{out}/{table}")[run])

    with ThreadPoolExecutor(WRITERS) as pool:
        jobs = [pool.submit(write, table, make(messages, stopwords)) for table, make in TABLES.items()]
        jobs.append(pool.submit(sinks.write_csv, stored.select(*CSV_COLUMNS), f"{out}/messages_csv", run))
        for job in jobs:
            job.result()
    write("overview", overview(messages, written))
    entries = changed.select("chat_id", "content_hash", "words_hash", F.lit(run).alias("run"), F.lit(time.time_ns()).alias("analyzed_ns"))
    sinks.commit_attempt(entries, f"{out}/ledger", key=run)


def compact_analysis(spark: SparkSession, out: str) -> None:
    """Rewrite the current rows of all chats as one run, so that readers open fewer files.  Earlier files stay."""
    run = f"run-{uuid.uuid4().hex}"
    for table in ("messages", "overview", *TABLES):
        sinks.commit_attempt(read_analysis(spark, out, table), f"{out}/{table}", key=run)
    sinks.write_csv(read_analysis(spark, out, "messages_csv"), f"{out}/messages_csv", run)
    entries = read_ledger(spark, out).withColumns({"run": F.lit(run), "analyzed_ns": F.lit(time.time_ns())})
    sinks.commit_attempt(entries, f"{out}/ledger", key=run)
