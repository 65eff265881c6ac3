"""The full analysis against its own queries, and per-participant views against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parley.functions.calendar import PERIODS
from parley.operators import rankings
from parley.plans import jobs
from parley.schema import SYSTEM_AUTHORS, WEEKDAYS
from tests.conftest import message_rows


@pytest.fixture(scope="module")
def analysis(spark, sf001):
    return {r.chat_id: r for r in jobs.chat_analysis(spark, sf001).collect()}


def grouped(df, *fields):
    out = defaultdict(list)
    for r in df.collect():
        out[r.chat_id].append(tuple(r[f] for f in fields))
    return out


def test_calendar_sections_equal_their_queries(spark, sf001, analysis):
    months = grouped(jobs.monthly_timeline(spark, sf001), "year", "month_num", "n_messages", "label")
    days = grouped(jobs.daily_timeline(spark, sf001), "only_date", "n_messages")
    weekdays = grouped(jobs.weekday_activity(spark, sf001), "day_index", "n_messages")
    pooled = grouped(jobs.month_activity(spark, sf001), "month_num", "n_messages")
    hours = grouped(jobs.hourly_activity(spark, sf001), "hours", "n_messages")
    cells = {(r.chat_id, r.day_name, r.period): r.n_messages for r in jobs.activity_heatmap(spark, sf001).collect()}
    assert set(analysis) == set(days)
    for chat, r in analysis.items():
        assert [tuple(m) for m in r.monthly_timeline] == sorted(months[chat])
        assert [tuple(d) for d in r.daily_timeline] == sorted(days[chat])
        assert r.by_weekday == [n for _, n in sorted(weekdays[chat])]
        assert r.by_month == [n for _, n in sorted(pooled[chat])]
        assert r.by_hour == [n for _, n in sorted(hours[chat])]
        assert r.heatmap == [[cells[chat, d, p] for p in PERIODS] for d in WEEKDAYS]


def test_ranked_and_sentiment_sections_equal_their_queries(spark, sf001, analysis):
    words = grouped(jobs.top_words(spark, sf001), "rank", "word", "frequency")
    cloud = grouped(jobs.word_cloud_weights(spark, sf001), "rank", "word", "frequency", "weight")
    trends = {r.chat_id: r for r in jobs.sentiment_trends(spark, sf001).collect()}
    for chat, r in analysis.items():
        assert [tuple(w) for w in r.top_words] == [w[1:] for w in sorted(words[chat])]
        assert [tuple(w) for w in r.word_cloud] == [w[1:] for w in sorted(cloud[chat])]
        assert (r.sentiment_trend.n_messages, r.sentiment_trend.best_day) == (trends[chat].n_messages, trends[chat].best_day)
        assert sum(d.n_messages for d in r.sentiment_by_day) == r.sentiment_trend.n_messages
        assert len(r.sentiment_by_day) == r.sentiment_trend.n_days


def test_participant_views_count_every_message(spark, sf001):
    rows = [r for r in spark.read.parquet(f"{sf001}/chat_messages.parquet").collect()
            if r.ts is not None and r.author is not None and r.author not in SYSTEM_AUTHORS]
    written = Counter((r.chat_id, r.author, WEEKDAYS[r.ts.weekday()], PERIODS[r.ts.hour]) for r in rows if r.message is not None)
    heat = {(r.chat_id, r.author, r.day_name, r.period): r.n_messages
            for r in jobs.participant_heatmap(spark, sf001).collect() if r.n_messages}
    assert heat == dict(written)
    sent = defaultdict(list)
    for r in rows:
        sent[r.chat_id, r.author].append(r.ts)
    profiles = {(r.chat_id, r.author): r for r in jobs.participant_profiles(spark, sf001).collect()}
    assert set(profiles) == set(sent)
    for key, stamps in sent.items():
        p, by_hour = profiles[key], Counter(t.hour for t in stamps)
        assert (p.n_messages, p.first_ts, p.last_ts) == (len(stamps), min(stamps), max(stamps))
        assert p.active_days == len({t.date() for t in stamps})
        assert p.peak_hour == min(by_hour, key=lambda h: (-by_hour[h], h))


def test_first_appearance_is_exact_for_large_numbers(spark):
    seqs = [(1 << 62, 3), (1 << 62, (1 << 31) - 1), ((1 << 62) + 1, 0)]
    found = spark.createDataFrame(seqs, "msg_seq long, pos int").orderBy(F.desc(rankings.first_seen())).collect()
    assert [tuple(r) for r in found] == seqs[::-1]


def test_ties_go_to_the_word_seen_first(spark):
    # Made-up messages.
    day = dt.datetime(2024, 5, 1)
    msgs = message_rows(spark, [("a", 5_000_000_000_001, day, "Ann", "zebra"), ("a", 5_000_000_000_002, day, "Ann", "apple")])
    none = spark.createDataFrame([], "word string")
    assert [r.word for r in rankings.top_words(msgs, none).orderBy("rank").collect()] == ["zebra", "apple"]
