"""A small chat worked out by hand, through every analysis."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators import activity, enrich, filters, parse, rankings
from parley.operators import sentiment as S
from parley.sources import exports as EX
from tests.conftest import export_rows

# A made-up group chat for the test.
GOLDEN = (
    '01/03/2024, 09:00 - Asha created group "Trip"\n'
    "01/03/2024, 09:05 - Asha: Great plan, love the beach 😍\n"
    "01/03/2024, 09:06 - Ben: <Media omitted>\n"
    "01/03/2024, 23:59 - Ben: tickets: https://example.com/a?b=1\n"
    "beach hotel is bad\n"
    "02/03/2024, 00:10 - Chen: ok\n"
    "02/03/2024, 00:11 - Asha: good good bad 👍🏽\n"
    "01/04/2024, 09:06 - Chen: This message was deleted\n"
    "01/04/2024, 09:06 - Ben: no problem @Asha see example.org\n"
)


@pytest.fixture(scope="module")
def chat(spark):
    decoded = EX.decode_exports(export_rows(spark, [GOLDEN]))
    parsed = parse.parse_exports(decoded)
    return parsed.withColumn("loaded_at", F.lit(dt.datetime(2024, 5, 1)).cast("timestamp_ntz")).cache()


@pytest.fixture(scope="module")
def stop(spark):
    return enrich.build_stopwords(spark.createDataFrame(
        [("the",), ("good",), ("bad",), ("see",)], "word string"))


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [(w, 1.0) for w in ("great", "love", "good", "😍", "👍")] + \
           [(w, -1.0) for w in ("bad", "no", "problem")]
    return S.Lexicon(spark.createDataFrame(rows, "word string, polarity double"))


@pytest.fixture(scope="module")
def scored(chat, lexicon):
    return S.score_messages(chat, lexicon).cache()


def test_parsed_rows(chat):
    rows = chat.orderBy("msg_seq").collect()
    assert [r.msg_seq for r in rows] == list(range(8))
    assert [r.author for r in rows] == [
        "group_notification", "Asha", "Ben", "Ben", "Chen", "Asha", "Chen", "Ben"]
    assert [r.day_name for r in rows] == ["Friday"] * 4 + ["Saturday"] * 2 + ["Monday"] * 2
    assert [r.period for r in rows] == [
        "09-10", "09-10", "09-10", "23-00", "00-01", "00-01", "09-10", "09-10"]
    assert rows[3].message == "tickets: https://example.com/a?b=1\nbeach hotel is bad"
    assert rows[0].message == 'Asha created group "Trip"'


def test_words_per_message(chat):
    got = {r.msg_seq: r.n for r in enrich.tokenize(chat).groupBy("msg_seq").agg(
        F.count("*").alias("n")).collect()}
    assert [got.get(i, 0) for i in range(8)] == [4, 5, 0, 5, 1, 3, 0, 6]


def test_lexicon_scores(scored):
    rows = scored.orderBy("msg_seq").collect()
    assert [r.sentiment_label for r in rows] == [
        "neutral", "positive", "neutral", "negative", "neutral", "positive", "neutral", "negative"]
    assert [round(r.sentiment_score, 6) for r in rows] == [
        0.5, 1.0, 0.5, 0.0, 0.5, 0.666667, 0.5, 0.0]


def test_chat_stats(chat):
    r = activity.chat_stats(chat).collect()[0]
    assert (r.n_messages, r.n_words, r.n_media, r.n_links) == (8, 24, 1, 2)


def test_links(chat):
    links = [r.link for r in enrich.extract_links(chat).orderBy("msg_seq", "pos").collect()]
    assert links == ["https://example.com/a?b=1", "example.org"]


def test_timelines(chat):
    monthly = {r.label: r.n_messages for r in activity.monthly_timeline(chat).collect()}
    assert monthly == {"March-2024": 6, "April-2024": 2}
    daily = {str(r.only_date): r.n_messages for r in activity.daily_timeline(chat).collect()}
    assert daily == {"2024-03-01": 4, "2024-03-02": 2, "2024-04-01": 2}


def test_histograms(chat):
    week = {r.day_name: r.n_messages for r in activity.weekday_activity(chat).collect()}
    assert week == {"Monday": 2, "Tuesday": 0, "Wednesday": 0, "Thursday": 0, "Friday": 4,
                    "Saturday": 2, "Sunday": 0}
    months = {r.month_num: r.n_messages for r in activity.month_activity(chat).collect()}
    assert months == {m: (6 if m == 3 else 2 if m == 4 else 0) for m in range(1, 13)}
    hours = {r.hours: r.n_messages for r in activity.hourly_activity(chat).collect()}
    assert hours == {h: {0: 2, 9: 5, 23: 1}.get(h, 0) for h in range(24)}


def test_heatmap(chat):
    cells = {(r.day_name, r.period): r.n_messages for r in activity.activity_heatmap(chat).collect()}
    assert len(cells) == 168
    nonzero = {k: v for k, v in cells.items() if v}
    assert nonzero == {("Friday", "09-10"): 3, ("Friday", "23-00"): 1, ("Saturday", "00-01"): 2,
                       ("Monday", "09-10"): 2}


def test_peak_and_participants(chat):
    p = activity.peak_activity(chat).collect()[0]
    assert (p.peak_day, p.peak_hour) == ("Friday", 9)
    assert [r.author for r in activity.participants(chat).collect()] == ["Asha", "Ben", "Chen"]


def test_top_participants(chat):
    rows = rankings.top_participants(chat).orderBy("rank").collect()
    assert [(r.author, r.n_messages, r.percent) for r in rows] == [
        ("Ben", 3, 42.86), ("Asha", 2, 28.57), ("Chen", 2, 28.57)]


def test_top_words(chat, stop):
    rows = rankings.top_words(chat, stop).orderBy("rank").collect()
    assert [(r.word, r.frequency) for r in rows] == [("beach", 2)] + [
        (w, 1) for w in ("great", "plan", "love", "tickets", "hotel", "problem", "asha", "example",
                         "org")]


def test_word_cloud(chat, stop):
    rows = rankings.word_cloud_weights(chat, stop).orderBy("rank").collect()
    assert rows[0].word == "beach" and rows[0].weight == 1.0
    assert {r.weight for r in rows[1:]} == {0.5}
    assert len(rows) == 10


def test_emoji(chat):
    rows = rankings.emoji_counts(chat).orderBy("rank").collect()
    assert [(r.emoji, r.n) for r in rows] == [("😍", 1), ("👍", 1), ("\U0001F3FD", 1)]


def test_trailing_window(chat):
    seqs = lambda d: sorted(r.msg_seq for r in filters.trailing_window(chat, d).collect())
    assert seqs(30) == [6, 7]
    assert seqs(31) == [2, 3, 4, 5, 6, 7]


def test_sentiment_trends(scored):
    r = S.sentiment_trends(scored, days=31).collect()[0]
    assert round(r.mean_score, 6) == 0.361111
    assert (str(r.best_day), str(r.worst_day)) == ("2024-03-02", "2024-03-01")
    assert r.n_days == 3 and r.n_messages == 6
    daily = {str(x.only_date): round(x.mean_score, 6)
             for x in S.sentiment_over_time(scored, 31, per_author=False).collect()}
    assert daily == {"2024-03-01": 0.25, "2024-03-02": 0.583333, "2024-04-01": 0.25}


def test_sentiment_summary(scored):
    r = S.sentiment_summary(scored).collect()[0]
    assert (r.n_positive, r.n_negative, r.n_neutral) == (2, 2, 4)
    assert round(r.mean_score, 6) == 0.458333 and r.verdict == "Neutral"


def test_distribution_has_three_labels(scored):
    rows = {r.sentiment_label: (r.n_messages, r.percent)
            for r in S.sentiment_distribution(scored).collect()}
    assert rows == {"positive": (2, 25.0), "negative": (2, 25.0), "neutral": (4, 50.0)}
