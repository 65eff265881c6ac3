"""Text cleaning, tokens, links, emoji and scorer edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parley.operators import enrich, rankings
from parley.operators import sentiment as S
from tests.conftest import message_rows

T = dt.datetime(2024, 3, 1, 9, 0)


def msgs(spark, *texts):
    """Made-up messages of one chat, one per text, for the test."""
    return message_rows(spark, [("c", i, T, "A", t) for i, t in enumerate(texts)])


def test_tokens(spark):
    toks = [r.word for r in enrich.tokenize(msgs(spark, "Don't CAFÉ a_b 42")).orderBy("pos").collect()]
    assert toks == ["don", "t", "café", "a_b", "42"]


def test_clean_text_removes_urls(spark):
    assert enrich.normalize_text(msgs(spark, "see https://a.io/p#top")).collect()[0].clean_text == "see top"


def test_clean_text_spaces_and_null(spark):
    rows = enrich.normalize_text(msgs(spark, "  a b  c  ", None)).orderBy("msg_seq").collect()
    assert [r.clean_text for r in rows] == ["a b c", ""]


def test_media_kinds(spark):
    rows = enrich.flag_media(msgs(spark, "image omitted video omitted", "image omitted image omitted",
                                  "This message was deleted", "sticker omitted", None)) \
        .orderBy("msg_seq").collect()
    assert [r.media_kinds for r in rows] == [2, 1, 0, 0, 0]


def test_links(spark):
    # A bare host counts when only punctuation follows it, as "foo.io." at the end of a sentence.
    texts = ["go to HTTPS://Example.com/x?y=1, then www.test.example!",
             "(see:https://a.io/p)", "site.test and example.org/path and foo.io.",
             "mail me at a@b.com", "nope.exe"]
    rows = enrich.extract_links(msgs(spark, *texts)).orderBy("msg_seq", "pos").collect()
    assert [(r.msg_seq, r.link) for r in rows] == [
        (0, "HTTPS://Example.com/x?y=1"), (0, "www.test.example"),
        (1, "https://a.io/p"), (2, "example.org/path"), (2, "foo.io")]


def test_emoji_code_points(spark):
    family = "\U0001F468‍\U0001F469‍\U0001F467"
    rows = enrich.extract_emojis(msgs(spark, "hi 👍🏽 " + family + " ❤️ 🇮🇳 #1")).orderBy("pos").collect()
    assert [r.emoji for r in rows] == ["👍", "\U0001F3FD", "\U0001F468", "\U0001F469", "\U0001F467", "❤"]


def test_word_cloud_needs_five_tokens(spark):
    stop = spark.createDataFrame([("zzz",)], "word string")
    few = msgs(spark, "alpha beta gamma delta")
    assert rankings.word_cloud_weights(few, stop).count() == 0


def test_plural_folding(spark):
    stop = spark.createDataFrame([("zzz",)], "word string")
    df = msgs(spark, "cats cat cat dogs glass glasses class 1234 1234")
    rows = {r.word: (r.frequency, r.rank) for r in rankings.word_cloud_weights(df, stop).collect()}
    assert rows["cat"] == (3, 1)
    assert "cats" not in rows and "dogs" in rows and "glasses" in rows and "1234" not in rows


@pytest.fixture(scope="module")
def lex(spark):
    rows = [("good", 0.5), ("great", 0.9), ("bad", -0.8), ("not good", -0.6), ("Great", 0.7),
            ("meh", -0.2), ("👍", 0.6)]
    return S.Lexicon(spark.createDataFrame(rows, "word string, polarity double"))


def test_lexicon_rule(spark, lex):
    df = msgs(spark, "good!", "👍", "good good great bad bad", "good great bad bad bad", "ok fine")
    rows = S.lexicon_sentiment(df, lex).orderBy("msg_seq").collect()
    assert [(r.sentiment_label, r.sentiment_score) for r in rows] == [("neutral", 0.5)] * 5
    assert [(r.n_pos, r.n_neg) for r in rows] == [(0, 0), (0, 0), (3, 2), (2, 3), (0, 0)]


def test_polarity_rule(spark, lex):
    df = msgs(spark, "good stuff", "not good", "great, GREAT!", "bad")
    rows = S.polarity_sentiment(df, lex).orderBy("msg_seq").collect()
    assert math.isclose(rows[0].polarity, 0.5) and rows[0].sentiment_label == "positive"
    assert math.isclose(rows[1].polarity, -0.25) and rows[1].sentiment_label == "negative"
    assert math.isclose(rows[1].sentiment_score, 0.375)
    assert math.isclose(rows[2].polarity, 0.8) and math.isclose(rows[2].sentiment_score, 0.9)
    assert math.isclose(rows[3].sentiment_score, 0.1)


def test_threshold_and_polarity_cases(spark):
    df = spark.createDataFrame([("positive", 0.575), ("negative", 0.25), ("positive", 0.6)],
                               "sentiment_label string, sentiment_score double")
    rows = S.apply_positive_threshold(df).collect()
    assert [r.sentiment_label for r in rows] == ["neutral", "negative", "positive"]


def test_pick_label_names(spark):
    def out(label):
        return ("c", 1, "m", [{"label": label, "score": 0.9}, {"label": "x", "score": 0.1}], None,
                dt.datetime(2025, 1, 1))
    df = spark.createDataFrame(
        [out("LABEL_2"), out("NEG"), out("LABEL_1"), out("5 stars"), out(" Pos "),
         ("c", 2, "m", [{"label": "a", "score": None}], None, dt.datetime(2025, 1, 1)),
         ("c", 3, "m", [{"label": "a", "score": 0.4}, {"label": "b", "score": 0.4}], None,
          dt.datetime(2025, 1, 1))],
        "chat_id string, msg_seq long, model string, scores array<struct<label:string,score:double>>, "
        "logits array<double>, scored_at timestamp_ntz")
    rows = S.pick_label(df).orderBy("msg_seq").collect()
    assert [r.sentiment_label for r in rows] == [
        "positive", "negative", "neutral", "neutral", "positive", "neutral"]
    assert rows[-1].raw_label == "a"


def test_binary_rule(spark):
    p = 0.8
    logit = math.log(p / (1 - p))
    df = spark.createDataFrame([("c", 1, "m", None, [0.0, logit], dt.datetime(2025, 1, 1)),
                                ("c", 2, "m", None, [0.0, None], dt.datetime(2025, 1, 1))],
                               "chat_id string, msg_seq long, model string, "
                               "scores array<struct<label:string,score:double>>, logits array<double>, "
                               "scored_at timestamp_ntz")
    rows = S.binary_sentiment(df).collect()
    assert len(rows) == 1 and rows[0].sentiment_label == "negative"
    assert math.isclose(rows[0].sentiment_score, 0.8)


def test_score_messages_keeps_rows_and_passes_scored_tables(spark, lex):
    df = msgs(spark, "good", None, "", "great day")
    scored = S.score_messages(df, lex)
    assert scored.count() == 4
    assert S.score_messages(scored, lex) is scored


def test_prepare_sentiment_text(spark):
    r = S.prepare_sentiment_text(msgs(spark, "Hey @Asha #fun see http://X.io/a?b <Media omitted> @ !"))
    row = r.collect()[0]
    assert row.sentiment_text == "Hey see @ !" and row.scored


def test_scoring_with_large_lexicon_matches_inline(spark, lex):
    df = msgs(spark, "good stuff", "not good at all", "bad bad great", "meh", "ok")
    big = S.Lexicon(lex.table, literal_max=0)
    assert not big.inline
    a = S.lexicon_sentiment(df, lex).select("msg_seq", "n_pos", "n_neg", "sentiment_score")
    b = S.lexicon_sentiment(df, big).select("msg_seq", "n_pos", "n_neg", "sentiment_score")
    assert sorted(a.collect()) == sorted(b.collect())
    pa = S.polarity_sentiment(df, lex).select("msg_seq", F.round("polarity", 9).alias("p"))
    pb = S.polarity_sentiment(df, big).select("msg_seq", F.round("polarity", 9).alias("p"))
    assert sorted(pa.collect()) == sorted(pb.collect())


def test_exact_media_flags(spark):
    rows = enrich.flag_media(msgs(spark, "<Media omitted>", "see image omitted here"), exact=True) \
        .orderBy("msg_seq").collect()
    assert [r.media_kinds for r in rows] == [1, 0]


def test_label_map_override(spark):
    df = spark.createDataFrame(
        [("c", 1, "stars", [{"label": "5 stars", "score": 0.7}, {"label": "1 star", "score": 0.3}])],
        "chat_id string, msg_seq long, model string, scores array<struct<label:string,score:double>>")
    row = S.pick_label(df, positive=("4 stars", "5 stars"), negative=("1 star", "2 stars")).collect()[0]
    assert row.sentiment_label == "positive"
