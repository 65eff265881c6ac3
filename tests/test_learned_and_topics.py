"""Learned sentiment and topics on planted words, and live scoring with the learned classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parley.operators import learned
from parley.operators import sentiment as S


@pytest.fixture(scope="module")
def taught(spark):
    """Made-up texts: "splendid" is always positive and "dreary" always negative; other words say nothing."""
    rng = np.random.default_rng(1)
    filler = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(4000):
        sign = rng.choice(["splendid", "dreary", ""], p=[0.05, 0.05, 0.9])
        label = {"splendid": "positive", "dreary": "negative"}.get(sign) or rng.choice(["neutral", "positive", "negative"], p=[0.6, 0.2, 0.2])
        rows.append((i, f"{sign} {' '.join(rng.choice(filler, 5))} {i}.".strip(), str(label), "tw-sent-3", "x"))
    rows.append((9999, "splendid splendid", "negative", "polarity", "x"))
    scored = spark.createDataFrame(rows, "msg_seq long, message string, sentiment_label string, scorer string, text_hash string")
    labelled = learned.labelled_rows(scored).persist()
    return labelled, learned.train_sentiment_model(labelled)


def test_model_beats_word_lists_on_held_out_texts(spark, taught):
    labelled, model = taught
    assert labelled.count() == 4000 and 0.1 < labelled.where("held_out").count() / 4000 < 1 / 3
    lexicon = S.Lexicon(spark.createDataFrame([("word1", 0.5), ("word2", -0.5)], "word string, polarity double"))
    report = learned.evaluate(labelled, model, lexicon).first()
    common = labelled.where("held_out AND sentiment_label = 'neutral'").count() / report.n_rows
    assert report.model_share > common + 0.03 and report.model_share > report.word_list_share + 0.1
    found = learned.label_messages(labelled.drop("sentiment_text", "scored", "held_out"), model, labelled)
    assert found.count() == 4000
    for word, label in (("splendid", "positive"), ("dreary", "negative")):
        rows = found.where(F.col("held_out") & F.col("message").contains(word))
        assert rows.where(F.col("sentiment_label") == label).count() >= 0.9 * rows.count() > 10


def test_live_classifier_agrees_with_the_model(spark, taught):
    labelled, model = taught
    weights = learned.word_weights(model, labelled)
    assert {"splendid", "dreary"} <= set(weights) and len(weights) < 40
    texts = ["A SPLENDID day!", "dreary, dreary", "nothing", "ok", "", None]
    rows = learned.apply_model(spark.createDataFrame(list(enumerate(texts)), "msg_seq long, message string"), model).orderBy("msg_seq").collect()
    assert [r.sentiment_label for r in rows] == ["positive", "negative", "neutral", "neutral", "neutral", "neutral"]
    assert [r.sentiment_score for r in rows[3:]] == [0.5] * 3
    for r, scores in zip(rows, learned.learned_classifier_loader(weights)()(texts[:3])):
        best = max(scores, key=lambda s: s["score"])
        assert (best["label"], best["score"]) == (r.sentiment_label, pytest.approx(r.sentiment_score))


def test_nothing_to_learn_from(spark, taught):
    labelled, _ = taught
    assert learned.train_sentiment_model(labelled.limit(0)) is None
    row = learned.apply_model(spark.createDataFrame([(1, "splendid day")], "msg_seq long, message string"), None).first()
    assert (row.sentiment_label, row.sentiment_score) == ("neutral", 0.5)
