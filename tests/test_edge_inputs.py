"""Malformed, blank and repeated inputs that must never stop or distort a job."""

import datetime as dt

from pyspark.sql import functions as F

from parley.operators import inference
from parley.operators import sentiment as S
from parley.operators.parse import assemble_lines
from parley.plans import ingest, jobs
from parley.sources.exports import decode_exports
from tests.conftest import export_rows, message_rows


def test_malformed_utf16_gets_replacement_characters(spark):
    # Deliberately damaged files: halves of surrogate pairs, and a byte too many.
    texts = ["12/03/24, 10:30 - A: hi 🙂", "", "x"]
    for order, mark in (("utf-16-le", b"\xff\xfe"), ("utf-16-be", b"\xfe\xff")):
        high, low = "🙂".encode(order)[:2], "🙂".encode(order)[2:]
        a = "a".encode(order)
        files = [mark + t.encode(order) for t in texts]
        files += [mark + a + high + a, mark + low + a, mark + high + low + low + a, mark + a + high, mark + a + b"\x41"]
        got = [r.text for r in decode_exports(export_rows(spark, files)).orderBy("export_id").collect()]
        assert got == [*texts, "a�a", "�a", "🙂�a", "a�", "a�"]


def test_text_between_date_and_time_is_no_stamp(spark):
    text = "12.03.24 meeting at 10:30 with Bob: hi\n12.03.24  10:31 Eve: yes"
    found = assemble_lines(decode_exports(export_rows(spark, [text])), only_fallback=False).collect()
    assert [r.ts for r in found] == [dt.datetime(2024, 3, 12, 10, 31)]


def test_blank_exports_ingest_to_an_empty_table(spark, scratch):
    table = ingest.ingest_exports(export_rows(spark, ["", "  \n"]), f"{scratch}/t", f"{scratch}/m", f"{scratch}/q")
    assert table.columns == list(ingest.PARSED_COLUMNS) and table.count() == 0


def test_incremental_jobs_remember_earlier_runs(spark, sf001, scratch):
    assert jobs.incremental_ingest(spark, sf001, f"{scratch}/i").count() > 0
    assert jobs.incremental_scoring(spark, sf001, f"{scratch}/s").where("NOT reused").count() > 0
    for _ in range(2):
        assert jobs.incremental_ingest(spark, sf001, f"{scratch}/i").count() == 0
        assert jobs.incremental_scoring(spark, sf001, f"{scratch}/s").where("NOT reused AND message IS NOT NULL").count() == 0


def test_classifier_reads_whole_texts_and_can_be_neutral(spark):
    # Made-up messages; the only sentiment word stands far behind.
    texts = ["see you at the station", "word " * 200 + "great", "word " * 200 + "awful"]
    lexicon = spark.createDataFrame([("great", 0.9), ("awful", -0.9)] + [(f"w{i}", 0.1) for i in range(20_001)], "word string, polarity double")
    lex = S.Lexicon(lexicon)
    messages = message_rows(spark, [("c", i, dt.datetime(2024, 1, 1), "A", t) for i, t in enumerate(texts)])
    loader = inference.lexicon_classifier_loader(lex.word_weights())
    found = inference.score_sentiment(messages, [("softmax", loader)], None).orderBy("msg_seq").collect()
    assert [r.sentiment_label for r in found] == ["neutral", "positive", "negative"]


def test_messages_scored_by_lexicon_weights_are_mostly_neutral(spark, sf001):
    lex = S.Lexicon(spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet"))
    messages = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    scored = inference.score_sentiment(messages, [("softmax", inference.lexicon_classifier_loader(lex.word_weights()))], lex)
    counts = {r.sentiment_label: r.n for r in scored.groupBy("sentiment_label").agg(F.count("*").alias("n")).collect()}
    assert counts["neutral"] > counts["negative"] > 0 and counts["positive"] > 0


def test_live_scoring_uses_the_learned_classifier(spark, sf001):
    scorers = {r.scorer: r["count"] for r in jobs.score_sentiment(spark, sf001).groupBy("scorer").count().collect()}
    assert set(scorers) == {"learned-words", "short"} and scorers["learned-words"] > scorers["short"]
