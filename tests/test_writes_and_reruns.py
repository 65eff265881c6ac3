"""Sinks round-trip, and writing jobs give the same result when rerun."""

import datetime as dt

from pyspark.sql import functions as F

from parley.operators import inference
from parley.operators import sentiment as S
from parley.plans import ingest, jobs, scoring
from parley.sources import sinks, tables
from parley.streaming import jobs as stream
from parley.streaming.common import run_available
from tests.compare import diff
from tests.conftest import export_rows, message_rows

T = dt.datetime(2024, 3, 1, 9, 0)


def test_csv_round_trip_of_odd_values(spark, scratch):
    # Made-up messages with the values a CSV writer tends to mangle.
    rows = [("c", 1, T, "A", "  padded  "), ("c", 2, T, " B\t", 'say "hi"\nnext line'),
            ("c", 3, T, "C", ""), ("c", 4, T, None, None), ("c", 5, T, "D", "comma, and \r cr"),
            ("c", 6, T, "É", "नमस्ते 👍🏽")]
    df = message_rows(spark, rows)
    sinks.write_csv(df, f"{scratch}/csv")
    back = sinks.read_csv(spark, f"{scratch}/csv", df.schema)
    assert diff(back.collect(), df.collect()) == ""


def test_export_csv_job_round_trips(spark, sf001, scratch):
    back = jobs.export_messages_csv(spark, sf001, out=scratch)
    scored = jobs.score_messages(spark, sf001).where("ts is not null")
    assert back.count() == scored.count()
    key = ["chat_id", "msg_seq", "author", "message", "sentiment_label"]
    assert diff(back.select(*key).collect(), scored.select(*key).collect()) == ""


def test_commit_replaces_attempt_of_same_key(spark, scratch):
    a = spark.range(3).withColumn("v", F.lit(1))
    b = spark.range(2).withColumn("v", F.lit(2))
    sinks.commit_attempt(a, scratch, key="k")
    sinks.commit_attempt(b, scratch, key="k")
    sinks.commit_attempt(a, scratch, key="other")
    got = sinks.read_committed(spark, scratch)
    assert sorted((r.id, r.v) for r in got.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1)]


def test_ingest_twice_gives_same_table(spark, sf001, scratch):
    first = jobs.ingest_exports(spark, sf001, out=f"{scratch}/a")
    again = ingest.ingest_exports(tables.exports(spark, sf001), f"{scratch}/a/messages",
                                  f"{scratch}/a/manifest", f"{scratch}/a/quarantine")
    assert diff(first.collect(), again.collect()) == ""
    assert first.groupBy("chat_id", "msg_seq").count().where("count > 1").count() == 0


def test_incremental_ingest_second_run_is_empty(spark, sf001, scratch):
    ex, man = tables.exports(spark, sf001), tables.manifest(spark, sf001)
    out, mroot = f"{scratch}/out", f"{scratch}/manifest"
    first = ingest.incremental_ingest(ex, man, out, mroot, "run-1")
    n = first.count()
    assert n > 0
    # A restart of the same run replaces its own attempt: same output, no new manifest rows.
    restarted = ingest.incremental_ingest(ex, man, out, mroot, "run-1")
    assert diff(restarted.collect(), first.collect()) == ""
    second = ingest.incremental_ingest(ex, man, out, mroot, "run-2")
    assert second.count() == 0
    full = jobs.ingest_exports(spark, sf001, out=f"{scratch}/full")
    new_chats = [r.chat_id for r in first.select("chat_id").distinct().collect()]
    assert diff(first.collect(), full.where(F.col("chat_id").isin(new_chats)).collect()) == ""


def test_merge_is_idempotent(spark, sf001):
    ex = tables.exports(spark, sf001)
    parsed = ingest.parse_latest_exports(ex)
    once = ingest.merge_chat_messages(tables.messages(spark, sf001), parsed, ex)
    twice = ingest.merge_chat_messages(once.drop("from_export"), parsed, ex)
    assert diff(once.collect(), twice.collect()) == ""


def test_incremental_scoring_reuses_on_second_run(spark, sf001):
    msgs, store = tables.messages(spark, sf001), tables.score_store(spark, sf001)
    lex = S.Lexicon(tables.lexicon(spark, sf001))
    rows, additions = scoring.incremental_scoring(msgs, store, lex, scored_at=dt.datetime(2026, 1, 1))
    assert rows.count() == msgs.count()
    assert additions.count() == rows.where("not reused").select("text_hash").distinct().count()
    again, more = scoring.incremental_scoring(msgs, store.unionByName(additions), lex)
    assert again.where("not reused").count() == 0 and more.count() == 0
    fresh = S.score_messages(msgs, lex)
    a = rows.where("not reused").select("chat_id", "msg_seq", "message", "sentiment_label", "sentiment_score")
    b = fresh.join(rows.where("not reused").select("chat_id", "msg_seq"), ["chat_id", "msg_seq"], "left_semi")
    assert diff(a.collect(), b.select(*a.columns).collect()) == ""


def test_classifier_batches_and_failures(spark):
    df = message_rows(spark, [("c", i, T, "A", f"message number {i} good") for i in range(20)] +
                      [("c", 99, T, "A", "no")])

    def loader():
        def predict(texts):
            if any("13" in t for t in texts):
                raise RuntimeError("this batch fails")
            return [[{"label": "positive", "score": 0.9}, {"label": "negative", "score": 0.1}]
                    for _ in texts]
        return predict

    out = inference.model_sentiment(df, loader, "stub", batch_size=4).orderBy("msg_seq").collect()
    failed = [r.msg_seq for r in out if r.class_scores is None]
    assert failed == [12, 13, 14, 15, 99]
    lex = S.Lexicon(spark.createDataFrame([("good", 1.0)], "word string, polarity double"))
    scored = inference.score_sentiment(df, [("stub", loader)], lex, batch_size=4)
    by_seq = {r.msg_seq: (r.scorer, r.sentiment_label) for r in scored.collect()}
    assert by_seq[0] == ("stub", "positive")
    assert by_seq[13] == ("polarity", "positive")
    assert by_seq[99] == ("short", "neutral")
    assert scored.count() == 21


def test_streaming_scoring_restart_is_exactly_once(spark, sf001, scratch):
    msgs = tables.messages(spark, sf001)
    lex = S.Lexicon(tables.lexicon(spark, sf001))
    land, sink, ckpt = f"{scratch}/land", f"{scratch}/sink", f"{scratch}/ckpt"
    halves = msgs.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{land}/a")
    run_available(stream.start_scoring(spark, f"{land}/*/*.parquet", sink, ckpt, lex, 1))
    halves[1].write.parquet(f"{land}/b")
    run_available(stream.start_scoring(spark, f"{land}/*/*.parquet", sink, ckpt, lex, 1))
    got = stream.read_scored(spark, sink).select("chat_id", "msg_seq", "message", "sentiment_label")
    want = S.score_messages(msgs, lex).select(*got.columns)
    assert diff(got.collect(), want.collect()) == ""


def test_streaming_counts_and_dedupe_match_batch(spark, sf001, scratch):
    msgs = tables.messages(spark, sf001)
    ordered = msgs.withColumn("_b", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at")))
    for i in (1, 2, 3):
        ordered.where(F.col("_b") == i).drop("_b").write.parquet(f"{scratch}/land/{i}")
    glob = f"{scratch}/land/*/*.parquet"
    run_available(stream.start_activity_counts(spark, glob, f"{scratch}/c", f"{scratch}/ck1", 1))
    run_available(stream.start_dedupe(spark, glob, f"{scratch}/d", f"{scratch}/ck2", 1))
    counts = stream.read_activity_counts(spark, f"{scratch}/c")
    batch = msgs.where("ts is not null").groupBy(
        "chat_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("h")).count()
    assert diff(counts.collect(), batch.collect()) == ""
    assert diff(stream.read_deduped(spark, f"{scratch}/d").collect(),
                jobs.dedupe_messages(spark, sf001).collect()) == ""


def test_streaming_ingest_replaces_chats(spark, scratch):
    # Made-up exports: chat_1 is re-exported with fewer messages, then emptied.
    first = export_rows(spark, ["5/3/2024, 21:07 - A: x\n5/3/2024, 21:08 - B: y"], start_id=1)
    second = export_rows(spark, ["5/3/2024, 21:07 - A: only"], start_id=2).withColumn(
        "chat_id", F.lit("chat_1")).withColumn("received_at", F.lit(dt.datetime(2024, 6, 1)))
    other = export_rows(spark, ["6/3/2024, 10:00 - C: z"], start_id=3)
    first.write.parquet(f"{scratch}/land/1")
    other.write.parquet(f"{scratch}/land/2")
    glob, sink, ckpt = f"{scratch}/land/*/*.parquet", f"{scratch}/sink", f"{scratch}/ckpt"
    run_available(stream.start_export_ingest(spark, glob, sink, ckpt, 1))
    assert stream.read_ingested(spark, sink).count() == 3
    second.write.parquet(f"{scratch}/land/3")
    run_available(stream.start_export_ingest(spark, glob, sink, ckpt, 1))
    rows = sorted((r.chat_id, r.message) for r in stream.read_ingested(spark, sink).collect())
    assert rows == [("chat_1", "only"), ("chat_3", "z")]
    blank = export_rows(spark, ["   "], start_id=4).withColumn("chat_id", F.lit("chat_1")).withColumn(
        "received_at", F.lit(dt.datetime(2024, 7, 1)))
    blank.write.parquet(f"{scratch}/land/4")
    run_available(stream.start_export_ingest(spark, glob, sink, ckpt, 1))
    assert [r.chat_id for r in stream.read_ingested(spark, sink).collect()] == ["chat_3"]


def test_streaming_ingest_compaction_keeps_the_table(spark, scratch):
    # Made-up exports: two chats, then a later export replacing chat_1.
    a = export_rows(spark, ["5/3/2024, 21:07 - A: x\n5/3/2024, 21:08 - B: y"], start_id=1)
    b = export_rows(spark, ["6/3/2024, 10:00 - C: z"], start_id=2)
    c = export_rows(spark, ["7/3/2024, 11:00 - A: newer"], start_id=3).withColumn(
        "chat_id", F.lit("chat_1")).withColumn("received_at", F.lit(dt.datetime(2024, 8, 1)))
    glob, sink, ckpt = f"{scratch}/land/*/*.parquet", f"{scratch}/sink", f"{scratch}/ckpt"
    a.write.parquet(f"{scratch}/land/1")
    b.write.parquet(f"{scratch}/land/2")
    run_available(stream.start_export_ingest(spark, glob, sink, ckpt, 1))
    before = sorted((r.chat_id, r.message) for r in stream.read_ingested(spark, sink).collect())
    assert stream.compact_ingested(spark, sink) is not None
    assert sorted((r.chat_id, r.message) for r in stream.read_ingested(spark, sink).collect()) == before
    c.write.parquet(f"{scratch}/land/3")
    run_available(stream.start_export_ingest(spark, glob, sink, ckpt, 1))
    after = sorted((r.chat_id, r.message) for r in stream.read_ingested(spark, sink).collect())
    assert after == [("chat_1", "newer"), ("chat_2", "z")]
