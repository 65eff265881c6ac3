"""The kept analysis of exports: agreement with single analyses, reuse of unchanged chats, replacement of changed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators import enrich
from parley.operators import sentiment as S
from parley.plans import analysis, ingest
from parley.sources import sinks, tables
from tests.compare import bag
from tests.conftest import export_rows


@pytest.fixture(scope="module")
def words(spark, sf001):
    return enrich.build_stopwords(tables.stop_words(spark, sf001)), tables.lexicon(spark, sf001)


def table_rows(spark, out):
    names = ["messages", "messages_csv", "overview", *analysis.TABLES]
    return {name: bag(analysis.read_analysis(spark, out, name).collect()) for name in names}


def test_tables_equal_single_analyses(spark, sf001, scratch, words):
    stopwords, lexicon = words
    exports = tables.exports(spark, sf001)
    overview = analysis.analyze_exports(exports, stopwords, lexicon, scratch)
    parsed = ingest.parse_latest_exports(exports).select("chat_id", "msg_seq", "ts", "author", "message").persist()
    scored = S.score_messages(parsed, S.Lexicon(lexicon))
    for name in ("daily_timeline", "top_words", "sentiment_trends", "reports"):
        want = analysis.TABLES[name](scored, stopwords)
        assert bag(analysis.read_analysis(spark, scratch, name).select(*want.columns).collect()) == bag(want.collect()), name
    csv = analysis.read_analysis(spark, scratch, "messages_csv")
    assert bag(csv.select("chat_id", "msg_seq", "author", "message").collect()) == bag(parsed.select("chat_id", "msg_seq", "author", "message").collect())
    rows = {r.chat_id: r for r in overview.collect()}
    assert len(rows) == parsed.select("chat_id").distinct().count()
    for r in parsed.groupBy("chat_id").count().collect():
        assert rows[r.chat_id].n_messages == r["count"]


def test_unchanged_chats_are_left_alone(spark, scratch, words, monkeypatch):
    # A few tables stand for all here.
    few = ("top_participants", "top_words", "emoji_counts", "daily_timeline")
    monkeypatch.setattr(analysis, "TABLES", {name: analysis.TABLES[name] for name in few})
    # Made-up chats; the second one has no messages at all.
    first = "1/2/24, 10:00 - Ann: good morning everyone\n1/2/24, 10:05 - Bob: thanks thanks 👍\n"
    exports = export_rows(spark, [first, "just some notes", "3/2/24, 9:00 - Eve: bad day\n"])
    found = analysis.analyze_exports(exports, *words, scratch)
    assert {r.chat_id: (r.n_messages, r.top_participant, r.top_emoji, r.n_participants) for r in found.collect()} == {
        "chat_1": (2, "Ann", "👍", 2), "chat_3": (1, "Eve", None, 1)}
    before = table_rows(spark, scratch)

    # The same text under a new name: nothing is parsed again.
    def unexpected(*_):
        raise AssertionError("parsed again")

    again = exports.unionByName(exports.where("export_id = 1").withColumns({"export_id": F.lit(9).cast("long"), "received_at": F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")}))
    with monkeypatch.context() as patched:
        patched.setattr(analysis.parse, "parse_exports", unexpected)
        analysis.analyze_exports(again, *words, scratch).collect()
    assert table_rows(spark, scratch) == before
    assert len(sinks.committed_attempts(spark, f"{scratch}/overview")) == 1

    # A longer export replaces its own chat's rows only.
    longer = export_rows(spark, [first + "1/2/24, 11:00 - Bob: see you\n"], start_id=1).withColumn("received_at", F.lit(dt.datetime(2024, 8, 1)).cast("timestamp_ntz"))
    found = analysis.analyze_exports(again.unionByName(longer.withColumn("export_id", F.lit(20).cast("long"))), *words, scratch)
    assert {r.chat_id: (r.n_messages, r.top_participant) for r in found.collect()} == {"chat_1": (3, "Bob"), "chat_3": (1, "Eve")}
    after = table_rows(spark, scratch)
    for name, rows in after.items():
        others = lambda counted: {row: n for row, n in counted.items() if "chat_1" not in row}
        assert others(rows) == others(before[name])
    assert sum(after["messages_csv"].values()) == 4

    # One run after compaction, and the same rows.
    analysis.compact_analysis(spark, scratch)
    assert table_rows(spark, scratch) == after
    assert analysis.read_ledger(spark, scratch).select("run").distinct().count() == 1


def test_no_exports(spark, scratch, words, monkeypatch):
    few = ("top_participants", "top_words", "emoji_counts")
    monkeypatch.setattr(analysis, "TABLES", {name: analysis.TABLES[name] for name in few})
    assert analysis.analyze_exports(export_rows(spark, ["x"]).limit(0), *words, scratch).count() == 0
