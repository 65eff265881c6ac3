"""Work that must not grow faster than the tables."""

import datetime as dt

from pyspark.sql import functions as F

from parley.operators import activity, rankings
from parley.plans import influence
from parley.sources import sinks
from tests.conftest import message_rows


def test_many_reports_are_written_by_many_tasks(spark, scratch):
    reports = spark.range(60).select(F.concat(F.lit("chat "), "id").alias("chat_id"), F.lit("two\nlines").alias("report"))
    sinks.write_scope_texts(reports, scratch, ["chat_id"])
    found = sinks.read_scope_texts(spark, scratch, ["chat_id"])
    assert sorted(found.select("chat_id", "report").collect()) == sorted(reports.collect())
    files = found.inputFiles()
    assert len(files) == 60 and len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 2


def test_pairs_are_ordered_by_more_tasks_in_larger_tables(spark, monkeypatch):
    # Made-up messages.
    rows = [("a", i, dt.datetime(2024, 1, 1), "Ann", "green tea" if i % 2 else f"word{i} other{i}") for i in range(60)]
    stop = spark.createDataFrame([("the",)], "word string")
    monkeypatch.setattr(rankings, "ORDERED_MESSAGES", 1)
    found = rankings.word_cloud_collocations(message_rows(spark, rows), stop, block=8)
    assert "_block" in (plan := found._jdf.queryExecution().toString()) and ", 60)" in plan
    assert [(r.bigram, r.frequency) for r in found.collect()] == [("green tea", 30)]


def test_settled_chats_take_no_further_steps(spark, scratch, monkeypatch):
    # In one made-up chat two people answer each other; in the other everyone answers Ann.
    replies = spark.createDataFrame([("even", "Ann", "Bob", 100.0), ("even", "Bob", "Ann", 100.0), ("star", "Ann", "Bob", 100.0),
                                     *(("star", name, "Ann", 100.0) for name in ("Bob", "Cid", "Dee"))],
                                    "chat_id string, author string, answered_author string, percent double")
    monkeypatch.setattr(influence, "run_folder", lambda *_: scratch)
    found = {(r.chat_id, r.author): r.influence for r in influence.influential_participants(replies).collect()}
    assert {r.chat_id for r in spark.read.parquet(f"{scratch}/links-1").collect()} == {"star"}
    assert len(found) == 6 and found["even", "Ann"] == found["even", "Bob"] == 0.5
    assert abs(found["star", "Cid"] - 0.15 / 4) < 1e-4 and found["star", "Ann"] > found["star", "Bob"] > 0.3


def test_stored_clean_texts_are_used(spark):
    rows = message_rows(spark, [("a", 1, dt.datetime(2024, 1, 1), "Ann", "Hello")]).withColumn("clean_text", F.lit("already clean words"))
    assert activity.chat_stats(rows).first().n_words == 3
    assert rankings.top_words(rows, spark.createDataFrame([("clean",)], "word string")).count() == 2
