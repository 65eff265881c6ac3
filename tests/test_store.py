"""The bucketed message store: chats are replaced, other buckets and older versions stay."""

import datetime as dt

from pyspark.sql import functions as F

from parley.plans import ingest, jobs
from parley.sources import store, tables
from tests.compare import diff
from tests.conftest import export_rows, message_rows

ROWS = "chat_id string, n long"


def files(df):
    return set(df.select(F.input_file_name().alias("f")).distinct().toPandas().f)


def test_replacing_one_chat_rewrites_one_bucket(spark, scratch):
    base = spark.range(400).select(F.concat(F.lit("chat"), F.col("id") % 40).alias("chat_id"), F.col("id").alias("n"))
    none = spark.createDataFrame([], ROWS)
    assert store.replace_chats(none, scratch, base=base, n_buckets=8) == 1
    before = store.read_store(spark, scratch)
    assert diff(before.collect(), base.collect()) == ""
    assert store.replace_chats(spark.createDataFrame([("chat7", -1), ("chat7", -1)], ROWS), scratch) == 2
    after = store.read_store(spark, scratch)
    want = [tuple(r) for r in base.collect() if r.chat_id != "chat7"] + [("chat7", -1)] * 2
    assert diff(after.collect(), want) == ""
    changed = {r.version: r.changed_buckets for r in store.store_versions(spark, scratch).collect()}
    assert changed == {1: 8, 2: 1}
    same_bucket = before.where(F.pmod(F.xxhash64("chat_id"), F.lit(8)) == F.pmod(F.xxhash64(F.lit("chat7")), F.lit(8)))
    assert files(before) - files(after) == files(same_bucket)
    assert diff(store.read_store(spark, scratch, version=1).collect(), base.collect()) == ""
    assert store.read_store(spark, scratch, version=0) is None


def test_odd_rows_and_empty_tables(spark, scratch):
    none = spark.createDataFrame([], ROWS)
    assert store.read_store(spark, scratch) is None and store.store_versions(spark, scratch) is None
    assert store.replace_chats(none, scratch) is None
    assert store.replace_chats(none, scratch, base=none) is None
    first = spark.createDataFrame([(None, 1), (None, 1), ("", 2), ("a", None)], ROWS)
    store.replace_chats(first, scratch)
    assert store.replace_chats(none, scratch) is None
    store.replace_chats(spark.createDataFrame([(None, 3)], ROWS), scratch)
    assert diff(store.read_store(spark, scratch).collect(), [(None, 3), ("", 2), ("a", None)]) == ""


def test_merge_job_equals_plain_merge_and_repeats_no_work(spark, sf001, scratch):
    ex = tables.exports(spark, sf001)
    want = ingest.merge_chat_messages(tables.messages(spark, sf001), ingest.parse_latest_exports(ex), ex)
    got = jobs.merge_chat_messages(spark, sf001, out=scratch)
    assert got.columns == want.columns
    assert diff(got.collect(), want.collect()) == ""
    again = jobs.merge_chat_messages(spark, sf001, out=scratch)
    assert files(again) == files(got)
    assert store.store_versions(spark, f"{scratch}/store").count() == 1


def test_newer_export_replaces_its_chat_only(spark, scratch):
    # Made-up chats: chat_1 is exported twice, the second time with fewer messages.
    ts = dt.datetime(2024, 3, 1, 9, 0)
    start = message_rows(spark, [("chat_1", 0, ts, "A", "old"), ("kept", 0, ts, "B", "stays"), ("kept", 0, ts, "B", "stays")])
    first = export_rows(spark, ["5/3/2024, 21:07 - A: x\n5/3/2024, 21:08 - B: y"], start_id=1)
    second = export_rows(spark, ["5/3/2024, 21:07 - A: only"], start_id=2).withColumns(
        {"chat_id": F.lit("chat_1"), "received_at": F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz")})
    rows = ingest.update_message_store(start, first, scratch)
    kept = [("kept", "stays", False)] * 2
    seen = ("chat_id", "message", "from_export")
    assert diff(rows.select(*seen).collect(), kept + [("chat_1", "x", True), ("chat_1", "y", True)]) == ""
    rows = ingest.update_message_store(start, first.unionByName(second), scratch)
    assert diff(rows.select(*seen).collect(), kept + [("chat_1", "only", True)]) == ""
