"""Full-text search over all messages: an inverted index with positions, and ranked answers from it.

The index has three tables: the messages, one posting for each word of each
message with the word's positions, and the totals that scores need.  Postings
are filed by word, so a query reads only the files of its own words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.operators.filters import dedupe_messages
from parley.sources import sinks

#: Folders that the words are dealt to.
BUCKETS = 64

#: How fast repetitions of a word in a message stop counting, and how much long messages are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def bucket_of(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def build_index(messages: DataFrame, out: str) -> None:
    """Write the index of ``messages`` under ``out``, repeated messages once.  A new index replaces an earlier one."""
    spark = messages.sparkSession
    words = X.word_tokens(X.clean_text("message"))
    numbered = dedupe_messages(messages).withColumns({"doc": F.monotonically_increasing_id(), "n_words": F.size(words)})
    # Written first, as the numbers have to stay what they are.
    stored = spark.read.parquet(sinks.commit_attempt(numbered, f"{out}/documents"))
    placed = stored.select("doc", "n_words", F.posexplode(words).alias("pos", "word"))
    postings = placed.groupBy("word", "doc", "n_words").agg(F.array_sort(F.collect_list("pos")).alias("positions"))
    sinks.commit_attempt(postings.withColumn("bucket", bucket_of("word")), f"{out}/postings", partition_by=("bucket",), sort_by=("word", "doc"))
    totals = stored.where("n_words > 0").agg(F.count(F.lit(1)).alias("n_messages"), F.avg("n_words").alias("mean_words"))
    sinks.commit_attempt(totals, f"{out}/totals")


def search_index(spark: SparkSession, out: str, queries: Sequence[str]) -> DataFrame:
    """The messages that match each query, with a relevance ``score`` (BM25); only the index is read.

    A query matches messages with any of its words; in double quotes, those
    with all its words directly in sequence.  Case and punctuation don't matter.
    A query without words matches nothing.
    """
    asked = spark.createDataFrame([(i, q) for i, q in enumerate(dict.fromkeys(queries))], "number int, query string")
    quoted = F.col("query").rlike(r'(?s)\A\s*".*"\s*\z')
    terms = asked.select("number", "query", quoted.alias("phrase"), X.word_tokens(X.clean_text("query")).alias("words")).collect()
    by_word = [(t.number, word, [i for i, w in enumerate(t.words) if w == word], len(t.words) if t.phrase else 0) for t in terms for word in dict.fromkeys(t.words)]
    wanted = spark.createDataFrame(by_word, "number int, word string, offsets array<int>, phrase_words int").withColumn("bucket", bucket_of("word"))

    # The queries' words as literals, so that only their folders and row groups are read.
    buckets = sorted({r["bucket"] for r in wanted.select("bucket").distinct().collect()})
    postings = sinks.read_committed(spark, f"{out}/postings", "word string, doc long, n_words int, positions array<int>, bucket int").where(
        F.col("bucket").isin(buckets) & F.col("word").isin(sorted({word for _, word, _, _ in by_word})))
    totals = sinks.read_committed(spark, f"{out}/totals").first()
    total, mean = totals["n_messages"], totals["mean_words"] or 1.0
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("held_by"))

    times = F.size("positions")
    rarity = F.log(1 + (total - F.col("held_by") + 0.5) / (F.col("held_by") + 0.5))
    long = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / mean)
    found = postings.join(F.broadcast(wanted.drop("bucket")), "word").join(F.broadcast(held), "word").select(
        "number", "doc", "phrase_words", (rarity * (SATURATION + 1) * times / (times + long)).alias("part"),
        # Where the phrase would have to begin for each of the word's places in it.
        F.when(F.col("phrase_words") > 0, F.transform("offsets", lambda o: F.transform("positions", lambda p: p - o))).alias("begins"))
    hits = found.groupBy("number", "doc", "phrase_words").agg(F.sum("part").alias("score"), F.flatten(F.collect_list("begins")).alias("begins"))
    in_sequence = F.size(F.reduce(F.slice("begins", 2, F.greatest(F.size("begins") - 1, F.lit(0))), F.get("begins", F.lit(0)), F.array_intersect)) > 0
    hits = hits.where((F.col("phrase_words") == 0) | (F.size("begins") == F.col("phrase_words")) & in_sequence)
    documents = sinks.read_committed(spark, f"{out}/documents")
    return hits.join(documents, "doc").join(F.broadcast(asked), "number").select(
        "query", "chat_id", "msg_seq", "ts", "author", "message", "score")
