"""Approximate distinct counts and heavy hitters in bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
mergeable: per-chat sketches are unioned for the corpus estimate without
another pass.  Small sets stay in the sketch's exact coupon mode, so counts
below a few hundred come out exact.

Top words use frequent-item sketches (``approx_top_k``), also mergeable: each
task keeps a bounded number of words per chat, and only the sketches are
shuffled.  With ``tracked`` words kept, an estimate is off by at most
3.5 / ``tracked`` of the chat's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.schema import SYSTEM_AUTHORS

# Words kept per chat by the frequent-item sketch: estimates within 0.035% of its tokens.
TRACKED_WORDS = 10_000

# log2 of the HyperLogLog register count: about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct_participants(messages: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct participants per chat, plus a corpus row (chat null).

    Sketches hold (chat, author) pairs, so one name in two chats counts twice
    in the corpus estimate.
    """
    # Every chat gets a sketch; rows of system or unknown authors add nothing
    # to it, so a chat without real participants estimates 0.
    real = F.col("author").isNotNull() & ~F.col("author").isin(*SYSTEM_AUTHORS)
    pair = F.when(real, F.concat_ws("\u0000", F.col("chat_id"), F.col("author")))
    per_chat = messages.groupBy("chat_id").agg(F.hll_sketch_agg(pair, lg_k).alias("_sk"))
    chats = per_chat.select(
        "chat_id", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).alias("n_participants_est"))
    corpus = per_chat.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias("chat_id"),
        F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).alias("n_participants_est"))
    return chats.unionByName(corpus)


def approx_vocabulary_size(tokens: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct words per chat from a token table."""
    return tokens.groupBy("chat_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("n_distinct_est"))


def approx_top_words(tokens: DataFrame, top: int = 25, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Approximate top words per chat, counted exactly while a chat has fewer than ``tracked`` different words."""
    found = tokens.groupBy("chat_id").agg(F.expr(f"approx_top_k(word, {int(top)}, {int(tracked)})").alias("_top"))
    words = found.select("chat_id", F.inline("_top")).select("chat_id", F.col("item").alias("word"), F.col("count").alias("frequency_est"))
    order = Window.partitionBy("chat_id").orderBy(F.desc("frequency_est"), "word")
    return words.select("chat_id", F.row_number().over(order).cast("int").alias("rank"), "word", "frequency_est")
