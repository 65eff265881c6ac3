"""Scoring jobs: score every message once and reuse stored results per text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import sentiment as S
from parley.schema import SCORE_STORE_SCHEMA


def text_hash(message="message"):
    """Lower-case hex MD5 of the message's UTF-8 bytes; null hashes as ''."""
    m = F.col(message) if isinstance(message, str) else message
    return F.md5(F.encode(F.coalesce(m, F.lit("")), "UTF-8"))


def latest_stored(store: DataFrame, scorer: str = "lexicon") -> DataFrame:
    """The newest stored result per text hash (ties: smaller score)."""
    rows = store.where(F.col("scorer") == scorer)
    best = rows.groupBy("text_hash").agg(F.max(F.struct(
        F.col("scored_at"), (-F.col("sentiment_score")).alias("_neg"),
        F.col("sentiment_label"), F.col("sentiment_score"))).alias("_b"))
    return best.select("text_hash", F.col("_b.sentiment_label").alias("_stored_label"),
                       F.col("_b.sentiment_score").alias("_stored_score"))


def reuse_scores(messages: DataFrame, store: DataFrame, scorer: str = "lexicon") -> DataFrame:
    """Distinct message texts the store holds no result for, with row counts."""
    texts = messages.where(F.col("message").isNotNull()).groupBy("message").agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("text_hash", text_hash("message"))
    known = store.where(F.col("scorer") == scorer).select("text_hash").distinct()
    return texts.join(known, "text_hash", "left_anti").select("text_hash", "message", "n_rows")


def incremental_scoring(messages: DataFrame, store: DataFrame, lexicon: S.Lexicon,
                        scorer: str = "lexicon", scored_at=None,
                        threshold: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """(scored rows, new store rows): reuse stored results, score the rest.

    A message whose text hash has a stored result for ``scorer`` takes it as
    it is (``reused`` true); any other is scored fresh.  The new store rows
    hold one result per freshly scored distinct text.
    """
    hashed = messages.withColumn("text_hash", text_hash("message"))
    joined = hashed.join(latest_stored(store, scorer), "text_hash", "left")
    fresh = S.apply_positive_threshold(S.lexicon_sentiment(joined, lexicon), threshold)
    reused = F.col("_stored_label").isNotNull()
    rows = fresh.withColumns({
        "reused": reused,
        "sentiment_label": F.when(reused, F.col("_stored_label")).otherwise(F.col("sentiment_label")),
        "sentiment_score": F.when(reused, F.col("_stored_score")).otherwise(F.col("sentiment_score")),
    }).select("chat_id", "msg_seq", "ts", "author", "message", "text_hash",
              "sentiment_label", "sentiment_score", "reused")
    stamp = F.lit(scored_at).cast("timestamp_ntz") if scored_at is not None else F.localtimestamp()
    additions = rows.where(~F.col("reused")).groupBy("text_hash").agg(
        F.min(F.struct("sentiment_label", "sentiment_score")).alias("_s")
    ).select(F.lit(scorer).alias("scorer"), "text_hash",
             F.col("_s.sentiment_label").alias("sentiment_label"),
             F.col("_s.sentiment_score").alias("sentiment_score"),
             stamp.alias("scored_at"))
    return rows, additions.select(*SCORE_STORE_SCHEMA.fieldNames())


# Reference SQL (DuckDB): distinct texts without a stored lexicon result.
TEXTS_MISSING_FROM_STORE_SQL = """
SELECT md5(message) AS text_hash, message, count(*) AS n_rows
FROM chat_messages WHERE message IS NOT NULL
GROUP BY message
HAVING md5(message) NOT IN (SELECT text_hash FROM score_store WHERE scorer = 'lexicon')
"""
