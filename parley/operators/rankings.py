"""Rankings: busiest participants, top words, word-cloud weights and
collocations, emoji counts and shares.

Every ranking aggregates first (words, emoji or authors per scope, with
partial aggregation before the shuffle) and only then numbers the already
aggregated rows per scope.  Ties on word and emoji counts go to the first
appearance, carried through the aggregation as ``min(struct(msg_seq, pos))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.operators.common import top_k
from parley.operators.enrich import remove_stopwords, tokenize
from parley.operators.filters import exclude_placeholders, exclude_system, select_participant, with_ts


def first_seen(seq="msg_seq", pos="pos") -> Column:
    """Sortable first-appearance key of a token: (msg_seq, pos) as one decimal.

    Exact for every long ``msg_seq`` and int ``pos``; one number keeps
    first-appearance tracking in hash aggregation.
    """
    return F.col(seq).cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col(pos)


def _percent_2dp(n: Column, total: Column) -> Column:
    """100 * n / total rounded to 2 decimals, exact halves to even."""
    q = F.try_divide(n.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.bround(q, 2).cast("double")


def rank_participants(messages: DataFrame, by: Sequence[str] = ("chat_id",), k: int | None = 10,
                      include_system: bool = False) -> DataFrame:
    """Top ``k`` authors per scope by message count with their share.

    The share's denominator is every remaining row of the scope, null
    authors included; ties go to the author name in code-point order.
    """
    by = list(by)
    rows = messages if include_system else exclude_system(messages)
    counts = rows.groupBy(*by, "author").agg(F.count(F.lit(1)).alias("n_messages"))
    total = F.sum("n_messages").over(Window.partitionBy(*by))
    shared = counts.withColumn("_total", total).where(F.col("author").isNotNull())
    ranked = top_k(shared, by, [F.desc("n_messages"), F.asc("author")], k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "author", "n_messages",
                         _percent_2dp(F.col("n_messages"), F.col("_total")).alias("percent"))


def top_participants(messages: DataFrame, by: Sequence[str] = ("chat_id",), k: int | None = 10,
                     include_system: bool = False) -> DataFrame:
    """The ``k`` most active participants of each scope (rows with a timestamp)."""
    return rank_participants(with_ts(messages), by, k, include_system)


def _ranked_words(tokens: DataFrame, by: Sequence[str], k: int | None) -> DataFrame:
    counts = tokens.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("frequency"), F.min(first_seen()).alias("_first"))
    ranked = top_k(counts, by, [F.desc("frequency"), F.asc("_first"), F.asc("word")], k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "word", "frequency")


def word_tokens_for_stats(messages: DataFrame, stopwords: DataFrame, author: str | None = None,
                          by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Meaningful tokens of real participants' dated messages."""
    rows = exclude_system(with_ts(select_participant(messages, author)))
    extra = tuple(c for c in by if c not in ("chat_id", "msg_seq"))
    return remove_stopwords(tokenize(rows, keep=extra), stopwords)


def top_words(messages: DataFrame, stopwords: DataFrame, k: int | None = 25,
              by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """The ``k`` most used meaningful words per scope."""
    return _ranked_words(word_tokens_for_stats(messages, stopwords, author, by), by, k)


def cloud_rows(messages: DataFrame, author: str | None = None) -> DataFrame:
    """Messages that feed the word cloud: dated, no system rows, no placeholders."""
    return exclude_placeholders(exclude_system(with_ts(select_participant(messages, author))))


def cloud_tokens(messages: DataFrame, stopwords: DataFrame, author: str | None = None,
                 by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Word-cloud input: no system rows, no placeholder messages, no stop words."""
    rows = cloud_rows(messages, author)
    extra = tuple(c for c in by if c not in ("chat_id", "msg_seq"))
    return remove_stopwords(tokenize(rows, keep=extra), stopwords)


def _not_digits(word: Column) -> Column:
    return ~word.rlike(r"^\p{Nd}+$")


def word_cloud_weights(messages: DataFrame, stopwords: DataFrame, k: int = 100, min_tokens: int = 5,
                       by: Sequence[str] = ("chat_id",), author: str | None = None) -> DataFrame:
    """Top ``k`` cloud words per scope with weight = frequency / maximum.

    Scopes with fewer than ``min_tokens`` tokens give nothing.  All-digit
    tokens are dropped, and a word ending in 's' (not 'ss') whose singular
    also occurs is folded into the singular.
    """
    by = list(by)
    toks = cloud_tokens(messages, stopwords, author, by)
    counts = toks.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("frequency"), F.min(first_seen()).alias("_first"))
    # A word and its plural share a stem (the word without a final 's', not
    # 'ss'), so one aggregation per stem folds plurals into singulars that
    # occur.  All-digit tokens form one group: they count towards the scope's
    # size but are not ranked.
    w = F.col("word")
    digits = ~_not_digits(w)
    foldable = ~digits & w.endswith("s") & ~w.endswith("ss")
    stem = F.when(digits, "").when(foldable, F.expr("substring(word, 1, length(word) - 1)")).otherwise(w)
    folded = counts.withColumns({"_stem": stem, "_digits": digits}).groupBy(*by, "_stem", "_digits").agg(
        F.sum("frequency").alias("frequency"), F.min("_first").alias("_first"),
        F.max((F.col("word") == F.col("_stem")).cast("int")).alias("_has_singular"),
        F.max("word").alias("_only_word"),
    ).select(*by, "_digits", "frequency", "_first",
             F.when(F.col("_has_singular") == 1, F.col("_stem")).otherwise(F.col("_only_word")).alias("word"))
    # The group of digits and the most frequent words tell whether a scope has
    # enough tokens, so its whole vocabulary is never gathered in one task.
    placed = top_k(folded, by, [F.desc("_digits"), F.desc("frequency"), F.asc("_first")], max(k, min_tokens) + 1)
    scope = Window.partitionBy(*by)
    ranked = placed.withColumns({
        "_size": F.sum("frequency").over(scope),
        "_top": F.max(F.when(~F.col("_digits"), F.col("frequency"))).over(scope),
        "rank": F.col("rank") - F.max(F.col("_digits").cast("int")).over(scope),
    }).where((F.col("_size") >= min_tokens) & ~F.col("_digits") & (F.col("rank") <= k))
    return ranked.select(
        *by, F.col("rank").cast("int").alias("rank"), "word", "frequency",
        (F.col("frequency") / F.col("_top")).alias("weight"))


# Message numbers per block when pairing each token with the next one; each
# block is ordered on its own.
PAIR_BLOCK = 4096

# Messages whose words one task puts in order.
ORDERED_MESSAGES = 50_000


def _log_likelihood(k: Column, m: Column, x: Column) -> Column:
    left = F.when(k == 0, F.lit(0.0)).otherwise(k * F.log(x))
    right = F.when(m - k == 0, F.lit(0.0)).otherwise((m - k) * F.log(1 - x))
    return left + right


def word_cloud_collocations(messages: DataFrame, stopwords: DataFrame, min_score: float = 30.0,
                            author: str | None = None, block: int = PAIR_BLOCK) -> DataFrame:
    """Adjacent word pairs per chat scored by Dunning's log-likelihood ratio.

    The chat's messages, by msg_seq and then text, put their cloud tokens
    (digits dropped, no plural folding) into one sequence; each token is
    paired with the next.  Messages are ordered within blocks of ``block``
    message numbers, and one row per block links it to the next, so no chat
    is ever ordered in a single task.
    """
    in_block = Window.partitionBy("chat_id", "_block")
    rows = cloud_rows(messages, author).select(
        "chat_id", "msg_seq", "message", F.floor(F.col("msg_seq") / block).alias("_block"))
    # So many tasks that what each one sorts doesn't grow with the table.
    tasks = max(messages.sparkSession.sparkContext.defaultParallelism, -(-messages.count() // ORDERED_MESSAGES))
    rows = rows.repartition(tasks, "chat_id", "_block")
    rows = rows.withColumn("_row", F.row_number().over(in_block.orderBy("msg_seq", "message")))
    toks = remove_stopwords(tokenize(rows, keep=("_block", "_row")), stopwords).where(_not_digits(F.col("word")))
    in_order = in_block.orderBy("_row", "pos")
    nxt = toks.select("chat_id", "_block", "word", F.lead("word").over(in_order).alias("_next"),
                      F.first("word").over(in_order).alias("_head"))
    # A block's last token has no successor yet; it keeps its block's number and first word.
    last = F.col("_next").isNull()
    moves = nxt.groupBy("chat_id", "word", "_next", F.when(last, F.col("_block")).alias("_block"),
                        F.when(last, F.col("_head")).alias("_head")).agg(
        F.count(F.lit(1)).alias("_c"), F.max(F.when(last, 1)).alias("_last"))
    # Filters on an aggregate stay above the shuffle, which both branches then share.
    inside = moves.where(F.col("_last").isNull()).select("chat_id", "word", "_next", "_c")
    across = moves.where(F.col("_last").isNotNull()).select(
        "chat_id", "word", F.lead("_head").over(Window.partitionBy("chat_id").orderBy("_block")).alias("_next"), "_c")
    linked = inside.union(across).groupBy("chat_id", "word", "_next").agg(F.sum("_c").alias("_c"))
    pairs = linked.select("chat_id", F.col("word").alias("a"), F.col("_next").alias("b"), F.col("_c").alias("c12")).where(
        F.col("b").isNotNull())
    unigrams = moves.groupBy("chat_id", "word").agg(F.sum("_c").alias("c"))
    return _score_pairs(pairs, unigrams, min_score)


def _score_pairs(pairs: DataFrame, unigrams: DataFrame, min_score: float) -> DataFrame:
    """Log-likelihood score of (chat_id, a, b, c12) pairs; keep those above ``min_score``."""
    counted = unigrams.join(unigrams.groupBy("chat_id").agg(F.sum("c").alias("n")), "chat_id")
    scored = (
        pairs.join(counted.select("chat_id", F.col("word").alias("a"), F.col("c").alias("c1"), "n"),
                   ["chat_id", "a"])
        .join(unigrams.select("chat_id", F.col("word").alias("b"), F.col("c").alias("c2")),
              ["chat_id", "b"])
    )
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    llr = 2 * (_log_likelihood(c12, c1, p1) + _log_likelihood(c2 - c12, n - c1, p2)
               - _log_likelihood(c12, c1, p) - _log_likelihood(c2 - c12, n - c1, p))
    score = F.when((c1 == n) | (c2 == n), F.lit(0.0)).otherwise(llr)
    return scored.withColumn("score", score).where(F.col("score") > min_score).select(
        "chat_id", F.concat_ws(" ", "a", "b").alias("bigram"),
        F.col("c12").cast("long").alias("frequency"), "score")


def distinctive_words(messages: DataFrame, stopwords: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words that a participant uses more than the rest of their chat does.

    Scored by the log-likelihood ratio of the two rates; the default limit is
    passed by chance once in a thousand.  Only counts are joined.
    """
    tokens = word_tokens_for_stats(messages, stopwords, by=("chat_id", "author"))
    own = tokens.groupBy("chat_id", "author", "word").agg(F.count(F.lit(1)).alias("frequency"))
    words = own.groupBy("chat_id", "word").agg(F.sum("frequency").alias("_word"))
    people = own.groupBy("chat_id", "author").agg(F.sum("frequency").alias("_own"))
    chats = people.groupBy("chat_id").agg(F.sum("_own").alias("_all"))
    people = people.join(chats, "chat_id").where((F.col("_all") > F.col("_own")) & F.col("author").isNotNull())
    counts = own.join(people, ["chat_id", "author"]).join(words, ["chat_id", "word"]).withColumn(
        "others_frequency", F.col("_word") - F.col("frequency"))
    k1, n1, k2 = (F.col(c).cast("double") for c in ("frequency", "_own", "others_frequency"))
    n2 = F.nullif((F.col("_all") - F.col("_own")).cast("double"), F.lit(0.0))
    p = (k1 + k2) / (n1 + n2)
    score = 2 * (_log_likelihood(k1, n1, k1 / n1) + _log_likelihood(k2, n2, k2 / n2)
                 - _log_likelihood(k1, n1, p) - _log_likelihood(k2, n2, p))
    return counts.where(k1 / n1 > k2 / n2).withColumn("score", score).where(F.col("score") > min_score).select(
        "chat_id", "author", "word", "frequency", "others_frequency", "score")


def emoji_counts(messages: DataFrame, by: Sequence[str] = ("chat_id",), author: str | None = None,
                 k: int | None = None) -> DataFrame:
    """Every emoji per scope with its count, most frequent first."""
    rows = with_ts(select_participant(messages, author))
    extra = [c for c in by if c not in ("chat_id",)]
    found = rows.select("chat_id", "msg_seq", *extra,
                        F.posexplode(X.emojis("message")).alias("pos", "emoji"))
    counts = found.groupBy(*by, "emoji").agg(
        F.count(F.lit(1)).alias("n"), F.min(first_seen()).alias("_first"))
    ranked = top_k(counts, by, [F.desc("n"), F.asc("_first"), F.asc("emoji")], k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "emoji", "n")


def emoji_share(messages: DataFrame, k: int = 10, by: Sequence[str] = ("chat_id",),
                author: str | None = None) -> DataFrame:
    """The top ``k`` emoji per scope, each as a percentage of those ``k``."""
    top = emoji_counts(messages, by, author, k)
    return top.withColumn("percent", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy(*by)))


# Reference SQL (DuckDB) for the rankings, as stated above.
TOP_PARTICIPANTS_SQL = """
WITH r AS (SELECT * FROM chat_messages WHERE ts IS NOT NULL
           AND (author IS NULL OR author NOT IN ('group_notification', 'Group notification', 'System'))),
     c AS (SELECT chat_id, author, count(*) AS n FROM r GROUP BY ALL),
     t AS (SELECT chat_id, count(*) AS total FROM r GROUP BY ALL),
     k AS (SELECT c.chat_id, c.author, c.n, t.total,
                  row_number() OVER (PARTITION BY c.chat_id ORDER BY c.n DESC, c.author) AS rk
           FROM c JOIN t USING (chat_id) WHERE c.author IS NOT NULL)
SELECT chat_id, CAST(rk AS INT) AS rank, author, n AS n_messages,
       CAST(round_even(CAST(n AS DECIMAL(38, 0)) * 100 / CAST(total AS DECIMAL(38, 0)), 2) AS DOUBLE)
         AS percent
FROM k WHERE rk <= 10
"""


def _top_words_sql() -> str:
    from parley.operators.enrich import BUILD_STOPWORDS_SQL, TOKENIZE_SQL

    dated = TOKENIZE_SQL.replace(
        "FROM chat_messages",
        "FROM chat_messages WHERE ts IS NOT NULL AND (author IS NULL OR author NOT IN "
        "('group_notification', 'Group notification', 'System'))")
    return f"""
WITH t AS ({dated}), sw AS ({BUILD_STOPWORDS_SQL}),
     f AS (SELECT chat_id, word, count(*) AS frequency, min(msg_seq) AS _s
           FROM t WHERE length(word) > 2 AND word NOT IN (SELECT word FROM sw) GROUP BY ALL),
     first AS (SELECT chat_id, word, min(struct_pack(s := msg_seq, p := pos)) AS fp
               FROM t GROUP BY ALL),
     k AS (SELECT f.chat_id, f.word, f.frequency,
                  row_number() OVER (PARTITION BY f.chat_id ORDER BY f.frequency DESC, first.fp) AS rk
           FROM f JOIN first USING (chat_id, word))
SELECT chat_id, CAST(rk AS INT) AS rank, word, frequency FROM k WHERE rk <= 25
"""


TOP_WORDS_SQL = _top_words_sql()


def _emoji_counts_sql() -> str:
    from parley.operators.enrich import EXTRACT_EMOJIS_SQL

    dated = EXTRACT_EMOJIS_SQL.replace("FROM chat_messages", "FROM chat_messages WHERE ts IS NOT NULL")
    return f"""
WITH e AS ({dated}),
     c AS (SELECT chat_id, emoji, count(*) AS n, min(struct_pack(s := msg_seq, p := pos)) AS fp
           FROM e GROUP BY ALL)
SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, fp) AS INT) AS rank,
       emoji, n
FROM c
"""


EMOJI_COUNTS_SQL = _emoji_counts_sql()

EMOJI_SHARE_SQL = f"""
WITH c AS ({EMOJI_COUNTS_SQL}), t AS (SELECT * FROM c WHERE rank <= 10)
SELECT chat_id, rank, emoji, n, 100.0 * n / sum(n) OVER (PARTITION BY chat_id) AS percent FROM t
"""


def _distinctive_words_sql() -> str:
    from parley.operators.enrich import BUILD_STOPWORDS_SQL, TOKENIZE_SQL

    tokens = TOKENIZE_SQL.replace("SELECT chat_id, msg_seq,", "SELECT chat_id, author, msg_seq,").replace(
        "FROM chat_messages",
        "FROM chat_messages WHERE ts IS NOT NULL AND (author IS NULL OR author NOT IN "
        "('group_notification', 'Group notification', 'System'))")

    def term(k: str, n: str, x: str) -> str:
        return (f"(CASE WHEN {k} = 0 THEN 0 ELSE {k} * ln({x}) END"
                f" + CASE WHEN {n} = {k} THEN 0 ELSE ({n} - {k}) * ln(1 - {x}) END)")

    return f"""
WITH t AS ({tokens}), sw AS ({BUILD_STOPWORDS_SQL}),
     f AS (SELECT chat_id, author, word, count(*) AS k1 FROM t
           WHERE length(word) > 2 AND word NOT IN (SELECT word FROM sw) GROUP BY ALL),
     c AS (SELECT *, sum(k1) OVER (PARTITION BY chat_id, author) AS n1,
                  sum(k1) OVER (PARTITION BY chat_id, word) - k1 AS k2,
                  sum(k1) OVER (PARTITION BY chat_id) AS n FROM f),
     d AS (SELECT *, n - n1 AS n2, (k1 + k2) / n AS p FROM c WHERE author IS NOT NULL AND n > n1),
     r AS (SELECT *, 2 * ({term('k1', 'n1', '(k1 / n1)')} + {term('k2', 'n2', '(k2 / n2)')}
                          - {term('k1', 'n1', 'p')} - {term('k2', 'n2', 'p')}) AS score
           FROM d WHERE k1 / n1 > k2 / n2)
SELECT chat_id, author, word, k1, CAST(k2 AS BIGINT), score FROM r WHERE score > 10.83
"""


DISTINCTIVE_WORDS_SQL = _distinctive_words_sql()
