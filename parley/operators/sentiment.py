"""Sentiment scoring and the aggregates built on it.

Scorers work on the prepared text of each message.  The lexicon is a small
table: when counting proves it below ``LITERAL_MAX_WORDS`` it is folded into
the plan as literal sets and maps, so scoring is a pure projection over the
messages.  Larger lexicons take a join over the distinct texts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import patterns as P
from parley.functions.text import sentiment_text, strip_ws
from parley.operators.filters import trailing_window, with_ts
from parley.operators.common import zero_filled
from parley.schema import SENTIMENT_LABELS

# Lexicons up to this many distinct words are inlined into the plan.
LITERAL_MAX_WORDS = 20_000

# Shortest prepared text that is scored at all.
MIN_SCORED_LENGTH = 3

# Preference order of recorded classifiers.
MODEL_ORDER = ("xlm-sent-3", "tw-sent-3", "review-stars-5")

# Raw class names that mean positive and negative, compared lower-cased.
POSITIVE_NAMES = ("positive", "pos", "label_2", "2")
NEGATIVE_NAMES = ("negative", "neg", "label_0", "0")


def prepare_sentiment_text(messages: DataFrame) -> DataFrame:
    """Add ``sentiment_text`` and ``scored`` (at least 3 characters)."""
    return messages.withColumn("sentiment_text", sentiment_text("message")).withColumn(
        "scored", F.length("sentiment_text") >= MIN_SCORED_LENGTH)


# ---------------------------------------------------------------- lexicon --

def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """(word, polarity) with words lower-cased and stripped."""
    return lexicon.select(F.lower(strip_ws("word")).alias("word"), F.col("polarity").cast("double"))


class Lexicon:
    """A sentiment lexicon prepared for scoring.

    ``positive`` and ``negative`` hold the words by the sign of their
    polarity (a word may be in both); ``weights`` maps each word to the mean
    of its polarities.  ``inline`` is True when the lexicon is small enough
    to be written into the plan as literals.
    """

    def __init__(self, lexicon: DataFrame, literal_max: int = LITERAL_MAX_WORDS):
        self.table = normalized_lexicon(lexicon).where(F.col("word") != "")
        n = self.table.select("word").distinct().limit(literal_max + 1).count()
        self.inline = n <= literal_max
        if self.inline:
            rows = self.table.groupBy("word").agg(
                F.max((F.col("polarity") > 0).cast("int")).alias("pos"),
                F.max((F.col("polarity") < 0).cast("int")).alias("neg"),
                F.avg("polarity").alias("w"),
            ).collect()
            rows.sort(key=lambda r: r["word"])
            self.positive = [r["word"] for r in rows if r["pos"]]
            self.negative = [r["word"] for r in rows if r["neg"]]
            self.weights = {r["word"]: float(r["w"]) for r in rows}

    def word_weights(self) -> dict[str, float]:
        """Each word's mean polarity, for a classifier that holds the whole lexicon."""
        if self.inline:
            return self.weights
        rows = self.table.groupBy("word").agg(F.avg("polarity").alias("w")).collect()
        return {r["word"]: float(r["w"]) for r in rows}

    def weight_map(self) -> Column:
        words = sorted(self.weights)
        if not words:
            return F.create_map().cast("map<string,double>")
        return F.map_from_arrays(
            F.array(*[F.lit(w) for w in words]),
            F.array(*[F.lit(self.weights[w]) for w in words]).cast("array<double>"),
        )


def _in(words: Sequence[str]):
    if not words:
        return lambda t: F.lit(False)
    return lambda t: t.isin(*words)


def _ratio_label(n_pos: Column, n_neg: Column) -> tuple[Column, Column]:
    hits = n_pos + n_neg
    r = F.try_divide(n_pos.cast("double"), hits.cast("double"))
    label = F.when((hits > 0) & (r > 0.6), "positive").when((hits > 0) & (r < 0.4), "negative") \
        .otherwise("neutral")
    score = F.when(label == "neutral", F.lit(0.5)).otherwise(r)
    return label, score


def lexicon_sentiment(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_pos``, ``n_neg``, ``sentiment_label`` and ``sentiment_score``.

    Tokens are the lower-cased prepared text split on spaces, punctuation
    kept.  With r = n_pos / (n_pos + n_neg): r > 0.6 is positive, r < 0.4
    negative, scored r; otherwise neutral at 0.5.  Short texts count no hits.
    """
    prepared = prepare_sentiment_text(messages)
    if lexicon.inline:
        toks = F.split(F.lower(F.col("sentiment_text")), " ", -1)
        n_pos = F.when(F.col("scored"), F.size(F.filter(toks, _in(lexicon.positive)))).otherwise(0)
        n_neg = F.when(F.col("scored"), F.size(F.filter(toks, _in(lexicon.negative)))).otherwise(0)
        counted = prepared.withColumns({"n_pos": n_pos, "n_neg": n_neg})
    else:
        texts = prepared.where("scored").select("sentiment_text").distinct()
        marks = lexicon.table.groupBy("word").agg(
            F.max((F.col("polarity") > 0).cast("int")).alias("_p"),
            F.max((F.col("polarity") < 0).cast("int")).alias("_n"))
        hits = (
            texts.select("sentiment_text",
                         F.explode(F.split(F.lower("sentiment_text"), " ", -1)).alias("word"))
            .join(marks, "word")
            .groupBy("sentiment_text")
            .agg(F.sum("_p").cast("int").alias("n_pos"), F.sum("_n").cast("int").alias("n_neg"))
        )
        counted = prepared.join(hits, "sentiment_text", "left").withColumns({
            "n_pos": F.when(F.col("scored"), F.coalesce("n_pos", F.lit(0))).otherwise(0),
            "n_neg": F.when(F.col("scored"), F.coalesce("n_neg", F.lit(0))).otherwise(0),
        })
    label, score = _ratio_label(F.col("n_pos"), F.col("n_neg"))
    return counted.withColumns({"sentiment_label": label, "sentiment_score": score})


def _polarity_label(p: Column) -> tuple[Column, Column]:
    label = F.when(p > 0.1, "positive").when(p < -0.1, "negative").otherwise("neutral")
    score = (
        F.when(p > 0.1, F.least(0.5 + p / 2, F.lit(1.0)))
        .when(p < -0.1, F.greatest(0.5 + p / 2, F.lit(0.0)))
        .otherwise(F.lit(0.5))
    )
    return label, score


def polarity_sentiment(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``polarity``, ``sentiment_label`` and ``sentiment_score``.

    Tokens are stripped of ASCII punctuation at both ends; a lexicon word is
    a hit with its mean weight, times -0.5 after not, no or never.  The
    polarity is the mean of the hits (0 without any): above 0.1 positive,
    below -0.1 negative, scored 0.5 + polarity / 2 within [0, 1].
    """
    prepared = prepare_sentiment_text(messages)
    # Prepared text is collapsed to single spaces, so stripping punctuation at
    # every token edge in one pass equals stripping each token.
    toks = F.split(F.regexp_replace(F.lower(F.col("sentiment_text")), P.TOKEN_PUNCT_EDGE_RE, ""), " ", -1)
    prev = F.concat(F.array(F.lit("")), F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))))
    pairs = F.arrays_zip(toks.alias("t"), prev.alias("p"))
    negator = lambda p: p.isin(*P.NEGATORS)
    if lexicon.inline:
        wmap = lexicon.weight_map()
        weights = F.filter(
            F.transform(pairs, lambda z: F.try_element_at(wmap, z["t"]) *
                        F.when(negator(z["p"]), F.lit(-0.5)).otherwise(F.lit(1.0))),
            lambda w: w.isNotNull(),
        )
        total = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
        pol = F.when(F.col("scored") & (F.size(weights) > 0), total / F.size(weights)).otherwise(0.0)
        out = prepared.withColumn("polarity", pol)
    else:
        wtab = lexicon.table.groupBy("word").agg(F.avg("polarity").alias("_w"))
        texts = prepared.where("scored").select("sentiment_text").distinct()
        per_text = (
            texts.select("sentiment_text", F.explode(pairs).alias("z"))
            .select("sentiment_text", F.col("z.t").alias("word"), F.col("z.p").alias("prev"))
            .join(wtab, "word")
            .groupBy("sentiment_text")
            .agg(F.avg(F.col("_w") * F.when(negator(F.col("prev")), -0.5).otherwise(1.0)).alias("_pol"))
        )
        out = prepared.join(per_text, "sentiment_text", "left").withColumn(
            "polarity", F.when(F.col("scored"), F.coalesce("_pol", F.lit(0.0))).otherwise(0.0)
        ).drop("_pol")
    label, score = _polarity_label(F.col("polarity"))
    return out.withColumns({"sentiment_label": label, "sentiment_score": score})


# ----------------------------------------------------------- class scores --

def normalize_label(raw: Column, positive: Sequence[str] = POSITIVE_NAMES,
                    negative: Sequence[str] = NEGATIVE_NAMES) -> Column:
    """positive, negative or neutral for a classifier's raw class name.

    Names compare lower-cased and stripped; pass other name lists for
    classifiers with their own labels (star ratings, say).
    """
    k = F.lower(strip_ws(raw))
    pos = [n.lower() for n in positive]
    neg = [n.lower() for n in negative]
    return F.when(k.isin(*pos), "positive").when(k.isin(*neg), "negative").otherwise("neutral")


def top_class(scores: Column) -> Column:
    """The highest-scoring class of a score list, the first on ties.

    Null scores are ignored; a list without any score gives null.
    """
    valid = F.filter(scores, lambda s: s["score"].isNotNull())
    best = F.array_max(F.transform(valid, lambda s: s["score"]))
    return F.try_element_at(F.filter(valid, lambda s: s["score"] == best), F.lit(1))


def pick_label(outputs: DataFrame, positive: Sequence[str] = POSITIVE_NAMES,
               negative: Sequence[str] = NEGATIVE_NAMES) -> DataFrame:
    """Reduce each row's class scores to ``raw_label``, label and score."""
    top = outputs.withColumn("_top", top_class(F.col("scores"))).where(F.col("_top").isNotNull())
    return top.withColumns({
        "raw_label": F.col("_top.label"),
        "sentiment_label": normalize_label(F.col("_top.label"), positive, negative),
        "sentiment_score": F.col("_top.score"),
    }).drop("_top")


def apply_positive_threshold(scored: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Demote positives scored below ``threshold`` to neutral, keeping the score."""
    lab = F.col("sentiment_label")
    return scored.withColumn(
        "sentiment_label",
        F.when((lab == "positive") & (F.col("sentiment_score") < threshold), "neutral").otherwise(lab),
    )


def binary_sentiment(outputs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Two-class rule on [negative, positive] logits.

    P(positive) is the softmax of the logits; at least ``threshold`` is
    positive with that score, anything less negative with the larger of the
    two probabilities.
    """
    lg = F.col("logits")
    ok = (F.size(lg) == 2) & lg[0].isNotNull() & lg[1].isNotNull()
    p = 1.0 / (1.0 + F.exp(lg[0] - lg[1]))
    return outputs.where(ok).withColumn("p_positive", p).withColumns({
        "sentiment_label": F.when(F.col("p_positive") >= threshold, "positive").otherwise("negative"),
        "sentiment_score": F.when(F.col("p_positive") >= threshold, F.col("p_positive"))
        .otherwise(F.greatest(F.col("p_positive"), 1 - F.col("p_positive"))),
    })


def polarity_from_confidence(label: Column, score: Column) -> Column:
    """0.5 + confidence / 2 for positive, 0.5 - confidence / 2 for negative."""
    return F.when(label == "positive", 0.5 + score / 2).when(label == "negative", 0.5 - score / 2) \
        .otherwise(0.5)


# --------------------------------------------------------------- scoring --

def score_messages(messages: DataFrame, lexicon: Lexicon, threshold: float = 0.6) -> DataFrame:
    """Every message with a lexicon label and score; row count unchanged.

    A table that already carries ``sentiment_label`` passes through.
    """
    if "sentiment_label" in messages.columns:
        return messages
    scored = apply_positive_threshold(lexicon_sentiment(messages, lexicon), threshold)
    return scored.withColumns({
        "polarity_score": F.col("sentiment_score"),
        "scorer": F.lit("lexicon"),
    }).drop("sentiment_text", "scored", "n_pos", "n_neg")


def best_model_scores(outputs: DataFrame, model_order: Sequence[str] = MODEL_ORDER,
                      threshold: float = 0.6) -> DataFrame:
    """One thresholded model result per (chat_id, msg_seq).

    The first model in ``model_order`` with a usable result wins, and within
    a model the latest ``scored_at``.  Both choices are hash aggregations.
    """
    rank = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    picked = apply_positive_threshold(
        pick_label(outputs.where(F.col("model").isin(*model_order))), threshold
    ).withColumn("model_rank", rank)
    latest = picked.groupBy("chat_id", "msg_seq", "model_rank").agg(
        F.max(F.struct("scored_at", "sentiment_score", "sentiment_label", "model")).alias("_v"))
    best = latest.groupBy("chat_id", "msg_seq").agg(F.min(F.struct("model_rank", "_v")).alias("_b"))
    return best.select(
        "chat_id", "msg_seq",
        F.col("_b._v.sentiment_label").alias("model_label"),
        F.col("_b._v.sentiment_score").alias("model_score"),
        F.col("_b._v.model").alias("model"),
    )


def score_from_model_outputs(messages: DataFrame, outputs: DataFrame, lexicon: Lexicon,
                             model_order: Sequence[str] = MODEL_ORDER,
                             threshold: float = 0.6) -> DataFrame:
    """Score every message from recorded model outputs, else by polarity.

    Texts too short to score are (neutral, 0.5) with scorer ``short``.
    ``polarity_score`` turns a model's confidence into a polarity in [0, 1].
    """
    best = best_model_scores(outputs, model_order, threshold)
    base = polarity_sentiment(messages, lexicon)
    pol = apply_positive_threshold(base, threshold)
    joined = pol.join(best, ["chat_id", "msg_seq"], "left")
    use_model = F.col("scored") & F.col("model").isNotNull()
    label = F.when(~F.col("scored"), "neutral").when(use_model, F.col("model_label")) \
        .otherwise(F.col("sentiment_label"))
    score = F.when(~F.col("scored"), 0.5).when(use_model, F.col("model_score")) \
        .otherwise(F.col("sentiment_score"))
    scorer = F.when(~F.col("scored"), "short").when(use_model, F.col("model")).otherwise("polarity")
    out = joined.withColumns({
        "sentiment_label": label, "sentiment_score": score, "scorer": scorer,
    })
    return out.withColumn(
        "polarity_score",
        F.when(F.col("scorer") == "polarity", F.col("sentiment_score"))
        .otherwise(polarity_from_confidence(F.col("sentiment_label"), F.col("sentiment_score"))),
    )


# ------------------------------------------------------------ aggregates --

def compare_scorers(scored: DataFrame, outputs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Agreement of every two scorers on the messages that both have labelled.

    ``scored`` holds messages with word-list labels, ``outputs`` recorded
    class scores; a model's latest result for a message counts.  Equal
    combinations of labels are counted before they are split into pairs.
    ``kappa`` is Cohen's, null when chance alone explains full agreement.
    """
    labelled = apply_positive_threshold(pick_label(outputs), threshold)
    ranked = F.array(*[F.lit(lab) for lab in sorted(SENTIMENT_LABELS, reverse=True)])
    best = labelled.groupBy("chat_id", "msg_seq", "model").agg(F.max_by("sentiment_label", F.struct(
        "scored_at", "sentiment_score", F.array_position(ranked, F.col("sentiment_label")))).alias("label"))
    models = best.groupBy("chat_id", "msg_seq").agg(
        F.collect_list(F.struct(F.col("model").alias("scorer"), "label")).alias("_models"))
    own = F.array(F.struct(F.lit("lexicon").alias("scorer"), F.col("sentiment_label").alias("label")))
    combined = scored.select("chat_id", "msg_seq", "sentiment_label").join(models, ["chat_id", "msg_seq"]).select(
        F.array_sort(F.concat(own, "_models")).alias("_labels")).groupBy("_labels").agg(F.count(F.lit(1)).alias("_n"))
    pairs = combined.select("_labels", "_n", F.explode("_labels").alias("a")).select(
        "_n", "a", F.explode("_labels").alias("b")).where(F.col("a.scorer") < F.col("b.scorer"))

    def total(condition: Column | None = None) -> Column:
        return F.sum(F.col("_n") if condition is None else F.when(condition, F.col("_n")).otherwise(0))

    sums = pairs.groupBy(F.col("a.scorer").alias("scorer_a"), F.col("b.scorer").alias("scorer_b")).agg(
        total().alias("n_messages"), total(F.col("a.label") == F.col("b.label")).alias("n_agree"),
        *[total(F.col(f"{side}.label") == lab).alias(f"_{side}_{lab}") for side in "ab" for lab in SENTIMENT_LABELS])
    wide = {c: F.col(c).cast("decimal(18,0)") for c in sums.columns if c not in ("scorer_a", "scorer_b")}
    chance = sum((wide[f"_a_{lab}"] * wide[f"_b_{lab}"] for lab in SENTIMENT_LABELS), F.lit(0))
    n = wide["n_messages"]
    kappa = (wide["n_agree"] * n - chance).cast("double") / F.nullif((n * n - chance).cast("double"), F.lit(0.0))
    return sums.select("scorer_a", "scorer_b", "n_messages", "n_agree",
                       (100.0 * F.col("n_agree") / F.col("n_messages")).alias("percent_agree"),
                       F.round(kappa, 6).alias("kappa"))


def sentiment_distribution(scored: DataFrame, by: Sequence[str] = ("chat_id",)) -> DataFrame:
    """Count and share of each label per scope, all three labels present."""
    by = list(by)
    counts = scored.groupBy(*by, "sentiment_label").agg(F.count(F.lit(1)).alias("n_messages"))
    filled = zero_filled(counts, by, "sentiment_label", SENTIMENT_LABELS)
    total = F.sum("n_messages").over(Window.partitionBy(*by))
    return filled.withColumn("percent", 100.0 * F.col("n_messages") / total)


def sentiment_over_time(scored: DataFrame, days: int = 30, by: Sequence[str] = ("chat_id",),
                        per_author: bool = True, score_col: str = "sentiment_score") -> DataFrame:
    """Mean score per day (and participant) over each scope's last ``days``."""
    windowed = trailing_window(with_ts(scored), days, by)
    keys = list(by) + [F.to_date("ts").alias("only_date")]
    if per_author:
        windowed = windowed.where(F.col("author").isNotNull())
        keys.append("author")
    return windowed.groupBy(*keys).agg(
        F.avg(score_col).alias("mean_score"), F.count(F.lit(1)).alias("n_messages"))


def sentiment_trends(scored: DataFrame, days: int = 30, by: Sequence[str] = ("chat_id",),
                     score_col: str = "sentiment_score") -> DataFrame:
    """Label shares, mean over messages, best and worst day per scope.

    Daily means are rounded to 6 decimals before choosing the days; the
    earliest day wins ties.
    """
    by = list(by)
    windowed = trailing_window(with_ts(scored), days, by)
    daily = windowed.groupBy(*by, F.to_date("ts").alias("only_date")).agg(
        F.sum(score_col).alias("_sum"), F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(f"_{lab}") for lab in SENTIMENT_LABELS],
    ).withColumn("_mean", F.round(F.col("_sum") / F.col("_n"), 6))
    agg = daily.groupBy(*by).agg(
        F.sum("_n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_days"),
        *[F.sum(f"_{lab}").alias(f"_c_{lab}") for lab in SENTIMENT_LABELS],
        (F.sum("_sum") / F.sum("_n")).alias("mean_score"),
        F.min(F.struct(-F.col("_mean"), F.col("only_date"))).alias("_best"),
        F.min(F.struct(F.col("_mean"), F.col("only_date"))).alias("_worst"),
    )
    return agg.select(
        *by, "n_messages", "n_days",
        *[(100.0 * F.col(f"_c_{lab}") / F.col("n_messages")).alias(f"pct_{lab}")
          for lab in SENTIMENT_LABELS],
        "mean_score",
        F.col("_best.only_date").alias("best_day"),
        F.col("_worst.only_date").alias("worst_day"),
    )


def verdict(mean: Column) -> Column:
    """Positive above 0.6, Negative below 0.4, else Neutral."""
    return F.when(mean > 0.6, "Positive").when(mean < 0.4, "Negative").otherwise("Neutral")


def sentiment_summary(scored: DataFrame, by: Sequence[str] = ("chat_id",),
                      score_col: str = "sentiment_score") -> DataFrame:
    """Counts and shares per label, mean score and verdict per scope."""
    by = list(by)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_messages"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(f"n_{lab}") for lab in SENTIMENT_LABELS],
        F.avg(score_col).alias("mean_score"),
    )
    return agg.select(
        *by, "n_messages", *[f"n_{lab}" for lab in SENTIMENT_LABELS],
        *[(100.0 * F.col(f"n_{lab}") / F.col("n_messages")).alias(f"pct_{lab}")
          for lab in SENTIMENT_LABELS],
        "mean_score", verdict(F.col("mean_score")).alias("verdict"),
    )


def sentiment_detail(scored: DataFrame) -> DataFrame:
    """Author, message, label and score of every scored row."""
    return scored.select("chat_id", "msg_seq", "author", "message", "sentiment_label",
                         "sentiment_score")


# Reference SQL (DuckDB) for the class-score reductions, as stated above.
PICK_LABEL_SQL = """
WITH o AS (SELECT row_number() OVER () AS _rid, * FROM model_outputs),
     e AS (SELECT _rid, chat_id, msg_seq, model, unnest(scores) AS s, generate_subscripts(scores, 1) AS i
           FROM o WHERE scores IS NOT NULL AND len(scores) > 0),
     t AS (SELECT * FROM e WHERE s.score IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY _rid ORDER BY s.score DESC, i) = 1)
SELECT chat_id, msg_seq, model, s.label AS raw_label,
       CASE WHEN lower(trim(s.label)) IN ('positive', 'pos', 'label_2', '2') THEN 'positive'
            WHEN lower(trim(s.label)) IN ('negative', 'neg', 'label_0', '0') THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       s.score AS sentiment_score
FROM t
"""

APPLY_POSITIVE_THRESHOLD_SQL = f"""
WITH p AS ({PICK_LABEL_SQL})
SELECT chat_id, msg_seq, model,
       CASE WHEN sentiment_label = 'positive' AND sentiment_score < 0.6 THEN 'neutral'
            ELSE sentiment_label END AS sentiment_label,
       sentiment_score
FROM p
"""

BINARY_SENTIMENT_SQL = """
WITH p AS (SELECT chat_id, msg_seq, exp(logits[2]) / (exp(logits[1]) + exp(logits[2])) AS p_positive
           FROM model_outputs
           WHERE len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL)
SELECT chat_id, msg_seq, p_positive,
       CASE WHEN p_positive >= 0.9 THEN 'positive' ELSE 'negative' END AS sentiment_label,
       CASE WHEN p_positive >= 0.9 THEN p_positive ELSE greatest(p_positive, 1 - p_positive) END
         AS sentiment_score
FROM p
"""
