"""Distributed inference with caller-supplied text classifiers.

A classifier is given as a *loader*: a picklable function that builds the
model inside the Python worker and returns a callable mapping a list of
texts to, per text, a list of ``{"label", "score"}`` dicts.  The loader runs
once per task in an iterator pandas UDF and texts travel in Arrow batches.
A batch whose call raises is returned as nulls, so the caller can fall back
to another scorer for exactly those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from parley.operators import sentiment as S
from parley.schema import CLASS_SCORES_TYPE

Loader = Callable[[], Callable[[list], list]]

# Characters of prepared text given to a classifier.
MAX_CHARS = 256


def _chunks(values: list, size: int):
    for i in range(0, len(values), size):
        yield i, values[i:i + size]


def _run(model, texts: list, batch_size: int) -> list:
    out: list = [None] * len(texts)
    idx = [i for i, t in enumerate(texts) if t is not None]
    live = [texts[i] for i in idx]
    for start, chunk in _chunks(live, batch_size):
        try:
            result = model(chunk)
            if len(result) != len(chunk):
                raise ValueError("classifier returned a different number of results")
        except Exception:
            continue
        for j, scores in enumerate(result):
            out[idx[start + j]] = None if scores is None else [
                {"label": str(s["label"]), "score": None if s["score"] is None else float(s["score"])}
                for s in scores]
    return out


def classify(text: Column, loader: Loader, batch_size: int = 8) -> Column:
    """Class scores of ``text`` from one classifier; null where a batch failed."""
    @pandas_udf(CLASS_SCORES_TYPE)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            model = loader()
        except Exception:
            model = None
        for texts in batches:
            values = [None if t is None or (isinstance(t, float) and math.isnan(t)) else t
                      for t in texts.tolist()]
            if model is None:
                yield pd.Series([None] * len(values), dtype=object)
                continue
            yield pd.Series(_run(model, values, batch_size), dtype=object)
    return scores(text)


FIRST_WORKING = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("scores", CLASS_SCORES_TYPE),
])


def classify_first_working(text: Column, loaders: Sequence[tuple[str, Loader]],
                           batch_size: int = 8) -> Column:
    """struct<model, scores> from the first classifier that works per batch."""
    named = list(loaders)

    @pandas_udf(FIRST_WORKING)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models: dict = {}
        for texts in batches:
            values = [None if t is None or (isinstance(t, float) and math.isnan(t)) else t
                      for t in texts.tolist()]
            names: list = [None] * len(values)
            result: list = [None] * len(values)
            pending = [i for i, v in enumerate(values) if v is not None]
            for name, loader in named:
                if not pending:
                    break
                if name not in models:
                    try:
                        models[name] = loader()
                    except Exception:
                        models[name] = None
                model = models[name]
                if model is None:
                    continue
                got = _run(model, [values[i] for i in pending], batch_size)
                still = []
                for i, g in zip(pending, got):
                    if g is None:
                        still.append(i)
                    else:
                        names[i], result[i] = name, g
                pending = still
            yield pd.DataFrame({"model": names, "scores": result})
    return scores(text)


def model_sentiment(messages: DataFrame, loader: Loader, model_name: str = "model",
                    batch_size: int = 8, max_chars: int = MAX_CHARS) -> DataFrame:
    """Every message's class scores from one classifier.

    Texts are prepared as for scoring and cut to ``max_chars`` characters;
    rows too short to score, and rows of a failed batch, get null scores.
    """
    prepared = S.prepare_sentiment_text(messages)
    text = F.when(F.col("scored"), F.substring("sentiment_text", 1, max_chars))
    return prepared.withColumn("model", F.lit(model_name)).withColumn(
        "class_scores", classify(text, loader, batch_size))


def score_sentiment(messages: DataFrame, loaders: Sequence[tuple[str, Loader]],
                    lexicon: S.Lexicon | None, threshold: float = 0.6, batch_size: int = 8,
                    max_chars: int | None = None, weighted: bool = True) -> DataFrame:
    """The full scoring job with live classifiers; every row kept.

    Classifiers get whole texts, or ``max_chars`` characters if set.

    Each batch goes to the first classifier that works; rows it leaves
    without scores fall back to the weighted lexicon (``weighted``) or the
    word lists.  Then the positive threshold applies.  ``scorer`` names what
    scored each row: a classifier, ``polarity``, ``lexicon`` or ``short``.
    """
    if "sentiment_label" in messages.columns:
        return messages
    prepared = S.prepare_sentiment_text(messages)
    whole = F.col("sentiment_text")
    text = F.when(F.col("scored"), whole if max_chars is None else F.substring(whole, 1, max_chars))
    with_model = prepared.withColumn("_m", classify_first_working(text, loaders, batch_size))
    with_model = with_model.withColumn("_top", S.top_class(F.col("_m.scores")))
    if lexicon is not None:
        fallback = (S.polarity_sentiment if weighted else S.lexicon_sentiment)(
            with_model.drop("sentiment_text", "scored"), lexicon)
        fb_name = "polarity" if weighted else "lexicon"
    else:
        fallback = with_model.withColumns({"sentiment_label": F.lit("neutral"),
                                           "sentiment_score": F.lit(0.5)})
        fb_name = "none"
    use_model = F.col("scored") & F.col("_top").isNotNull()
    out = fallback.withColumns({
        "sentiment_label": F.when(~F.col("scored"), "neutral")
        .when(use_model, S.normalize_label(F.col("_top.label"))).otherwise(F.col("sentiment_label")),
        "sentiment_score": F.when(~F.col("scored"), 0.5)
        .when(use_model, F.col("_top.score")).otherwise(F.col("sentiment_score")),
        "scorer": F.when(~F.col("scored"), "short").when(use_model, F.col("_m.model"))
        .otherwise(F.lit(fb_name)),
    })
    out = S.apply_positive_threshold(out, threshold)
    out = out.withColumn(
        "polarity_score",
        F.when(F.col("scorer").isin("polarity", "lexicon", "none", "short"), F.col("sentiment_score"))
        .otherwise(S.polarity_from_confidence(F.col("sentiment_label"), F.col("sentiment_score"))))
    return out.drop("_m", "_top", "sentiment_text", "scored", "polarity", "n_pos", "n_neg")


def lexicon_classifier_loader(weights: dict[str, float]) -> Loader:
    """A small three-class classifier over a weighted lexicon.

    Each text's score is the sum of its words' weights; the class
    probabilities are the softmax of (-3 score, 0.5, 3 score) over
    (negative, neutral, positive), so a text without such words is neutral.  Useful where no trained model exists,
    and as a deterministic classifier for testing the inference path.
    """
    table = dict(weights)

    def load():
        def predict(texts: list) -> list:
            out = []
            for t in texts:
                s = sum(table.get(w.strip(".,!?;:\"'()").lower(), 0.0) for w in t.split())
                s = max(-100.0, min(100.0, 3 * s))
                z = [math.exp(-s), math.exp(0.5), math.exp(s)]
                tot = sum(z)
                out.append([{"label": lab, "score": v / tot}
                            for lab, v in zip(("negative", "neutral", "positive"), z)])
            return out
        return predict
    return load
