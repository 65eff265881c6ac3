"""A sentiment classifier learned from messages that earlier models labelled.

Texts become hashed words, and a multinomial logistic regression is fitted on
all labelled rows in the cluster.  Its L1 penalty keeps weights only for words
whose link with a label is stronger than chance, so the model is small and a
corpus whose labels have nothing to do with the words gets the commonest label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.operators import sentiment as S
from parley.operators.inference import Loader
from parley.schema import SENTIMENT_LABELS

#: Classifiers whose labels are learned.
TEACHERS = ("xlm-sent-3", "tw-sent-3")

#: Words are hashed to so many features.
FEATURES = 1 << 17

#: One labelled text in so many is held out.
HELD_OUT = 5

#: Standard deviations of chance that a word's link with a label has to exceed.
CHANCE = 4.0

_INPUT, _FEATURES = "_words", "_features"


def words_of(text: str) -> Column:
    """The distinct words of a prepared text, as word statistics see them."""
    return F.array_distinct(X.word_tokens(X.clean_text(text)))


def labelled_rows(scored: DataFrame, teachers: Sequence[str] = TEACHERS) -> DataFrame:
    """The rows that one of the ``teachers`` scored, with their prepared text and whether it is held out."""
    rows = S.prepare_sentiment_text(scored.where(F.col("scorer").isin(*teachers)))
    return rows.withColumn("held_out", F.pmod(F.xxhash64("sentiment_text", F.lit("held out")), F.lit(HELD_OUT)) == 0)


def with_features(df: DataFrame) -> DataFrame:
    hashed = HashingTF(inputCol=_INPUT, outputCol=_FEATURES, numFeatures=FEATURES, binary=True)
    return hashed.transform(df.withColumn(_INPUT, words_of("sentiment_text")))


def train_sentiment_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the classifier on the labelled rows that aren't held out; None without any.

    Rows with equal text and label are counted before they are used, so a
    greeting that everyone sends is one weighted row.
    """
    number = F.array_position(F.array(*map(F.lit, SENTIMENT_LABELS)), F.col("sentiment_label")) - 1
    rows = labelled.where("NOT held_out").groupBy("sentiment_text", number.cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = with_features(rows).select(_FEATURES, "label", "weight").persist()
    try:
        total = rows.agg(F.sum("weight")).first()[0]
        if not total:
            return None
        # Half a standard deviation is the most that a label's share can vary by.
        penalty = CHANCE * 0.5 / total ** 0.5
        return LogisticRegression(featuresCol=_FEATURES, labelCol="label", weightCol="weight", family="multinomial",
                                  regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-4).fit(rows)
    finally:
        rows.unpersist()


def apply_model(messages: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Label every message with its most probable class; texts too short to score, and all without a model, are neutral at 0.5."""
    prepared = S.prepare_sentiment_text(messages)
    if model is None:
        return prepared.withColumns({"sentiment_label": F.lit("neutral"), "sentiment_score": F.lit(0.5)})
    model = model.copy().setFeaturesCol(_FEATURES).setProbabilityCol("_chances").setRawPredictionCol("").setPredictionCol("")
    found = model.transform(with_features(prepared)).withColumn("_chances", vector_to_array("_chances"))
    best = F.array_max("_chances")
    label = F.get(F.array(*map(F.lit, SENTIMENT_LABELS)), (F.array_position("_chances", best) - 1).cast("int"))
    return found.withColumns({
        "sentiment_label": F.when(F.col("scored"), label).otherwise("neutral"),
        "sentiment_score": F.when(F.col("scored"), best).otherwise(0.5)}).drop(_INPUT, _FEATURES, "_chances")


def label_messages(messages: DataFrame, model: LogisticRegressionModel | None, labelled: DataFrame) -> DataFrame:
    """Every message with the model's label, and whether its text is among those held out."""
    held_out = labelled.where("held_out").select("sentiment_text", F.lit(True).alias("held_out")).distinct()
    found = apply_model(messages, model).join(held_out, "sentiment_text", "left")
    return found.withColumn("held_out", F.col("scored") & F.coalesce("held_out", F.lit(False))).drop("sentiment_text", "scored")


def evaluate(labelled: DataFrame, model: LogisticRegressionModel | None, lexicon: S.Lexicon) -> DataFrame:
    """How many labelled rows are held out, and the shares of them that the model and the word lists label as recorded."""
    rows = labelled.where("held_out").withColumnRenamed("sentiment_label", "recorded")
    learned = apply_model(rows, model).withColumnRenamed("sentiment_label", "learned").drop("sentiment_score", "sentiment_text", "scored")
    share = lambda name: F.avg((F.col(name) == F.col("recorded")).cast("int"))
    return S.score_messages(learned, lexicon).agg(F.count(F.lit(1)).alias("n_rows"), share("learned").alias("model_share"),
                                                  share("sentiment_label").alias("word_list_share"))


def word_weights(model: LogisticRegressionModel, labelled: DataFrame) -> dict[str, list[float]]:
    """The weights of the words that the model uses, one for each class, and under "" its intercepts.

    The penalty leaves few words, so they fit in memory.
    """
    coefficients = model.coefficientMatrix.toArray()
    used = coefficients.any(axis=0).nonzero()[0].tolist()
    words = labelled.select(F.explode(words_of("sentiment_text")).alias("word")).distinct().select("word", F.array("word").alias(_INPUT))
    hashed = HashingTF(inputCol=_INPUT, outputCol=_FEATURES, numFeatures=FEATURES, binary=True).transform(words)
    place = F.get(F.unwrap_udt(_FEATURES)["indices"], F.lit(0))
    wanted = labelled.sparkSession.createDataFrame([(i,) for i in used], "place int")
    found = hashed.select("word", place.alias("place")).join(F.broadcast(wanted), "place").collect()
    return {"": list(map(float, model.interceptVector)), **{r["word"]: coefficients[:, r["place"]].tolist() for r in found}}


def learned_classifier_loader(weights: dict[str, list[float]]) -> Loader:
    """The classifier as a plain function of texts, for scoring live messages in Python workers."""
    def load():
        import math
        import re

        word = re.compile(r"\w+")
        intercepts = weights.get("", [0.0] * len(SENTIMENT_LABELS))

        def predict(texts: list) -> list:
            found = []
            for text in texts:
                sums = list(intercepts)
                for w in set(word.findall(text.lower())):
                    for i, x in enumerate(weights.get(w, ())):
                        sums[i] += x
                top = max(sums)
                chances = [math.exp(x - top) for x in sums]
                found.append([{"label": label, "score": c / sum(chances)} for label, c in zip(SENTIMENT_LABELS, chances)])
            return found
        return predict
    return load
