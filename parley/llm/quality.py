"""Document quality: evidence from the text, weighed with what its site and section are known for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.common import look_up, slices, stored
from parley.llm.texts import LETTER, NUMBER, SPACE, SYMBOL, UPPER, Texts, sums_by_text

#: What the text classifier looks at, each a share or a mean over the whole text.
FEATURES = ("letters", "digits", "symbols", "capitals", "symbol runs", "words after a symbol", "repeated words",
            "repeated word pairs", "mean word length", "log words", "most frequent word", "bars and braces")


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; zeros for an empty one."""
    data = Texts(texts)
    words = data.words()
    n = np.maximum(np.diff(words.bounds), 1)
    visible = np.maximum(sums_by_text((data.bits & SPACE) == 0, data.bounds), 1)
    share = lambda mask, of: sums_by_text(mask, data.bounds) / of
    letters, symbols = (data.bits & LETTER) != 0, (data.bits & SYMBOL) != 0
    first = data.firsts()
    run = symbols & np.roll(symbols, 1) & ~first
    glued = letters & np.roll(symbols, 1) & ~first
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    pairs = words.hashes * np.uint64(3) + np.roll(words.hashes, 1)
    out = np.zeros((len(texts), len(FEATURES)))
    out[:, 0], out[:, 1] = share(letters, visible), share((data.bits & NUMBER) != 0, visible)
    out[:, 2], out[:, 4], out[:, 5] = share(symbols, visible), share(run, visible), share(glued, n)
    out[:, 3] = share((data.bits & UPPER) != 0, np.maximum(share(letters, 1), 1))
    out[:, 6] = sums_by_text(again, words.bounds) / n
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        if b - a > 1:
            out[i, 7] = 1 - len(np.unique(pairs[a + 1:b])) / (b - a - 1)
            out[i, 10] = np.unique(words.hashes[a:b], return_counts=True)[1].max() / (b - a)
    out[:, 8] = sums_by_text(words.ends - words.starts, words.bounds) / n / 10
    out[:, 9] = np.log1p(np.diff(words.bounds)) / 10
    out[:, 11] = share(np.isin(data.codes, [ord(c) for c in "|{}[]<>=\\"]), visible)
    return out


def expand(features: np.ndarray) -> np.ndarray:
    """Features, their square roots (which tell small shares from none) and a constant."""
    return np.hstack([features, np.sqrt(np.maximum(features, 0)), np.ones((len(features), 1))])


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    x = expand(features)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> np.ndarray:
    """Fit the text classifier on at most about ``most_rows`` labelled rows, chosen by a hash of their id.

    Rows with a null id, text or label are left out.  If the labels are all
    alike, or there are none, the classifier gives every text the same
    evidence.
    """
    rated = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    share = min(1.0, most_rows / max(rated.count(), 1))
    # Bounded by most_rows, so every task may hold the chosen ids.
    chosen = F.broadcast(rated.where(F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000))

    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            found = [text_features(texts) for _, texts in slices(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(list(np.concatenate(found or [np.zeros((0, len(FEATURES)))])), pa.list_(pa.float64())), batch.column(1)],
                                             ["features", "good"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").join(chosen, "id")
    sample = texts.select("text", "good").mapInArrow(measure, "features array<double>, good int").toArrow()
    good = sample["good"].to_numpy() > 0
    if not len(good) or good.all() or not good.any():
        return np.zeros(2 * len(FEATURES) + 1)
    return fit_logistic(np.array(sample["features"].to_pylist()), good.astype(float))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_weight(stats: DataFrame) -> Column:
    """How many rows the parent's mean counts for in a group's posterior, from the groups in ``stats`` (``n, total, prior``).

    The more the groups' means differ beyond what their sizes explain, the
    less they are drawn to the parent.
    """
    mean = F.col("total") / F.col("n")
    spread = stats.agg(F.sum(F.col("n") * (mean - F.col("prior")) ** 2).alias("between"), F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"),
                       F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("all")).first()
    # Method of moments: between = chance + (rows' variance) * between-group share.
    rho = min(0.5, max(1e-4, ((spread["between"] or 0) - (spread["chance"] or 0)) / (spread["all"] or 1)))
    return F.lit(1 / rho - 1)


def posterior(total: Column, n: Column, prior: Column, weight: Column) -> Column:
    """Posterior mean of a group under a beta prior centred on its parent's mean."""
    return (total + weight * prior) / (n + weight)


def visible_text(html: Column) -> Column:
    """A page without its tags, comments, scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def site_of(url: Column) -> tuple[Column, Column]:
    """The host of an address, without ``www.`` or ``m.``, and the first part of its path; null where it has none."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", "")
    return host, F.nullif(F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/+([^/]+)", 1), F.lit(""))


def rate_quality(docs: DataFrame, weights: np.ndarray, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = 0.5) -> DataFrame:
    """The probability that each document is good, from its text, its host and its path.

    ``host`` and ``path`` are columns of ``docs`` that say where a document
    comes from.  The text evidence of all other documents is summed by path,
    by host and over all; sparse paths are drawn to their host and sparse
    hosts to the whole.  One row for each row of ``docs``: id, ``text_quality`` (from the
    text alone), ``site_quality`` (from where it stands), ``quality`` (both)
    and ``kept`` (``threshold`` or more).  A text that is null or empty has
    quality 0, and counts for no site.  Null hosts or paths form one group each; repeated rows count
    each and are alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches):
        import pyarrow as pa

        for batch in batches:
            found = [1 / (1 + np.exp(-np.clip(expand(text_features(texts)) @ weights, -12, 12))) for _, texts in slices(batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate(found or [np.zeros(0)])),
                                              pa.array([not t for t in batch.column(3).to_pylist()], pa.bool_())], ["id", "host", "path", "p", "blank"])

    named = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                        F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    judged = stored(named.mapInArrow(judge, f"id {kind}, host string, path string, p double, blank boolean")
                    .withColumn("place", F.xxhash64("host", "path")), "text-evidence")
    paths = stored(judged.where("NOT blank").groupBy("place", "host").agg(F.count("*").alias("n"), F.sum("p").alias("total")), "path-evidence")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total"))
    usual = F.lit(paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5)
    host_weight = prior_weight(hosts.select(F.col("host_n").alias("n"), F.col("host_total").alias("total"), usual.alias("prior")))
    sites = stored(paths.join(hosts, "host").drop("host"), "site-evidence")
    host_mean = lambda own, one: posterior(F.col("host_total") - own, F.col("host_n") - one, usual, host_weight)
    path_weight = prior_weight(sites.withColumn("prior", host_mean(F.lit(0), F.lit(0))))
    # A document's own evidence is left out of its site's, else it would count twice.
    own, one = F.when(F.col("blank"), 0.0).otherwise(F.col("p")), F.when(F.col("blank"), 0).otherwise(1)
    site = F.coalesce(posterior(F.col("total") - own, F.col("n") - one, host_mean(own, one), path_weight), usual)
    judged = look_up(judged, sites, "place", "id").withColumn("site_quality", F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6)))
    # The text's evidence already assumes the usual share of good documents.
    total = log_odds(F.col("p")) + log_odds(F.col("site_quality")) - log_odds(F.least(F.greatest(usual, F.lit(1e-6)), F.lit(1 - 1e-6)))
    quality = F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-total)))
    return (judged.select(F.col("id").alias(id_col), F.when(F.col("blank"), 0.0).otherwise(F.col("p")).alias("text_quality"), "site_quality",
                    quality.alias("quality"), (quality >= threshold).alias("kept")))
