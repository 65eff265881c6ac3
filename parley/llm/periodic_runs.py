"""Passages that repeat themselves over and over: maximal periodic runs of words.

A run of period q is q words repeated at least three times in a row.  Each of
its words equals the one q further on, over a stretch with a guaranteed least
length.  A gram of that length which occurs twice at distance q is a seed; it
is extended along its diagonal (all pairs of words q apart) as far as they match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import mix

#: Words of the shortest run.
LEAST_WORDS = 24

#: A run repeats its period so many times at least.
LEAST_REPEATS = 3

#: Two thirds of the shortest run: so many words match in a run of any period, and twice the period.
SHORTEST_GRAM = 16

#: Words looked at together.
WORDS_HELD = 1 << 18

RUN = "array<struct<start:long,length:long,period:long>>"


def doubled(grams: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all grams of 2k words, from those of k words."""
    return mix(grams[:-k] * np.uint64(0x9E3779B97F4A7C15) + grams[k:])


def shortest_grams(words: np.ndarray) -> np.ndarray:
    grams, k = words, 1
    while k < SHORTEST_GRAM and len(grams) > k:
        grams, k = doubled(grams, k), 2 * k
    return grams if k == SHORTEST_GRAM else grams[:0]


def extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each word equals the one ``lag`` further on."""
    end, step, most = at, 64, len(words) - lag
    while end < most:
        stop = min(end + step, most)
        differs = np.flatnonzero(words[end:stop] != words[end + lag:stop + lag])
        if len(differs):
            end += int(differs[0])
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > 0:
        stop = max(start - step, 0)
        differs = np.flatnonzero(words[stop:start] != words[stop + lag:start + lag])
        if len(differs):
            start = stop + int(differs[-1]) + 1
            break
        start, step = stop, 2 * step
    return start, end


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each maximal run in one text's word hashes, by start and period.

    Periods up to k are sought with grams of k words, k doubling from 16.  A
    run of such a period has at least k matching words, and no shorter than
    its period: a gram's next occurrence in it is therefore exactly one
    period on, so only neighbouring occurrences need to be paired.
    """
    found = []
    grams, k, tried = shortest_grams(words), SHORTEST_GRAM, 0
    while len(words) >= max(LEAST_WORDS, LEAST_REPEATS * (tried + 1)) and len(grams):
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            break
        at = order[again]
        lag = order[again + 1] - at
        fits = (lag > tried) & (lag <= k)
        at, lag = at[fits], lag[fits]
        by_lag = np.lexsort((at, lag))
        at, lag = at[by_lag], lag[by_lag]
        # A seed one word after another on its diagonal lies in the same stretch.
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = (np.diff(lag) != 0) | (np.diff(at) != 1)
        covered: dict[int, int] = {}
        for seed, period in zip(at[fresh].tolist(), lag[fresh].tolist()):
            if seed < covered.get(period, 0):
                continue
            start, end = extended(words, seed, period)
            covered[period] = end
            if end - start + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.append((start, end - start + period, period))
        tried = k
        grams, k = doubled(grams, k) if len(grams) > k else grams[:0], 2 * k
    return sorted(found, key=lambda run: (run[0], run[2]))


def with_repeated_grams(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The numbers of the texts in which a shortest gram occurs twice; no other text has a run."""
    grams = shortest_grams(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:len(grams)] == text[len(words) - len(grams):])
    keys = mix(grams[inside] + text[inside].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text[inside[np.isin(keys, repeated)]]) if len(repeated) else np.zeros(0, dtype=np.int64)


def texts_by_words(texts) -> Iterator[list[list[bytes]]]:
    """The words of texts, in lists of texts with about ``WORDS_HELD`` words; null counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or b"").split())
        size += len(held[-1]) + 1
        if size >= WORDS_HELD:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find each text's periodic runs and the text without their repeats.

    Words are separated by ASCII white space and numbered from 0.  One row for
    each row of ``docs``, repeated ones too: id, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``: the words joined
    by single spaces, leaving out those of a run after its first period.  Runs
    may overlap.  A null or empty text has no runs and an empty collapsed text.
    A text is handled whole, however long; a task holds little besides.
    """
    def find(batches):
        import pyarrow as pa

        for batch in batches:
            first = 0
            for texts in texts_by_words(batch.column(1)):
                bounds = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
                hashes = np.fromiter((hash(word) for words in texts for word in words), np.int64, bounds[-1]).view(np.uint64)
                runs: list[list] = [[] for _ in texts]
                for i in with_repeated_grams(hashes, bounds).tolist():
                    runs[i] = periodic_runs(hashes[bounds[i]:bounds[i + 1]])
                    kept = np.ones(len(texts[i]), dtype=bool)
                    for start, length, period in runs[i]:
                        kept[start + period:start + length] = False
                    texts[i] = [texts[i][j] for j in np.flatnonzero(kept).tolist()]
                parts = np.array([run for found in runs for run in found], dtype=np.int64).reshape(-1, 3)
                offsets = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(parts[:, i]) for i in range(3)], ["start", "length", "period"])
                collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed],
                                                 ["id", "runs", "collapsed"])
                first += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(find, f"id {kind}, runs {RUN}, collapsed string").withColumnRenamed("id", id_col)


def describe_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each text's number of runs, its strongest run and digests of all runs and of the collapsed text.

    The strongest run repeats its period most often; ties go to the smallest
    start, then period.  Without runs it is null.
    """
    ranked = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                          .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                          .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                          .otherwise(F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.get(F.col("_ranked"), F.lit(0))
    return collapsed.withColumn("_ranked", ranked).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * get(_ranked, 0).length div get(_ranked, 0).period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
