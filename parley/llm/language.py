"""Language identification of mixed-language text by a Viterbi pass over the scores of its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import SLICE_CHARS, slices
from parley.llm.texts import LETTER, Texts, character_tables

#: First and last code points of scripts' letters; letters elsewhere belong to script 0.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
}

#: Hashed letter trigrams that a language's model counts.
TRIGRAMS = 1 << 16

#: Added to every count.
SMOOTHING = 0.5

#: Share of a language's letters above which a script is one of its scripts.
SCRIPT_SHARE = 0.02

#: Score of a language for a word in a script that it doesn't use.
FOREIGN_SCRIPT = -1e4

#: Scores held at once: letters times languages.
SCORES_HELD = 1 << 23

UNDETERMINED = "und"

SPAN = "array<struct<start:int,length:int,lang:string>>"


@lru_cache(maxsize=1)
def scripts() -> np.ndarray:
    """The script number of every code point."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first:last + 1] = number
    return table


def letters_and_trigrams(batch: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all letters, and the hashed trigram around each; what is no letter counts as a gap."""
    letters = (batch.bits & LETTER) != 0
    lower = np.where(letters, character_tables()[1][batch.codes], 0).astype(np.uint64)
    first = batch.firsts()
    before = np.where(first, 0, np.roll(lower, 1))
    after = np.where(np.roll(first, -1), 0, np.roll(lower, -1))
    code = (before * np.uint64(0x1F123BB5) + lower * np.uint64(0x9E3779B1) + after * np.uint64(0x85EBCA77)) * np.uint64(0xC2B2AE3D27D4EB4F)
    at = np.flatnonzero(letters)
    return at, (code[at] >> np.uint64(48)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log probabilities of trigrams (``TRIGRAMS`` rows) and penalties by script, one column for a language."""

    languages: list[str]
    trigrams: np.ndarray
    by_script: np.ndarray


def train_languages(docs: DataFrame, rows_per_language: int = 4000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from the labelled rows of ``docs``; rows with a null language or text are left out.

    Of each language about ``rows_per_language`` rows are used, chosen by a
    hash of their id.  The driver receives at most ``TRIGRAMS`` counts for a
    language.  Without labelled rows the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((TRIGRAMS, 0), np.float32), np.zeros((len(SCRIPT_RANGES) + 1, 0), np.float32))
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, texts in ((first, piece) for first, _, pieces in runs_of_pieces(batch.column(0).to_pylist(), SLICE_CHARS) for piece in pieces):
                data = Texts(texts)
                at, codes = letters_and_trigrams(data)
                number = np.searchsorted(data.bounds, at, side="right") - 1
                own = langs[first:first + len(texts)]
                for lang in set(own):
                    mine = (own == lang)[number]
                    found = np.concatenate([np.bincount(codes[mine], minlength=TRIGRAMS),
                                            np.bincount(scripts()[data.codes[at[mine]]], minlength=len(SCRIPT_RANGES) + 1)])
                    sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            codes = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.astype(np.int32)), pa.array(found[codes])], ["lang", "code", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    table = np.zeros((TRIGRAMS + len(SCRIPT_RANGES) + 1, len(names)))
    columns = np.array([names.index(lang) for lang in found["lang"].to_pylist()], dtype=np.int64)
    table[found["code"].to_numpy(), columns] = found["n"].to_numpy()
    trigrams, by_script = table[:TRIGRAMS] + SMOOTHING, table[TRIGRAMS:]
    used = by_script >= SCRIPT_SHARE * np.maximum(by_script.sum(0), 1)
    # A script that no language uses narrows nothing.
    penalty = np.where(used | ~used.any(1, keepdims=True), 0, FOREIGN_SCRIPT)
    return LanguageModel(names, np.log(trigrams / trigrams.sum(0)).astype(np.float32), penalty.astype(np.float32))


@dataclass
class Steps:
    """How a best path can have reached each word: a bit for each language (kept or not) and the language left if not."""

    kept: np.ndarray
    left: np.ndarray


def walk_forward(scores: np.ndarray, bounds: np.ndarray, switch: float, total: np.ndarray) -> tuple[Steps, np.ndarray]:
    """Carry each text's best totals by language over its words (rows of ``scores``), all texts together."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    total = total[order]
    kept = np.zeros((len(scores), -(-scores.shape[1] // 8)), dtype=np.uint8)
    left = np.zeros(len(scores), dtype=np.uint8 if scores.shape[1] < 256 else np.int32)
    for t, a in enumerate(active_texts(sizes)):
        now = total[:a]
        top = now.argmax(1)
        changed = now[np.arange(a), top][:, None] - switch
        at = starts[:a] + t
        kept[at] = np.packbits(now >= changed, axis=1)
        left[at] = top
        now = np.maximum(now, changed) + scores[at]
        total[:a] = now - now.max(1, keepdims=True)
    back = np.empty_like(total)
    back[order] = total
    return Steps(kept, left), back


def walk_back(steps: Steps, bounds: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of every word, given that after its text's last one; also those before the first words."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, state = bounds[:-1][order], state[order]
    best = np.zeros(len(steps.left), dtype=steps.left.dtype)
    for t, a in reversed(list(enumerate(active_texts(sizes[order])))):
        at, now = starts[:a] + t, state[:a]
        best[at] = now
        stays = (steps.kept[at, now >> 3] >> (7 - (now & 7))) & 1
        state[:a] = np.where(stays, now, steps.left[at])
    back = np.empty_like(state)
    back[order] = state
    return best, back


def active_texts(sizes: np.ndarray) -> np.ndarray:
    """For each step over words, how many of the texts (longest first) still have a word."""
    steps = int(sizes[0]) if len(sizes) else 0
    return np.searchsorted(-sizes, -np.arange(steps), side="left")


def best_paths(pieces: Iterable[tuple[np.ndarray, np.ndarray]], n: int, k: int, switch: float) -> np.ndarray:
    """The best language of every word of ``n`` texts.

    A text's path maximises the sum of its words' scores less ``switch`` for
    each change of language.  The texts come in pieces, each with the scores
    of its words (one row a word) and every text's bounds in them.  Only the
    steps are kept of a piece, about a bit for each word and language.
    """
    total = np.zeros((n, k), dtype=np.float32)
    walked = []
    for scores, bounds in pieces:
        steps, total = walk_forward(scores, bounds, switch, total)
        walked.append((steps, bounds))
    state = total.argmax(1)
    found = []
    while walked:
        best, state = walk_back(*walked.pop(), state)
        found.append(best)
    return np.concatenate(found[::-1]) if found else np.zeros(0, dtype=np.int64)


def pieces_of(text: str, chars: int) -> Iterator[str]:
    """A text in pieces of at most ``chars`` characters that end between words; only a longer word is cut."""
    start = 0
    while len(text) - start > chars:
        end = start + chars
        gap = end
        while gap > start and text[gap - 1].isalpha():
            gap -= 1
        yield text[start:(end := gap if gap > start else end)]
        start = end
    yield text[start:]


def runs_of_pieces(texts: list[str | None], chars: int) -> Iterator[tuple[int, int, Iterator[list[str]]]]:
    """Texts in runs of about ``chars`` characters: first index, number of texts and the run's pieces.

    Short texts share a run with one piece.  A longer text is a run of its own with several pieces.
    """
    for first, run in slices(texts, chars):
        if len(run[-1]) <= chars:
            yield first, len(run), iter([run])
            continue
        if run[:-1]:
            yield first, len(run) - 1, iter([run[:-1]])
        yield first + len(run) - 1, 1, ([piece] for piece in pieces_of(run[-1], chars))


def by_length(batch) -> tuple:
    """Ids and texts of a batch, shortest first: the texts of a run then take about as many steps as each other."""
    texts = batch.column(1).to_pylist()
    order = np.argsort([len(text or "") for text in texts], kind="stable")
    return batch.column(0).take(order), [texts[i] for i in order.tolist()]


class RunWords:
    """The words with letters of a run of texts: letters, first and last characters, and which fit each language."""

    def __init__(self, known: LanguageModel, n: int):
        self.known, self.n, self.offset = known, n, 0
        self.counts = np.zeros(n, dtype=np.int64)
        self.letters, self.starts, self.ends, self.likely = [], [], [], []

    def scores(self, pieces: Iterator[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each piece's word scores by language with the texts' bounds, noting the words on the way."""
        for texts in pieces:
            data = Texts(texts)
            at, codes = letters_and_trigrams(data)
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) > 1) | data.firsts()[at[1:]]
            word = np.flatnonzero(new)
            first = at[word]
            text = np.searchsorted(data.bounds, first, side="right") - 1
            shift = self.offset - data.bounds[text]
            letters = np.diff(np.append(word, len(at)))
            self.letters.append(letters.astype(np.int32))
            self.starts.append((first + shift).astype(np.int32))
            self.ends.append((first + letters + shift).astype(np.int32))
            counts = np.bincount(text, minlength=self.n)
            self.counts += counts
            self.offset += len(data.codes)
            known = self.known
            found = np.zeros((len(word), len(known.languages)), dtype=np.float32)
            if found.size:
                found = np.add.reduceat(known.trigrams[codes], word, axis=0) + known.by_script[scripts()[data.codes[first]]]
            self.likely.append(np.packbits(found > -np.log(TRIGRAMS) * letters[:, None], axis=1))
            yield found, np.concatenate([[0], np.cumsum(counts)])

    def fits(self, best: np.ndarray) -> np.ndarray:
        """Whether each word is likelier in its language than by chance."""
        bits = np.concatenate(self.likely)
        return (bits[np.arange(len(best)), best >> 3] >> (7 - (best & 7))) & 1


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = 12.0, with_spans: bool = True,
                       id_col: str = "doc_id", text_col: str = "text", with_fit: bool = False) -> DataFrame:
    """Label each text's spans and the text itself.

    One row for each row of ``docs``: id, ``lang_pred`` (the language of most
    letters), ``score`` (its share of the letters) and, unless
    ``with_spans=False``, ``spans``: first character, length and language of
    each stretch.  ``with_fit=True`` adds ``fit``: the share of letters in words
    that are likelier in their language than by chance.  A null text, one without letters, or any text under a
    model without languages is ``und`` with score 0 and no spans.  Only texts
    are looked at, so repeated rows are alike.  A very long text is read in
    pieces that hand on the path's state, so its spans are those of the whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        import pyarrow as pa

        known = shared.value
        k = len(known.languages)
        names = [*known.languages, UNDETERMINED]
        chars = min(SLICE_CHARS, SCORES_HELD // max(k, 1))
        for keys, (first, n, pieces) in ((keys, run) for keys, texts in map(by_length, batches) for run in runs_of_pieces(texts, chars)):
            words = RunWords(known, n)
            if k:
                best = best_paths(words.scores(pieces), n, k, switch)
            else:
                best = np.zeros(0, dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(words.counts)])
            fit, votes = np.zeros(n), np.zeros((n, max(k, 1)))
            if len(best):
                weights = np.concatenate(words.letters)
                text = np.repeat(np.arange(n), words.counts)
                fit = np.bincount(text, weights * words.fits(best), minlength=n)
                votes = np.bincount(text * k + best, weights, minlength=n * k).reshape(n, k)
            letters = votes.sum(1)
            top = np.where(letters > 0, votes.argmax(1), k)
            out = [keys.slice(first, n), pa.array([names[i] for i in top], pa.string()), pa.array(votes.max(1) / np.maximum(letters, 1))]
            if with_spans:
                fresh = np.ones(len(best), dtype=bool)
                fresh[1:] = np.diff(best.astype(np.int32)) != 0
                fresh[bounds[:-1][np.diff(bounds) > 0]] = True
                span = np.flatnonzero(fresh)
                last = np.append(span[1:], len(best)) - 1
                begin, stop = (np.concatenate(words.starts)[span], np.concatenate(words.ends)[last]) if len(span) else (span, span)
                parts = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array((stop - begin).astype(np.int32)),
                                                    pa.array([names[i] for i in best[span]], pa.string())], ["start", "length", "lang"])
                out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(span, bounds).astype(np.int32)), parts))
            if with_fit:
                out.append(pa.array(fit / np.maximum(letters, 1)))
            yield pa.RecordBatch.from_arrays(out, ["id", "lang_pred", "score", *["spans"] * with_spans, *["fit"] * with_fit])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double" + f", spans {SPAN}" * with_spans + ", fit double" * with_fit).withColumnRenamed("id", id_col)
