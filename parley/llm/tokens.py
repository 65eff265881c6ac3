"""Whole texts to token ids, encoding each distinct chunk of text about once a worker."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from parley.llm.texts import LETTER, SPACE, SYMBOL, Texts

#: Chunks that a worker remembers; their ids take about 30 bytes each.
REMEMBERED = 3_000_000


def broadcast_file(spark: SparkSession, path: str):
    """A vocabulary file, read once by the driver and broadcast (at most a few MB)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class ChunkEncoder:
    """Token ids of texts, joined from the ids of their chunks.

    A chunk starts at a space before a visible character and at a symbol after
    a letter.  The usual split patterns end a pretoken at both places, so a
    chunk's ids don't depend on its surroundings.  Prose repeats its words:
    ``encode``, which gives the ids of each of a list of strings, sees a
    chunk once until ``REMEMBERED`` others have come.  Chunks are told apart
    by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (plus the total)."""
        batch = Texts(texts)
        n = len(batch.codes)
        if not n:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(batch) + 1, dtype=np.int64)
        space = (batch.bits & SPACE) != 0
        cut = batch.firsts()
        cut[:-1] |= (batch.codes[:-1] == 32) & ~space[1:]
        cut[1:] |= ((batch.bits[:-1] & LETTER) != 0) & ((batch.bits[1:] & SYMBOL) != 0)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)
        keys, where, chunk = np.unique(batch.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        slot = self._learn(keys, where, starts, ends, batch.joined)[chunk]
        sizes = self.sizes[slot]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[slot] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, batch.bounds)]

    def _learn(self, keys: np.ndarray, where: np.ndarray, starts: np.ndarray, ends: np.ndarray, joined: str) -> np.ndarray:
        """Encode the chunks not yet known; the place of every key."""
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            first = where[new]
            coded = self.encode([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
            self.at = np.insert(self.at, place[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, place[new], sizes)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), dtype=np.uint32)])
            place = np.searchsorted(self.keys, keys)
        return place


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> ChunkEncoder:
    """An encoder for a tokenizer.json of the tokenizers library, without special tokens.

    A worker process keeps it, and the chunks it remembers, for its next tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(strings: list[str]) -> list[bytes]:
        return [array("I", tokenizer.encode(s, add_special_tokens=False).ids).tobytes() for s in strings]

    return ChunkEncoder(encode)
