"""Many texts as arrays of code points: character classes, words and 64-bit hashes of stretches.

Everything here works on whole batches with numpy, at a few nanoseconds a
character, whatever the script.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

LETTER, NUMBER, MARK, SPACE, SYMBOL, ALONE, UPPER = 1, 2, 4, 8, 16, 32, 64

#: Scripts written without spaces between words; each character counts as a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF),
            (0x20000, 0x323AF))

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class bits and the lower-case form of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "M": MARK, "P": SYMBOL, "S": SYMBOL}
    bits = np.zeros(0x110000, dtype=np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x20000):
        c = chr(i)
        small = c.lower()
        bits[i] = SPACE if c.isspace() else kinds.get(unicodedata.category(c)[0], 0)
        if small != c and len(small) == 1:
            bits[i] |= UPPER
            lower[i] = ord(small)
    bits[0x20000:0x323B0] = LETTER
    for first, last in UNSPACED:
        bits[first:last + 1] |= np.where(bits[first:last + 1] & LETTER, ALONE, 0).astype(np.uint8)
    return bits, lower


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, f, dtype=np.uint64)) for f in (_FACTOR, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Texts:
    """A batch of texts as one array of code points; text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: list[str]):
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
        self.bits = character_tables()[0][self.codes]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def firsts(self) -> np.ndarray:
        """True at the first character of every text."""
        out = np.zeros(len(self.codes) + 1, dtype=bool)
        out[self.bounds] = True
        return out[:-1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each stretch of characters, wherever it stands."""
        codes = self.codes if codes is None else codes
        up, down = _powers(max(1 << 21, 1 << len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def words(self) -> "Words":
        """Runs of letters, numbers and marks in lower case; characters of unspaced scripts stand alone."""
        inside = (self.bits & (LETTER | NUMBER | MARK)) != 0
        alone = (self.bits & ALONE) != 0
        cut = np.append(self.firsts() | ~inside | alone, True)
        cut[1:-1] |= ~inside[:-1] | alone[:-1]
        starts = np.flatnonzero(inside & cut[:-1])
        ends = np.flatnonzero(inside & cut[1:]) + 1
        lower = character_tables()[1][self.codes]
        return Words(starts, ends, self.hashes(starts, ends, lower), np.searchsorted(starts, self.bounds))


class Words:
    """Words of a batch: character positions, hashes, and the first word of each text (plus the total)."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends, self.hashes, self.bounds = starts, ends, hashes, bounds


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's stretch; 0 for empty ones."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
