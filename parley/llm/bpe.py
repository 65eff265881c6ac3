"""Byte-level BPE encoding and decoding with a transducer that is built while it runs."""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import runs
from parley.llm.tokens import ChunkEncoder, broadcast_file

#: Splits a text into the stretches that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text, or tokens, that a worker turns into Python objects at once, but for single longer texts.
RUN = 1 << 19

#: States kept before the transducer starts afresh.
MOST_STATES = 50_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ranks from the lines ``<base64> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(word: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """The defining rule: join the adjacent pair of lowest rank, leftmost first, until none is a token.

    With ``below``, only pairs of a lower rank are joined.
    """
    most = len(ranks) if below is None else below
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, most), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= most:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class BpeTransducer:
    """Reads a stretch byte by byte and emits its tokens as soon as they are certain.

    A sequence of tokens is the BPE encoding of its bytes exactly if every
    adjacent pair of tokens is the encoding of the pair's bytes, since no
    merge then crosses a boundary.  So the merges are a nondeterministic
    transducer: at each byte a token may end if it fits the token before.  A
    deterministic state is the set of paths still open, each with the tokens
    it has not yet shared with all others and the bytes of the token it is
    in.  A token is emitted once every open path contains it, after a
    look-ahead of at most a few tokens.  States and moves are made when first
    needed and then remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The tokens as a tree of bytes; node 0 stands between two tokens.
        self.below: dict[int, int] = {}
        self.ends, self.inner = [-1], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                if node << 8 | byte not in self.below:
                    self.below[node << 8 | byte] = len(self.ends)
                    self.ends.append(-1)
                    self.inner.append(False)
                node = self.below[node << 8 | byte]
            self.ends[node] = rank
        self.edges: dict[tuple[int, int], list[tuple[int, int]] | None] = {}
        self.restart()

    def restart(self) -> None:
        self.fits: dict[int, bool] = {}  # by last token and next one, in one number
        # A state: the last token emitted (-1: none that matters), and the open paths, each a node and the tokens before it.
        self.states = [(-1, (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]] | None:
        """The parts that stand at one edge of a token while it is built (side 0: left, -1: right).

        Each comes with the rank of the merge that ends it.  None for a token
        that merging never builds.
        """
        if (token, side) not in self.edges:
            end, part, found = len(self.ranks), self.tokens[token], []
            while found is not None:
                found.append((self.ranks[part], end))
                if len(part) == 1:
                    break
                end = self.ranks[part]
                halves = merge(part, self.ranks, below=end)
                part = halves[side]
                if len(halves) != 2:
                    found = None
            self.edges[token, side] = found
        return self.edges[token, side]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether no merge crosses the boundary between two tokens.

        A merge needs parts of lower rank, so merging runs through the ranks
        in order.  Two parts at the boundary merge if their pair's rank comes
        before the merges that end either, or equals that to its right.
        """
        pair = last << 32 | token
        known = self.fits.get(pair)
        if known is None:
            known = self.fits[pair] = self.stay_apart(self.edge(last, -1) if last >= 0 else [], self.edge(token, 0))
        return known

    def stay_apart(self, left: list[tuple[int, int]] | None, right: list[tuple[int, int]] | None) -> bool:
        """Whether none of the parts at the end of one token merges with one at the start of the next."""
        if left is None or right is None:
            return False
        rank_of, tokens = self.ranks.get, self.tokens
        for a, a_ends in left:
            for b, b_ends in right:
                if a < b_ends and b < a_ends:
                    rank = rank_of(tokens[a] + tokens[b])
                    if rank is not None and rank < a_ends and rank <= b_ends:
                        return False
        return True

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens emitted on the way there."""
        paths = self.states[state]
        last = paths[0]
        below, inner, fits, opened, ended = self.below.get, self.inner, self.fits.get, [], False
        for path in paths[1:]:
            node = below(path[0] << 8 | byte)
            if node is None:
                continue
            before = path[1:]
            if inner[node]:
                opened.append((node, *before))
            if not ended:
                token = self.ends[node]
                if token >= 0:
                    left = before[-1] if before else last
                    fit = fits(left << 32 | token)
                    if self.may_follow(left, token) if fit is None else fit:
                        opened.append((0, *before, token))
                        ended = True  # the encoding of the bytes so far is unique
        shared = opened[0][1:]
        if shared:
            for path in opened:
                while path[1:len(shared) + 1] != shared:
                    shared = shared[:-1]
            if shared:
                last, opened = shared[-1], [(path[0], *path[len(shared) + 1:]) for path in opened]
        if min(map(len, opened)) > 1:
            last = -1  # each path has tokens of its own to go by
        after = (last, *opened)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state << 8 | byte] = found = (number, shared)
        return found

    def encode(self, stretch: bytes) -> list[int]:
        whole = self.ranks.get(stretch)
        if whole is not None:
            return [whole]
        if len(self.states) > MOST_STATES or len(self.fits) > 2 * MOST_STATES:
            self.restart()
        state, out = 0, []
        known = self.moves.get
        for byte in stretch:
            state, tokens = known(state << 8 | byte) or self.move(state, byte)
            if tokens:
                out += tokens
        # One path ends a token here: the encoding of all bytes read.
        return out + next(list(tokens) for node, *tokens in self.states[state][1:] if not node)


def decode_stream(blocks: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of ids that arrive in blocks; a character split between tokens or blocks waits for its last byte.

    Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield machine.decode(b"".join(map(tokens.__getitem__, block.tolist())))
    yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def ranks_encoder(content: bytes) -> ChunkEncoder:
    """An encoder for a rank file, kept by a worker process for its next tasks."""
    import regex

    transducer = BpeTransducer(parse_ranks(content))
    stretches = regex.compile(SPLIT_PATTERN).findall
    return ChunkEncoder(lambda strings: [array("I", [t for s in stretches(x) for t in transducer.encode(s.encode())]).tobytes() for x in strings])


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: ``(id, ids array<int>)``.

    ``ranks_path`` names a file of token ranks.  A null text counts as empty
    and gives an empty list.  Every row is encoded by itself, so repeated
    rows and null ids come back as they are; other columns are dropped.
    """
    content = broadcast_file(docs.sparkSession, ranks_path)

    def encode(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        encoder = ranks_encoder(content.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for first, end in runs(sizes.astype(np.int64), RUN):
                part = batch.slice(first, end - first)
                ids, at = encoder([text or "" for text in part.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids",
               block: int = 1 << 16) -> DataFrame:
    """The text of every list of ids, next to it: ``(id, ids, text)``; null ids decode to an empty text."""
    content = broadcast_file(encoded.sparkSession, ranks_path)

    def decode(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        ranks = parse_ranks(content.value)
        tokens = sorted(ranks, key=ranks.get)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for first, end in runs(sizes.astype(np.int64), RUN):
                part = batch.slice(first, end - first)
                lists, texts = part.column(1), []
                for row in range(len(lists)):
                    ids = lists[row].values
                    ids = np.zeros(0, dtype=np.int32) if ids is None else ids.to_numpy(zero_copy_only=False)
                    texts.append("".join(decode_stream((ids[i:i + block] for i in range(0, len(ids), block)), tokens)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"id {kind}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})
