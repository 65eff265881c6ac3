"""Packing documents into fixed-length training sequences, neighbours by content side by side."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import slices
from parley.llm.texts import Texts, sums_by_text
from parley.llm.tokens import broadcast_file, library_encoder

#: Bits of each of the three coordinates of a Hilbert key.
CURVE_BITS = 20

PIECES = ("doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Where points of an integer grid (one row each) lie along the Hilbert curve.

    Skilling's method ("Programming the Hilbert curve", 2004): undo the
    rotations bit by bit, Gray-encode, then interleave the coordinates' bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[n - 1] & q, q - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def content_points(texts: list[str], features: int = 4096) -> np.ndarray:
    """Three grid coordinates for each text from its hashed word vector.

    Words are hashed to ``features`` dimensions and projected by a fixed
    random matrix; the mean over a text's words is its point.  A text without
    words lies in the middle.
    """
    words = Texts(texts).words()
    matrix = np.random.default_rng(7).uniform(-1, 1, (features, 3))
    sums = sums_by_text(matrix[(words.hashes % np.uint64(features)).astype(np.int64)], words.bounds)
    means = sums / np.maximum(np.diff(words.bounds), 1)[:, None]
    return np.clip((means + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)


def along_curve(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, curve)``, range-partitioned and sorted by place on the Hilbert curve.

    Equal places, such as a large group of copies, are split between
    partitions by id.
    """
    def place(batches):
        import pyarrow as pa

        for batch in batches:
            keys = [hilbert_keys(content_points(texts)) for _, texts in slices(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(keys or [np.zeros(0, np.int64)]))],
                                             ["id", "text", "curve"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    placed = rows.mapInArrow(place, f"id {kind}, text string, curve long")
    return placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id", F.xxhash64("text"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``, one row for each piece of a document.

    Documents follow each other along the Hilbert curve, so a sequence holds
    texts with similar words.  Each partition fills its sequences to the end;
    only its last one needs padding.  A document is its text's ids and
    ``end_id``; a null text counts as empty, repeated rows are packed once
    each.  ``ids`` holds little-endian unsigned 32-bit integers.  The columns
    of ``docs`` other than id and text play no part.
    """
    content = broadcast_file(docs.sparkSession, tokenizer_path)

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = library_encoder(content.value)
        base = TaskContext.get().partitionId() << 40
        filled = 0  # tokens of this partition so far
        for batch in batches:
            for first, texts in slices(batch.column(1).to_pylist()):
                ids, at = encoder(texts)
                ids = np.insert(ids, at[1:], np.uint32(end_id))
                at = at + np.arange(len(at))  # with the end ids
                # Pieces begin where a document or a sequence does.
                seams = np.arange(-filled % length, at[-1], length)
                begins = np.union1d(at[:-1], seams)
                ends = np.append(begins[1:], at[-1])
                doc = np.searchsorted(at, begins, side="right") - 1
                place = filled + begins
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)).take(pa.array(doc)),
                    pa.array(begins - at[doc]), pa.array(ends - begins), pa.array(np.diff(at)[doc]),
                    pa.array(base + place // length), pa.array(place % length),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                filled += int(at[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = along_curve(docs, id_col, text_col)
    return ordered.select("id", "text").mapInArrow(pack, PIECES.format(kind=kind)).withColumnRenamed("doc_id", id_col)


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences from their pieces: ``(sequence_id, ids array<int>, n_tokens)``.

    A sequence that is not full is padded to ``length``, unless its size is a
    power of two.
    """
    def join(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for parts in batch.column(1).to_pylist():
                ids = np.frombuffer(b"".join(p["ids"] for p in parts), dtype=np.uint32).astype(np.int32)
                short = 0 if len(ids) & (len(ids) - 1) == 0 else length - len(ids)
                rows.append((np.pad(ids, (0, short), constant_values=pad_id), len(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([r[1] for r in rows], pa.int64())], ["sequence_id", "ids", "n_tokens"])

    parts = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.mapInArrow(join, "sequence_id long, ids array<int>, n_tokens long")
