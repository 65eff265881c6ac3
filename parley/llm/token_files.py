"""Token ids in Arrow files of equal-length sequences, readable in place at any position."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import file_tasks, filesystem, slices, stored
from parley.llm.tokens import broadcast_file, library_encoder

#: Sequences of one record batch; a file is written batch by batch.
BATCH_SEQUENCES = 512

MANIFEST = "first_id {kind}, path string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' ids in ascending id order; the manifest of the files.

    A file ``<name>.arrow`` in Arrow's random-access format has one row for a
    sequence: ``ids``, a fixed-size list of ``length`` unsigned 16- or 32-bit
    integers, and ``mask``, a fixed-size list of booleans that are false on
    the padding of the last row.  ``<name>.docs.arrow`` lists its documents:
    id, first token and number of tokens, each with ``end_id``.

    A null text counts as empty, null ids come first, and repeated rows are
    written once each.  Tasks write under names of their own, and only files
    named in the manifest count, so a repeated task does no harm.  No
    documents give an empty manifest.
    """
    content = broadcast_file(docs.sparkSession, tokenizer_path)

    def write(batches):
        import json

        import pyarrow as pa

        encoder = library_encoder(content.value)
        entries = json.loads(content.value)["model"]["vocab"]
        unit, kind = (np.uint16, pa.uint16()) if max(*entries.values(), end_id) < 1 << 16 else (np.uint32, pa.uint32())
        schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        files, root = filesystem(folder)
        path = f"{root}/{uuid.uuid4().hex}"
        out = index = None
        rest, n_docs, n_tokens, first_id = np.zeros(0, dtype=unit), 0, 0, None

        def put(ids: np.ndarray, real: int) -> None:
            mask = pa.array(np.arange(len(ids)) < real)
            out.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                                             pa.FixedSizeListArray.from_arrays(mask, length)], schema=schema))

        for batch in batches:
            for first, texts in slices(batch.column(1).to_pylist()):
                keys = batch.column(0).slice(first, len(texts))
                if out is None:
                    files.create_dir(root, recursive=True)
                    listing = pa.schema({"id": keys.type, "start": pa.int64(), "n_tokens": pa.int64()})
                    sinks = files.open_output_stream(f"{path}.arrow"), files.open_output_stream(f"{path}.docs.arrow")
                    out, index = pa.ipc.new_file(sinks[0], schema), pa.ipc.new_file(sinks[1], listing)
                    first_id = keys[0].as_py()
                ids, at = encoder(texts)
                ids = np.insert(ids, at[1:], np.uint32(end_id)).astype(unit)
                at = at + np.arange(len(at))
                index.write_batch(pa.record_batch([keys, pa.array(n_tokens + at[:-1]), pa.array(np.diff(at))], schema=listing))
                n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids)
                rest = np.concatenate([rest, ids])
                while len(rest) >= length * BATCH_SEQUENCES:
                    put(rest[:length * BATCH_SEQUENCES], length * BATCH_SEQUENCES)
                    rest = rest[length * BATCH_SEQUENCES:]
        if out is not None:
            if len(rest):
                put(np.pad(rest, (0, -len(rest) % length)), len(rest))
            for writer in (out, index, *sinks):
                writer.close()
            yield pa.RecordBatch.from_pylist([{"first_id": first_id, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}],
                                             pa.schema({"first_id": keys.type, "path": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(write, MANIFEST.format(kind=kind)), "token-file-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document back from the files: ``(id, start, n_tokens, ids binary)``.

    ``start`` counts the ids of all documents before it in all files; ``ids``
    are little-endian unsigned 32-bit integers.  Files are opened in place,
    and only the sequences that a run of documents touches are read.
    """
    from pyspark.sql import Window

    # One row a file, so the running total is small; ties end in name order.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    kind = manifest.schema["first_id"].dataType.simpleString()

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, inner = filesystem(path)
                sequences = pa.ipc.open_file(files.open_input_file(f"{inner}.arrow"))
                index = pa.ipc.open_file(files.open_input_file(f"{inner}.docs.arrow"))
                length = sequences.schema.field("ids").type.list_size
                span, number, block = length * BATCH_SEQUENCES, -1, None
                for part in range(index.num_record_batches):
                    docs = index.get_batch(part)
                    starts, sizes = (docs.column(i).to_numpy() for i in (1, 2))
                    ids = []
                    for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
                        pieces = []
                        while start < end:
                            if start // span != number:
                                number = start // span
                                rows = sequences.get_batch(number)
                                real = np.asarray(rows.column(1).flatten().to_numpy(zero_copy_only=False))
                                block = rows.column(0).flatten().to_numpy()[:np.count_nonzero(real)]
                            stop = min(end, (number + 1) * span)
                            pieces.append(block[start - number * span:stop - number * span].astype("<u4").tobytes())
                            start = stop
                        ids.append(b"".join(pieces))
                    yield pa.RecordBatch.from_arrays([docs.column(0), pa.array(starts + base), docs.column(2),
                                                      pa.array(ids, pa.binary())], ["id", "start", "n_tokens", "ids"])

    return file_tasks(placed.select("path", "base")).mapInArrow(read, f"id {kind}, start long, n_tokens long, ids binary")
