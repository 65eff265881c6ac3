"""What the training-data operators share: stored steps, salted look-ups, shared files and text slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.plans.storage import run_folder

#: A key's rows are looked up in so many tasks at least.
SALTS = 8

#: Characters handled at once in a task, but for single longer texts.
SLICE_CHARS = 1 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    The table cuts the lineage, so a lost executor costs no recomputation,
    and its file size tells Spark whether a join may broadcast it.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def look_up(rows: DataFrame, groups: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined to ``groups``, which has one row for a key.

    Each group row is repeated for ``SALTS`` salts and the rows of a key are
    dealt to the salts by ``spread_by``, so that one key with a third of all
    rows is shared between tasks.  Pass only the groups that matter.
    """
    salted = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [key, "_salt"], "left").drop("_salt")


def file_tasks(files: DataFrame) -> DataFrame:
    """A short list of files (column ``path``) dealt out so that each is read by a task of its own."""
    return files.repartitionByRange(max(1, files.count()), "path")


def filesystem(uri: str):
    """The pyarrow file system of a shared folder, and the folder's path in it."""
    from pyarrow import fs

    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of about ``chars`` characters, each with its first index; null counts as empty."""
    run: list[str] = []
    first = size = 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield first, run
            run, first, size = [], i + 1, 0
    if run:
        yield first, run


def runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of neighbouring rows whose sizes sum to ``most`` at most, but for single larger rows."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, end
        first = end
