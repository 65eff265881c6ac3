"""Exact duplicates by a digest index that stays on disk, bucketed and sorted, and grows by each batch."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.common import look_up, stored
from parley.plans.storage import run_folder


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text whose runs of ASCII white space count as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the row that stays.

    A table under ``folder``, bucketed and sorted by digest, so that a batch
    is compared with it by a sort-merge join which moves only the batch.
    Opening the same folder again, in any session, continues the index.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64, id_type: str = "bigint"):
        self.table = f"digest_index_{uuid.uuid4().hex}"
        self.buckets = buckets
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
        self.spark = spark

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (``digest, keep_id``) that the index doesn't hold."""
        new = groups.select("digest", "keep_id").hint("merge").join(self.rows(), "digest", "left_anti")
        # Written first: a table can't be read and appended to in one job.
        new = stored(new, "new-digests")
        new.repartition(self.buckets, "digest").write.mode("append").insertInto(self.table)


def find_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare a batch with the index and itself, and add its new texts to the index.

    One row for each row of ``docs``: id, ``keep_id`` (the row that stays: of
    an earlier batch, or the smallest id of this one), ``group_size`` (rows
    of this batch with the text), ``kept`` and ``text_sha256``.  Rows that
    share an id can't be told apart, so of equal texts all rows with the
    smallest id stay; rows with a null id stay where no row with an id has
    their text.  Repeated rows count each.  Other columns play no part.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = stored(rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    index.add(groups)
    # Only texts that occur again need a look-up; each other row keeps itself.
    held = index.rows().withColumnRenamed("keep_id", "held_id")
    again = groups.hint("merge").join(held, "digest").where("group_size > 1 OR NOT (held_id <=> keep_id)")
    found = look_up(rows, stored(again.select("digest", "held_id", "group_size"), "repeated-texts"), "digest", "id")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("held_id"))
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def new_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in the shared folder for ids like those of ``docs``."""
    folder = run_folder(docs.sparkSession, "digest-index")
    return DigestIndex(docs.sparkSession, folder, id_type=docs.schema[id_col].dataType.simpleString())
