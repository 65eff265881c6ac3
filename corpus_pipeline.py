"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all
its predecessor kept.  All but the last return documents with their columns
unchanged; ``run`` writes each result as Parquet in the shared folder and
reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import exact_dedup, jobs, language, minhash_dedup
from parley.llm.common import stored
from parley.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows with a null id stay.

    The ids are stored first: their size tells Spark whether the documents
    have to be moved for the join.
    """
    return docs.join(stored(dropped.select("doc_id").where("doc_id IS NOT NULL").distinct(), name), "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: without letters, or scattered over languages that most of their words don't fit.

    Texts in several languages stay.  Where no document has a language, all with letters do.
    """
    model = language.train_languages(docs)
    if not model.languages:
        return without(docs, docs.where(~F.coalesce("text", F.lit("")).rlike(r"\p{L}")), "no-language")
    found = language.identify_languages(docs, model, with_spans=False, with_fit=True)
    return without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < 0.5) & (F.col("fit") < 0.5)), "no-language")


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    return without(docs, jobs.rated(docs, read_table(spark, tables_dir, "labels")).where("NOT kept"), "low-quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts; repeated rows count once."""
    found = exact_dedup.find_duplicates(docs, exact_dedup.new_index(docs))
    return without(docs, found.where("NOT kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, minhash_dedup.group_near_duplicates(docs).where("NOT kept"), "near-copies")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the corpus folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
