"""Training-data jobs over a corpus folder: each reads its whole tables and returns one row for each of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import bpe, embedding_dedup, exact_dedup, language, licenses, minhash_dedup, mixing, packing, quality, token_files, warc
from parley.plans.storage import run_folder
from parley.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed(read_table(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; every fourth one is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model, with_spans=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is or names."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts through a new digest index."""
    docs = read_table(spark, tables_dir, "documents")
    found = exact_dedup.find_duplicates(docs, exact_dedup.new_index(docs))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.find_near_vectors(read_table(spark, tables_dir, "embeddings"))


def write_and_read_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to Arrow files and describe each document as read back."""
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"),
                                             run_folder(spark, "token-files"))
    return token_files.read_token_files(manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    return minhash_dedup.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, by its text, source and language section."""
    return rated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    weights = quality.train_quality(docs, labels)
    return quality.rate_quality(docs, weights, host=F.col("source"), path=F.col("lang"))


def rate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each web page is good, by its visible text, host and path, as learned from rated documents."""
    weights = quality.train_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    pages = read_table(spark, tables_dir, "pages").withColumn("text", quality.visible_text(F.col("html")))
    return quality.rate_quality(pages, weights, *quality.site_of(F.col("url")), id_col="page_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.repeating_weights(docs)).shares().withColumnRenamed("id", "doc_id")
