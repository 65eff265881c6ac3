"""Export files: loading raw bytes, decoding them, and finding changed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.schema import EXPORT_SCHEMA


def load_export_files(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Load every export file under ``folder`` whole, as raw bytes.

    Returns the export schema: the file path is both the chat identity and the
    file name, ``export_id`` is a 64-bit hash of the path and ``received_at``
    is the file's modification time.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.xxhash64("path").alias("export_id"),
        F.col("path").alias("chat_id"),
        F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content"),
    )


def read_exports(exports: DataFrame) -> DataFrame:
    """Identity, size and fingerprint of every received file, nothing decoded.

    ``content_md5`` is the MD5 of the raw bytes, byte-order mark included, so
    a file that was split or altered while reading shows up.
    """
    return exports.select(
        "export_id", "chat_id", "file_name",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.md5("content").alias("content_md5"),
    )


def _starts_with(content, hex_prefix: str):
    n = len(hex_prefix) // 2
    return F.substring(content, 1, n) == F.unhex(F.lit(hex_prefix))


def _utf16_units(content, little_endian: bool):
    """UTF-16 bytes with every malformed unit replaced by U+FFFD.

    The bytes are spelled as one hexadecimal group per unit, so half a
    surrogate pair is a group without its partner next to it, and an odd last
    byte is a group cut short.
    """
    high, low, mark = (("..D[89AB]", "..D[C-F]", "FDFF") if little_endian else ("D[89AB]..", "D[C-F]..", "FFFD"))
    units = F.regexp_replace(F.hex(content), "(....)", "$1 ")
    units = F.regexp_replace(units, "[0-9A-F]{2}$", mark)
    units = F.regexp_replace(units, f"{high} (?!{low})".replace(".", "[0-9A-F]"), f"{mark} ")
    units = F.regexp_replace(units, f"(?<!{high} ){low} ".replace(".", "[0-9A-F]"), f"{mark} ")
    return F.unhex(F.replace(units, F.lit(" "), F.lit("")))


def decode_content(content="content"):
    """(encoding, text) of raw export bytes, never failing.

    A UTF-16 byte-order mark selects UTF-16 in its byte order and a UTF-8
    mark selects UTF-8; the mark is not part of the text, and what is
    malformed after it becomes U+FFFD.  Otherwise valid
    UTF-8 is read as UTF-8 and anything else as Latin-1, one code point per
    byte, so an even-length Latin-1 file is never mistaken for UTF-16.
    """
    c = F.col(content) if isinstance(content, str) else content
    rest2 = F.substring(c, 3, 2147483647)
    rest3 = F.substring(c, 4, 2147483647)
    utf16le = _starts_with(c, "FFFE")
    utf16be = _starts_with(c, "FEFF")
    bom8 = _starts_with(c, "EFBBBF")
    valid8 = F.is_valid_utf8(c.cast("string"))
    encoding = (
        F.when(utf16le | utf16be, F.lit("utf-16"))
        .when(bom8, F.lit("utf-8-sig"))
        .when(valid8, F.lit("utf-8"))
        .otherwise(F.lit("latin-1"))
    )
    text = (
        F.when(utf16le, F.decode(_utf16_units(rest2, True), "UTF-16LE"))
        .when(utf16be, F.decode(_utf16_units(rest2, False), "UTF-16BE"))
        .when(bom8, F.make_valid_utf8(rest3.cast("string")))
        .when(valid8, c.cast("string"))
        .otherwise(F.decode(c, "ISO-8859-1"))
    )
    return encoding, text


def decode_exports(exports: DataFrame) -> DataFrame:
    """One row per export with its detected encoding and exact decoded text."""
    encoding, text = decode_content("content")
    return exports.select("export_id", "chat_id", encoding.alias("encoding"), text.alias("text"))


def content_hash(text="text"):
    """Lower-case hex MD5 of the UTF-8 bytes of a decoded text."""
    return F.md5(F.encode(F.col(text) if isinstance(text, str) else text, "UTF-8"))


def latest_exports(exports: DataFrame) -> DataFrame:
    """Each chat's newest export: latest ``received_at``, then larger id.

    The choice is made on the three key columns alone and applied with a
    semi-join, so file contents are not carried through the ranking.
    """
    keys = exports.select("chat_id", "export_id", "received_at")
    best = keys.groupBy("chat_id").agg(
        F.max(F.struct("received_at", "export_id")).alias("_best")
    ).select(F.col("_best.export_id").alias("export_id"))
    return exports.join(best, "export_id", "left_semi")


def changed_exports(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Distinct (chat, content fingerprint) pairs the manifest has not seen.

    ``export_id``, ``file_name`` and ``received_at`` describe the newest upload
    of each pair; ``n_uploads`` counts its uploads.
    """
    _, text = decode_content("content")
    hashed = exports.select(
        "chat_id", "export_id", "file_name",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        content_hash(text).alias("content_hash"),
    )
    pairs = hashed.groupBy("chat_id", "content_hash").agg(
        F.max(F.struct("received_at", "export_id", "file_name")).alias("_last"),
        F.count(F.lit(1)).alias("n_uploads"),
    )
    seen = manifest.select("chat_id", F.lower("content_hash").alias("content_hash")).distinct()
    return pairs.join(seen, ["chat_id", "content_hash"], "left_anti").select(
        "chat_id", "content_hash",
        F.col("_last.export_id").alias("export_id"),
        F.col("_last.file_name").alias("file_name"),
        F.col("_last.received_at").alias("received_at"),
        "n_uploads",
    )


__all__ = [
    "EXPORT_SCHEMA", "load_export_files", "read_exports", "decode_content",
    "decode_exports", "content_hash", "latest_exports", "changed_exports",
]

