"""Licence scans: canonical digests of whole texts and notices, looked up among known licences."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.license_texts import NOTICES, TEXTS

#: Spellings that licences use for the same word or phrase.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "merchantibility": "merchantability", "copyright holder": "copyright owner",
    "copyright holders": "copyright owners", "favour": "favor", "organisation": "organization", "per cent": "percent",
    "version 2 0": "version 2", "version 3 0": "version 3",
}

#: Words that licences go on with after a statement of who holds the copyright.
AFTER_STATEMENT = "|".join((
    "permission is hereby granted", "permission to use, copy", "redistribution and use in", "everyone is permitted to copy",
    "this (?:program|library) is free software", "(?:this program|gnomovision) comes with absolutely", "licensed under the apache license",
)).replace(" ", r"\s+")

#: What follows the word copyright where licences speak of it in a sentence, wherever its lines break.
IN_SENTENCES = (r"(?:holders?|owners?|ownership|notices?|laws?|licen[cs]es?|disclaimer|interests?|permission|doctrines|treaty|statement"
                r"|and|or|on|of|if|are|resulting)\b|the(?:[ \t]+(?:software|library)\b|[ \t]*$)")

#: Statements of who holds the copyright, in lower case: up to the licence that follows in the same paragraph, or a line of their own.
COPYRIGHT_STATEMENT = (
    r"(?m)(?:^[ \t]+)?(?:copyright[ \t\n]*(?:\(c\)|©|\d{4}|\[yyyy)|(?:©|\(c\))[ \t]*\d{4})(?:[^\n\f]|\n(?![ \t]*[\n\f])){0,300}?(?=" + AFTER_STATEMENT + ")"
    r"|^[ \t]*(?:©|\(c\)[ \t]+(?!you\b|under\b)\S|copyright:?(?:[ \t]*(?:\(c\)|©|\d)|[ \t]+(?!" + IN_SENTENCES + r")\S)).*$"
    r"|^[ \t]*all rights reserved\.?[ \t]*$")

#: Stands on a line of its own where blank lines separate two paragraphs.
PARAGRAPH = "\f"


def cleaned(text: Column) -> Column:
    """A text in lower case without punctuation and copyright statements; line ends and ``PARAGRAPH`` stay."""
    lower = F.lower(text)
    # Most texts have none of these words, and looking for them is cheaper than the pattern.
    stated = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("all rights reserved")
    return F.regexp_replace(F.when(stated, F.regexp_replace(lower, COPYRIGHT_STATEMENT, " ")).otherwise(lower), r"[^\p{L}\p{N}\n\f]+", " ")


def usual_spelling(words: Column) -> Column:
    """The words of a cleaned text on one line, without differences of spelling."""
    words = F.regexp_replace(F.replace(F.replace(words, F.lit("\n"), F.lit(" ")), F.lit(PARAGRAPH), F.lit(" ")), " {2,}", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(words)


def canonical(text: Column) -> Column:
    """A licence text without case, punctuation, copyright statements and differences of spelling."""
    return usual_spelling(cleaned(text))


def digest(words: Column) -> Column:
    return F.sha2(words.cast("binary"), 256)


def long_texts() -> dict[str, list[str]]:
    """The licence texts stored as files: each entire, and without the advice on its use that may follow the terms."""
    found = {}
    for file in files("parley.llm").joinpath("license_files").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
        entire = [text, terms + end, terms] if advice.strip() else [text]
        # Without blank lines, an address under a copyright statement counts as part of it.
        found[file.name.removesuffix(".txt")] = [*entire, *(" ".join(x.split()) for x in entire)]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences known here: ``(license, text)``, several texts for some."""
    rows = [(name, text) for table in (TEXTS, long_texts(), NOTICES) for name, texts in table.items() for text in texts]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which known licences a document is, or states in a notice of its own.

    The whole text, each paragraph (set off by blank lines) and each line are
    taken as entire texts: each is made canonical and its digest is looked up
    among those of ``known`` (``license, text``).  One row for each row of
    ``docs``: id, ``text_license`` (the licence that the whole text is, or
    null) and ``licenses`` (all found, sorted, possibly empty).  A text
    without words is no licence; of several known licences with one canonical
    text the first by name counts.  Repeated rows are alike; rows that share
    an id, or have none, are told apart by their texts.
    """
    digests = (known.where(F.length(canonical(F.col("text"))) > 0)
               .groupBy(digest(canonical(F.col("text"))).alias("digest")).agg(F.min("license").alias("license")))
    text = F.replace(F.regexp_replace(F.coalesce(text_col, F.lit("")), "\r\n?", "\n"), F.lit(PARAGRAPH), F.lit(" "))
    # Each text is cleaned once, then cut at the borders that cleaning keeps.
    marked = F.regexp_replace(text, r"\n[ \t]*\n\s*", f"\n{PARAGRAPH}\n")
    code = F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("code")
    rows = docs.select(F.col(id_col).alias("id"), code, cleaned(marked).alias("text"))
    parts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))),
        # A text without such a border is covered as a whole.
        *(F.transform(F.filter(F.split("text", border), lambda part: (part != F.col("text")) & (part != "")),
                      lambda part: F.struct(F.lit(False).alias("whole"), part.alias("part")))
          for border in (PARAGRAPH, r"[\n\f]")))
    found = (rows.select("id", "code", F.explode(parts).alias("p")).select("id", "code", "p.whole", digest(usual_spelling(F.col("p.part"))).alias("digest"))
             .join(digests, "digest")
             .groupBy("id", "code").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                                F.sort_array(F.collect_set("license")).alias("licenses")))
    found = found.withColumnsRenamed({"id": "found_id", "code": "found_code"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("code") == F.col("found_code"))
    result = docs.select(F.col(id_col).alias("id"), code).join(found, same, "left")
    return result.select(F.col("id").alias(id_col), "text_license",
                         F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
