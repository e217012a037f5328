"""Recognise licence texts by the digest of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifiers and the notices that state them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
]
# Titles that may stand above a full text, and above or below the owner's copyright line.
TITLES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
RESERVED = "All rights reserved."
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Spellings that count as the same, after lower-casing and without punctuation.
EQUIVALENT = [("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
              ("non commercial", "noncommercial"), ("merchantibility", "merchantability"),
              ("copyright holder", "copyright owner"), ("v2", "version 2"), ("v3", "version 3"),
              ("https", "http")]
# Lines that name an owner. Terms broken so that a line begins with "copyright notice" or "(c) You" are none.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n©]*(?:copyright|©|\(c\))"
    r"(?!s\b|ed\b|able\b|\s*[.;)]|,(?!\s*\d)|\s+(?:and|are|disclaimer|doctrines|holders?|if|including|interest|laws?"
    r"|licen[sc]es?|notices?|of|on|or|owners?|ownership|permission|representations|resulting|statement|treaty|under|you"
    r"|the\s+(?:library|licen[sc]es|software))\b)[^\n]*$")


def full_texts() -> list[tuple[str, str]]:
    """Full licence texts with their SPDX identifiers, in the forms in which they are usually copied.

    These are with and without a title, "All rights reserved", item numbers and
    the appendix on how to apply the licence.
    """
    found = []
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        licence = file.name.removesuffix(".txt").partition("~")[0]
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        forms = [text, terms, terms + end] if end else [text]
        if licence in TITLES:
            forms += [re.sub(r"(?m)^\d\. ", "", text)]
            forms = [f"{title}\n{reserved}\n{form}" for title in ["", *TITLES[licence]]
                     for reserved in ("", RESERVED) for form in forms]
        found += [(licence, form) for form in dict.fromkeys(forms)]
    return found


def canonical(text: Column) -> Column:
    """The words of a lower-case text with one blank between; punctuation and spelling variants removed."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, usual in EQUIVALENT:
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(words)


def with_digests(texts: DataFrame) -> DataFrame:
    """Add digests of the canonical ``text``: ``_bare`` without copyright lines, ``_entire`` with them if it has any."""
    digest = lambda text: F.sha2(F.nullif(canonical(F.col(text)), F.lit("")), 256)
    texts = texts.withColumn("_lower", F.lower("text")).withColumn(
        "_unowned", F.regexp_replace("_lower", COPYRIGHT_LINE, " "))
    return texts.withColumn("_bare", digest("_unowned")).withColumn(
        "_entire", F.when(F.col("_unowned") != F.col("_lower"), digest("_lower"))).drop("_lower", "_unowned")


def licensed_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` joined with the licences that their entire ``text`` states, as ``licence``.

    ``known`` has ``licence`` and ``text`` and is small enough to be sent to every
    task. A text matches if its canonical form has the digest of a known one's,
    either without copyright lines, so that owners may differ, or with them, so
    that a licence's own notice may run on into the next sentence. Texts that are
    null or have no words match nothing. Texts that match nothing are left out; a
    licence is named once even if several known texts state it.
    """
    known = with_digests(known).select("licence", F.explode(F.array("_bare", "_entire")).alias("_digest")).where(
        "_digest is not null").groupBy("_digest").agg(F.collect_set("licence").alias("_licences"))
    found = with_digests(texts)
    for digest in ("_bare", "_entire"):
        found = found.join(F.broadcast(known.select(F.col("_digest").alias(digest), F.col("_licences").alias(
            f"{digest}_licences"))), digest, "left")
    none = F.array().cast("array<string>")
    return found.withColumn("licence", F.explode(F.array_union(
        F.coalesce("_bare_licences", none), F.coalesce("_entire_licences", none)))).select(*texts.columns, "licence")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents state: as their whole text, and in single lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    known = spark.createDataFrame(NOTICES + full_texts(), "licence string, text string")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    found = licensed_texts(docs, known).select("doc_id", "licence", F.lit(True).alias("whole_text")).union(
        licensed_texts(lines, known).select("doc_id", "licence", F.lit(False)))
    return found.groupBy("doc_id", "licence").agg(F.max("whole_text").alias("whole_text"))
