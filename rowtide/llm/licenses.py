"""Licence scan: texts that are a known licence as a whole.

A text is reduced to a canonical form, in which case, punctuation, line breaks, copyright
notices, the title and equivalent spellings make no difference, and its digest is looked up among those of
the known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.license_texts import KNOWN_LICENSES

# Spellings that mean the same in a licence, each with the one that stands for both.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "whilst": "while",
    "favour": "favor",
    "organisation": "organization",
    "merchantibility": "merchantability",
}


# A line that begins with a copyright notice. Sentences go on about the copyright notice, holder or
# owner, also where a line break falls before these words.
NOTICE = (r"(?im)^[^\w\r\n]*?(copyright(?!\W++(?:notice|holder|owner|law|licen[sc]e|statement|and|or)s?\b)"
          r"|\(c\)|©|all rights reserved).*$")
# A first line that ends with the word license, as in "The MIT License (MIT)".
TITLE = (r"(?im)\A[^\p{L}\p{N}]*+[^\r\n]{0,60}?\b(?:licen[sc]e|clause bsd)[ \t]*+(?:\([^()\r\n]{1,20}\))?"
         r"[^\p{L}\p{N}\r\n]*+$")


def canonical(text: Column) -> Column:
    """Canonical form of a licence text: words in lower case with single spaces, without copyright notices and title."""
    lowered = F.lower(F.regexp_replace(F.regexp_replace(text, NOTICE, ""), TITLE, ""))
    words = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other}"), F.lit(f" {usual}"))
    return F.trim(words)


def with_digest(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by the ``digest`` of its canonical form; null if the text is null or has no words left."""
    return (texts.withColumn("_canonical", canonical(F.col("text")))
            .withColumn("digest", F.when(F.col("_canonical") != "", F.sha2("_canonical", 256))).drop("text", "_canonical"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Licences that the library knows: ``license_id`` and ``text``."""
    return spark.createDataFrame(list(KNOWN_LICENSES.items()), "license_id string, text string")


def scan_licenses(texts: DataFrame, licenses: DataFrame) -> DataFrame:
    """Name the licence that each text as a whole is.

    ``texts`` has ``text`` and other columns, ``licenses`` license_id and text. The result has the
    other columns, ``digest`` and ``license_id``: null where the text is no known licence. Licences with
    the same canonical form go by the first id. Every row stays, repeated ones too.
    """
    known = (with_digest(licenses.select("license_id", "text")).where(F.col("digest").isNotNull())
             .groupBy("digest").agg(F.min("license_id").alias("license_id")))
    return with_digest(texts.drop("license_id", "digest")).join(known, "digest", "left")
