"""Corpus preparation: from raw documents to a mixed training corpus, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. Its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontamination, line_quality, mixing, simhash, substrings
from rowtide.llm.storage import select_rows, stored, working_tables
from rowtide.session import load_table

SHARE = 1.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = line_quality.judge_lines(docs.withColumnRenamed("source", "host"))
    rejected = judged.where("NOT kept").select("doc_id", F.col("host").alias("source"), "text_hash")
    return select_rows(docs, stored(rejected, "rejected"), "left_anti")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id."""
    groups = stored(simhash.near_duplicates(docs).select("doc_id", "text_hash", "leads"), "near-copies")
    kept = select_rows(docs, groups.where("NOT leads").drop("leads"), "left_anti")
    # rows with the same id and text lead their group together; one of them stays
    repeated = stored(groups.where("leads").groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-rows")
    return select_rows(kept, repeated, "left_anti").unionByName(
        select_rows(kept, repeated).dropDuplicates(["doc_id", "text"]))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document or place has; a document left empty goes."""
    cut = substrings.remove_repeats(docs.select("doc_id", "text", "lang", "source", "n_chars"))
    some_left = F.col("n_words") > F.col("n_removed")
    return cut.where(some_left | (F.col("n_words") == 0)).select(
        "doc_id", F.col("kept_text").alias("text"), "lang", "source",
        F.length("kept_text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    found = decontamination.find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return select_rows(docs, stored(found.select("doc_id", "text_hash"), "leaking"), "left_anti")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; each row is a document's piece of an output block."""
    return mixing.mixed_texts(docs, mixing.cycled_weights(docs), SHARE)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    A stage's working tables are deleted once its result is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
