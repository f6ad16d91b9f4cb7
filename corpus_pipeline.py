"""A corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return documents with
the columns they came with. ``run`` writes the result of each stage and reads it for the next, so a stage
starts from files and not from the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import contamination, near_passages
from pitwall.llm.language import UNKNOWN, identify, learn_profiles
from pitwall.llm.neardup import near_duplicates
from pitwall.llm.packing import pack
from pitwall.llm.personal import redact
from pitwall.llm.shared import cut
from pitwall.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in a missing ``lang``.

    A text that resembles no known language keeps its ``lang``, also a missing one. Without any labelled
    document there is nothing to compare with, and all stay as they are.
    """
    profiles = learn_profiles(docs.where(F.col("lang") != UNKNOWN))
    if not profiles:
        return docs
    # The documents' own columns travel in one, so that theirs can't be mixed up with the operator's.
    found = identify(docs.select("text", F.struct("*").alias("own")), profiles).where(F.col("lang_pred") != UNKNOWN)
    lang = F.coalesce("own.lang", F.when(F.col("score") > 0, F.col("lang_pred")))
    return found.select(*((lang if c == "lang" else F.col(f"own.`{c}`")).alias(c) for c in docs.columns))


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for each text; the given one moves to ``_given``.

    It only changes where it is missing or stands for different texts: there it is a hash of id and text.
    """
    text = F.xxhash64("text")
    several = cut(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b"))
                  .where("a <> b").select("doc_id", F.lit(True).alias("_several")))
    shared = F.col("doc_id").isNull()
    if not several.isEmpty():
        docs = docs.join(several, "doc_id", "left")
        shared |= F.col("_several").isNotNull()
    return docs.withColumns({"_given": F.col("doc_id"), "doc_id": F.when(shared, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))})


def as_given(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the ids from before ``told_apart``."""
    return docs.withColumn("doc_id", F.col("_given")).select(*columns)


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The rows of ``told_apart`` that aren't in ``removed``."""
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat a ``doc_id`` and its text."""
    apart = told_apart(docs)
    left = without(apart, near_duplicates(apart).where(~F.col("kept")))
    return as_given(left.dropDuplicates(["doc_id"]), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also with some words changed."""
    apart = told_apart(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination(apart, benchmark).where("contaminated").select("doc_id")
    return as_given(without(apart, found.union(near_passages(apart, benchmark).select("doc_id"))), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
