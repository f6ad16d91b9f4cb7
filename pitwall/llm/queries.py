"""Each corpus operator applied to the whole tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import contamination
from pitwall.llm.interleave import interleave
from pitwall.llm.language import identify, learn_profiles
from pitwall.llm.mixing import mix, taken_words
from pitwall.llm.neardup import near_duplicates
from pitwall.llm.neighbours import nearest
from pitwall.llm.packing import pack
from pitwall.llm.personal import KINDS, find_personal_data, span_list
from pitwall.llm.repeats import repeated_bytes, repeated_words
from pitwall.llm.warc import read_archives, write_archives
from pitwall.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of the same source mixture, with counts at most one apart."""
    out = interleave(table(spark, root, "documents"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "source")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives with repeated payloads stored once, and list the records read back."""
    path = fresh_dir(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens."""
    return pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from profiles learned on three quarters of the labelled ones."""
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in every document, plain and disguised, with counts of the plain ones."""
    found = find_personal_data(table(spark, root, "documents")).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["disguised"])).alias("n_disguised"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, on four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), words=4)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_byte_runs(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without runs of 50 bytes that an earlier document has."""
    return repeated_bytes(table(spark, root, "documents")).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def repeated_word_runs(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without runs of 13 words that an earlier document has."""
    return repeated_words(table(spark, root, "documents")).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", "kept_sha256", "n_spans")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, out of all."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes, with the targets of the sources."""
    return taken_words(mix(table(spark, root, "documents"))).select("doc_id", "size", "source_size", "target", "taken", "source")
