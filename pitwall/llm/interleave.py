"""Sharding by proportional stratified interleaving.

The rows of every source are shuffled by a seeded hash and ranked. A row's fractional rank, its
rank over the size of its source, spreads each source evenly over the interval from 0 to 1.
Sorting all rows by it interleaves the sources in proportion, so each contiguous cut of that
order holds the same mixture as the whole corpus, to within a row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import cut

#: Rows that one window partition sorts, on average.
ROWS_PER_BUCKET = 20_000


def _numbered(df: DataFrame, group: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 by bucket and then ``order``, and add the group's size.

    Rows are sorted within (group, bucket) only. The rows in earlier buckets come from a table of
    counts, so a group that holds most of the rows is still numbered by many tasks.
    """
    by_group = Window.partitionBy(*group)
    counts = (
        df.groupBy(*group, bucket)
        .agg(F.count("*").alias("_n"))
        .select(
            *group, bucket,
            (F.sum("_n").over(by_group.orderBy(bucket)) - F.col("_n")).alias("_before"),
            F.sum("_n").over(by_group).alias(f"{name}_of"),
        )
    )
    ranked = df.withColumn("_at", F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)))
    return (
        ranked.join(counts, [*group, bucket])
        .withColumn(name, F.col("_before") + F.col("_at") - 1)
        .drop("_before", "_at")
    )


def interleave(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Assign each document to one of ``shards`` shards that all match the mixture of sources.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot`` (the place in the shard, gapless from 0). Shard sizes differ by one row at most.

    A null text counts as empty and a null source as a source of its own. Repeated rows are separate
    rows with their own slots. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "source", F.col("source").isNull()).alias("_source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_key"),
    )
    total = docs.count()
    buckets = F.lit(max(1, -(-total // ROWS_PER_BUCKET))).cast("long")
    ranked = _numbered(rows.withColumn("_bucket", F.pmod("_key", buckets)), ["_source"], "_bucket",
                       [F.col("_key"), F.col("doc_id"), F.col("text_crc32")], "_rank")
    # Each source starts at its own point below one step, so that small sources don't meet in one place.
    start = F.pmod("_source", F.lit(1 << 20)) / F.lit(1 << 20)
    share = (F.col("_rank") + start) / F.col("_rank_of")
    mixed = cut(
        ranked.select("doc_id", "source", "size", "text_crc32", "_source", "_rank", share.alias("_share"))
        .withColumn("_bucket", F.floor(F.col("_share") * buckets))
        .withColumn("_all", F.lit(0))
    )
    placed = _numbered(mixed, ["_all"], "_bucket", [F.col("_share"), F.col("_source"), F.col("_rank")], "_place")
    shard = F.expr(f"((_place + 1) * {shards} - 1) div _place_of")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard",
        (F.col("_place") - F.expr(f"(shard * _place_of) div {shards}")).alias("slot"),
    )
