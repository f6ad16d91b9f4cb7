"""Mixing sources to target weights along a low-discrepancy schedule.

The schedule has a power of two of slots. Slot i stands at the van der Corput point of i, its binary digits
mirrored behind the point, on a line that the sources share out by their targets. Any stretch of the schedule
then holds every source in nearly its share. The slots of a source are ranked in order of time, and each takes
the next block of that source's shuffled words, over and over until the target is met. All of this is built
from DataFrame functions; nothing but a few totals reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import cut
from pitwall.operators.ordering import running_totals

#: Slots that one row is spread into at most, so that a large source is laid out by many tasks.
SLOTS_PER_STRETCH = 1 << 14
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """``target`` words of each source, from its ``size`` and its place in the order of names.

    ``sources`` has ``named`` (false for the source without a name, which comes last), ``name`` and ``size``. The
    ``weights`` repeat along that order, and together the targets are as large as all sources. None is above
    ``repeats`` times its source: what would be is shared out again by weight, until it fits. That ends where one
    level times the weight is cut off at each source's limit. Going through the sources by limit over weight, the
    level that the rest would get rises up to the right one and falls after it.
    """
    ordered = running_totals(sources.withColumn("unnamed", ~F.col("named")), [("unnamed", True), ("name", True)], rank_col="nth")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = ordered.withColumns({"weight": weight.cast("long"), "limit": F.col("size") * repeats}).withColumn(
        "full_at", F.col("limit") / F.col("weight"))
    limited = cut(running_totals(limited, [("full_at", True), ("nth", True)], ["limit", "weight"], rank_col="_at"))
    total, shares = limited.agg(F.sum("size"), F.sum("weight")).first()
    left = F.lit(total or 0) - F.col("cum_limit") + F.col("limit")
    level = limited.agg(F.max(left / (F.lit(shares or 1) - F.col("cum_weight") + F.col("weight")))).first()[0]
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level or 0.0))
    return limited.select("nth", "named", "name", F.col("size").alias("source_size"), target.alias("target"))


def _slots(sources: DataFrame, digits: int) -> DataFrame:
    """``nth``, ``block`` and ``slot``: which block of which source stands where in the schedule.

    Points from ``first`` to before ``end``, in units of the finest step, belong to a source.
    """
    size = F.lit(SLOTS_PER_STRETCH).cast("long")
    stretches = sources.select("nth", "first", "end", F.explode(F.sequence(F.expr(f"first div {SLOTS_PER_STRETCH}"), F.expr(f"(end - 1) div {SLOTS_PER_STRETCH}"))).alias("_stretch"))
    points = stretches.repartition("nth", "_stretch").select("nth", F.explode(F.sequence(
        F.greatest("first", F.col("_stretch") * size), F.least("end", (F.col("_stretch") + 1) * size) - 1)).alias("_point"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("_point"), digits, "0")), 2, 10).cast("long")
    timed = cut(points.select("nth", mirrored.alias("slot")))
    return running_totals(timed, [("slot", True)], group=["nth"], rank_col="_rank").select(
        "nth", "slot", (F.col("_rank") - 1).alias("block"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, block_words: int = 1024, seed: int = 17) -> DataFrame:
    """Which words of which document stand where in a mixture of all sources of ``docs``.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. The mixture has as many words as the
    documents, and each source comes to its target (see ``source_targets``) to within a word. Returns one row
    per piece: ``slot`` in the schedule, ``doc_id``, ``source``, ``place`` (of the document in its shuffled source,
    from 1), ``copy`` (0 the first time), ``first_word``, ``words``; and ``size``, ``source_size`` and ``target`` in
    words. A block has at most ``block_words`` words, or up to twice that where a source gets more than one of them.

    A document that isn't used has one row without a slot, with 0 words; so has one without words. A null
    source is a source of its own. Repeated rows are separate documents. A source too small for a point of its
    own shares the slot of its neighbour. An empty table gives an empty result.
    """
    sized = cut(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.col("source").isNotNull().alias("named"),
        F.coalesce("source", F.lit("")).alias("name"), F.xxhash64(F.lit(seed), "doc_id").alias("_key"),
        F.coalesce("doc_id", F.lit(0)).alias("_id")))
    sources = source_targets(sized.groupBy("named", "name").agg(F.sum("size").alias("size")), weights, repeats)
    # Whole words, and the points of the line that a source holds.
    sources = running_totals(sources.withColumn("goal", F.round("target").cast("long")), [("nth", True)], ["goal"], rank_col="_at")
    total = sources.agg(F.sum("goal")).first()[0] or 0
    digits = max(1, math.ceil(math.log2(max(1, total / block_words))))
    point = lambda words: F.floor(words * F.lit(2.0**digits / max(1, total))).cast("long")
    first = F.least(point(F.col("cum_goal") - F.col("goal")), F.lit(2**digits - 1))
    sources = cut(sources.withColumn("first", first).withColumn("end", F.greatest(point(F.col("cum_goal")), F.col("first") + 1))
                  .withColumn("block_size", F.greatest(F.lit(1), F.ceil(F.col("goal") / (F.col("end") - F.col("first")))).cast("long"))
                  .select("nth", "named", "name", "source_size", "target", "goal", "first", "end", "block_size"))

    placed = running_totals(sized.join(sources.drop("first", "end"), ["named", "name"]),
                            [("_key", True), ("_id", True), ("size", True)], ["size"], ["nth"], rank_col="place")
    # Copy c of a document stands at begin to end in its source's endless stream of words; blocks end at the goal.
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn(
        "_begin", F.col("copy") * F.col("source_size") + F.col("cum_size") - F.col("size")).withColumn(
        "_end", F.least("goal", F.col("_begin") + F.col("size"))).where("_end > _begin or copy = 0")
    pieces = copies.withColumn("block", F.explode_outer(F.when(
        F.col("_end") > F.col("_begin"), F.sequence(F.expr("_begin div block_size"), F.expr("(_end - 1) div block_size")))))
    begin = F.greatest("_begin", F.col("block") * F.col("block_size"))
    words = F.least("_end", (F.col("block") + 1) * F.col("block_size")) - begin
    return pieces.join(_slots(sources.where("goal > 0"), digits), ["nth", "block"], "left").select(
        "slot", "doc_id", "source", "nth", "place", "copy", F.when(F.col("block").isNotNull(), begin - F.col("_begin")).alias("first_word"),
        F.when(F.col("block").isNotNull(), words).otherwise(0).cast("long").alias("words"), "size", "source_size", "target")


def taken_words(mixture: DataFrame) -> DataFrame:
    """One row per document of a mixture, with all the words that it takes of it, repeats counted."""
    return mixture.groupBy("nth", "place").agg(
        *(F.first(name).alias(name) for name in ("doc_id", "source", "size", "source_size", "target")),
        F.sum("words").alias("taken")).drop("nth", "place")
