"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Each distinct word shingle visits the slots of the signature in an order of its own, and its value
grows by one each step. The steps are thus correlated between slots, which gives estimates of lower
variance than independent hashes, and a set is done as soon as every slot holds less than the next
step could bring: after one step for long texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.groups import components
from pitwall.llm.hashing import LOWER, mix, prefixes, span_hashes, word_hashes
from pitwall.llm.shared import cut, in_small_batches

SLOTS, ROWS = 128, 4
#: Elements that go through the steps together.
BLOCK = 1 << 15
_STEPS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("low", T.LongType()),
                       T.StructField("high", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z as a-z; a shorter text is one run."""
    if not text:
        return np.zeros(0, np.uint64)
    *_, hashes = word_hashes(LOWER[np.frombuffer(text, np.uint8)])
    if not len(hashes):
        return hashes
    start = np.arange(max(1, len(hashes) - words + 1))
    return np.unique(span_hashes(prefixes(hashes), start, np.minimum(start + words, len(hashes))))


def signature(elements: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of a set of hashes; two sets agree in a slot as often as they are similar."""
    best = np.full(SLOTS, np.inf)
    for at in range(0, len(elements), BLOCK):
        part = elements[at: at + BLOCK]
        rows, order = np.arange(len(part)), None
        for step in range(SLOTS):
            if step > best.max():
                break
            draw = mix(part + _STEPS[step])
            slot = step + ((draw & np.uint64(0xFFFFF)) % np.uint64(SLOTS - step)).astype(np.int64)
            if step == 0:
                first, taken = slot, slot
            else:
                if order is None:
                    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(part), 1))
                    order[rows, first] = 0
                taken = order[rows, slot]
                order[rows, slot] = order[:, step]
            np.minimum.at(best, taken, step + (draw >> np.uint64(20)) / 2.0**44)
    return best


def _sketches(texts: pa.Array, words: int) -> pa.Array:
    sizes, low, high, bands = [], [], [], []
    salts = np.arange(SLOTS // ROWS, dtype=np.uint64) + np.uint64(1)
    for text in texts.cast(pa.binary()):
        elements = shingles(text.as_py(), words)
        sizes.append(len(elements))
        low.append(np.add.reduce(mix(elements)))
        high.append(np.add.reduce(mix(elements ^ np.uint64(0x5851F42D4C957F2D))))
        if len(elements):
            slots = mix(signature(elements).view(np.uint64)).reshape(-1, ROWS) * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
            bands.append(mix(np.add.reduce(slots, axis=1) + mix(salts)).view(np.int64))
        else:
            bands.append(np.zeros(0, np.int64))
    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *bands]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)), lists],
        names=SKETCH.names)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of ``sets`` (``doc_id``, ``root``, ``elements``) with different roots that can be similar enough.

    An exact filter: if each set lists its rarest elements first, two similar sets share one near the
    beginning, and enough elements follow it in both. What very many sets share stands at the end of
    most lists, and makes no pairs there.
    """
    flat = sets.select("doc_id", F.explode("elements").alias("element"))
    often = flat.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    lists = flat.join(often, "element").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("list"))
    # Elements that no other set has come first, and needn't be listed.
    placed = (sets.select("doc_id", "root", F.size("elements").alias("size")).join(lists, "doc_id")
              .select("doc_id", "root", "size", F.posexplode("list").alias("at", "x"), (F.col("size") - F.size("list")).alias("single"))
              .select("doc_id", "root", "size", F.col("x.element").alias("element"), (F.col("size") - F.col("at") - F.col("single")).alias("rest"))
              .where(100 * F.col("rest") >= percent * F.col("size")))
    several = placed.groupBy("element").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("element")
    placed = cut(placed.join(several, "element"))
    # The smaller set of a pair shares an even larger part of its own.
    small = placed.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    x, y = small.alias("x"), placed.alias("y")
    return x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.root") != F.col("y.root"))
                  & (F.struct("x.size", "x.doc_id") < F.struct("y.size", "y.doc_id"))
                  & ((100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size")))
                  ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose sets of ``words``-word shingles are similar.

    Two documents are linked if their sets share at least ``percent`` per cent of their union. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether that is the document itself), one row per input row.

    Documents with equal sets stand for each other through the smallest id. Documents that agree in a
    band are compared, on their full sets, with the smallest one there. Where that leaves several groups in
    a bucket, all pairs across groups that can be similar enough follow, so no link to another member is missed.
    A null text or one without words is linked with nothing. Rows that repeat a ``doc_id`` share its group.
    """
    sketch = F.arrow_udf(lambda texts: _sketches(texts, words), SKETCH)
    elements = F.arrow_udf(
        lambda texts: pa.array([shingles(t.as_py(), words).view(np.int64) for t in texts.cast(pa.binary())], pa.list_(pa.int64())),
        T.ArrayType(T.LongType()))
    docs = in_small_batches(docs)
    sketches = cut(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    same = ["n_shingles", "low", "high"]
    found = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = found.groupBy(*same).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = classes.select(F.explode("bands").alias("band"), F.col("first").alias("doc_id"))
    shared = cut(buckets.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = cut(buckets.join(shared, "band"))
    pairs = cut(members.where("doc_id <> least").select("doc_id", "least").distinct())
    involved = pairs.select("doc_id").union(pairs.select("least")).distinct()
    sets = cut(docs.select("doc_id", "text").join(involved, "doc_id").dropDuplicates(["doc_id"])
               .select("doc_id", elements("text").alias("elements")))

    def similar(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("elements", "others"))
        others = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("others"))
        return (pairs.join(others, "b").join(sets.withColumnRenamed("doc_id", "a"), "a")
                .where(100 * common >= percent * (F.size("elements") + F.size("others") - common)).select("a", "b"))

    links = cut(similar(pairs.toDF("a", "b")))

    # What is left are buckets whose members are in several groups by now.
    placed = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    crowd = cut(placed.join(mixed, "band").select("doc_id", "root").distinct().join(sets, "doc_id"))
    more = similar(_candidates(crowd, percent))

    copies = found.join(classes.drop("bands"), same).where("doc_id <> first").select("doc_id", "first")
    groups = components(links.union(more).union(copies))
    return (sketches.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
