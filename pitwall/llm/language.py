"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, best first. A document's own list is
compared with each profile by the out-of-place distance: how far each n-gram stands from its place
there, or the whole length of the profile where it is missing. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import cut, free_name, in_small_batches, is_small

UNKNOWN = "und"
PROFILE_SIZE = 400
PART_CHARS = 1 << 17
_SHIFT = 21  # bits of a code point


@cache
def letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 where it is no letter."""
    out = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _parts(texts: Iterable[str]) -> Iterator[str]:
    """Texts in parts that end at spaces, of about ``PART_CHARS`` each: short ones joined, long ones cut."""
    held: list[str] = []
    size = 0
    for text in texts:
        at = 0
        while len(text) - at > PART_CHARS and (end := text.find(" ", at + PART_CHARS)) > 0:
            yield text[at:end]
            at = end
        held.append(text[at:])
        size += len(held[-1])
        if size > PART_CHARS:
            yield " ".join(held)
            held, size = [], 0
    yield " ".join(held)


def ngrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 1-, 2- and 3-grams of the words of texts, each as one number, with their counts.

    Words are runs of letters with a gap, written 0, on either side.
    """
    grams, counts = _ngrams("")
    for part in _parts(texts):
        new, n = _ngrams(part)
        if not len(grams):
            grams, counts = new, n
        elif len(new):
            both = np.concatenate([grams, new])
            order = np.argsort(both, kind="stable")
            both = both[order]
            first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
            grams, counts = both[first], np.add.reduceat(np.concatenate([counts, n])[order], first)
    return grams, counts


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    padded = np.concatenate([[0], codes, [0]])
    padded = padded[np.concatenate([[True], (padded[1:] != 0) | (padded[:-1] != 0)])]
    one, two = padded[padded != 0], padded[:-1] << _SHIFT | padded[1:]
    three = (two[:-1] << _SHIFT | padded[2:])[padded[1:-1] != 0]
    grams = np.sort(np.concatenate([one, two[two != 0], three]))
    first = np.flatnonzero(np.concatenate([[len(grams) > 0], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, best first; ties go to the smaller number."""
    if len(grams) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


def learn_profiles(docs: DataFrame, sample_per_language: int = 4000) -> dict[str, list[int]]:
    """Profiles from labelled documents (``doc_id``, ``text``, ``lang``).

    Learns from about ``sample_per_language`` documents of each language, chosen by a hash of ``doc_id``. Every
    language with a labelled document gets its profile of at most 400 n-grams, however rare it is. Rows without
    a language or a text are ignored; without any labelled row there are no profiles.
    """
    known = in_small_batches(docs).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row per language. A shuffle by language would send most texts to a few tasks.
    sizes = cut(known.groupBy("lang").agg(F.count("*").alias("_rows")))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1e6)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(sizes) if is_small(sizes) else sizes, "lang").where(
        chance * F.col("_rows") < sample_per_language)

    def count(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                grams, counts = ngrams(t.as_py() for t, x in zip(batch.column(1), langs, strict=True) if x == lang)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    totals = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is 1 for a document whose n-grams stand exactly as in the profile and 0 for one that shares
    none. A null text, one without letters, and any text when there are no profiles get ``und`` and 0. Of
    equally near languages, the first by name wins. Other columns and repeated rows stay as they are; beside a
    column that is called ``lang_pred`` or ``score`` already, the new one gets an underscore in front.
    """
    names = sorted(profiles)
    # For each n-gram, in which profiles it stands and where: the table grows with the profiles, not with their square.
    grams = np.array([g for name in names for g in profiles[name]], np.int64)
    order = np.argsort(grams, kind="stable")
    holder = np.repeat(np.arange(len(names)), [len(profiles[name]) for name in names])[order]
    place = np.array([i for name in names for i in range(len(profiles[name]))], np.int64)[order]
    known, first, holders = np.unique(grams[order], return_index=True, return_counts=True)

    def predict(text: str | None) -> tuple[str, float]:
        best = _ranked(*ngrams([text or ""])) if names else ()
        if not len(best):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, best), len(known) - 1)
        rank = np.flatnonzero(known[at] == best)
        at = at[rank]
        each = holders[at]
        entry = np.repeat(first[at] - np.cumsum(each) + each, each) + np.arange(each.sum())
        # An n-gram counts the whole length of a profile without it, and how far it is out of place in the others.
        nearer = PROFILE_SIZE - np.abs(place[entry] - np.repeat(rank, each))
        far = PROFILE_SIZE * len(best) - np.bincount(holder[entry], nearer, len(names))
        k = int(np.argmin(far))
        return names[k], 1 - float(far[k]) / (PROFILE_SIZE * len(best))

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found = [predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                          names=["lang", "score"])

    found = free_name(docs, "_found")
    # Spark would else predict once for a condition on the result and again for the result itself.
    once = language.asNondeterministic()
    return in_small_batches(docs).withColumn(found, once("text")).withColumns(
        {free_name(docs, "lang_pred"): F.col(f"{found}.lang"), free_name(docs, "score"): F.col(f"{found}.score")}).drop(found)
