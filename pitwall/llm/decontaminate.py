"""Benchmark passages in training documents, found through a positional inverted index.

Each test window is looked up by its rarest term in the corpus. The index stores the postings of those
terms only: document, position and the words around it. A window is then intersected with the postings
at its offset from the rare term, so common words never make candidates. DataFrame functions only.

Passages with changed or added words are found by proximity: most words of a longer stretch of an item
stand near one of its rare terms, about where the item has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import cut, is_small

#: A word: letters a-z, digits and everything outside ASCII.
#: Named by what it holds; Java takes ten times as long for a class of all that it doesn't hold.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
#: The same where A-Z haven't been lowered yet; enough to count words.
ANY_WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z as a-z; none for null."""
    # Lowering whole texts is faster, but right for plain ASCII only.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def test_windows(benchmark: DataFrame, words: int) -> DataFrame:
    """Each run of ``words`` words of each item, or the whole of a shorter one: ``item_id``, ``window``."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - words + 1))
    return items.select("item_id", "all", F.explode(starts).alias("at")).select(
        "item_id", F.slice("all", F.col("at"), words).alias("window")).distinct()


def _frequencies(text: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` stands in the ``words`` of all texts: ``term`` and ``n``."""
    # Outer, as Spark would else cut each text a second time to leave out those without words. The joins drop them.
    words = text.select(F.explode_outer("words").alias("term"))
    if is_small(terms):
        return words.join(F.broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    # Counted first, so that a word is shuffled once a task and not once a place.
    return words.groupBy("term").agg(F.count("*").alias("n")).join(terms, "term")


def _postings(text: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Where ``terms`` stand: ``term``, ``doc_id``, ``at``, and the words ``around`` that, of which the ``first`` is so many-th."""
    places = text.select("doc_id", "words", F.posexplode_outer("words").alias("at", "term"))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    columns = ["term", "doc_id", "at", first.alias("first"), F.slice("words", first + 1, 2 * reach + 1).alias("around")]
    if is_small(terms):
        return places.join(F.broadcast(terms), "term").select(*columns)
    # A shuffle must not carry a whole text with each of its words.
    return places.select(*columns).join(terms, "term")


def _matched(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    return postings.join(F.broadcast(wanted) if is_small(wanted) else wanted, "term")


def find_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Every place where a window of a benchmark item stands in a document.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``start`` (the
    first word, from 0) and ``length`` in words. Null or empty texts and items match nothing.
    """
    windows = cut(test_windows(benchmark, words))
    terms = cut(windows.select(F.explode("window").alias("term")).distinct())
    text = docs.select("doc_id", words_of(F.col("text")).alias("words"))

    counts = _frequencies(text, terms)
    # A window with a term that no document has can't occur and drops out here.
    spread = windows.select("item_id", "window", F.posexplode("window").alias("offset", "term")).join(counts, "term", "left")
    whole = Window.partitionBy("item_id", "window")
    wanted = cut(
        spread.withColumn("least", F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset")).over(whole))
        .where((F.col("least.n") > 0) & (F.col("least.offset") == F.col("offset")))
        .select("term", "offset", "item_id", "window"))

    index = cut(_postings(text, cut(wanted.select("term").distinct()), words - 1))
    start = F.col("at") - F.col("offset")
    there = (start >= 0) & (F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("window")) == F.col("window"))
    return _matched(index, wanted).where(there).select(
        "doc_id", "item_id", start.alias("start"), F.size("window").alias("length"))


def near_passages(docs: DataFrame, benchmark: DataFrame, words: int = 20, percent: int = 80, distance: int = 2) -> DataFrame:
    """Documents that hold a passage of an item with some words changed, added or left out: ``doc_id`` and ``item_id``.

    A stretch of ``words`` words of an item matches if at least ``percent`` per cent of its distinct words stand
    where one of its rare terms in the document puts the stretch, or up to ``distance`` words before or after that.
    Stretches begin at every fifth word. Shorter items are one stretch; those under half of ``words`` are left out.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(2 * F.size("all") >= words)
    last = F.greatest(F.lit(1), F.size("all") - words + 1)
    starts = F.array_distinct(F.concat(F.sequence(F.lit(1), last, F.lit(5)), F.array(last)))
    stretches = cut(items.select("item_id", "all", F.explode(starts).alias("from")).select(
        "item_id", F.slice("all", F.col("from"), words).alias("stretch")).distinct())
    terms = cut(stretches.select(F.explode("stretch").alias("term")).distinct())
    text = docs.select("doc_id", words_of(F.col("text")).alias("words"))

    # Of so many of its rarest terms, any match has at least one.
    distinct = F.size(F.array_distinct("stretch"))
    least = F.ceil(distinct * percent / 100)
    place = F.dense_rank().over(Window.partitionBy("item_id", "stretch").orderBy(F.coalesce("n", F.lit(0)), "term"))
    wanted = cut(stretches.select("item_id", "stretch", F.posexplode("stretch").alias("offset", "term"))
                 .join(_frequencies(text, terms), "term", "left").withColumn("place", place)
                 .where((F.col("place") <= distinct - least + 1) & (F.col("n") > 0))
                 .select("term", "offset", "item_id", "stretch", least.alias("least")))

    postings = _postings(text, cut(wanted.select("term").distinct()), words - 1 + distance)
    start = F.col("at") - F.col("offset") - distance
    length = F.size("stretch") + 2 * distance + F.least(start, F.lit(0))
    there = F.slice("around", F.greatest(start, F.lit(0)) - F.col("first") + 1, length)
    return _matched(postings, wanted).where(F.size(F.array_intersect(there, "stretch")) >= F.col("least")).select(
        "doc_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``items`` and ``contaminated``.

    ``items`` holds the ids of the items found, sorted as text. Rows that repeat a ``doc_id`` share their
    findings. With an empty benchmark nothing is contaminated.
    """
    found = cut(find_passages(docs, benchmark, words).distinct())
    hits = (found.select("doc_id", "start", "length").distinct()
            .select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
            .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    sizes = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(ANY_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return sizes.join(hits.join(items, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
