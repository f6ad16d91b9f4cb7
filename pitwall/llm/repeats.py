"""Repeated passages across documents, removed wherever a document with a smaller id has them.

A passage is a window of a fixed number of symbols, bytes or words. Each window chooses a seed inside
itself by content alone: the short run with the least hash. Neighbouring windows that choose the same
seed form a reach. Documents are joined on seeds, not on windows:

1. Each seed is extended both ways to its whole reach. Seeds that only one document has drop out.
   Equal reaches are settled at once: all but the smallest document lose them.
2. Where seeds agree but reaches differ, a match begins or ends. Only there are windows compared one by one.
   Seeds that stand in very many surroundings, such as a common phrase, would bring all of those to one
   task. They are found on a sample beforehand; their reaches are spread, and what isn't settled goes on to 2.

Keys travel as packed arrays, one per task and bucket, with one entry per distinct reach: text that very
many documents share makes one entry per task, not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hashing import mix, prefixes, span_hashes, word_hashes
from pitwall.llm.shared import stored

#: Text per bucket of keys and per group of documents.
BUCKET_BYTES, GROUP_BYTES = 8 << 20, 8 << 20
#: A seed is hot if a sample of about this much text has it in so many surroundings.
SAMPLE_BYTES, HOT = 16 << 20, 256
#: Windows of a text that are hashed together.
BLOCK = 1 << 20
KEYS = "bucket long, kind int, docs binary, seeds binary, reaches binary"
KEYS_TYPE = pa.schema([("bucket", pa.int64()), ("kind", pa.int32()), ("docs", pa.binary()), ("seeds", pa.binary()), ("reaches", pa.binary())])
ASK, COVERED, OPEN = 0, 1, 2
RESULT = ("doc_id long, n long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>, "
          "text binary, covered binary, open binary")
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_TYPE = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                         ("kept_sha256", pa.string()), ("removed", _SPAN), ("text", pa.binary()), ("covered", pa.binary()), ("open", pa.binary())])
EMPTY = np.zeros(0, np.uint64)


class Bytes:
    """Texts as sequences of bytes."""

    gap = b""

    def __init__(self, raw: bytes):
        self.raw = raw
        self.symbols = np.frombuffer(raw, np.uint8)
        self.start = self.end = None

    def part(self, a: int, b: int) -> bytes:
        return self.raw[a:b]


class Words(Bytes):
    """Texts as sequences of words between white space; what stays is joined by single spaces."""

    gap = b" "

    def __init__(self, raw: bytes):
        self.raw = raw
        self.start, self.end, self.symbols = word_hashes(np.frombuffer(raw, np.uint8))

    def part(self, a: int, b: int) -> bytes:
        return b" ".join(self.raw[x:y] for x, y in zip(self.start[a:b].tolist(), self.end[a:b].tolist(), strict=True))


#: Compressed texts begin with these bytes, which no UTF-8 text does.
COMPRESSED = b"(\xb5/\xfd"


def compressed(texts: pa.Array) -> pa.Array:
    """Texts as they travel between tasks."""
    squeeze = zstandard.ZstdCompressor().compress
    return pa.array([t if (t := x.as_py() or b"").startswith(COMPRESSED) else squeeze(t) for x in texts], pa.binary())


def plain(text: bytes | None) -> bytes:
    text = text or b""
    return zstandard.decompress(text) if text.startswith(COMPRESSED) else text


def reaches(symbols: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """First and last window of each reach, the hash of its seed and a hash of all it covers.

    Long texts go in blocks. A reach that a block ends early differs from a whole one, and is compared window by window.
    """
    if len(symbols) < window:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), EMPTY, EMPTY)
    parts = []
    for at in range(0, len(symbols) - window + 1, BLOCK):
        first, last, *hashes = _reaches(symbols[at: at + BLOCK + window - 1], window, seed)
        parts.append((first + at, last + at, *hashes))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _reaches(symbols: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    prefix = prefixes(symbols)
    at = np.arange(len(symbols) - seed + 1)
    grams = span_hashes(prefix, at, at + seed)
    least, width = grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), 1
    while width < window - seed + 1:
        step = min(width, window - seed + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(chosen)) + 1
    first, last = np.append(0, change), np.append(change - 1, len(chosen) - 1)
    return first, last, grams[chosen[first]], span_hashes(prefix, first, last + window)


def single_windows(symbols: np.ndarray, window: int, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same for windows at given places, each a reach of its own."""
    prefix = prefixes(symbols)
    return at, at, span_hashes(prefix, at, at + window), span_hashes(prefix, at, at + window // 2)


def _key(seeds: np.ndarray, reach: np.ndarray) -> np.ndarray:
    return mix(seeds + mix(reach + np.uint64(1)))


def _packed(kind: int, bucket: np.ndarray, docs: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of packed arrays, one per bucket."""
    if not len(docs):
        return
    order = np.argsort(bucket, kind="stable")
    bucket, docs, *values = (x[order] for x in (bucket, docs, *values))
    if -(1 << 31) <= docs.min() and docs.max() < 1 << 31:
        docs = docs.astype("<i4")
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = []
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(docs)), strict=True):
        rows.append((int(bucket[a]), kind, docs[a:b].tobytes(), values[0][a:b].tobytes(), values[1][a:b].tobytes() if len(values) > 1 else b""))
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), KEYS_TYPE, strict=True)], schema=KEYS_TYPE)


def _unpacked(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, seeds or keys, and reaches of the rows of one kind."""
    docs, seeds, reach = [np.zeros(0, np.int64)], [EMPTY], [EMPTY]
    for own, d, s, r in zip(*(table[c].to_pylist() for c in ("kind", "docs", "seeds", "reaches")), strict=True):
        if own == kind:
            seeds.append(np.frombuffer(s, "<u8"))
            docs.append(np.frombuffer(d, f"<i{len(d) // len(seeds[-1])}").astype(np.int64))
            reach.append(np.frombuffer(r, "<u8"))
    return np.concatenate(docs), np.concatenate(seeds), np.concatenate(reach)


def _group(docs: np.ndarray, groups: int) -> np.ndarray:
    return (mix(docs.astype(np.int64).view(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _surroundings(find: Callable) -> Callable:
    """The distinct pairs of seed and reach of each text."""
    def run(batches):
        for batch in batches:
            for text in batch.column(0):
                *_, seeds, reach = find(plain(text.as_py()), None)
                pairs = np.unique(np.column_stack([seeds, reach]).view(np.int64), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["seed", "reach"])
    return run


def hot_seeds(rows: DataFrame, find: Callable, size: int) -> np.ndarray:
    """Seeds with very many different surroundings, sorted, judged by whole documents of about ``SAMPLE_BYTES`` in all.

    The sample has less than ``SAMPLE_BYTES / HOT`` of them at any size of ``rows``. What is found doesn't depend on
    them; they only decide where reaches meet.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.lit(size / 1e6)
    seen = rows.where(chance < SAMPLE_BYTES).select("text").mapInArrow(_surroundings(find), "seed long, reach long")
    often = seen.distinct().groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") >= HOT).select("seed")
    return np.sort(often.toArrow()["seed"].to_numpy().astype(np.int64).view(np.uint64))


def _ask(find: Callable, buckets: int, groups: int, hot: np.ndarray) -> Callable:
    """Send each distinct reach of a batch once, for its smallest document; the batch's others are covered by that."""
    def run(batches):
        for batch in batches:
            docs, seeds, reach = [], [EMPTY], [EMPTY]
            for row in zip(*batch.columns, strict=True):
                doc_id, text, places = (x.as_py() for x in row)
                *_, s, r = find(plain(text), places)
                docs.append(np.full(len(s), doc_id, np.int64))
                seeds.append(s)
                reach.append(r)
            docs, seeds, reach = np.concatenate([np.zeros(0, np.int64), *docs]), np.concatenate(seeds), np.concatenate(reach)
            key = _key(seeds, reach)
            order = np.lexsort((docs, key))
            docs, seeds, reach, key = docs[order], seeds[order], reach[order], key[order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            least = docs[new][np.cumsum(new) - 1] if len(key) else docs
            late = docs > least
            meet = np.where(np.isin(seeds[new], hot), key[new], seeds[new])
            yield from _packed(ASK, (meet % np.uint64(buckets)).astype(np.int64), docs[new], seeds[new], reach[new])
            # These go past the comparison, spread over its tasks.
            yield from _packed(COVERED, _group(docs[late], groups) % buckets, docs[late], key[late])
    return run


def _judge(groups: int, open_too: bool, hot: np.ndarray) -> Callable:
    """Answers for the reaches of one bucket: covered by a smaller document, or open where only seeds agree.

    The other reaches of a hot seed are in other buckets, so it is open wherever it isn't covered.
    """
    def run(table: pa.Table) -> pa.Table:
        out = []
        docs, keys, _ = _unpacked(table, COVERED)
        out += _packed(COVERED, _group(docs, groups), docs, keys)
        docs, seeds, reach = _unpacked(table, ASK)
        if len(docs):
            order = np.lexsort((docs, reach, seeds))
            docs, seeds, reach = docs[order], seeds[order], reach[order]
            seed = np.append(True, seeds[1:] != seeds[:-1])
            same = seed | np.append(True, reach[1:] != reach[:-1])
            keys = _key(seeds, reach)
            covered = docs > docs[same][np.cumsum(same) - 1]
            out += _packed(COVERED, _group(docs[covered], groups), docs[covered], keys[covered])
            if open_too:
                begin, number = np.flatnonzero(seed), np.cumsum(seed) - 1
                several = (np.minimum.reduceat(docs, begin) < np.maximum.reduceat(docs, begin)) & (np.add.reduceat(same.astype(np.int64), begin) > 1)
                open_ = (several[number] | np.isin(seeds, hot)) & ~covered
                out += _packed(OPEN, _group(docs[open_], groups), docs[open_], keys[open_])
        return pa.Table.from_batches(out, KEYS_TYPE)
    return run


def _runs(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Maximal runs covered by the spans, as rows of start and end."""
    edge = np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    inside = np.append(0, np.cumsum(edge) > 0).astype(np.int8)
    change = np.diff(np.append(inside, 0))
    return np.column_stack([np.flatnonzero(change == 1), np.flatnonzero(change == -1)])


def _settle(symbols: type[Bytes], window: int, find: Callable) -> Callable:
    """Apply the answers to a group of documents; those with open reaches keep their text for the next step."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = {}
        for kind in (COVERED, OPEN):
            owner, keys, _ = _unpacked(answers, kind)
            order = np.argsort(owner, kind="stable")
            found[kind] = owner[order], keys[order]

        def told(kind: int, doc_id: int | None, keys: np.ndarray) -> np.ndarray:
            owner, known = found[kind]
            if doc_id is None or not len(owner):
                return np.zeros(len(keys), bool)
            return np.isin(keys, known[np.searchsorted(owner, doc_id): np.searchsorted(owner, doc_id, "right")])

        rows = []
        for doc_id, raw, before, places in zip(*(docs[c].to_pylist() for c in ("doc_id", "text", "covered", "open")), strict=True):
            packed, raw = raw, plain(raw)
            first, last, seeds, reach = find(raw, places)
            keys = _key(seeds, reach)
            gone, part = told(COVERED, doc_id, keys), told(OPEN, doc_id, keys)
            spans = np.concatenate([np.frombuffer(before or b"", "<i8").reshape(-1, 2), np.column_stack([first[gone], last[gone] + window])])
            part &= ~gone
            if part.any():
                size = last[part] - first[part] + 1
                at = np.repeat(first[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
                rows.append((doc_id, None, None, None, None, None, packed, spans.astype("<i8").tobytes(), at.astype("<i4").tobytes()))
                continue
            text = symbols(raw)
            n = len(text.symbols)
            runs = _runs(spans[:, 0], spans[:, 1], n)
            kept = zip([0, *runs[:, 1].tolist()], [*runs[:, 0].tolist(), n], strict=True)
            left = symbols.gap.join(text.part(a, b) for a, b in kept if a < b)
            rows.append((doc_id, n, int((runs[:, 1] - runs[:, 0]).sum()), len(runs), hashlib.sha256(left).hexdigest(),
                         [{"start": a, "end": b} for a, b in runs.tolist()], None, None, None))
        columns = list(zip(*rows, strict=True)) or [[]] * len(RESULT_TYPE)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT_TYPE, strict=True)], schema=RESULT_TYPE)
    return run


def remove_repeats(docs: DataFrame, symbols: type[Bytes], window: int, seed: int) -> DataFrame:
    """Find what each document (``doc_id``, ``text``) repeats from documents with smaller ids.

    A symbol is removed if it is covered by a run of ``window`` symbols that also starts in a document with
    a smaller id; runs are judged on the input. Returns ``doc_id``, ``n`` (symbols), ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of what is left) and ``removed``, the maximal runs taken out, as start and end.

    Null texts count as empty. Rows that repeat a ``doc_id`` don't count as each other's copies, and rows
    without an id take no part. Equality is judged by hashes of 64 bits, also among reaches that share a seed.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, groups = 1 + size // BUCKET_BYTES, 1 + size // GROUP_BYTES

    def step(rows: DataFrame, find: Callable, open_too: bool, hot: np.ndarray) -> DataFrame:
        asked = rows.where("doc_id is not null").select("doc_id", "text", "open").mapInArrow(_ask(find, buckets, groups, hot), KEYS)
        answers = asked.groupBy("bucket").applyInArrow(_judge(groups, open_too, hot), KEYS)
        number = F.arrow_udf(lambda ids: pa.array(_group(np.asarray(ids.fill_null(0)), groups)), "long")
        text = F.arrow_udf(compressed, "binary")("text")
        return (rows.withColumns({"bucket": number("doc_id"), "text": text}).groupBy("bucket").cogroup(answers.groupBy("bucket"))
                .applyInArrow(_settle(symbols, window, find), RESULT))

    whole = lambda raw, places: reaches(symbols(raw).symbols, window, seed)
    single = lambda raw, places: single_windows(symbols(raw).symbols, window, np.frombuffer(places, "<i4").astype(np.int64))
    none = F.lit(None).cast("binary")
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), none.alias("covered"), none.alias("open"))
    first = stored(step(rows, whole, True, hot_seeds(rows, whole, size)), "repeats")
    second = step(first.where("text is not null").select("doc_id", "text", "covered", "open"), single, False, EMPTY)
    return first.where("text is null").union(second).drop("text", "covered", "open")


def repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``remove_repeats`` for runs of ``length`` bytes of UTF-8."""
    return remove_repeats(docs, Bytes, length, max(1, 2 * length // 5))


def repeated_words(docs: DataFrame, words: int = 13) -> DataFrame:
    """``remove_repeats`` for runs of ``words`` words."""
    return remove_repeats(docs, Words, words, max(1, 2 * words // 5))
