"""Packing documents into training sequences under several limits at once.

Each piece of text is a vector of tokens, segments and loss-bearing tokens, and each sequence has a
capacity in every dimension. An open sequence takes the piece whose vector has the largest dot
product with the capacity left, which favours pieces that use what the sequence still has plenty of.
When no whole piece fits, one is cut to fill the rest. Packing runs in each task on its own rows.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.hashing import prefixes, span_hashes
from pitwall.llm.shared import in_small_batches

#: How the vocabulary's byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SLOTS, HELD_TOKENS = 1 << 21, 8_000_000
POOL_TOKENS = 4_000_000
SLAB_BYTES = 1 << 17
FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
          ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
SCHEMA = ", ".join(f"{name} long" for name, _ in FIELDS)

_LETTER, _GAP, _PLAIN = (np.zeros(256, bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_GAP[[*range(9, 14), *range(28, 33)]] = True
_PLAIN[33:127] = ~_LETTER[33:127]
_LATIN_LEAD = np.zeros(256, bool)
_LATIN_LEAD[0xC3:0xCA] = True


def cuts(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a token must start, so that the parts between them can be encoded alone.

    These are: ``first``, where texts start; a space between a Latin letter or plain ASCII character and a
    Latin letter; an ASCII character after a Latin letter; and a Latin letter after a single line break.
    Other places are left uncut.
    """
    before, here = text[:-1], text[1:]
    lead = _LATIN_LEAD[text]
    starts = _LETTER[text] | lead
    starts[:-1] &= ~((before == 0xC3) & ((here == 0x97) | (here == 0xB7)))  # the signs for times and divided
    ends = _LETTER[text].copy()
    ends[1:] |= starts[:-1] & lead[:-1]
    solid = ends | _PLAIN[text]
    at = np.zeros(len(text), bool)
    at[1:] = ends[:-1] & _PLAIN[here]
    at[1:-1] |= (text[1:-1] == 32) & solid[:-2] & starts[2:]
    at[2:] |= (text[1:-1] == 10) & solid[:-2] & starts[2:]
    at[first[first < len(text)]] = True
    return np.flatnonzero(at)


class Encoder:
    """Token ids of texts. The ids of frequent short parts are kept in a hash table of bounded size."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        self.clear()

    def clear(self) -> None:
        self.keys, self.begin, self.length = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(HELD_TOKENS, "<u4"), 0

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text; many short texts at once take less time than one by one."""
        raw = b"".join(texts)
        if END_OF_TEXT.encode() in raw or len(raw) > HELD_TOKENS // 2:
            return [np.array(self.bpe.encode(t.decode(), allowed_special="all"), "<u4") for t in texts]
        if len(raw) + self.used > HELD_TOKENS:
            self.clear()
        text = np.frombuffer(raw, np.uint8)
        first = np.cumsum([0, *map(len, texts)])
        start = cuts(text, first)
        end = np.append(start[1:], len(text))[: len(start)]
        key = span_hashes(prefixes(text), start, end)
        slot = (key & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, length = self.begin[slot], self.length[slot]
        for k in np.flatnonzero(self.keys[slot] != key):
            s = slot[k]
            if self.keys[s] != key[k]:
                ids = self.bpe.encode_ordinary(raw[start[k]: end[k]].decode())
                self.ids[self.used: self.used + len(ids)] = ids
                self.keys[s], self.begin[s], self.length[s] = key[k], self.used, len(ids)
                self.used += len(ids)
            begin[k], length[k] = self.begin[s], self.length[s]
        done = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - done[:-1], length) + np.arange(done[-1])]
        return np.split(ids, done[np.searchsorted(start, first[1:-1])])


@lru_cache(1)
def encoder(ranks: str) -> Encoder:
    return Encoder(ranks)


class _Open:
    """Items still to be packed. Those with equal vectors are one entry, so a search reads each vector once."""

    def __init__(self, left: np.ndarray, free: np.ndarray, items: np.ndarray):
        order = np.lexsort((items, free, left))
        left, free, items = left[order], free[order], items[order]
        first = np.flatnonzero(np.append(True, (np.diff(left) != 0) | (np.diff(free) != 0))[: len(left)])
        self.left, self.free = left[first], free[first]
        self.items = [part.tolist() for part in np.split(items, first[1:])] if len(items) else []
        self.waiting = np.ones(len(first), bool)
        self.at = dict(zip(zip(self.left.tolist(), self.free.tolist(), strict=True), range(len(first)), strict=True))
        self.count = len(items)

    def take(self, entry: int) -> int:
        item = self.items[entry].pop()
        self.waiting[entry] = bool(self.items[entry])
        self.count -= 1
        return item

    def put(self, item: int, left: int, free: int) -> None:
        entry = self.at.setdefault((left, free), len(self.items))
        if entry == len(self.items):
            self.items.append([])
            self.left, self.free, self.waiting = (np.append(a, x) for a, x in ((self.left, left), (self.free, free), (self.waiting, True)))
        self.items[entry].append(item)
        self.waiting[entry] = True
        self.count += 1


def pack_vectors(tokens: np.ndarray, prompt: np.ndarray, limits: tuple[int, int, int],
                 min_piece: int) -> Iterator[list[tuple[int, int, int]]]:
    """Yield sequences as lists of (item, start, length) that cover every token of every item once.

    ``prompt`` counts the leading tokens of an item that bear no loss. ``limits`` are the most tokens,
    segments and loss-bearing tokens of a sequence. An item is cut where it is longer than the limits
    allow, or to fill a sequence that no whole item fits, but not into pieces under ``min_piece``.
    """
    most = np.array(limits, float)
    start = np.zeros(len(tokens), np.int64)
    some = np.flatnonzero(tokens > 0)
    pool = _Open(tokens[some].astype(np.int64), np.minimum(prompt[some], tokens[some]).astype(np.int64), some)
    while pool.count:
        room, segments, loss_room, bin_ = limits[0], limits[1], limits[2], []
        while pool.count and room and segments:
            left, loss = pool.left, pool.left - pool.free
            score = left * (room / most[0] ** 2) + segments / most[1] ** 2 + loss * (loss_room / most[2] ** 2)
            score[~pool.waiting | (left > room) | (loss > loss_room)] = -1
            best = int(np.argmax(score))
            take = int(left[best])
            if score[best] < 0:
                # No whole item fits: cut one, the longest, to what the tightest limit allows.
                best = int(np.argmax(np.where(pool.waiting, left, -1)))
                take = int(min(left[best], room, pool.free[best] + loss_room))
                if take < 1 or bin_ and take < min_piece:
                    break
            rest, free = int(left[best]) - take, int(pool.free[best])
            item = pool.take(best)
            bin_.append((item, int(start[item]), take))
            room, segments, loss_room = room - take, segments - 1, loss_room - max(0, take - free)
            if rest:
                start[item] += take
                pool.put(item, rest, max(0, free - take))
        yield bin_


def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows with their texts as bytes, in lists of about ``SLAB_BYTES`` of text."""
    rows, held = [], 0
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for doc_id, text, free in zip(batch.column(0), texts, batch.column(2), strict=True):
            rows.append((doc_id.as_py(), text.as_py(), free.as_py()))
            held += len(rows[-1][1] or b"")
            if held >= SLAB_BYTES:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = 1024, max_segments: int | None = None, max_loss_tokens: int | None = None,
         min_piece: int = 8, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    ``max_segments`` and ``max_loss_tokens`` limit the pieces and the loss-bearing tokens of a sequence, where given.

    Takes ``doc_id``, ``text`` and, for instruction data, ``prompt_tokens``: how many leading tokens bear
    no loss (absent or null: none). ``tokenizer`` is the path of a byte-level BPE rank file (base64 token
    and rank a line), read once by the driver. A document is its token ids followed by ``end_id``. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``doc_tokens``, ``loss_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is the end id alone. Repeated rows are packed each. Each task leaves a partly
    filled sequence per pool of 4 million tokens. An empty table gives an empty result.
    """
    ranks = Path(tokenizer).read_text()
    limits = (max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens)
    prompt = F.col("prompt_tokens").cast("long") if "prompt_tokens" in docs.columns else F.lit(0).cast("long")

    def packed(pool: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(ids) for _, ids, _ in pool], np.int64)
        # Whole sequences at the front of long documents need no search.
        free = np.array([p for *_, p in pool], np.int64)
        whole = np.where((free == 0) & (limits[2] >= max_tokens), sizes // max_tokens, 0)
        rows, sequence = [], first

        def piece(item: int, start: int, length: int, offset: int) -> None:
            doc_id, ids, p = pool[item]
            loss = length - min(length, max(0, p - start))
            crc = zlib.crc32(ids[start: start + length])
            rows.append((doc_id, start, length, crc, len(ids), loss, sequence, offset))

        for item in np.flatnonzero(whole):
            for k in range(whole[item]):
                piece(item, k * max_tokens, max_tokens, 0)
                sequence += 1
        front = whole * max_tokens
        for bin_ in pack_vectors(sizes - front, free, limits, min_piece):
            offset = 0
            for item, start, length in bin_:
                piece(item, int(front[item]) + start, length, offset)
                offset += length
            sequence += 1
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, FIELDS, strict=True)],
                                          names=[n for n, _ in FIELDS]), sequence

    def run(batches):
        encode, end = encoder(ranks).encode, np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        pool, held = [], 0
        for rows in slabs(batches):
            ids = encode([text or b"" for _, text, _ in rows])
            pool += [(doc_id, np.concatenate([x, end]), max(0, free or 0)) for (doc_id, _, free), x in zip(rows, ids, strict=True)]
            held += sum(map(len, ids))
            if held >= POOL_TOKENS:
                out, sequence = packed(pool, sequence)
                yield out
                pool, held = [], 0
        if pool:
            yield packed(pool, sequence)[0]

    return in_small_batches(docs).select("doc_id", "text", prompt).mapInArrow(run, SCHEMA)
