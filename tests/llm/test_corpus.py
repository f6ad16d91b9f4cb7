"""Corpus operators against plain Python versions, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import decontaminate, interleave, language, neardup, neighbours, packing, personal, repeats, shared, warc
from pitwall.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, bucket int"
GAPS = r"[^\x20\x09-\x0D]+"


def sentences(seed: int, n: int) -> list[str]:
    """Made-up words that share syllables, so that short runs repeat by chance."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["th", "er", "an", "on", "É", "st"], k=rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, null, empty, blank, and one long word."""
    base = sentences(1, 25)
    passage = " ".join(sentences(2, 3))[:400]
    near = [" ".join("changed" if k == 7 + i else w for k, w in enumerate(base[0].split() * 3)) for i in range(6)]
    odd = [None, "", " \n\t", "x" * 30_000, "one", "ONE", "one two", base[3], base[3], base[3].upper()]
    return base + near + odd + [f"{a} {passage}\n{b}" for a, b in zip(base[5:12], base[12:19], strict=True)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 2}", None, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(GAPS, lower(t))
        sets.append({tuple(w[i: i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, words=4).collect()}
    assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(sets))}
    assert len(set(root)) < len(sets)


def _candidates(spark, sets):
    frame = spark.createDataFrame([(k, root, [int(e) for e in x]) for k, (root, x) in sets.items()], "doc_id long, root long, elements array<long>")
    return {tuple(sorted(r)) for r in neardup._candidates(frame, 80).collect()}


def test_links_to_members_other_than_the_smallest_are_found(spark):
    """A crowd where the odd one out resembles one member only."""
    assert _candidates(spark, {1: (1, range(10)), 2: (1, range(2, 12)), 3: (3, range(3, 13))}) == {(2, 3)}


def test_every_similar_pair_is_a_candidate(spark):
    rng = np.random.default_rng(5)
    sets = {k: (k, rng.choice(24, rng.integers(15, 24), replace=False)) for k in range(80)}
    near = {(a, b) for a, (_, x) in sets.items() for b, (_, y) in sets.items()
            if a < b and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    assert len(near) > 50 and near <= _candidates(spark, sets)


def test_a_shared_template_makes_no_candidates(spark):
    """Sets that agree in three quarters of their union, in one crowd."""
    assert _candidates(spark, {k: (k, [*range(600), *range(1000 * k, 1000 * k + 100)]) for k in range(1, 200)}) == set()


@pytest.mark.parametrize("similar", [0.5, 0.8])
def test_signatures_estimate_similarity(similar):
    rng, found = np.random.default_rng(1), []
    for _ in range(150):
        pool = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
        own = round(200 * (1 - similar) / 2)
        found.append((neardup.signature(pool[own:]) == neardup.signature(pool[: 200 - own])).mean())
    true = (200 - 2 * own) / 200
    assert abs(np.mean(found) - true) < 0.01
    assert np.std(found) < (true * (1 - true) / neardup.SLOTS) ** 0.5


@pytest.mark.parametrize("operator, split, join, window", [
    (repeats.repeated_bytes, lambda t: (t or "").encode(), bytes, 50),
    (repeats.repeated_words, lambda t: tuple(re.findall(GAPS, t or "")), lambda w: " ".join(w).encode(), 13),
])
@pytest.mark.parametrize("hot", [repeats.HOT, 2])
def test_repeats_match_a_search_of_every_window(docs, texts, operator, split, join, window, hot, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", hot)
    seen, removed = {}, 0
    sequences = [split(t) for t in texts]
    for k, s in enumerate(sequences):
        for at in range(len(s) - window + 1):
            seen.setdefault(s[at: at + window], k)
    got = {r.doc_id: r for r in operator(docs).collect()}
    for k, s in enumerate(sequences):
        gone = bytearray(len(s))
        for at in range(len(s) - window + 1):
            if seen[s[at: at + window]] < k:
                gone[at: at + window] = b"\1" * window
        left = join([x for x, g in zip(s, gone, strict=True) if not g])
        runs = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert (got[k].n, got[k].n_removed, got[k].kept_sha256) == (len(s), sum(gone), hashlib.sha256(left).hexdigest())
        assert [tuple(x) for x in got[k].removed] == runs
        removed += sum(gone)
    assert removed and len(got) == len(texts)


def test_hot_seeds_are_phrases_with_many_surroundings(spark):
    phrase = "exactly these common words "
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=12))
    rows = spark.createDataFrame([(k, f"{word()} {word()} {word()} {phrase}{word()} {word()} {word()}") for k in range(600)], "doc_id long, text string")
    find = lambda raw, places: repeats.reaches(np.frombuffer(raw, np.uint8), 50, 20)
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    hot = repeats.hot_seeds(rows, find, 60_000)
    assert 0 < len(hot) <= len(phrase) - 20 + 1
    assert len(repeats.hot_seeds(rows.limit(100), find, 10_000)) == 0


@pytest.mark.parametrize("size", [49, 50, 51, 149, 150, 5000])
def test_long_texts_have_the_same_seeds_in_blocks(size, monkeypatch):
    text = np.random.default_rng(size).integers(97, 100, size).astype(np.uint8)
    of_windows = lambda first, last, seeds, _: np.repeat(seeds, last - first + 1)
    whole = of_windows(*repeats.reaches(text, 50, 20))
    monkeypatch.setattr(repeats, "BLOCK", 100)
    first, last, *_ = blocks = repeats.reaches(text, 50, 20)
    assert len(whole) == max(0, size - 49) and np.array_equal(of_windows(*blocks), whole)
    assert np.array_equal(first[1:], last[:-1] + 1)


def test_reaches_of_one_seed_differ_in_all_bits():
    """Two documents share a seed, and their reaches agree in the lower half of the hash only."""
    seeds, reach = np.full(2, 7, np.uint64), np.array([5, 5 + (1 << 32)], np.uint64)
    asked = pa.Table.from_batches(repeats._packed(repeats.ASK, np.zeros(2, np.int64), np.array([1, 2]), seeds, reach))
    answers = repeats._judge(1, True, repeats.EMPTY)(asked)
    assert len(repeats._unpacked(answers, repeats.COVERED)[0]) == 0
    assert sorted(repeats._unpacked(answers, repeats.OPEN)[0]) == [1, 2]


def test_shards_hold_the_same_mixture(spark, docs, texts):
    many = docs.crossJoin(spark.range(30).withColumnRenamed("id", "copy")).drop("copy")
    rows = interleave.interleave(many, shards=8).collect()
    assert len(rows) == 30 * len(texts)
    by_shard, by_source = defaultdict(list), defaultdict(lambda: [0] * 8)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        by_shard[r.shard].append(r.slot)
        by_source[r.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values()) and len(by_shard) == 8
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(max(n) - min(n) <= 2 for n in by_source.values())


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[100] * rng.uniform(0.5, 2, size=(40, 1)).round(0).clip(1)  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (1000, [None] * 16), (1050, [float("nan")] * 16), (1100, [float("inf")] * 16), (1150, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), sample=300).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert sorted(found) == list(range(0, 600, 50))
    for q, best in found.items():
        true = (unit * unit[q]).sum(axis=1)
        assert len(best) == 5 and q not in dict(best)
        assert all(abs(true[k] - s) < 1e-12 for k, s in best)
        true[q] = -2
        hits += len(set(np.argsort(-true.round(12), kind="stable")[:5]) & set(dict(best)))
    assert hits >= 0.9 * 5 * len(found)
    assert [k for k, _ in found[100]] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(frame.limit(0), frame).count() == 0


def test_neighbours_are_the_same_in_small_groups(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(400, 8))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = lambda: sorted(neighbours.nearest(frame, frame.where("vec_id % 4 = 0"), centroids=2).collect())
    whole, compare = found(), neighbours._compare

    def bounded(k):
        run = compare(k)

        def checked(block, queries):
            assert block.num_rows <= 40 and queries.num_rows <= 20
            return run(block, queries)
        return checked

    for name, value in (("BLOCK_ROWS", 20), ("QUERY_ROWS", 10), ("SLICE", 3), ("_compare", bounded)):
        monkeypatch.setattr(neighbours, name, value, raising=False)
    assert found() == whole and len(whole) == 500


@pytest.mark.parametrize("most", [shared.BROADCAST_BYTES, 0])
def test_passages_match_a_scan_of_every_window(spark, docs, texts, monkeypatch, most):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", most)
    items = [(1, " ".join(re.findall(GAPS, texts[5])[:14])), (2, texts[8].upper()), (3, "One, TWO!"), (4, None), (5, "..."), (10, texts[8])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    windows = defaultdict(set)
    for k, t in items:
        w = words(t)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at: at + 10])].add(str(k))
    got = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    for k, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if own := windows.get(tuple(w[at: at + n])):
                    hit |= set(range(at, at + n))
                    found |= own
        assert (got[k].n_words, got[k].n_hit, got[k]["items"], got[k].contaminated) == (len(w), len(hit), sorted(found), bool(hit))


@pytest.mark.parametrize("most", [shared.BROADCAST_BYTES, 0])
def test_changed_passages_are_found_by_proximity(spark, monkeypatch, most):
    """Made-up passages with a word changed, added or left out at least every ten words."""
    monkeypatch.setattr(shared, "BROADCAST_BYTES", most)
    item = [f"w{k}" for k in range(60)]
    changed = ["other" if k % 9 == 4 else w for k, w in enumerate(item)]
    added = [x for k, w in enumerate(item) for x in ([w, "new"] if k % 9 == 4 else [w])]
    short = [w for k, w in enumerate(item) if k % 9 != 4]
    apart = [x for w in item for x in (w, "far", "off")]
    texts = [changed, ["before"] * 30 + added + ["after"], short, apart, item[:12] + ["end"] * 20, changed[20:50]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "w1 w2"), (3, None)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.near_passages(docs, benchmark).collect())) == [(0, 1), (1, 1), (2, 1), (5, 1)]
    exact = decontaminate.contamination(docs, benchmark.where("item_id = 1")).where("contaminated").collect()
    assert [r.doc_id for r in exact] == [4]


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.where(held), language.learn_profiles(docs.where(~held)))
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and rows > 200


def test_language_of_texts_without_letters(docs, texts):
    found = {r.doc_id: r for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    for k, t in enumerate(texts):
        known = any(c.isalpha() for c in t or "")
        assert found[k].lang_pred == ("en" if known else "und") and 0 <= found[k].score <= 1
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_archives_read_back_what_was_written(spark):
    pages = [(1, "http://a/", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, "http://b/\r\nX: y", ""), (3, None, None), (4, "http://c/", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (5, "u", "x" * 50_000)]
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for k, _, html in pages:
        raw = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(raw), warc.b32encode(hashlib.sha1(raw).digest()).decode())
    assert [(got[k].record_type, got[k].refers_to) for k in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 2), ("revisit", 1), ("response", None)]


def test_a_record_is_read_from_its_place_in_the_archive(spark):
    """One gzip member per record, also for a record of over 16 MB, and archives cut by size."""
    pages = [(k, f"http://a/{k}", f"<p>{k}</p>" * 50) for k in range(40)] + [(99, "http://long/", "word " * 4_000_000)]
    path = fresh_dir(spark, "test-archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(1), path)
    found = {}
    for row in spark.read.format("binaryFile").load(path).select("content").collect():
        content, at = bytes(row.content), 0
        while at < len(content):
            member = zlib.decompressobj(31)
            text = member.decompress(content[at:])
            if text:
                record, = warc._records(content[at: len(content) - len(member.unused_data)])
                found[record["page_id"]] = (record["url"], record["payload_bytes"], text[:8])
            at = len(content) - len(member.unused_data)
    assert found == {k: (url, len(html), b"WARC/1.1") for k, url, html in pages}
    small = fresh_dir(spark, "test-archives")
    warc.write_archives(frame.where("page_id < 99").coalesce(1), small, file_bytes=5000)
    assert spark.read.format("binaryFile").load(small).select("path").count() >= 5
    assert warc.read_archives(spark, small).count() == 40


def test_tokens_are_those_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as ranks:
        own = packing.Encoder(ranks.read())
    rng = random.Random(5)
    parts = [*" \n\t\x1c\x85 'sdtre.,#…é×ßжa1²½一 AZ<|", "  ", "\n\n", packing.END_OF_TEXT]
    for _ in range(3000):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3)]
        ids = [x.tolist() for x in own.encode([t.encode() for t in texts])]
        assert ids == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)], texts


def test_packing_keeps_every_token_and_all_limits(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs.withColumn("prompt_tokens", F.lit(5)).coalesce(1), path, max_tokens=256, max_segments=3, max_loss_tokens=250).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for own in pieces.values():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.length > 0
            at += r.length
        assert at == own[0].doc_tokens and sum(r.loss_tokens for r in own) == max(0, at - 5)
    for own in sequences.values():
        assert sum(r.length for r in own) <= 256 and len(own) <= 3 and sum(r.loss_tokens for r in own) <= 250
        assert [r.offset for r in sorted(own, key=lambda r: r.offset)] == list(np.cumsum([0, *(r.length for r in sorted(own, key=lambda r: r.offset))])[:-1])


#: Made-up contact data for these tests.
@pytest.mark.parametrize("text, kind, found, disguised", [
    ("ask jo.d+x@mail.example.com.", "email", "jo.d+x@mail.example.com", False),
    ("ask jo (at) example [dot] com now", "email", "jo (at) example [dot] com", True),
    ("ask jo at example dot com now", "email", "jo at example dot com", True),
    ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ", True),
    ("host 10.0.0.255:80", "ip", "10.0.0.255", False),
    ("card 4111 1111-1111 1111.", "card", "4111 1111-1111 1111", False),
    ("call +1 (555) 010-9999 x", "phone", "+1 (555) 010-9999", False),
    ("call plus one five five five zero one zero nine", "phone", "plus one five five five zero one zero nine", True),
    ("call plus one 415 555 0133", "phone", "plus one 415 555 0133", True),
    ("host 192.168.one.one up", "ip", "192.168.one.one", True),
    ("host ſix, 192.168.one.ſix up", "ip", "192.168.one.ſix", True),
])
def test_personal_data_is_found_in_place(text, kind, found, disguised):
    assert [(s["kind"], text[s["start"]: s["end"]], s["disguised"]) for s in personal.find(text)] == [(kind, found, disguised)]
    assert personal.redacted(text, personal.find(text)) == text.replace(found, f"<{kind.upper()}>")


@pytest.mark.parametrize("text", ["look at example.com", "10.0.0.256", "4111 1111 1111 1112", "+1 23", "one dot two", "a@b", "1" * 200_000, "a" * 200_000 + "@"])
def test_plain_text_is_left_alone(text):
    assert personal.find(text) == []


def test_personal_data_columns(docs, texts):
    rows = personal.find_personal_data(docs).collect()
    assert len(rows) == len(texts) and all(r.spans == [] for r in rows)
    assert {r.doc_id: r.text for r in personal.redact(docs).collect()} == dict(enumerate(texts))


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (neardup.near_duplicates(empty), repeats.repeated_words(empty), repeats.repeated_bytes(empty), interleave.interleave(empty),
                decontaminate.contamination(empty, benchmark), language.identify(empty, language.learn_profiles(empty)),
                personal.find_personal_data(empty), packing.pack(empty, path)):
        assert out.count() == 0
    archives = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), archives)
    assert warc.read_archives(spark, archives).count() == 0
