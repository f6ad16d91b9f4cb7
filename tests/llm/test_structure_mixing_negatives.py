"""Conversation repair, source mixing and hard negatives against plain Python versions, on small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import conversations, mixing, negatives

TURNS = "conv_id long, turn long, role string, text string, edit string, step int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and lines of the cheapest repair, from a search over whole audits."""
    fault, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in set(NEXT[last]) & set(NAMES):
            heapq.heappush(queue, (cost + 2, audit + "I", at, role, (*out, f"{NAMES[role]}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
            if fault[at] not in ("blank", "duplicate"):
                more = cost + (fault[at] == "truncated")
                if role[:1] and role[:1] in NEXT[last]:
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                for new in set(NEXT[last]) & set(NAMES):
                    heapq.heappush(queue, (more + 2, audit + "R", at + 1, new, (*out, f"{NAMES[new]}:{text}")))


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations, many with long runs of one role, where the cheapest repair depends on the end."""
    rng = random.Random(5)
    out = {k: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                rng.choice(["Yes.", "No", "", " \n", f"Number {rng.random()}.", f"Number {rng.random()}! "]))
               for t in range(rng.randint(1, 12))] for k in range(300)}
    out[1000] = [(t, "user", f"Question {t}.") for t in range(501)]
    out[1001] = [(t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(5000)]
    out[None] = [(None, "user", "Hello."), (3, "assistant", "Hello to you.")]
    return out


def test_repairs_are_the_cheapest(spark, turns):
    rows = [(k, *row, "x", 1) for k, own in turns.items() for row in own]
    random.Random(6).shuffle(rows)
    edits = conversations.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5)).persist()
    got = {r.conv_id: r for r in conversations.digest(edits).collect()}
    assert got.keys() == turns.keys()
    for k, own in turns.items():
        cost, audit, text = cheapest(own)
        found, fault = got[k], faults(own)
        assert (found.cost, found.audit, found.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), k
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
    kept = edits.where("conv_id = 1000 and role is not null").orderBy("step").collect()
    assert [r.role for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    edits.unpersist()


def test_settled_turns_leave_the_search():
    """A sound conversation of any length holds only a few turns at a time."""
    repair, most, settled = conversations.Repair(), 0, 0
    for t in range(5000):
        settled += len(list(repair.add(t, "ua"[t % 2], None)))
        most = max(most, len(repair.pending))
    assert most < 10 and settled + len(list(repair.finish())) == 5000


def test_missing_roles_texts_and_tables(spark):
    rows = [(1, None, None, None, None, None), (1, 4, None, "Text.", None, None), (1, 2, "assistant", None, None, None)]
    found = conversations.digest(conversations.repair_conversations(spark.createDataFrame(rows, TURNS))).first()
    assert (found.gaps, found.blank, found.cost, found.audit) == (1, 2, 9, "DDD")
    assert conversations.digest(conversations.repair_conversations(spark.createDataFrame([], TURNS))).count() == 0


MIXED = "doc_id long, source string, text string, size string, slot int"


def test_mixture_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(k, rng.choice(["a", "a", "a", "a", "b", "É", None]), " ".join(["w"] * rng.randint(0, 60)), "x", 1) for k in range(900)]
    rows += [(900, "tiny", "one two", "x", 1), (901, "long", "w\t" * 30_000, "x", 1), (902, "none", None, "x", 1), (None, "b", "x y z", "x", 1)]
    rows += rows[:3]
    pieces = mixing.mix(spark.createDataFrame(rows, MIXED).repartition(6), block_words=50).persist()
    docs = mixing.taken_words(pieces).collect()
    count = lambda text: len((text or "").split())
    assert sorted((r.doc_id or -1, r.source or "", r["size"]) for r in docs) == sorted((k or -1, s or "", count(t)) for k, s, t, *_ in rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in docs:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight, free, left, want = {s: k % 3 + 1 for k, s in enumerate(names)}, set(names), sum(size.values()), {}
    while over := {s for s in free if left * weight[s] > 3 * size[s] * sum(weight[x] for x in free)}:
        want |= {s: 3 * size[s] for s in over}
        left -= sum(3 * size[s] for s in over)
        free -= over
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)

    # Any stretch of the schedule holds the sources in nearly their shares.
    placed = pieces.where("slot is not null").groupBy("slot", "source").agg(F.sum("words").alias("n")).collect()
    half = max(r.slot for r in placed) // 2
    for source in ("a", "long"):
        early = sum(r.n for r in placed if r.source == source and r.slot <= half)
        assert early == pytest.approx(want[source] / 2, rel=0.1)
    # Each place of a document is taken once per copy.
    whole = pieces.where("copy = 0 and words > 0").groupBy("nth", "place").agg(F.min("first_word").alias("low"), F.sum("words").alias("n"), F.first("size").alias("size"))
    assert whole.where("low <> 0 or n > size").count() == 0
    pieces.unpersist()


def test_mixture_without_words(spark):
    assert mixing.mix(spark.createDataFrame([], MIXED)).count() == 0
    blank = mixing.taken_words(mixing.mix(spark.createDataFrame([(1, None, " ", None, None), (2, "a", None, None, None)], MIXED)))
    assert sorted((r.doc_id, r.target, r.taken) for r in blank.collect()) == [(1, 0.0, 0), (2, 0.0, 0)]


VECTORS = "vec_id long, label int, embedding array<float>, rank int, score string"


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    near = rng.normal(size=(9, 6))
    rows = [(k, k % 4, (near[k % 9] + rng.normal(size=6) / 3).tolist(), 1, "x") for k in range(1500)]
    rows += [(2000 + k, k % 2, [1.0] * 6, 1, "x") for k in range(300)]
    odd = [(3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [1.0, None] * 3), (3030, 1, [float("nan")] * 6), (3040, 1, [float("inf")] * 6), (3050, 1, []), (None, 1, [1.0] * 6)]
    monkeypatch.setattr(negatives, "PAGE_ROWS", 16)
    vectors = spark.createDataFrame(rows + [(*r, 1, "x") for r in odd] + [(3060, 1, [1.0], 1, "x")], VECTORS).repartition(3)
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    whole = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(int)
    want = []
    for at in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[at]
        order = np.lexsort((ids, -score))
        order = order[order != at]
        for p in order[labels[order] == labels[at]][:5]:
            fits = [x for x in order[labels[order] != labels[at]] if 50 * score[p] <= 100 * score[x] <= 95 * score[p]]
            want += [(ids[at], ids[p], k + 1, ids[x], score[p], score[x]) for k, x in enumerate(fits[:3])]
    assert sorted(map(tuple, got)) == sorted(tuple(map(int, w)) for w in want)
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_skips_boxes():
    """Only boxes that may hold something wanted are read."""
    rows = np.arange(4096).reshape(-1, 1) * np.array([[1, 1]])
    pages = [{"ids": part, "labels": part * 0, "rows": rows[part].astype("<i4").tobytes()} for part in np.array_split(np.arange(4096), 64)]
    tree = negatives.Tree(pages, np.array([[1.0, 1.0]]))
    read = []
    class Watched(list):
        def __getitem__(self, at):
            read.append(at)
            return list.__getitem__(self, at)
    tree.rows = Watched(tree.rows)
    assert tree.search(0, np.array([1.0, 1.0]), -1, 0, True, 2, [(0, 4001)]) == [[(4000, 2000), (3998, 1999)]]
    assert len(read) < 3
