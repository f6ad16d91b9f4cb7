"""Language profiles for many languages, and packing of very many short texts."""

import random
import re
import time
from collections import Counter

import numpy as np

from pitwall.llm import language, packing

DOCS = "doc_id long, text string, lang string"


def made_up(rng: random.Random, syllables: list[str], n: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def plain_profile(texts: list[str]) -> list[int]:
    """N-grams of letters as numbers, best first, from a plain count. A gap before a word has no digits of its own."""
    count = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = "\0" + word + "\0"
        count.update(number(padded[i: i + n]) for n in (1, 2, 3) for i in range(len(padded) + 1 - n) if padded[i: i + n] != "\0")
    return sorted(count, key=lambda g: (-count[g], g))[: language.PROFILE_SIZE]


def number(gram: str) -> int:
    out = 0
    for c in gram:
        out = out << 21 | ord(c)
    return out


def test_every_language_is_learned_however_rare(spark):
    """Made-up languages of ten syllables each, one of which has a single document."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzäöüéèß"
    tongues = {f"l{k:03}": ["".join(rng.choices(letters, k=2)) for _ in range(10)] for k in range(240)}
    rows = [(name, made_up(rng, own, 60)) for name, own in tongues.items() for _ in range(1 if name == "l239" else 3)]
    profiles = language.learn_profiles(spark.createDataFrame([(k, t, n) for k, (n, t) in enumerate(rows)], DOCS))
    assert len(profiles) == 240
    asked = [(k, made_up(rng, tongues[name], 40), name) for k, name in enumerate(["l239", "l000", "l100"] * 5)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, DOCS), profiles).collect()}
    assert all(found[k].lang_pred == name for k, _, name in asked)

    # Against distances from plain lists.
    learned = {name: plain_profile([t for n, t in rows if n == name]) for name in tongues}
    size = language.PROFILE_SIZE
    for k, text, _ in asked[:4]:
        own = plain_profile([text])
        far = {name: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for name, p in learned.items()}
        best = min(far, key=lambda name: (far[name], name))
        assert (found[k].lang_pred, round(found[k].score, 9)) == (best, round(1 - far[best] / (size * len(own)), 9))


def test_many_short_texts_fill_their_sequences():
    tokens = np.full(400_000, 10)
    began = time.process_time()
    packed = list(packing.pack_vectors(tokens, np.zeros_like(tokens), (1024, 1024, 1024), 8))
    assert time.process_time() - began < 60
    assert sum(length for own in packed for *_, length in own) == tokens.sum()
    assert tokens.sum() / (1024 * len(packed)) > 0.95
    single = list(packing.pack_vectors(np.ones(5000, int), np.zeros(5000, int), (1024, 1024, 1024), 8))
    assert len(single) == 5


def test_vectors_alike_are_packed_as_one_by_one():
    """Every token once and all limits kept, for made-up instruction data of few and of many kinds."""
    rng = np.random.default_rng(2)
    for most in (4, 3000):
        tokens = rng.integers(0, most, 3000)
        prompt = rng.integers(0, most, 3000)
        parts = [[] for _ in tokens]
        for own in packing.pack_vectors(tokens, prompt, (256, 12, 100), 8):
            assert sum(n for *_, n in own) <= 256 and len(own) <= 12
            assert sum(max(0, s + n - max(s, prompt[i])) for i, s, n in own) <= 100
            for i, s, n in own:
                parts[i].append((s, n))
        for size, own in zip(tokens, parts, strict=True):
            at = 0
            for s, n in sorted(own):
                assert s == at and n > 0
                at += n
            assert at == size
