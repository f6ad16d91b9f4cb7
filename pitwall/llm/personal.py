"""Personal data in texts, also where it is disguised, with exact places in the original.

Plain emails, IP addresses, card and phone numbers are found in the text as it is. A second pass
rewrites disguises (look-alike characters, invisible characters, spelled digits, "at" and "dot" in
brackets or words) and searches again. The rewriting keeps the source place of every character, so a
finding there is mapped back to the characters it came from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pitwall.llm.shared import free_name, in_small_batches

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType()),
]))

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The look-behind lets a search start at the first digit of a number only, which keeps long numbers linear.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsABEKMHOPCTXIJSoABEZHIKMNOPTYX", strict=True))
#: Full-width forms stand at a fixed distance from ASCII.
#: The last four count as Latin letters where case is ignored.
TO_LATIN = str.maketrans(LOOKALIKES | dict(zip("ſıİK", "siIK", strict=True)) | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
INVISIBLE = "\u00ad\u200b-\u200d\u2060\ufeff"
DIGITS = {w: str(k) for k, w in enumerate("zero one two three four five six seven eight nine".split())}
_WORD = "(?:" + "|".join(DIGITS) + ")"
_NAME = "[A-Za-z0-9-]{1,63}"
DISGUISES = re.compile(
    rf"(?P<hidden>[{INVISIBLE}]+)"
    r"|(?P<at> {0,2}[\[({<] {0,2}at {0,2}[\])}>] {0,2}"
    rf"| at (?={_NAME}(?: dot | {{0,2}}[\[({{<] {{0,2}}dot)))"
    r"|(?P<dot> {0,2}[\[({<] {0,2}dot {0,2}[\])}>] {0,2}| dot )"
    rf"|(?P<plus>\bplus (?={_WORD}\b))"
    rf"|(?P<digits>\b{_WORD}(?:[ -]{_WORD})*+\b)",
    re.IGNORECASE,
)


def _card(text: str) -> bool:
    """16 to 19 digits whose weighted sum ends in 0 (the Luhn check)."""
    digits = [int(c) for c in text if c.isdigit()]
    twice = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + twice) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Undisguised personal data as (kind, start, end), by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and _card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def undisguise(text: str) -> tuple[str, Callable[[int], tuple[int, int]]]:
    """The text without disguises, and a function from a place in it to the start and end of its source."""
    plain = text if text.isascii() else text.translate(TO_LATIN)  # one character for one
    # Parts of the result: where each begins there, where its source begins, and where that ends if it is one disguise.
    out, begin, source, end = [], [], [], []
    size = done = 0

    def put(chars: str, a: int, b: int | None = None) -> None:
        nonlocal size
        if chars:
            out.append(chars)
            begin.append(size)
            source.append(a)
            end.append(b)
            size += len(chars)

    for m in DISGUISES.finditer(plain):
        put(plain[done: m.start()], done)
        if m.lastgroup == "digits":
            for w in re.finditer("[A-Za-z]+", m[0]):
                put(DIGITS[w[0].lower()], m.start() + w.start(), m.start() + w.end())
        elif m.lastgroup != "hidden":
            put({"at": "@", "dot": ".", "plus": "+"}[m.lastgroup], *m.span())
        done = m.end()
    put(plain[done:], done)

    def place(at: int) -> tuple[int, int]:
        k = bisect_right(begin, at) - 1
        a = source[k] + (at - begin[k] if end[k] is None else 0)
        return a, a + 1 if end[k] is None else end[k]

    return "".join(out), place


def find(text: str | None) -> list[dict]:
    """All personal data of a text: the plain findings, and disguised ones that touch none of them."""
    if not text:
        return []
    plain = find_plain(text)
    hidden = []
    clear, place = undisguise(text)
    if clear != text:
        taken = bytearray(len(text))
        for _, a, b in plain:
            taken[a:b] = b"x" * (b - a)
        for kind, a, b in find_plain(clear):
            a, b = place(a)[0], place(b - 1)[1]
            if not any(taken[a:b]):
                hidden.append((kind, a, b))
    found = [(*x, False) for x in plain] + [(*x, True) for x in hidden]
    return [dict(zip(("kind", "start", "end", "disguised"), x, strict=True))
            for x in sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))]


@F.arrow_udf(SPANS)
def _find_all(texts: pa.Array) -> pa.Array:
    return pa.array([find(t.as_py()) for t in texts], to_arrow_type(SPANS))


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each run of overlapping findings replaced by the kind of the first, as in ``<EMAIL>``."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done: s["start"]], f"<{s['kind'].upper()}>"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


@F.arrow_udf(T.StringType())
def _redact_all(texts: pa.Array) -> pa.Array:
    return pa.array([None if (t := x.as_py()) is None else redacted(t, find(t)) for x in texts], pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (in code points, end exclusive) and whether disguised.

    Spans are sorted by kind, in the order of ``KINDS``, and then by start. A null or empty text has
    none. Other columns and repeated rows stay as they are; beside a column that is called ``spans`` already, the
    new one is ``_spans``.
    """
    return in_small_batches(docs).withColumn(free_name(docs, "spans"), _find_all("text"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts stay null."""
    return in_small_batches(docs).withColumn("text", _redact_all("text"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
