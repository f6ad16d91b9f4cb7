"""Repairing the structure of conversations at the least cost, by a Viterbi search over their turns.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Each
turn is kept, given another role or deleted, and turns without text may be inserted. The search keeps the
cheapest edits so far for each role that the repaired conversation can end with. These survivors share a
tree of backpointers with reference counts: as soon as all of them descend from one edit, everything up to
it is settled, leaves the tree and is written out. A long conversation therefore takes no more memory than
its unsettled end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import in_small_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn without a closing ``.``, ``!`` or ``?`` adds unless it is deleted.
TRUNCATED_COST = 1
#: The roles that may follow the last one so far, by initials; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Whatever may follow the dearest survivor can follow any other for this much more: one insertion and one deletion.
MOST_APART = COSTS[INSERT] + COSTS[DELETE]
SPACE = " \t\n\x0b\x0c\r"

EDITS = "conv_id long, step long, edit string, turn long, fault string, given_role string, role string, text string"
DIGEST = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
_ARROW = {"long": pa.int64(), "string": pa.string()}
#: Edits, or characters of text, that leave a task at once.
ROWS, CHARS = 4096, 1 << 20


@cache
def _insertions(last: str) -> tuple[tuple[str, str], ...]:
    """Insertions that may come before the next turn, and the role that they end with."""
    one = "a" if last == "u" else "u"
    return ("", last), (INSERT, one), (2 * INSERT, "u" if one == "a" else "a")


@cache
def _moves(initial: str, fault: str | None) -> tuple[tuple[str, str, int, str], ...]:
    """For a turn: last role before it, last role after it, and the cheapest edits between them with their cost."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for before in FOLLOWS:
        for inserted, last in _insertions(before):
            after = [(last, DELETE, 0)]
            if fault not in ("blank", "duplicate"):
                after += [(initial, KEEP, extra)] if initial and initial in FOLLOWS[last] else []
                after += [(role, REROLE, extra) for role in FOLLOWS[last] if role in ROLES]
            for role, edit, more in after:
                found = len(inserted) * COSTS[INSERT] + COSTS[edit] + more, inserted + edit
                best[before, role] = min(best.get((before, role), found), found)
    return tuple((before, after, cost, edits) for (before, after), (cost, edits) in best.items())


class _Node:
    """The edits of one turn, on some survivor's path."""

    __slots__ = ("edits", "parent", "users")

    def __init__(self, edits: str, parent: _Node | None):
        self.edits, self.parent, self.users = edits, parent, 1
        if parent:
            parent.users += 1


def _release(node: _Node | None) -> None:
    while node:
        node.users -= 1
        node = None if node.users else node.parent


class Repair:
    """The search over one conversation: ``add`` each turn, then ``finish``; both return settled turns.

    Survivors are held as cost, rank and node. Of equally cheap edits the least in ASCII order wins, which
    may be decided by a turn far back. The rank is a survivor's place in that order among all of them.
    It is renewed with each turn from the former ranks and the new edits, so it always reflects the whole
    unsettled ends without reading them again. This works as no survivor's edits begin with all of another's.
    """

    def __init__(self):
        self.survivors: dict[str, tuple[int, int, _Node | None]] = {"": (0, 0, None)}
        self.pending: deque[tuple[object, list[_Node]]] = deque()

    def add(self, turn: object, initial: str, fault: str | None) -> Iterator[tuple[object, str]]:
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, after, cost, edits in _moves(initial, fault):
            if held := self.survivors.get(before):
                found = held[0] + cost, held[1], edits, before
                if after not in best or found < best[after]:
                    best[after] = found
        # A survivor too far behind the cheapest can't win any more, and would only keep turns from being settled.
        most = min(best.values())[0] + MOST_APART
        former, self.survivors = self.survivors, {}
        order = sorted((role for role in best if best[role][0] <= most), key=lambda role: best[role][1:3])
        for rank, role in enumerate(order):
            cost, _, edits, before = best[role]
            self.survivors[role] = cost, rank, _Node(edits, former[before][2])
        self.pending.append((turn, [node for *_, node in self.survivors.values()]))
        for *_, node in former.values():
            _release(node)
        return self._settled()

    def _settled(self) -> Iterator[tuple[object, str]]:
        while self.pending:
            turn, nodes = self.pending[0]
            alive = [node for node in nodes if node.users]
            if len(alive) > 1:
                nodes[:] = alive
                break
            self.pending.popleft()
            alive[0].parent = None
            yield turn, alive[0].edits

    def finish(self) -> Iterator[tuple[object, str]]:
        """The rest; insertions at the end come with None as their turn."""
        ends = {"": "", "a": "", "u": INSERT, "s": 2 * INSERT}
        last = min(self.survivors, key=lambda role: (self.survivors[role][0] + len(ends[role]) * COSTS[INSERT], self.survivors[role][1]))
        for role, (*_, node) in self.survivors.items():
            if role != last:
                _release(node)
        yield from self._settled()
        if ends[last]:
            yield None, ends[last]


def _tables(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows whose last value is a text, as record batches of bounded size."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    held, chars = [], 0

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)

    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= ROWS or chars >= CHARS:
            yield table()
            held, chars = [], 0
    if held:
        yield table()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of each conversation; its turns follow one another."""
    repair, conv_id, step, last = None, None, 0, ""

    def told(settled: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal step, last
        for row, edits in settled:
            for edit in edits:
                turn, given, text, fault = row if row and edit != INSERT else (None, None, "", None)
                role = None if edit == DELETE else given if edit == KEEP else ROLES["a" if last == "u" else "u"]
                last = role[:1] if role else last
                yield conv_id, step, edit, turn, fault, given, role, text
                step += 1

    for own, turn, role, text, fault in _rows(batches):
        if repair is None or own != conv_id:
            if repair:
                yield from told(repair.finish())
            repair, conv_id, step, last = Repair(), own, 0, ""
        yield from told(repair.add((turn, role, text, fault), role[:1], fault))
    if repair:
        yield from told(repair.finish())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of ``turns`` a sound structure.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are read by ``turn``
    (missing first), then role and text. Returns one row per edit, in order of ``step`` within a conversation:
    ``edit`` (K kept, R given another role, D deleted, I inserted), the ``turn``, its ``given_role`` and ``text``,
    the new ``role`` (null if deleted), and its ``fault``: ``blank``, ``duplicate`` (role and text as in an earlier
    turn of the conversation) or ``truncated`` (no closing mark), whichever applies first. The rows with a role
    are the repaired conversation.

    A missing role or text counts as empty, and rows without ``conv_id`` are one conversation. An empty table
    gives an empty result. The turns of a conversation pass through one task in order, sorted on disk if need
    be. That task holds only what isn't settled yet. Rows of a conversation stay together and in order.
    """
    text = F.rtrim("text", F.lit(SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(text == "", "blank").when(F.col("_copy") > 1, "duplicate")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))
    # The window asks for no exchange of its own: rows that are equal in more columns are together already.
    ready = (in_small_batches(turns)
             .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .repartition("conv_id").withColumn("_copy", F.row_number().over(same))
             .sortWithinPartitions("conv_id", "turn", "role", "text")
             .select("conv_id", "turn", "role", "text", fault.alias("fault")))
    return ready.mapInArrow(lambda batches: _tables(_edits(batches), EDITS), EDITS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation from its edits, which follow one another."""
    conv_id, found, audit, turns, text = None, None, [], [0, None, None], hashlib.sha256()
    before, kept = "", False

    def told() -> tuple:
        distinct, first, last = turns
        gaps = last - first + 1 - distinct if distinct else 0
        return conv_id, gaps, *found.values(), "".join(audit), text.hexdigest()

    for own, _, edit, turn, fault, given, role, said in _rows(batches):
        if found is None or own != conv_id:
            if found:
                yield told()
            conv_id, audit, turns, text, before, kept = own, [], [0, None, None], hashlib.sha256(), None, False
            found = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        audit.append(edit)
        found["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                found[fault] += 1
            found["illegal"] += before is not None and before + given[:1] not in ("su", "ua", "au")
            before = given[:1]
            if turn is not None and turn != turns[2]:
                turns = [turns[0] + 1, turn if turns[1] is None else turns[1], turn]
        if role is not None:
            text.update(f"{chr(10) * kept}{role}:{said}".encode())
            kept = True
    if found:
        yield told()


def digest(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``, without a shuffle.

    ``gaps`` counts the numbers missing between its first and last turn. ``blank``, ``duplicate`` and
    ``truncated`` count faults, and ``illegal`` counts neighbouring turns whose roles can't follow one another,
    both before the repair. ``cost`` is that of the edits, ``audit`` their letters, and ``repaired_sha256`` the hash
    of the repaired conversation as lines of ``role:text``.
    """
    return edits.mapInArrow(lambda batches: _tables(_digests(batches), DIGEST), DIGEST)
