"""Repair the turn structure of conversations with the cheapest edits and keep an audit of them.

A sound conversation has an optional system turn and then user and assistant turns in alternation,
ending with the assistant. A turn's fault is the first that applies: *blank* (no character but
white space), *duplicate* (role and text occurred before in the conversation) or *truncated* (its
last character ends no sentence). Each turn is kept, gets another role or is deleted, and empty
turns are inserted; blank and duplicate turns must go. ``COSTS`` has the prices. The audit holds one
letter for each edit; of equally cheap repairs the one with the smallest audit is taken.

Turns are read in order, as a stream. For each role that the repaired conversation can end with so
far there is one best list of edits. The lists share their beginnings as linked nodes, with ancestors at
distances of powers of two and a rolling hash, so two equally cheap lists are compared by a search for
their common beginning. Where all lists agree, edits are passed on and forgotten: a task holds
only the turns whose edit is still open, whatever a conversation's length.

Turns are ordered by turn number, nulls first, then by role and text. Null roles and texts count as
empty; rows without a conversation id are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Price of each edit, and what an unfinished turn adds unless it is deleted.
COSTS = {"Keep": 0, "Rerole": 3, "Delete": 4, "Insert": 3}
UNFINISHED = 3
#: By the initial of the last role (none at the start): initials of the roles that may follow.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Extra cost at which any last role can stand in for any other: one inserted and one deleted turn.
STAND_IN = COSTS["Insert"] + COSTS["Delete"]
#: Turns between two looks for edits that are settled.
SETTLE_TURNS = 256
MODULUS, BASE = (1 << 61) - 1, 1_000_003
WHITE_SPACE = " \t\n\v\f\r"
ROWS_OUT = 2_000
EDITS = "conv_id long, step long, edit string, turn long, fault string, old_role string, role string, text string"
AUDITS = (
    "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str


class Edit(NamedTuple):
    kind: str
    turn: Turn | None
    role: str


class Node:
    """The last edit of a list of edits, linked to the edits before it."""

    __slots__ = ("depth", "hash", "letter", "turn", "up")

    def __init__(self, before: Node | None = None, letter: str = "", turn: Turn | None = None):
        self.letter, self.turn = letter, turn
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS if before else 0
        #: Ancestors 1, 2, 4, ... edits back.
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def ancestor(self, depth: int) -> Node:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, first: Node) -> list[Node]:
        """The edits after ``first`` up to this one."""
        found, node = [], self
        while node is not first:
            found.append(node)
            node = node.up[0]
        return found[::-1]


def parting(a: Node, b: Node) -> tuple[Node, Node]:
    """The first edits in which two lists differ; the same node twice if one list begins the other."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    if a is b:
        return a, b
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and a.up[k].hash != b.up[k].hash:
            a, b = a.up[k], b.up[k]
    # A list of edits exists only once, so equal beginnings are one node. Where they are not, hashes collided.
    while a.up and a.up[0] is not b.up[0]:
        a, b = a.up[0], b.up[0]
    return a, b


def precedes(a: Node, b: Node) -> bool:
    """Whether the audit of ``a`` sorts before that of ``b``."""
    x, y = parting(a, b)
    return a.depth < b.depth if x is y else x.letter < y.letter


class Repair:
    """The best lists of edits for the turns read so far, by the initial of the last role."""

    def __init__(self):
        self.root = Node()
        self.best: dict[str, tuple[int, Node]] = {"": (0, self.root)}
        self.last_role = ""
        self._insert()

    def _offer(self, best: dict, state: str, cost: int, before: Node, letter: str, turn: Turn | None) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            node = Node(before, letter, turn)
            if known is None or cost < known[0] or precedes(node, known[1]):
                best[state] = cost, node

    def _insert(self) -> None:
        for role, befores in (("u", ("", "s", "a")), ("a", ("u",))):
            for before in befores:
                if before in self.best:
                    cost, node = self.best[before]
                    self._offer(self.best, role, cost + COSTS["Insert"], node, "I", None)

    def read(self, turn: Turn) -> None:
        after: dict[str, tuple[int, Node]] = {}
        extra = UNFINISHED if turn.fault == "truncated" else 0
        for state, (cost, node) in self.best.items():
            self._offer(after, state, cost + COSTS["Delete"], node, "D", turn)
            if turn.fault in ("blank", "duplicate"):
                continue
            initial = turn.role[:1]
            if initial and initial in FOLLOWERS[state]:
                self._offer(after, initial, cost + COSTS["Keep"] + extra, node, "K", turn)
            self._offer(after, FOLLOWERS[state][-1], cost + COSTS["Rerole"] + extra, node, "R", turn)
        self.best = after
        self._insert()
        most = min(cost for cost, _ in self.best.values()) + STAND_IN
        self.best = {state: found for state, found in self.best.items() if found[0] <= most}

    def _edits(self, nodes: Iterable[Node]) -> Iterator[Edit]:
        for node in nodes:
            role = "assistant" if self.last_role == "u" else "user"
            if node.letter == "K":
                role = node.turn.role
            if node.letter != "D":
                self.last_role = role[:1]
            yield Edit(node.letter, node.turn, role)

    def settled(self) -> Iterator[Edit]:
        """Pass on the edits that all lists begin with, and link the others anew without them."""
        nodes = [node for _, node in self.best.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            x, y = parting(shared, node)
            shared = x if x is y else x.up[0]
        edits = shared.since(self.root)
        self.root = Node()
        moved = {shared: self.root}
        for state, (cost, node) in self.best.items():
            for old in node.since(shared):
                if old not in moved:
                    moved[old] = Node(moved[old.up[0]], old.letter, old.turn)
            self.best[state] = cost, moved[node]
        yield from self._edits(edits)

    def finish(self) -> Iterator[Edit]:
        """Pass on the remaining edits of the best sound conversation."""
        ends = [self.best[state] for state in ("", "a") if state in self.best]
        cost = min(cost for cost, _ in ends)
        nodes = [node for c, node in ends if c == cost]
        best = nodes[-1] if len(nodes) == 1 or precedes(nodes[1], nodes[0]) else nodes[0]
        yield from self._edits(best.since(self.root))


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order."""
    state = Repair()
    for n, turn in enumerate(turns, 1):
        state.read(turn)
        if n % SETTLE_TURNS == 0:
            yield from state.settled()
    yield from state.finish()


def fault(text: str, seen: bool) -> str:
    """The first fault of a turn, or an empty string."""
    text = text.rstrip(WHITE_SPACE)
    if not text:
        return "blank"
    if seen:
        return "duplicate"
    return "" if text[-1] in ".!?" else "truncated"


def _in_order(conversations: DataFrame) -> DataFrame:
    """All turns with ``seen``, each conversation together and in order."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("seen", earlier > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "seen")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[Edit]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield conv_id, repair(Turn(turn, role, text, fault(text, seen)) for _, turn, role, text, seen in turns)


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    held = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in held], kind) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields]
        )

    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield batch()
            held = []
    yield batch()


def repair_edits(conversations: DataFrame) -> DataFrame:
    """Every edit: the turn it was made on (none if inserted) with its fault and old role, and the role and text it leaves.

    ``step`` counts a conversation's edits from 1. Without the rows whose edit is D, the steps are the
    repaired conversation.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, edits in _repaired(batches):
            for step, (kind, turn, role) in enumerate(edits, 1):
                number, old_role, text, found = (turn.number, turn.role, turn.text, turn.fault) if turn else (None, None, "", None)
                left = (None, None) if kind == "D" else (role, text)
                yield conv_id, step, kind, number, found or None, old_role, *left

    return _in_order(conversations).mapInArrow(lambda batches: _batches(rows(batches), EDITS), EDITS)


def _audit(conv_id: int, edits: Iterator[Edit]) -> tuple:
    """One conversation's counts and digest, from its edits as they come."""
    prices = {name[0]: cost for name, cost in COSTS.items()}
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    audit, digest, turns, illegal, cost, last_role = [], hashlib.sha256(), 0, 0, 0, None
    numbers, first, last, joint = 0, None, None, ""
    for kind, turn, role in edits:
        audit.append(kind)
        cost += prices[kind]
        if turn:
            turns += 1
            if turn.fault:
                faults[turn.fault] += 1
                cost += UNFINISHED if turn.fault == "truncated" and kind != "D" else 0
            if last_role is not None and last_role + turn.role[:1] not in ("su", "ua", "au"):
                illegal += 1
            last_role = turn.role[:1]
            if turn.number is not None and turn.number != last:
                numbers, first, last = numbers + 1, turn.number if first is None else first, turn.number
        if kind != "D":
            digest.update(f"{joint}{role}:{turn.text if turn else ''}".encode("utf-8", "surrogatepass"))
            joint = "\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return conv_id, turns, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_audits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its turns, faults and gaps in numbering, the cost and letters of its edits, and a digest.

    ``illegal`` counts neighbouring turns whose roles can't follow each other. The digest is the SHA-256
    of the repaired ``role:text`` lines.
    """
    return _in_order(conversations).mapInArrow(
        lambda batches: _batches((_audit(*found) for found in _repaired(batches)), AUDITS), AUDITS
    )
