"""Conversation repair against all possible edits. Every conversation here is made up for the test."""

import hashlib
import random

from tripcast.llm import conversation_repair as repair

LETTERS = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}


def every_repair(turns, state="", inserted=0):
    """(cost, audit, repaired lines) of every sound result with at most two insertions in a row."""
    if not turns and state in ("", "a"):
        yield 0, "", ()
    if inserted < 2:
        role = "a" if state == "u" else "u"
        for cost, audit, lines in every_repair(turns, role, inserted + 1):
            yield cost + 3, "I" + audit, (f"{LETTERS[role]}:", *lines)
    if turns:
        (role, text, fault), rest = turns[0], turns[1:]
        for cost, audit, lines in every_repair(rest, state):
            yield cost + 4, "D" + audit, lines
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            if role[:1] and role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[state]:
                for cost, audit, lines in every_repair(rest, role[:1]):
                    yield cost + extra, "K" + audit, (f"{role}:{text}", *lines)
            other = "a" if state == "u" else "u"
            for cost, audit, lines in every_repair(rest, other):
                yield cost + extra + 3, "R" + audit, (f"{LETTERS[other]}:{text}", *lines)


def random_turns(letters, n):
    return [(LETTERS[letters.choice("uuaasx")], letters.choice(["Yes.", "No!", "cut", " ", f"{i}."])) for i in range(n)]


def with_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        found.append((role, text, repair.fault(text, (role, text) in seen)))
        seen.add((role, text))
    return found


def test_cheapest_and_smallest_of_all_edits(monkeypatch):
    letters = random.Random(5)
    for round_ in range(150):
        monkeypatch.setattr(repair, "SETTLE_TURNS", 1 + round_ % 3)
        turns = with_faults(random_turns(letters, letters.randint(0, 5)))
        cost, audit, lines = min(every_repair(turns))
        row = repair._audit(1, repair.repair(repair.Turn(i, *turn) for i, turn in enumerate(turns)))
        assert (row[7], row[8]) == (cost, audit)
        assert row[9] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_colliding_hashes_do_not_matter(monkeypatch):
    letters = random.Random(6)
    rows = [with_faults(random_turns(letters, 40)) for _ in range(30)]
    audits = lambda: ["".join(e.kind for e in repair.repair(repair.Turn(0, *t) for t in row)) for row in rows]
    right = audits()
    monkeypatch.setattr(repair, "MODULUS", 3)
    assert audits() == right


def test_settled_edits_are_forgotten():
    state, n = repair.Repair(), 0
    for i in range(10_000):
        state.read(repair.Turn(i, "user" if i % 2 == 0 else "assistant", f"{i}.", ""))
        if i % 100 == 99:
            n += len(list(state.settled()))
            assert max(node.depth for _, node in state.best.values()) < 10
    assert n + len(list(state.finish())) == 10_000


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", 9), (1, 0, "user", "Hi.", 9), (1, 3, "assistant", "Yes", 9), (1, None, None, None, 9),
        (2, 1, "assistant", "Ok.", 9), (None, 1, "user", "Lost.", 9), (3, 5, None, "Who?", 9), (4, 0, "user", "x" * 100_000 + ".", 9),
    ]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen int")
    found = {r.conv_id: r for r in repair.repair_audits(talk).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1][1:9] == (4, 2, 1, 1, 1, 2, 11, "DKDK") and found[2].audit == "IK" and found[3].audit == "D"
    edits = repair.repair_edits(talk).where("conv_id = 1").orderBy("step").collect()
    assert [(r.edit, r.turn, r.fault, r.role) for r in edits] == [
        ("D", None, "blank", None), ("K", 0, None, "user"), ("D", 0, "duplicate", None), ("K", 3, "truncated", "assistant")]
    assert repair.repair_audits(talk.limit(0)).count() == repair.repair_edits(talk.limit(0)).count() == 0
