"""Conversation repair against a plain shortest-path search. All conversations are made up for the tests."""

import heapq
import random
from hashlib import sha256

import pytest

from riskframe.llm.conversations import apply_edits, cheapest_edits, conversation_digests, fault, repair_conversations

TURNS = "conv_id long, turn int, role string, text string, piece string"


def shortest(turns):
    """(cost, edits, turns left) of the cheapest repair of (role, text, fault), by Dijkstra's algorithm."""
    after, roles = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    paths, settled = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(paths)
        if (at, last) in settled:
            continue
        settled.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        new = after[last]
        steps = [(3, "I", at, new, (roles[new], ""))]
        if at < len(turns):
            role, text, wrong = turns[at]
            steps.append((4, "D", at + 1, last, None))
            if wrong in (None, "truncated"):
                extra = 3 if wrong else 0
                steps.append((extra + 3, "R", at + 1, new, (roles[new], text)))
                if role[:1] == new or role[:1] == "s" and last == "":
                    steps.append((extra, "K", at + 1, role[:1], (role, text)))
        for more, edit, to, then, left in steps:
            heapq.heappush(paths, (cost + more, edits + edit, to, then, (*out, left) if left else out))


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(3)
    for _ in range(400):
        turns = [(draw.choice(["user", "assistant", "system", "tool", ""]), f"t{i}", draw.choice([None, None, None, "blank", "truncated"]))
                 for i in range(draw.randrange(9))]
        cost, edits, left = shortest(turns)
        closing = {0: (0, ""), 1: (6, "II"), 2: (3, "I"), 3: (0, "")}
        ways = [(way[0] + more, way[1] + last) for end, (more, last) in closing.items()
                if (way := cheapest_edits([(role, wrong) for role, _, wrong in turns], 0, end))]
        assert min(ways) == (cost, edits)
        assert list(apply_edits([turn[:2] for turn in turns], edits, 0)) == left


def test_repair_of_long_and_odd_conversations(spark):
    draw = random.Random(4)
    talk = [(1, i // 2, draw.choice(["user", "assistant", "system"]), draw.choice(["yes.", "no", "", f"line {i}."])) for i in range(500)]
    odd = [(2, None, "user", "Hi."), (2, 3, "assistant", None), (2, 3, None, "Who?"), (2, 9, "assistant", "Bye."), (3, None, "user", " "),
           (None, 1, "user", "a."), (None, 2, "assistant", "b."), (4, 1, "user", "x" * 300_000 + "."), (4, 2, "assistant", "ok.")]
    rows = talk + odd
    draw.shuffle(rows)
    faults, turns = repair_conversations(spark.createDataFrame([(*row, "x") for row in rows], TURNS).repartition(5))
    found = {row["id"]: row.asDict() for row in faults.collect()}
    digests = dict(map(tuple, conversation_digests(turns).collect()))
    assert set(found) == {1, 2, 3, 4, None}
    for conversation, result in found.items():
        kept = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        seen, judged = set(), []
        for _, _, role, text in kept:
            judged.append((role or "", text or "", fault(text, (role, text) in seen)))
            seen.add((role, text))
        cost, edits, left = shortest(judged)
        assert (result["cost"], result["audit"]) == (cost, edits)
        assert digests.get(conversation) == (sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None)
        assert [result[kind] for kind in ("blank", "duplicate", "truncated")] == [
            sum(j[2] == kind for j in judged) for kind in ("blank", "duplicate", "truncated")]
        assert result["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        numbers = {r[1] for r in kept if r[1] is not None}
        assert result["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repair_of_no_rows(spark):
    faults, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert faults.isEmpty() and turns.isEmpty() and conversation_digests(turns).isEmpty()


@pytest.mark.parametrize("text, repeated, expected", [
    (None, False, "blank"), (" \n", True, "blank"), ("a.", True, "duplicate"), ("a. ", False, None), ("a", False, "truncated")])
def test_first_fault(text, repeated, expected):
    assert fault(text, repeated) == expected
