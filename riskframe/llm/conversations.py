"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept (K), given another role (R) or
deleted (D), and empty turns can be inserted (I). Among the cheapest sequences
of edits the first in ASCII order wins.

The search is iterative-deepening A*: depth-first in ASCII order under a cost
bound that grows to the next possible cost after each failure. A table holds
what is known of every failed state: the least cost that it still needs.

Turns are sorted over the whole table and searched in pieces of bounded
length, once for each state a piece can begin and end in, so a conversation may
be of any length. The pieces' results are then joined from the last to the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import stored

#: Turns in a piece.
PIECE = 64
BLANKS = " \t\n\x0b\x0c\r"
#: What each fault adds to the cost of a turn at least: it must be deleted, or costs extra when it stays.
DELETE, CHANGE, INSERT, LEFT_TRUNCATED = 4, 3, 3, 3
#: States by the last role so far: none, system, user, assistant. The role that an inserted or changed turn gets, and the state after it.
NEXT = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
#: State after keeping a turn whose role begins so.
KEEP = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: Cost and edits that complete a conversation from each state.
CLOSING = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]
LEGAL_PAIRS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")


def fault(text: str | None, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    text = (text or "").rstrip(BLANKS)
    return "blank" if not text else "duplicate" if repeated else None if text[-1] in ".!?" else "truncated"


def cheapest_edits(turns: list[tuple[str, str | None]], begin: int, end: int) -> tuple[int, str] | None:
    """(cost, edits) of the best way from state ``begin`` over (role, fault) ``turns`` to state ``end``, or None.

    Inserted turns stand before one of ``turns``, never after the last.
    """
    least = {"blank": DELETE, "duplicate": DELETE, "truncated": LEFT_TRUNCATED, None: 0}
    needs = [[0 if state == end else inf for state in range(4)]]
    for _, wrong in reversed(turns):
        needs.append([min(needs[-1]) + least[wrong]] * 4)
    needs.reverse()

    def moves(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, wrong = turns[at]
        yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, NEXT[state][1]
        if wrong not in ("blank", "duplicate"):
            extra = LEFT_TRUNCATED if wrong else 0
            if (kept := KEEP[state].get(role[:1])) is not None:
                yield "K", extra, at + 1, kept
            yield "R", CHANGE + extra, at + 1, NEXT[state][1]

    def search(at: int, state: int, left: float) -> str | None:
        if at == len(turns):
            return ""
        need = inf
        for edit, cost, to, then in moves(at, state):
            if cost + needs[to][then] <= left and (rest := search(to, then, left - cost)) is not None:
                return edit + rest
            need = min(need, cost + needs[to][then])
        needs[at][state] = need
        return None

    # Deleting all turns, or inserting a pair and changing or deleting all, costs no more than this.
    most = (DELETE + LEFT_TRUNCATED) * len(turns) + 3 * INSERT
    while (bound := needs[0][begin]) <= most:
        if (edits := search(0, begin, bound)) is not None:
            return bound, edits
    return None


def apply_edits(turns: list[tuple[str, str]], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn that ``edits`` leave of ``turns``, beginning in ``state``."""
    rest = iter(turns)
    for edit in edits:
        if edit == "I":
            role, state = NEXT[state]
            yield role, ""
            continue
        role, text = next(rest)
        if edit == "K":
            state = KEEP[state][role[:1]]
            yield role, text
        elif edit == "R":
            role, state = NEXT[state]
            yield role, text


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """One row per piece of sorted turns, with the best edits between all states that it may connect."""
    task, made, before, rows, opens = TaskContext.get().partitionId() << 33, 0, None, [], False

    def piece() -> dict:
        ids, turns, roles, texts, faults = zip(*rows)
        plain = [(role or "", wrong) for role, wrong in zip(roles, faults)]
        # A conversation that opens here begins in state 0; any other piece may go on from any state.
        ways = [{"begin": a, "end": b, "cost": way[0], "edits": way[1]} for a in ([0] if opens else range(4))
                for b in range(4) if (way := cheapest_edits(plain, a, b))]
        initials = [role[:1] for role, _ in plain]
        known = [turn for turn in turns if turn is not None]
        return {"piece": task + made, "id": ids[0], "roles": roles, "texts": texts, "ways": ways,
                "first_role": initials[0], "last_role": initials[-1],
                "illegal": sum(x + y not in LEGAL_PAIRS for x, y in zip(initials, initials[1:])),
                "first_turn": min(known, default=None), "last_turn": max(known, default=None), "turns": len(set(known)),
                **{kind: faults.count(kind) for kind in FAULTS}}

    for batch in batches:
        found = []
        for again, *row in zip(*(column.to_pylist() for column in batch.columns)):
            goes_on = before is not None and before[0] == row[0]
            if rows and (not goes_on or len(rows) == PIECE):
                found.append(piece())
                made, rows = made + 1, []
            if not rows:
                opens = before is not None and not goes_on
            rows.append((*row, fault(row[3], again or before == row)))
            before = row
        yield found
    if rows:
        yield [piece()]


def _joined(best: list[tuple[float, str]], ways: list[dict]) -> list[tuple[float, str, int, str]]:
    """For each state before a piece: cost and edits to the end, the state after the piece, and the edits in it."""
    return [min(((way["cost"] + best[way["end"]][0], way["edits"] + best[way["end"]][1], way["end"], way["edits"])
                 for way in ways if way["begin"] == begin), default=(inf, "", 0, "")) for begin in range(4)]


def _whole(pieces: list[dict]) -> Iterator[dict]:
    """Edits of each piece of a conversation, given from the last to the first; the first also has the totals."""
    best, steps = CLOSING, []
    for piece in pieces:
        steps.append(_joined(best, piece["ways"]))
        best = [step[:2] for step in steps[-1]]
    pieces, steps, state = pieces[::-1], steps[::-1], 0
    turns = [(p["first_turn"], p["last_turn"], p["turns"]) for p in pieces if p["turns"]]
    shared = sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))
    totals = {
        "cost": best[0][0], "audit": best[0][1],
        "gaps": turns[-1][1] - turns[0][0] + 1 - sum(t[2] for t in turns) + shared if turns else 0,
        "illegal": sum(p["illegal"] for p in pieces) + sum(
            a["last_role"] + b["first_role"] not in LEGAL_PAIRS for a, b in zip(pieces, pieces[1:])),
        **{kind: sum(p[kind] for p in pieces) for kind in FAULTS}}
    for piece, step in zip(pieces, steps):
        _, _, after, edits = step[state]
        closing = CLOSING[after][1] if piece is pieces[-1] else ""
        yield {"piece": piece["piece"], "id": piece["id"], "state": state, "edits": edits + closing, **totals}
        totals, state = dict.fromkeys(totals), after


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of `_whole` for each conversation; pieces come with the last first."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, pieces in groupby(rows, key=lambda row: row["id"]):
        yield list(_whole(list(pieces)))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for row in batch.to_pylist():
            kept = apply_edits(list(zip(row["roles"], row["texts"])), row["edits"], row["state"])
            yield [{"id": row["id"], "piece": row["piece"], "place": place, "role": role, "text": text}
                   for place, (role, text) in enumerate(kept)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for id_, turns in groupby(rows, key=lambda row: row[0]):
        digest, joint = sha256(), ""
        for _, role, text in turns:
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        yield [{"id": id_, "sha256": digest.hexdigest()}]


def _mapped(df: DataFrame, rows_of, columns: str) -> DataFrame:
    """``mapInArrow`` with a function that yields lists of rows."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return df.mapInArrow(lambda batches: (pa.RecordBatch.from_pylist(rows, schema) for rows in rows_of(batches)), columns)


def repair_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return what was wrong with each conversation, and the repaired turns.

    The first table has (id, gaps, blank, duplicate, truncated, illegal, cost,
    audit): missing turn numbers, turns by their first fault, neighbouring roles
    that may not follow each other, and the edits with their cost. The second
    has (id, piece, place, role, text), in the order of piece and place.

    Turns come in the order of their number, nulls first, then of role and text.
    A turn is blank without a visible character, a duplicate if an earlier turn
    of the conversation has the same role and text, and truncated if it does not
    end in ``.``, ``!`` or ``?``. Blank and duplicate turns must go. A null role
    is no role that can be kept, a null text is blank, and rows without an id
    form one conversation. An empty table gives two empty ones.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).cast("string").alias("role"),
                     F.col(text_col).cast("string").alias("text"))
    said = F.md5(F.to_json(F.struct("role", "text"))).alias("said")
    firsts = rows.groupBy(F.col("id").alias("of"), said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    rows = rows.withColumn("said", said).alias("r").join(
        firsts.filter("times > 1").alias("f"), F.expr("r.id <=> f.of and r.said = f.said"), "left").select(
        F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again"), "id", "turn", "role", "text")
    order = ["id", "turn", "role", "text"]
    pieces = stored(_mapped(
        rows.repartitionByRange(*order).sortWithinPartitions(*order), _pieces,
        f"piece long, id {id_type}, roles array<string>, texts array<string>, "
        "ways array<struct<begin: int, end: int, cost: long, edits: string>>, first_role string, last_role string, illegal long, "
        "first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long"), "conversation-pieces")
    edits = stored(_mapped(
        pieces.drop("roles", "texts").repartition("id").sortWithinPartitions("id", F.desc("piece")), _conversations,
        f"piece long, id {id_type}, state int, edits string, cost long, audit string, gaps long, illegal long, "
        "blank long, duplicate long, truncated long"), "conversation-edits")
    turns = _mapped(pieces.select("id", "piece", "roles", "texts").join(edits.select("piece", "state", "edits"), "piece"), _edited,
                    f"id {id_type}, piece long, place int, role string, text string")
    return edits.filter("audit is not null").select(
        "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), turns


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return (id, sha256) of the lines ``role:text`` of each conversation, given as `repair_conversations` returns them.

    A digest needs its text in order, so one task reads a conversation from end to end, a batch at a time.
    """
    ordered = turns.repartition("id").sortWithinPartitions("id", "piece", "place").select("id", "role", "text")
    return _mapped(ordered, _digests, f"id {turns.schema['id'].dataType.simpleString()}, sha256 string")
