"""Conversation repair: the cheapest edits that give a conversation its proper order of roles.

A proper conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Four edits lead there: keep a turn (K), give it another role (R), delete it (D)
and insert an empty turn (I).

The cheapest edits are the lightest derivation of a weighted deduction system. Its items say
"from this row on, with this role written last, the rest can be repaired"; every edit deduces
one item from another and the row it reads. Knuth's agenda pops items by cost, then by how many
rows they cover, then by the first letter of their audit. Each letter leads from an item to
one item only, so that letter alone orders the audits of equal cost. An item popped is final,
and the search ends with the item for the whole conversation. Time and memory grow with the
number of rows, however many edits a conversation needs.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: State by the initial of the role written last, and the initials that may follow.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
PROPER_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}  # the roles that an edit may write
REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1  # costs; a truncated turn costs where it stays
#: For a state: the states before it and the initial that leads here.
BEFORE = {state: [(s, x) for s, moves in NEXT.items() for x, to in moves.items() if to == state] for state in NEXT}

FAULTS = ("blank", "duplicate", "truncated")
RESULT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
BATCH_CHARS = 4_000_000


def fault(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn: blank, duplicate of an earlier one, or cut off in mid-sentence."""
    visible = text.rstrip(" \t\n\v\f\r")
    if not visible:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and edits, as (letter, initial written), of the cheapest repair; ties to the least audit."""
    n = len(initials)
    final: dict[tuple[int, str], tuple] = {}
    agenda = [(0, 0, "", (n, ""), None, ""), (0, 0, "", (n, "a"), None, "")]
    goal = (0, "")
    while goal not in final:
        cost, covered, letter, item, rest, written = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = cost, letter, rest, written
        row, state = item
        deduced = [(INSERT, "I", (row, s), x) for s, x in BEFORE[state] if x in ROLES]
        if row:
            deduced.append((DELETE, "D", (row - 1, state), ""))
            if faults[row - 1] not in ("blank", "duplicate"):
                stays = TRUNCATED if faults[row - 1] else 0
                deduced += [(stays, "K", (row - 1, s), x) for s, x in BEFORE[state] if x == initials[row - 1]]
                deduced += [(stays + REROLE, "R", (row - 1, s), x) for s, x in BEFORE[state] if x in ROLES]
        for more, edit, head, x in deduced:
            if head not in final:
                heapq.heappush(agenda, (cost + more, n - head[0], edit, head, item, x))
    edits, item = [], goal
    while final[item][2]:
        _, letter, rest, written = final[item]
        edits.append((letter, written))
        item = rest
    return final[goal][0], edits


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation, given as (turn, role, text) in order."""
    seen: set = set()
    faults = []
    for _, role, text in turns:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    cost, edits = cheapest_edits(initials, faults)
    repaired, row = [], 0
    for letter, written in edits:
        if letter != "D":
            role, text = ("", "") if letter == "I" else turns[row][1:]
            repaired.append({"role": role if letter == "K" else ROLES[written], "text": text})
        row += letter != "I"
    numbers = {t for t, _, _ in turns if t is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: faults.count(name) for name in FAULTS},
            "illegal": sum(a + b not in PROPER_PAIRS for a, b in itertools.pairwise(initials)),
            "cost": cost, "audit": "".join(letter for letter, _ in edits), "repaired": repaired}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and audit, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by
    turn, nulls first, ties by role and text. A null role or text reads as one space, so a null
    text is blank, and neither a null nor an empty role can be kept. Repeated rows are duplicates. Rows with a null
    conv_id form one conversation. An empty table gives an empty result. Counted are ``gaps``
    (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns (a turn's first
    fault) and ``illegal`` (neighbours whose roles may not follow each other).

    Sorted rows stream through each task, which holds one conversation at a time.
    """
    rows = turns.select("conv_id", "turn", "role", "text").na.fill(" ", ["role", "text"])
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars, schema = [], 0, None

        def read() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or pa.schema([
                    batch.schema.field("conv_id"),
                    *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")], ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for conv_id, group in itertools.groupby(read(), itemgetter(0)):
            conversation = [row[1:] for row in group]
            out.append({"conv_id": conv_id, **repair(conversation)})
            chars += sum(len(text) for _, _, text in conversation)
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, chars = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return placed.mapInArrow(repaired, RESULT.format(id=kind))


def conversation_repair_report(turns: DataFrame) -> DataFrame:
    """The repair of every conversation, with a digest of the repaired turns (``role:text`` lines)."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
