"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each turn has at most one fault: it is blank, repeats an earlier turn
of the conversation, or ends without ``.``, ``!`` or ``?``.  Blank and repeated turns must
go.  A repair is written as one letter per edit, its audit:

======  =================================================  ====
letter  edit                                               cost
======  =================================================  ====
D       delete the turn                                    2
I       insert an empty user or assistant turn             5
K       keep the turn                                      0
R       make it a user or assistant turn                   1
======  =================================================  ====

Keeping the text of a turn that ends too early (K, R) costs 5 more.  Of all cheapest
repairs the one whose audit comes first in ASCII order is taken.

Conversations are spread in order over all tasks and searched in parts of at most
:data:`PART_TURNS` turns.  One that fits a part is repaired there.  For a part of a longer
one, the search finds the best edits between each state before and after it; those small
results are then joined along the conversation, so that no task has to search or hold a
long conversation as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import from_arrow_schema

from ordercraft.llm.tables import lookup_join
from ordercraft.session import drop_staged, stage_table

PART_TURNS = 32
#: A part with this many characters of text takes no more turns.
PART_CHARS = 1 << 20

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
SPACES = " \t\n\v\f\r"

#: What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State that a kept turn with this initial leads to, and the states it may follow.
KEEP = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
#: State that an inserted turn, or one with a new role, leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FOLLOWS = ("su", "ua", "au")
#: Edits that end a conversation in this state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

SOUND, BLANK, REPEATED, TRUNCATED = range(4)

_NUMBERS = {"turn_numbers": pa.int64(), "first_turn": pa.int64(), "last_turn": pa.int64()}
_TEXTS = {"roles": pa.list_(pa.string()), "texts": pa.list_(pa.string())}
_REPAIR = pa.struct({"entry": pa.int64(), "exit": pa.int64(), "cost": pa.int64(), "audit": pa.string()})
PARTS = pa.schema({
    "conv_id": pa.int64(), "part": pa.int64(), "whole": pa.bool_(), **_TEXTS, **_NUMBERS,
    "faults": pa.list_(pa.int64()), "repairs": pa.list_(_REPAIR),
})
PATHS = pa.schema({"path_part": pa.int64(), "path_entry": pa.int64(), "path_exit": pa.int64(), "closing": pa.string()})
REPAIRED = pa.schema({
    "conv_id": pa.int64(), "part": pa.int64(), "whole": pa.bool_(), "audit": pa.string(), "cost": pa.int64(), **_TEXTS,
    "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
    "initials": pa.string(), **_NUMBERS,
})
REPORTS = pa.schema({
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
})


def least_costs(turns: Sequence[tuple[str, int]]) -> list[int]:
    """For each position, a cost that no repair of the turns from there on can beat.

    Turns that must go, and unfinished ones, cost 2 each.  Two neighbours that can't follow
    each other need an edit at one of them; an edit costs at least 1 and settles two such
    pairs at most, as do the deletions counted before."""
    bounds, sure, unfinished, clashes, after = [0], 0, 0, 0, None
    for initial, fault in reversed(turns):
        if fault != SOUND:
            sure += DELETE
        if fault == TRUNCATED:
            unfinished += 1
        if fault in (SOUND, TRUNCATED):
            clashes += after is not None and initial + after not in FOLLOWS
            after = initial
        bounds.append(sure + max(0, (clashes + 1) // 2 - unfinished) * REROLE)
    return bounds[::-1]


def cheapest_repairs(turns: Sequence[tuple[str, int]], entry: int = START, whole: bool = True) -> dict[int, tuple[int, str]]:
    """Best repairs of turns given as (initial of the role, fault): state after them to
    (cost, audit).  ``entry`` is the state before the first turn.  If the turns end the
    conversation (``whole``), there is one repair, and it leads to ASSISTANT; otherwise one
    for each state that can be reached, none of which ends with an inserted turn.

    Depth-first branch and bound: a stack holds open prefixes of edits.  A prefix goes when
    its cost and the least cost of the rest can't beat the repairs found so far, or when an
    earlier prefix came to the same position and state at a lower cost, or at the same cost
    with a smaller audit.  What is left when the stack is empty is the best."""
    bounds, n = least_costs(turns), len(turns)
    if whole:
        wanted = {ASSISTANT}
    else:
        opened = entry == SYSTEM or entry == START and any(initial == "s" and fault in (SOUND, TRUNCATED) for initial, fault in turns)
        wanted = {USER, ASSISTANT, entry, SYSTEM if opened else USER}
    found: dict[int, tuple[int, str]] = {}
    to_beat = (1 << 62, "")  # the worst of the wanted repairs, once all are found
    reached: list[dict[int, tuple[int, str]]] = [{} for _ in range(n + 1)]
    stack = [(0, "", 0, entry)]
    while stack:
        cost, audit, at, state = stack.pop()
        if (cost + bounds[at], audit) >= to_beat:
            continue
        known = reached[at].get(state)
        if known is not None and known <= (cost, audit):
            continue
        reached[at][state] = (cost, audit)
        if at == n:
            if whole:
                cost, audit, state = cost + INSERT * len(CLOSING[state]), audit + CLOSING[state], ASSISTANT
            found[state] = min(found.get(state, (cost, audit)), (cost, audit))
            if len(found) == len(wanted):
                to_beat = max(found.values())
            continue
        initial, fault = turns[at]
        drop = (cost + DELETE, audit + "D", at + 1, state)
        stack.append((cost + INSERT, audit + "I", at, NEXT[state]))
        if fault != TRUNCATED:
            stack.append(drop)
        if fault in (SOUND, TRUNCATED):
            kept = cost + (UNFINISHED if fault == TRUNCATED else 0)
            stack.append((kept + REROLE, audit + "R", at + 1, NEXT[state]))
            to, after = KEEP.get(initial, (START, ()))
            if state in after:
                stack.append((kept, audit + "K", at + 1, to))
        if fault == TRUNCATED:
            stack.append(drop)  # mostly the cheapest edit, so it is tried first
    return found


def apply_audit(audit: str, roles: Sequence[str], texts: Sequence[str], entry: int = START) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired turns."""
    new_roles, new_texts, at, state = [], [], 0, entry
    for edit in audit:
        if edit == "K":
            new_roles.append(roles[at])
            state = KEEP[roles[at][0]][0]
        elif edit != "D":
            state = NEXT[state]
            new_roles.append("user" if state == USER else "assistant")
        if edit != "D":
            new_texts.append("" if edit == "I" else texts[at])
        at += edit != "I"
    return new_roles, new_texts


def _fault(text: str, repeated: bool) -> int:
    said = text.rstrip(SPACES)
    if not said:
        return BLANK
    return REPEATED if repeated else SOUND if said[-1] in ".!?" else TRUNCATED


def _numbered(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rows:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Rows as batches of limited length; rows with long texts come in smaller ones."""
    held, texts = [], 0
    for row in rows:
        held.append(row)
        texts += sum(len(x) for x in row if isinstance(x, (str, list)))
        if len(held) == size or texts > PART_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, texts = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _cut(turns: Iterator[tuple]) -> Iterator[tuple[int | None, bool, list[tuple]]]:
    """Cuts a task's ordered turns into parts: conversation, whether the part is known to be
    all of it, and its turns.  The first and the last conversation of a task may go on in
    another one."""
    current, whole, rows, size = None, False, [], 0
    for conv_id, turn, role, text, repeated in turns:
        if rows and (conv_id != current or len(rows) == PART_TURNS or size >= PART_CHARS):
            yield current, whole and conv_id != current, rows
            whole, rows, size = conv_id != current, [], 0
        current = conv_id
        rows.append((turn, role, text, repeated))
        size += len(text)
    if rows:
        yield current, False, rows


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the ordered turns with their best repairs."""
    first_part = TaskContext.get().partitionId() << 32

    def parts() -> Iterator[tuple]:
        for n, (conv_id, whole, rows) in enumerate(_cut(_numbered(batches))):
            numbers, roles, texts, repeated = zip(*rows)
            faults = [_fault(text, again) for text, again in zip(texts, repeated)]
            turns = [(role[:1], fault) for role, fault in zip(roles, faults)]
            repairs = [
                {"entry": entry, "exit": state, "cost": cost, "audit": audit}
                for entry in ((START,) if whole else (START, SYSTEM, USER, ASSISTANT))
                for state, (cost, audit) in cheapest_repairs(turns, entry, whole).items()
            ]
            known = {x for x in numbers if x is not None}
            yield conv_id, first_part + n, whole, roles, texts, len(known), min(known, default=None), max(known, default=None), faults, repairs

    return _batches(parts(), PARTS)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the repairs of conversations that are cut into parts: per part, the states
    before and after it on the best way through the whole conversation.

    Two ways to the same part end with a turn's edit, so neither audit begins with the
    other: their order is known once they differ, and only their ranks are carried on."""

    def best_way(parts: list[tuple[int, dict]], ways: dict[int, tuple[int, int]]) -> Iterator[tuple]:
        _, _, closing, state = min((cost + INSERT * len(CLOSING[s]), rank, CLOSING[s], s) for s, (cost, rank) in ways.items())
        for part, came_from in reversed(parts):
            yield part, came_from[state], state, closing
            state, closing = came_from[state], ""

    def paths() -> Iterator[tuple]:
        current, parts, ways = None, [], {}
        for conv_id, part, repairs in _numbered(batches):
            if parts and conv_id != current:
                yield from best_way(parts, ways)
                parts = []
            if not parts:
                current, ways = conv_id, {START: (0, 0)}
            reached: dict[int, tuple[int, int, str, int]] = {}
            for r in repairs:
                if r["entry"] in ways:
                    cost, rank = ways[r["entry"]]
                    way = (cost + r["cost"], rank, r["audit"], r["entry"])
                    reached[r["exit"]] = min(reached.get(r["exit"], way), way)
            order = sorted(reached, key=lambda state: reached[state][1:])
            ways = {state: (reached[state][0], rank) for rank, state in enumerate(order)}
            parts.append((part, {state: way[3] for state, way in reached.items()}))
        if parts:
            yield from best_way(parts, ways)

    return _batches(paths(), PATHS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv_id, part, whole, roles, texts, *numbers, faults, repairs, _, entry, state, closing in _numbered(batches):
            best = repairs[0] if whole else next(r for r in repairs if (r["entry"], r["exit"]) == (entry, state))
            audit = best["audit"] + (closing or "")
            initials = [role[:1] for role in roles]
            yield (
                conv_id, part, whole, audit, best["cost"] + INSERT * len(closing or ""), *apply_audit(audit, roles, texts, best["entry"]),
                faults.count(BLANK), faults.count(REPEATED), faults.count(TRUNCATED),
                sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])), (initials[0] or " ") + (initials[-1] or " "), *numbers,
            )

    return _batches(repaired(), REPAIRED)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations in parts: conv_id, part (ascending along a conversation),
    whole (the part is the whole conversation), audit, cost, roles and texts of the repaired
    turns, the counts of faults found, and what :func:`repair_report` needs of the turn
    numbers and roles.

    ``conversations`` has conv_id, turn, role and text; other columns are not looked at.
    Turns are in the order of their numbers (null first), then role and text.  Null roles and
    texts count as empty, a null conv_id as one conversation.  A role that begins with none
    of s, u and a can't be kept.  An empty table gives an empty result."""
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in ("role", "text"))
    turns = stage_table(conversations.select(
        conversations["conv_id"].cast("bigint").alias("conv_id"), conversations["turn"].cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("said"), F.monotonically_increasing_id().alias("row"),
    ), "turns")
    # Of equal turns, only the first one is not a repeat.
    first = turns.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stage_table(first.where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), F.col("first.row").alias("_row")), "first-turns")
    marked = lookup_join(turns, first, turns["conv_id"].eqNullSafe(first["_conv"]) & (turns["said"] == first["_said"]))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), "said", "row"]
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", "turn", "role", "text", F.coalesce(F.col("_row") != F.col("row"), F.lit(False)))
    parts = stage_table(ordered.mapInArrow(_search, from_arrow_schema(PARTS)), "conversation-parts")
    drop_staged(turns, first)
    cut = parts.where("not whole").select("conv_id", "part", "repairs")
    paths = stage_table(cut.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_choose, from_arrow_schema(PATHS)), "repair-paths")
    return lookup_join(parts, paths, parts["part"] == paths["path_part"]).mapInArrow(_apply, from_arrow_schema(REPAIRED))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the parts of conversations in order; holds the audit, never the texts."""

    def reports() -> Iterator[tuple]:
        current, audits = None, []
        for conv_id, _, _, audit, cost, roles, texts, *faults, initials, n, first, last in _numbered(batches):
            if not audits or conv_id != current:
                if audits:
                    yield current, gaps, *counts, total, "".join(audits), digest.hexdigest()
                current, audits, counts, total, gaps = conv_id, [], [0] * 4, 0, 0
                digest, turn_break, before, reached = hashlib.sha256(), "", None, None
            audits.append(audit)
            counts, total = [a + b for a, b in zip(counts, faults)], total + cost
            if before and before[1] + initials[0] not in FOLLOWS:
                counts[3] += 1
            before = initials
            if n:
                # Missing numbers inside the part, and between it and the part before.
                gaps += last - first + 1 - n + (max(0, first - reached - 1) if reached is not None else 0)
                reached = last
            for role, text in zip(roles, texts):
                digest.update(f"{turn_break}{role}:{text}".encode("utf-8", "surrogatepass"))
                turn_break = "\n"
        if audits:
            yield current, gaps, *counts, total, "".join(audits), digest.hexdigest()

    return _batches(reports(), REPORTS)


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps (missing turn numbers), turns that are blank,
    duplicate or truncated, illegal (neighbours whose roles can't follow each other), cost,
    audit and repaired_sha256 (``role:text`` of the repaired turns, joined by line breaks).

    ``conversations`` names the conversations to report in its column conv_id; those without
    any turn in ``repaired`` have nothing to repair."""
    whole, cut = repaired.where("whole"), repaired.where("not whole")
    reports = whole.mapInArrow(_report, from_arrow_schema(REPORTS)).unionAll(
        cut.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_report, from_arrow_schema(REPORTS))
    )
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    found = ids.join(reports, ids["_id"].eqNullSafe(reports["conv_id"]), "left")
    return found.select(F.col("_id").alias("conv_id"), *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in REPORTS.names[1:]))
