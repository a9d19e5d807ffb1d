"""Structure repair of conversations: the cheapest edits that give a well-formed exchange.

A well-formed conversation is empty, or an optional system turn followed by
one or more pairs of a user and an assistant turn.  Turns are kept, given another role
or deleted, and empty ones may be inserted; blank and repeated turns must go.

The cheapest edits are a shortest path over (turn, state of the exchange).
A conversation of n turns is cut into blocks of about the square root of n.  A first
stream over the turns, last to first, stores the costs to the end only behind each block.
A second one, first to last, works out one block's costs again from there and
walks through it.  Both hold one block at a time, so that a conversation of any
length needs little memory; neither needs the texts of more than one block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from sparkbars.llm.scratch import saved

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States of the exchange: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# From each state, one role other than system may follow, and leads to this state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
Costs = tuple[int, ...]


def _with_inserts(costs: Costs) -> Costs:
    """Costs to the end when turns may be inserted first; more than two never pay."""
    for _ in range(2):
        costs = tuple(min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs))
    return costs


AT_END = _with_inserts((0, NEVER, NEVER, 0))


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this role initial, if it may follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    return FOLLOWING[state] if initial and initial == ROLE[FOLLOWING[state]][0] else None


def _edits(state: int, initial: str, fault: str | None, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in the order of their letters: letter, cost to the end, next state."""
    yield "D", DELETE_COST + after[state], state
    if fault in (BLANK, DUPLICATE):
        return
    cost = TRUNCATED_COST if fault == TRUNCATED else 0
    kept = _kept(state, initial)
    if kept is not None:
        yield "K", cost + after[kept], kept
    yield "R", cost + REROLE_COST + after[FOLLOWING[state]], FOLLOWING[state]


def costs_before(initial: str, fault: str | None, after: Costs) -> Costs:
    """Costs to the end before a turn, from those behind it."""
    return _with_inserts(tuple(min(cost for _, cost, _ in _edits(state, initial, fault, after)) for state in range(4)))


def walk(block: list[tuple[str, str | None]], after: Costs, state: int, last: bool) -> Iterator[tuple[str, int | None, int]]:
    """The cheapest edits of a block, least letters first: letter, place of the turn (None: inserted), next state.

    ``block`` holds each turn's role initial and fault, ``after`` the costs behind it.
    """
    costs = [after]
    for initial, fault in reversed(block):
        costs.append(costs_before(initial, fault, costs[-1]))
    costs.reverse()
    for place, (initial, fault) in enumerate(block):
        while True:
            best = costs[place][state]
            found = [edit for edit in _edits(state, initial, fault, costs[place + 1]) if edit[1] == best]
            if INSERT_COST + costs[place][FOLLOWING[state]] == best:
                found.append(("I", best, FOLLOWING[state]))
            letter, _, state = min(found)
            yield letter, None if letter == "I" else place, state
            if letter != "I":
                break
    while last and after[state]:
        state = FOLLOWING[state]
        yield "I", None, state


def _block_length(turns: int) -> int:
    return math.isqrt(turns - 1) + 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, most_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as batches, each with a bounded number of rows and characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(cell) for cell in row if isinstance(cell, str))
        if len(held) == size or chars > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _checkpoints(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Costs behind every block, from turns (chat, place, turns, initial, fault) that come last to first."""
    costs = AT_END
    for chat, place, turns, initial, fault in rows:
        if place == turns:
            costs = AT_END
        if place == turns or place % _block_length(turns) == 0:
            yield chat, place, list(costs)
        costs = costs_before(initial, fault, costs)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits from turns and checkpoints (chat, place, after, turns, role, fault, text) that come first to last."""
    block, state, step = [], START, 0
    for chat, place, after, turns, role, fault, text in rows:
        if after is None:
            if place == 1:
                state, step = START, 0
            block.append((role, fault, text))
            continue
        marks = [(role[:1], fault) for role, fault, _ in block]
        for letter, at, state in walk(marks, tuple(after), state, place == turns):
            role, fault, text = block[at] if at is not None else ("", None, "")
            cost = {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[letter]
            if letter in "KR" and fault == TRUNCATED:
                cost += TRUNCATED_COST
            step += 1
            yield chat, step, letter, cost, ROLE[state] if letter in "IR" else role, text
        block = []


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Audit, cost and digest of each repaired conversation from its edits in order."""
    current, letters, total, digest, empty = None, bytearray(), 0, None, True
    for chat, edit, cost, role, text in rows:
        if digest is None or chat != current:
            if digest is not None:
                yield current, total, letters.decode(), digest.hexdigest()
            current, letters, total, digest, empty = chat, bytearray(), 0, hashlib.sha256(), True
        letters += edit.encode()
        total += cost
        if edit != "D":
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    if digest is not None:
        yield current, total, letters.decode(), digest.hexdigest()


def _streamed(df: DataFrame, step, schema: StructType) -> DataFrame:
    """``df``, in order within its partitions, through a function of an iterator of rows."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(step(_rows(batches)), arrow), schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place and first fault; a written table.

    A conversation's turns are ordered by turn number, missing ones first, then by
    role and text.  A missing role or text counts as one space.  ``chat`` stands for
    conv_id and is never NULL: a missing conv_id is one conversation.  Other columns are left out.
    """
    chat = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = turns.select("conv_id", chat.alias("chat"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("chat").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("chat", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    # One exchange by conversation serves all three windows.
    rows = rows.repartition("chat").withColumn("copy", F.row_number().over(same))
    ending = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    fault = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~ending.isin(".", "!", "?"), TRUNCATED))
    initial = F.substring("role", 1, 1)
    return saved(rows.select(
        "conv_id", "chat", "turn", "role", "text", fault.alias("fault"), F.row_number().over(in_order).cast("long").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("chat")).alias("turns"),
        F.concat(F.lag(initial).over(in_order), initial).alias("meeting"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn")), "turns")


def repair_conversations(ordered: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``ordered_turns`` well-formed.

    Returns one row per edit: chat, step (from 1), edit (Keep, Rerole, Delete or Insert
    by its initial), cost, role (after the edit) and text.  Of edits that cost the same, those
    whose letters come first in ASCII order are taken.
    """
    marks = ordered.select("chat", "place", "turns", F.substring("role", 1, 1), "fault")
    backward = marks.repartition("chat").sortWithinPartitions("chat", F.desc("place"))
    behind = StructType().add("chat", "string").add("place", "long").add("after", ArrayType(LongType()))
    checkpoints = saved(_streamed(backward, _checkpoints, behind), "checkpoints")
    last = ordered.where("place = turns").select("chat", "turns")
    with_length = checkpoints.join(last, "chat")
    text = F.lit(None).cast(StringType())
    rows = ordered.select("chat", "place", F.lit(None).cast(ArrayType(LongType())).alias("after"), "turns", "role", "fault", "text")
    rows = rows.union(with_length.select("chat", "place", "after", "turns", text, text, text))
    forward = rows.repartition("chat").sortWithinPartitions("chat", "place", F.col("after").isNotNull())
    edits = (StructType().add("chat", "string").add("step", "long").add("edit", "string").add("cost", "long")
             .add("role", "string").add("text", "string"))
    return _streamed(forward, _edited, edits)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of each conversation in ``turns``.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles may not meet), cost, audit (the edits' letters) and
    repaired_sha256 (``role:text`` of the turns left, joined by newlines).  A digest
    needs its text in order, so a conversation passes one task as a stream.  An
    empty table gives no rows.
    """
    ordered = ordered_turns(turns)
    edits = repair_conversations(ordered).select("chat", "step", "edit", "cost", "role", "text")
    in_order = edits.repartition("chat").sortWithinPartitions("chat", "step").drop("step")
    digests = _streamed(in_order, _digests, StructType().add("chat", "string").add("cost", "long")
                        .add("audit", "string").add("repaired_sha256", "string"))

    def count(condition) -> F.Column:
        return F.count(F.when(condition, 1))

    span = F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn") & F.col("turn").isNotNull())
    faults = ordered.groupBy("chat").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(span, F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
        count(F.col("meeting").isNotNull() & ~F.col("meeting").isin("su", "ua", "au")).alias("illegal"))
    return faults.join(digests, "chat").drop("chat")
