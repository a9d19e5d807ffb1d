import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from sparkbars.llm.conversations import AT_END, START, repair_report, walk
from tests.llm.corpus import base, each_scale

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Report of one conversation's rows (turn, role, text), from every way to edit them."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    ways = []
    for (_, role, text), fault in zip(rows, faults):
        way = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            way += [(more, "K", (role, text))] + [(1 + more, "R", (new, text)) for new in ROLES.values()]
        ways.append(way)
    inserts = [(5, "I", (role, "")) for role in ROLES.values()]
    for count in range(2 * len(rows) // 5 + 1):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), count):
            steps = []
            for place in range(len(rows) + 1):
                steps += [inserts] * places.count(place) + ways[place: place + 1]
            for edits in itertools.product(*steps):
                left = [turn for _, _, turn in edits if turn]
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                    found = sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(map(":".join, left))
                    best = min(best or found, found)
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        "cost": best[0], "audit": best[1], "repaired_sha256": hashlib.sha256(best[2].encode()).hexdigest(),
    }


def check(spark, rows):
    found = {row["conv_id"]: row.asDict() for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    chats = {}
    for conv_id, *row in rows:
        chats.setdefault(conv_id, []).append(row)
    assert found == {conv_id: {"conv_id": conv_id, **brute_force(chat)} for conv_id, chat in chats.items()}


def test_every_short_exchange(spark):
    """Made-up turns: all orders of four kinds of turn, so that every edit and tie occurs."""
    kinds = [("user", "Why?"), ("assistant", "So."), ("system", "Be brief."), ("user", "cut of"), ("assistant", " "), (None, "Who.")]
    rows = []
    chats = [*itertools.product(kinds, repeat=3), *itertools.product(kinds[:4], repeat=4)]
    for conv_id, chat in enumerate(chats):
        rows += [(conv_id, turn, role, text if conv_id % 3 else text and text[:-1] + f"{turn}" + text[-1])
                 for turn, (role, text) in enumerate(chat)]
    check(spark, rows)


def test_odd_turns(spark):
    """Made-up turns with missing cells, repeated rows and numbers, gaps and a missing conversation."""
    check(spark, [
        (1, None, "user", "A."), (1, 2, None, "B."), (1, 2, "user", None), (1, 9, "assistant", "C!"),
        (None, 1, "user", "A."), (None, 1, "user", "A."), (None, 4, "assistant", "\x1c"),
        (3, None, "", "x."), (4, 5, "assistant", "😀"), (4, 6, "user", "é. \n"), (4, 7, "system", ""),
    ])


def test_blocks_give_the_edits_of_the_whole(spark):
    """Made-up turns: one conversation of many blocks against a walk that holds all its costs."""
    part = [("user", "One {}."), ("user", "Two {}."), ("assistant", "Three {}"), ("assistant", ""), ("system", "Four {}.")]
    rows = [(7, 5 * i + j, *part[(i * j + j) % 5]) for i in range(60) for j in range(5)]
    rows = [(chat, turn, role, text.format(turn)) for chat, turn, role, text in rows]
    [row] = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    marks = [(role[:1], "blank" if not text else None if text[-1] == "." else "truncated") for _, _, role, text in rows]
    assert row["audit"] == "".join(letter for letter, _, _ in walk(marks, AT_END, START, last=True))


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


@each_scale
def test_tables_against_brute_force(spark, scale):
    turns = spark.read.parquet(f"{base(scale)}/conversations.parquet").withColumn("place", F.lit("extra"))
    found = {row["conv_id"]: row.asDict() for row in repair_report(turns).collect()}
    chats = {}
    for row in turns.collect():
        chats.setdefault(row["conv_id"], []).append((row["turn"], row["role"], row["text"]))
    assert found.keys() == chats.keys()
    for conv_id, chat in chats.items():
        if len(chat) <= 5:
            assert found[conv_id] == {"conv_id": conv_id, **brute_force(chat)}
