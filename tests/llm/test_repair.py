"""Repairs of conversations against trying all edits, on turns made up for these tests."""

from __future__ import annotations

import random

from llm.brute_repair import repair as brute

from pulseframe.llm import conversation_repair
from pulseframe.llm.jobs import repair_report

COLUMNS = "conv_id long, turn long, role string, text string, place string, letter int, audit string, number long"


def made_up(count, longest, seed=2):
    draw = random.Random(seed)
    rows = []
    for conversation in range(count):
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", " ", "sir", None])
            text = draw.choice(["Yes.", "no", "Why?", f"Turn {turn}.", f"cut {turn}", "", " \n", "end. \t", "é！", None])
            rows.append((conversation, draw.choice([turn, turn, turn, turn * 2, None, 3]), role, text, "own", 1, "own", 9))
    return rows


def expected(rows):
    conversations = {}
    for conversation, turn, role, text, *_ in rows:
        conversations.setdefault(conversation, []).append((turn, " " if role is None else role, " " if text is None else text))
    return {conversation: brute(turns) for conversation, turns in conversations.items()}


def test_repairs_equal_trying_all_edits(spark):
    rows = made_up(300, 9) + [(None, 1, "assistant", "No one's. ", "own", 1, "own", 9)]
    rows += [rows[5], rows[5], rows[40]]
    got = repair_report(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == expected(rows)
    assert len(got) == 301


def test_a_very_long_conversation(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None, None, None, None) for i in range(20_000)]
    del rows[9_999]
    (row,) = repair_report(spark.createDataFrame(rows, COLUMNS)).collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    # One of two users in a row is deleted; of equal repairs the deletion comes first in the alphabet.
    assert row.audit.count("K") == 19_998 and row.audit.index("D") == 9_998


def test_repaired_turns_follow_the_grammar(spark):
    turns = conversation_repair.repair(spark.createDataFrame(made_up(60, 12, seed=9), COLUMNS))[1].collect()
    conversations = {}
    for turn in sorted(turns):
        assert turn.number == len(conversations.setdefault(turn.conv_id, []))
        conversations[turn.conv_id].append(turn.role[0])
    for roles in conversations.values():
        text = "".join(roles)
        assert text.removeprefix("s").replace("ua", "") == "" and text != "s"


def test_no_conversations(spark):
    found, turns = conversation_repair.repair(spark.createDataFrame([], COLUMNS))
    assert found.collect() == [] and turns.collect() == []
    assert repair_report(spark.createDataFrame([], COLUMNS)).collect() == []
