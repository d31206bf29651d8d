"""Cheapest repair of the turns of chat conversations, worked out once for endings that they share.

A sound conversation is an optional system turn, then user and assistant in turn, the assistant last. Each turn
of a damaged one gets a letter for its role and fault, and the letters of a conversation are its
signature. Conversations are many and signatures few, and signatures share their endings. All
distinct signatures form an automaton in which equal endings are one node, and the cheapest way on
from a node is found once for each state of the grammar: from the end, as an edit and the way on after it.

Distinct signatures are sorted by their reversed text, so that those with a common ending
are neighbours in one task. It then holds only the nodes of one signature, and each node is
made once, but for those at the borders of tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from pulseframe.llm.storage import stored
from pulseframe.llm.words import SPACES

#: What an edit costs. An undeleted turn that is cut off costs extra.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Role initials that may follow each one; "" is the start. A conversation may end at the start or after an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The signature letter of a turn that has to go.
GONE = "-"


class Way(NamedTuple):
    """The cheapest way to the end from one node and grammar state; of equally cheap ones, the first by its letters."""

    cost: int
    edits: str  # up to the node's own turn: insertions before it, then what becomes of it
    rest: int  # place of the letters after these among those of all states at the next node
    state: str  # the grammar state at the next node
    place: int = 0  # place of all letters from here on among those of all states at this node


Node = dict[str, Way]


def _node(turn: str, after: Node) -> Node:
    """The node of an ending that begins with `turn`, a signature letter; "" gives the empty ending."""
    ways: dict[str, Way] = {}
    for state, follows in FOLLOWS.items():
        if not turn:
            options = [Way(0, "", 0, state)] if state in ENDS else []
        else:
            options = [Way(COSTS["D"] + after[state].cost, "D", after[state].place, state)]
            extra = TRUNCATED_COST if turn.isupper() else 0
            for role in follows if turn != GONE else "":
                if role == turn.lower():
                    options.append(Way(COSTS["K"] + extra + after[role].cost, "K", after[role].place, role))
                if role != "s":
                    options.append(Way(COSTS["R"] + extra + after[role].cost, "R", after[role].place, role))
        if options:
            ways[state] = min(options)
    # An insertion stays at the node, so a few rounds carry its cost to all states.
    for _ in FOLLOWS:
        for state, follows in FOLLOWS.items():
            if way := ways.get(follows[-1]):
                inserted = way._replace(cost=COSTS["I"] + way.cost, edits="I" + way.edits)
                ways[state] = min(ways.get(state, inserted), inserted)
    letters = sorted({(way.edits, way.rest) for way in ways.values()})
    return {state: way._replace(place=letters.index((way.edits, way.rest))) for state, way in ways.items()}


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures, best in order of their reversed text."""
    nodes, ending = [_node("", {})], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            reverse = signature[::-1]
            shared = len(os.path.commonprefix([ending, reverse]))
            del nodes[shared + 1 :]
            for turn in reverse[shared:]:
                nodes.append(_node(turn, nodes[-1]))
            ending, state, edits = reverse, "", []
            for node in reversed(nodes):
                edits.append(node[state].edits)
                state = node[state].state
            costs.append(nodes[-1][""].cost)
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signature", "cost", "audit"])


def find_repairs(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) for the distinct values of the column `signature`.

    A signature has a letter for each turn: s, u, a for the roles, o for others, in capitals if the turn is
    cut off, or "-" if it has to go. The audit has a letter for each edit in order: Keep, give another Role, Delete,
    Insert. Of equally cheap repairs, the one whose audit comes first is taken.
    """
    order = F.reverse("signature")
    distinct = signatures.select("signature").distinct().repartitionByRange(order).sortWithinPartitions(order)
    return distinct.mapInArrow(_repairs, "signature string, cost long, audit string")


def mark_faults(conversations: DataFrame) -> DataFrame:
    """The turns with their place, fault and signature letter.

    Turns are in order of `turn`, nulls first, then role and text. A null role or text counts as one space. Faults, of
    which the first counts: blank, duplicate (role and text came earlier in the conversation), truncated (does not end in
    . ! or ?). `clash` says that a turn's role can't follow the one before it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))

    time = F.col("turn").asc_nulls_first()
    in_order = Window.partitionBy("conv_id").orderBy(time, "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(time)
    last = F.right(F.rtrim("text", F.lit(SPACES.decode())), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    marked = turns.withColumn("fault", fault).select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.lag(initial).over(in_order).alias("before"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return marked.select(
        "conv_id", "place", "turn", "role", "text", "fault", "new_turn",
        (~F.concat("before", initial).isin("su", "ua", "au")).alias("clash"),
        F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
    )


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def summarise(marked: DataFrame) -> DataFrame:
    """One row for each conversation of `mark_faults`: counts of faults, missing turns, and its cheapest repair."""
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"])
    conversations = stored(
        marked.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn") & F.col("turn").isNotNull()), F.lit(0)).alias("gaps"),
            *[_count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
            _count(F.col("clash")).alias("illegal"),
            F.array_join(letters, "").alias("signature"),
        ),
        "conversations",
    )
    return conversations.join(find_repairs(conversations), "signature").drop("signature")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which comes as the text of a first row at place 0, to the turns after it."""
    owner, edits, at, state, number = None, "", 0, "", 0
    for batch in batches:
        out: list[tuple] = []

        def write(role: str, text: str) -> None:
            nonlocal number, state
            out.append((owner, number, role, text))
            number, state = number + 1, role[0]

        for conversation, place, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "place", "role", "text"))):
            if place == 0:
                owner, edits, at, state, number = conversation, text, 0, "", 0
            else:
                if edits[at] != "D":
                    write(role if edits[at] == "K" else ROLES[FOLLOWS[state][-1]], text)
                at += 1
            while edits[at : at + 1] == "I":
                write(ROLES[FOLLOWS[state][-1]], "")
                at += 1
        kinds = [batch.schema.field("conv_id").type, pa.int32(), pa.string(), pa.string()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "number", "role", "text"])


def repaired_turns(marked: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, number, role, text): the turns of `mark_faults` after the repairs of `summarise`.

    Inserted turns have an empty text. The turns of a conversation follow each other in order in one
    partition. They stream through a task one by one, so a conversation may be of any length.
    """
    audits = conversations.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    turns = marked.select("conv_id", "place", "role", "text").unionByName(audits)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repaired, f"conv_id {kind}, number int, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines role:text of each conversation, for turns that come as `repaired_turns` gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, own = None, None
        for batch in batches:
            done = []
            for conversation, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if number == 0:
                    if own:
                        done.append((owner, own.hexdigest()))
                    owner, own = conversation, hashlib.sha256()
                own.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield as_batch(done)
        if own:
            yield as_batch([(owner, own.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        owners, found = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(owners, to_arrow_type(kind)), pa.array(found, pa.string())], names=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType
    return turns.mapInArrow(digest, f"conv_id {kind.simpleString()}, sha256 string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, turns): what was wrong with each conversation, and the turns of the repaired ones.

    `conversations` needs conv_id, turn, role and text, a row for each turn; other columns are ignored. The first table
    has conv_id, gaps (turn numbers missing between the least and the greatest), blank, duplicate, truncated, illegal
    (neighbours whose roles don't follow each other), cost and audit; see `mark_faults`, `find_repairs` and
    `repaired_turns`. Rows without a conv_id are one conversation. A conversation can end up without turns.
    """
    marked = stored(mark_faults(conversations), "turns")
    found = stored(summarise(marked), "repairs")
    return found, repaired_turns(marked, found)
