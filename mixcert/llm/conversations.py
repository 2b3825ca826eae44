"""Repair of the structure of chat conversations.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Each conversation is reduced to a signature, one letter per turn
for its role and fault. All signatures together form an automaton that shares their
suffixes: sorted from the end, each distinct suffix is one node, which is solved once
for every state of the grammar, whatever the number of conversations that end in it.
Following the cheapest moves from a signature's node spells out the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mixcert.llm.batches import with_fields
from mixcert.llm.hot_keys import join_counted
from mixcert.session import freeze, ship_package

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
NAMES = {"u": "user", "a": "assistant"}
# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = "uuau"  # the role that an edit can supply in each state
AT_END = ((0, 6, 3, 0), (None, ("I", 2), ("I", 3), None))  # costs and moves after the last turn


def _marked(turns: DataFrame) -> DataFrame:
    """Per turn its order within the conversation, the initial of its role (``o``: none of the three) and
    its first fault: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    body = F.rtrim(text, F.lit(SPACES))
    initial = F.substring(role, 1, 1)
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (body == "").alias("blank"), F.substring(body, -1, 1).isin(".", "!", "?").alias("ended"),
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "a", "b").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), "b").when(seen, "d").when(~F.col("ended"), "t").otherwise("-")
    return rows.withColumn("fault", fault).sortWithinPartitions(*_order()).select("conv_id", "turn", "initial", "fault")


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "a", "b")]


def _rows(batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _chunks(rows: Iterator[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _signatures(schema: pa.Schema):
    """Streams sorted turns into one row per conversation; of each turn one letter is held."""

    def summarise(batches):
        def rows():
            for conv_id, turns in groupby(_rows(batches, "conv_id", "turn", "initial", "fault"), lambda row: row[0]):
                letters, faults, illegal, before = bytearray(), {"b": 0, "d": 0, "t": 0, "-": 0}, 0, None
                first = last = None
                distinct = 0
                for _, turn, initial, fault in turns:
                    faults[fault] += 1
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    letter = "x" if fault in "bd" else initial.upper() if fault == "t" else initial
                    letters += letter.encode()
                gaps = last - first + 1 - distinct if distinct else 0
                yield conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, letters.decode()

        yield from _chunks(rows(), schema)

    return summarise


@lru_cache(maxsize=100_000)
def solve_node(after: tuple[int, ...], letter: str) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Cost to go and best first edit of each grammar state for a turn, given the costs after it.

    Of equally cheap edits the first in the alphabet counts: D, I, K, R. An insertion leads to another
    state before the same turn.
    """
    options = []
    for state, legal in enumerate(AFTER):
        edits = [(DELETE + after[state], "D", state)]
        if letter != "x":
            role, fee = letter.lower(), COMPLETE * letter.isupper()
            if role in legal:
                edits.append((fee + after[legal[role]], "K", legal[role]))
            if role != WANTED[state]:
                edits.append((REROLE + fee + after[legal[WANTED[state]]], "R", legal[WANTED[state]]))
        options.append(edits)
    costs = [min(edits)[0] for edits in options]
    for _ in AFTER:
        costs = [min(c, INSERT + costs[AFTER[s][WANTED[s]]]) for s, c in enumerate(costs)]
    moves = []
    for state, edits in enumerate(options):
        filled = AFTER[state][WANTED[state]]
        moves.append(min([*edits, (INSERT + costs[filled], "I", filled)])[1:])
    return tuple(costs), tuple(moves)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature. If they are sorted by their reversed letters, every suffix that
    they share is solved once: the nodes of the suffix at hand are kept, from the end to the front."""
    nodes, base, known = [AT_END], [0], ""
    for signature in signatures:
        letters = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(letters, known)) if a != b), min(len(letters), len(known)))
        del nodes[shared + 1 :], base[shared + 1 :]
        for letter in letters[shared:]:
            # Costs are kept relative to the least one, so that few different nodes remain to be solved.
            costs, moves = solve_node(nodes[-1][0], letter)
            least = min(costs)
            nodes.append((tuple(c - least for c in costs), moves))
            base.append(base[-1] + least)
        known = letters
        edits, state, at = bytearray(), 0, len(letters)
        while move := nodes[at][1][state]:
            edits += move[0].encode()
            state = move[1]
            at -= move[0] != "I"
        yield base[-1] + nodes[-1][0][0], edits.decode()


def _solve(batches):
    for batch in batches:
        solved = list(cheapest_edits(batch.column("signature").to_pylist()))
        cost, audit = zip(*solved) if solved else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("signature"), batch.column("n"), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
            names=["signature", "n", "cost", "audit"],
        )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair its order of roles.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Returns per ``conv_id``:
    ``gaps`` (turn numbers that are missing), ``blank``, ``duplicate``, ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles may not follow each other), ``signature``, ``cost`` and
    ``audit``: the edits in order, K keep, R give the turn the other role, D delete, I insert.

    A null or empty text is blank, a null role is none of the known ones, and null turns come first.
    Turns with one number come in order of their role and then of a hash of their text, so repeated
    rows stand together. A null ``conv_id`` is a conversation like any other.
    """
    ship_package(turns.sparkSession)
    marked = _marked(turns)
    schema = with_fields(
        T.StructType([turns.schema["conv_id"]]),
        "gaps long, blank long, duplicate long, truncated long, illegal long, signature string",
    )
    found = freeze(marked.mapInArrow(_signatures(_arrow(schema)), schema))
    distinct = found.groupBy("signature").agg(F.count("*").alias("n"))
    distinct = distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    solved = freeze(distinct.mapInArrow(_solve, "signature string, n long, cost long, audit string"))
    return join_counted(found, solved, "signature", F.xxhash64("conv_id").cast("string"))


def _apply(schema: pa.Schema):
    """Streams sorted turns, each conversation's audit first, into repaired turns."""

    def repair(batches):
        def rows():
            columns = ("conv_id", "audit", "role", "text")
            for conv_id, turns in groupby(_rows(batches, *columns), lambda row: row[0]):
                audit, at, place, state = next(turns)[1], 0, 0, 0

                def supplied():
                    nonlocal place, state
                    wanted = WANTED[state]
                    place, state = place + 1, AFTER[state][wanted]
                    return NAMES[wanted]

                for _, _, role, text in turns:
                    while audit[at] == "I":
                        at += 1
                        yield conv_id, place, "I", supplied(), ""
                    edit = audit[at]
                    at += 1
                    if edit == "R":
                        yield conv_id, place, edit, supplied(), text
                    elif edit == "K":
                        place, state = place + 1, AFTER[state][role[0]]
                        yield conv_id, place - 1, edit, role, text
                for _ in audit[at:]:
                    yield conv_id, place, "I", supplied(), ""

        yield from _chunks(((c, p, e, r, t) for c, p, e, r, t in rows()), schema, 1000)

    return repair


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``audits`` comes from ``audit_conversations`` of the same turns. Turns of a conversation stand together
    and in order within one partition. Texts stream past, so a long conversation needs no more memory than
    its audit.
    """
    ship_package(turns.sparkSession)
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), F.lit(None).cast("string").alias("audit"), text.alias("text"),
    )
    rows = rows.unionByName(audits.select("conv_id", F.lit(0).alias("kind"), "audit"), allowMissingColumns=True)
    first, *others = _order()
    rows = rows.repartition("conv_id").sortWithinPartitions(first, "kind", *others).select("conv_id", "audit", "role", "text")
    schema = with_fields(T.StructType([turns.schema["conv_id"]]), "place long, edit string, role string, text string")
    return rows.mapInArrow(_apply(_arrow(schema)), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of the lines ``role:text`` of each repaired conversation, taken
    as ``repair_conversations`` leaves them. Conversations without turns have no row."""
    schema = with_fields(T.StructType([repaired.schema["conv_id"]]), "repaired_sha256 string")
    target = _arrow(schema)

    def digest(batches):
        def rows():
            for conv_id, turns in groupby(_rows(batches, "conv_id", "role", "text"), lambda row: row[0]):
                hashed, between = hashlib.sha256(), ""
                for _, role, text in turns:
                    hashed.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv_id, hashed.hexdigest()

        yield from _chunks(rows(), target)

    return repaired.mapInArrow(digest, schema)
