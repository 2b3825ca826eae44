"""Repair of conversations against a search over all edits, on small conversations made up here."""

import hashlib
import heapq
import itertools
import random

from mixcert.llm import conversations as chat

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def cheapest(signature):
    """Least cost and, among equally cheap edits, the first in the alphabet, by trying all."""
    queue, seen = [(0, "", 0, 0)], set()
    while queue:
        cost, edits, at, state = heapq.heappop(queue)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(signature) and state in (0, 3):
            return cost, edits
        for role in "ua":
            if role in chat.AFTER[state]:
                heapq.heappush(queue, (cost + 3, edits + "I", at, chat.AFTER[state][role]))
        if at == len(signature):
            continue
        letter = signature[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state))
        for role, after in chat.AFTER[state].items():
            fee = 3 * letter.isupper()
            if letter.lower() == role:
                heapq.heappush(queue, (cost + fee, edits + "K", at + 1, after))
            elif letter != "x" and role != "s":
                heapq.heappush(queue, (cost + fee + 3, edits + "R", at + 1, after))


def test_every_short_signature():
    every = ["".join(s) for n in range(6) for s in itertools.product("suaoUAx", repeat=n)]
    every.sort(key=lambda s: s[::-1])
    assert list(chat.cheapest_edits(every)) == [cheapest(s) for s in every]


def made_up(rng, n):
    """Conversations with turns missing, repeated, blank, cut short and given to the wrong role."""
    rows = []
    for conv_id in range(n):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user" if turn % 2 else "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "and then", " \t\n", "", None, "Why?  "])
            rows += [(conv_id, turn if rng.random() < 0.9 else None, role, text)] * rng.choice([0, 1, 1, 1, 2])
    return rows


def test_repair_follows_the_cheapest_edits(spark):
    # One conversation is much longer than the others, one has no id, and columns clash with the operator's own.
    rows = made_up(random.Random(2), 60) + [(900, i, "user" if i % 3 else "assistant", f"turn {i}.") for i in range(3000)]
    rows += [(None, 0, "user", "Hello?"), (None, 5, "user", "Hello!")]
    turns = spark.createDataFrame([(*r, "?", 1) for r in rows], SCHEMA).repartition(5)
    audits = chat.audit_conversations(turns)
    found = {r["conv_id"]: r for r in audits.collect()}
    assert set(found) == {r[0] for r in rows} and found[None]["gaps"] == 4
    repaired = chat.repair_conversations(turns, audits)
    digests = dict(map(tuple, chat.conversation_digests(repaired).collect()))
    after = {}
    for r in repaired.collect():
        after.setdefault(r["conv_id"], []).append(r)
    for conv_id, r in found.items():
        assert (r["cost"], r["audit"]) == cheapest(r["signature"])
        own = [x for x in rows if x[0] == conv_id]
        blank = sum(not (x[3] or "").strip() for x in own)
        assert r["blank"] == blank and len(r["signature"]) == len(own)
        assert r["signature"].count("x") == blank + r["duplicate"]
        kept = sorted(after.get(conv_id, []), key=lambda x: x["place"])
        roles = [x["role"][0] for x in kept]
        assert roles[roles[:1] == ["s"] :] == ["u", "a"] * (len(roles) // 2) and [x["edit"] for x in kept] == [e for e in r["audit"] if e != "D"]
        lines = "\n".join(f"{x['role']}:{x['text']}" for x in kept)
        assert digests.get(conv_id) == (hashlib.sha256(lines.encode()).hexdigest() if kept else None)


def test_faults_of_one_conversation(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (1, 3, "user", "Hi."), (1, 4, "assistant", " "), (1, 4, "assistant", "Bye.")]
    r = chat.audit_conversations(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).first()
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"]) == (1, 1, 1, 1, 1)
    assert (r["cost"], r["audit"]) == cheapest(r["signature"])


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = chat.audit_conversations(none)
    assert audits.count() == 0 and chat.repair_conversations(none, audits).count() == 0
