"""Conversation repair against a best-first search over all edits; all turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from quarry.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, digest string"


def plain(turns: str) -> tuple[int, str]:
    """The cheapest edits, the first in ASCII order, from a queue of all partial repairs."""
    seen, queue = set(), [(0, "", 0, "")]
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        state = (i, roles[-1:], len(roles) == 1 and roles == "s")
        if i == len(turns) and roles[-1:] in ("", "a"):
            return cost, audit
        if state in seen:
            continue
        seen.add(state)
        due = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, roles + due))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles))
            if turns[i] not in "bd":
                cut_off, role = 5 * turns[i].isupper(), turns[i].lower()
                heapq.heappush(queue, (cost + 1 + cut_off, audit + "R", i + 1, roles + due))
                if role == due or role == "s" and not roles:
                    heapq.heappush(queue, (cost + cut_off, audit + "K", i + 1, roles + role))
    raise AssertionError


def test_finds_the_cheapest_and_first_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choice("suaSUAobduaua") for _ in range(rng.randrange(2 * conversations.SEGMENT + 4)))
        assert conversations.repair(turns) == plain(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "One."), (2, 2, "user", "Two. \n"), (2, None, None, None),
        (3, 0, "assistant", "no end"), (3, 1, "tool", ""),
        (None, 7, "user", "Alone."),
        (4, 0, "user", "long " * 50_000 + "."), (4, 1, "assistant", "Done."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(frame).collect()}
    lines = {
        1: "system:Be kind.\nuser:Hi?\nassistant:Hello!",
        2: "user:Two. \n\nassistant:One.",
        3: "",
        None: "",
        4: f"user:{'long ' * 50_000}.\nassistant:Done.",
    }
    assert found == {
        1: (0, 0, 1, 0, 1, 2, "KKKD", sha256(lines[1].encode()).hexdigest()),
        2: (2, 1, 0, 0, 2, 3, "DKR", sha256(lines[2].encode()).hexdigest()),
        3: (0, 1, 0, 1, 1, 4, "DD", sha256(b"").hexdigest()),
        None: (0, 0, 0, 0, 0, 2, "D", sha256(b"").hexdigest()),
        4: (0, 0, 0, 0, 0, 0, "KK", sha256(lines[4].encode()).hexdigest()),
    }


def test_inserted_turns_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Why?", "")], SCHEMA)
    audits = spark.createDataFrame([(1, "IIKI")], "conv_id long, audit string")
    turns = conversations.repaired_turns(frame, audits).collect()
    assert [(t.position, t.role, t.text) for t in turns] == [(0, "user", ""), (1, "assistant", ""), (2, "user", "Why?"), (3, "assistant", "")]
    assert conversations.repair_report(frame.filter("turn > 0")).collect() == []
