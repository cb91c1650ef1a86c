"""Repair of conversations whose turns got lost, doubled, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Four edits lead there: delete a turn (``D``), insert
an empty one (``I``), keep one (``K``) or change its role (``R``).  Iterative-deepening
A* finds the cheapest edits: a depth-first search tries them in the order of
their letters, under a cost bound that rises until a path fits, and remembers the
states that failed.  The first path found is thus the cheapest, and of several
the first in ASCII order.

A search sees a conversation as one letter a turn.  Long ones are cut into
segments, which are searched for each pair of roles that may stand at their ends
and then joined, so that the work grows with the length and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import checkpointed

#: Costs of the edits, and of a turn that stays although it is cut off.
DELETE, KEEP, REROLE, INSERT, CUT_OFF = 2, 0, 1, 5, 5

#: Turns searched at once.
SEGMENT = 16

#: Where a conversation stands: at its start, or after a turn of the system, the user or the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_START, _ASSISTANT)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_BLANK, _DUPLICATE, _TRUNCATED = "b", "d", "t"
_SPACE = " \t\n\x0b\x0c\r"

_AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _kept(state: int, role: str) -> int | None:
    """The state after a turn with this role initial, if it may stand here."""
    if role == "s":
        return _SYSTEM if state == _START else None
    wanted = "a" if state == _USER else "u"
    return _next(state) if role == wanted else None


def _next(state: int) -> int:
    """The state after the user or assistant turn that is due."""
    return _ASSISTANT if state == _USER else _USER


def _least_costs(turns: str, all_deleted: int | None) -> list[int]:
    """For each position, what the turns from there on cost at least.

    Faulty turns and roles other than user and assistant have a price of their
    own, and of two sound neighbours with one role at least one must change.  ``all_deleted`` is the
    number of turns that may stay where nearly all have to go.
    """
    least = [0] * (len(turns) + 2)
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        price = DELETE if turn in "bdSUAO" else REROLE if turn in "os" else 0
        pair = REROLE + least[i + 2] if turn in "ua" and turns[i + 1 : i + 2] == turn else 0
        least[i] = max(price + least[i + 1], pair)
        if all_deleted is not None:
            least[i] = max(least[i], DELETE * (len(turns) - i - all_deleted))
    return least


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: int = _START, ends: tuple[int, ...] = _ENDS, last: bool = True) -> tuple[int, str] | None:
    """The least cost and the edits that lead from ``start`` to one of ``ends``; none if there is no way.

    ``turns`` has a letter for each turn: its role's initial (``s``, ``u``,
    ``a``, or ``o`` for others), in upper case if it is cut off, or ``b`` or ``d``
    for a blank or repeated turn.  Turns are only inserted behind the ``last`` one.
    """
    none_stays = set(ends) <= {_START, _SYSTEM}
    least = _least_costs(turns, int(_SYSTEM in ends and start == _START) if none_stays else None)
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def reached(i: int, state: int, left: int) -> bool:
        if i == len(turns) and state in ends:
            return True
        # At its start a conversation may keep one system turn.
        if left < least[i] - REROLE * (state == _START) or failed.get((i, state), -1) >= left:
            return False
        for letter, cost, j, after in steps(i, state):
            if cost <= left:
                path.append(letter)
                if reached(j, after, left - cost):
                    return True
                path.pop()
        failed[i, state] = left
        return False

    def steps(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < len(turns):
            yield "D", DELETE, i + 1, state
        if i < len(turns) or last:
            yield "I", INSERT, i, _next(state)
        if i < len(turns) and turns[i] not in "bd":
            extra = CUT_OFF if turns[i].isupper() else 0
            after = _kept(state, turns[i].lower())
            if after is not None:
                yield "K", KEEP + extra, i + 1, after
            yield "R", REROLE + extra, i + 1, _next(state)

    # Deleting all turns and inserting two reaches whatever can be reached.
    for bound in range(max(0, least[0] - REROLE), DELETE * len(turns) + 2 * INSERT + 1):
        if reached(0, start, bound):
            return bound, "".join(path)
    return None


def repair(turns: str) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair of a conversation of any length."""
    if len(turns) <= SEGMENT:
        return cheapest_edits(turns)
    parts = [turns[i : i + SEGMENT] for i in range(0, len(turns), SEGMENT)]
    # What each state costs from a segment on, and the edits and next state of the cheapest way.
    costs, ways = {s: 0 for s in _ENDS}, []
    for n, part in reversed(list(enumerate(parts))):
        best: dict[int, tuple[int, str, int]] = {}
        for start in range(4) if n else [_START]:
            for end, later in costs.items():
                # Nothing leads back to the start or to the system turn.
                if end in (_START, _SYSTEM) and start not in (_START, end):
                    continue
                if found := cheapest_edits(part, start, (end,), n == len(parts) - 1):
                    best[start] = min(best.get(start, (found[0] + later, found[1], end)), (found[0] + later, found[1], end))
        costs = {s: cost for s, (cost, _, _) in best.items()}
        ways.append(best)
    state, edits = _START, []
    for best in reversed(ways):
        _, audit, state = best[state]
        edits.append(audit)
    return costs[_START], "".join(edits)


def _order() -> list[Column]:
    """The order of a conversation's turns."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with null roles and texts as one space, and a digest of the text."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = rows.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), *filled)
    return rows.withColumn("digest", F.struct(F.xxhash64("text"), F.hash("text")))


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows whose first column is an integer, null or not."""
    first, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), *map(pa.array, others)], names.split())


def _audits(batches):
    """One row for each conversation of a sorted partition."""
    names = "conv_id gaps blank duplicate truncated illegal cost audit"
    turns = (t for batch in batches for t in zip(*(c.to_pylist() for c in batch.columns)))
    out = []
    for conversation, rows in groupby(turns, key=lambda t: t[0]):
        out.append((conversation, *_audit(rows)))
        if len(out) == 5_000:
            yield _batch(out, names)
            out = []
    if out:
        yield _batch(out, names)


def _audit(rows) -> tuple[int, int, int, int, int, int, str]:
    first = last = before = None
    distinct = illegal = 0
    letters = bytearray()
    for _, turn, role, fault in rows:
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        if before is not None:
            illegal += before + role not in ("su", "ua", "au")
        before = role
        letter = role if role in ("s", "u", "a") else "o"
        letters += (letter.upper() if fault == _TRUNCATED else fault or letter).encode()
    turns = letters.decode()
    cost, audit = repair(turns)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, turns.count(_BLANK), turns.count(_DUPLICATE), sum(map(str.isupper, turns)), illegal, cost, audit


def audit_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """For each conversation its faults and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: without a word, with role and
    text as in an earlier turn, or without a full stop, exclamation or question
    mark at the end.  ``illegal`` counts neighbours whose roles may not follow
    each other.  Then come ``cost`` and ``audit``, an edit's letter each.  Turns
    are taken by number, null first, and those with one number by role and text.
    Null roles and texts count as a space.  Rows with a null conversation are one
    conversation.  Texts aren't shuffled, only a few bytes a turn.
    """
    turns = _turns(rows, conversation, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    turns = turns.select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", _BLANK).when(again, _DUPLICATE).when(~F.col("last").isin(*".!?"), _TRUNCATED).otherwise("")
    # Of equal turns with one number, the one that counts as first comes first.
    marked = turns.withColumn("fault", fault).sortWithinPartitions("conv_id", *_order(), F.col("fault") == _DUPLICATE)
    return marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault").mapInArrow(_audits, _AUDIT)


def _edited(batches):
    """The turns that a sorted partition holds after the edits; a conversation's audit comes before its turns."""
    edits, at, state, position = "", 0, _START, 0
    for batch in batches:
        out = []
        for conversation, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                edits, at, state, position = audit, 0, _START, 0
            # An audit is followed by the turns inserted at the start, a turn by those behind it.
            elif edits[at] != "D":
                state = _next(state) if edits[at] == "R" else _kept(state, role[:1])
                out.append((conversation, position, _ROLES[state] if edits[at] == "R" else role, text))
                position += 1
            at += audit is None
            while edits[at : at + 1] == "I":
                state = _next(state)
                out.append((conversation, position, _ROLES[state], ""))
                at, position = at + 1, position + 1
        if out:
            yield _batch(out, "conv_id position role text")


def repaired_turns(
    rows: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of all turns after the edits in ``audits``.

    The turns of a conversation lie next to each other, in order, in one
    partition.  They stream through their task, which holds no more than a
    batch and one audit at a time.
    """
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
    heads = audits.select("conv_id", "audit", *nothing, F.lit(None).cast("struct<a:bigint,b:int>").alias("digest"))
    turns = _turns(rows, conversation, turn, role, text)
    turns = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", F.col("digest").cast("struct<a:bigint,b:int>"))
    both = heads.unionByName(turns).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id bigint, position bigint, role string, text string")


def _digests(batches):
    """The SHA-256 of each conversation's ``role:text`` lines."""
    now, digest = None, None
    for batch in batches:
        out = []
        for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = conversation, sha256()
            digest.update(("\n" * (position > 0) + role + ":" + text).encode())
        if out:
            yield _batch(out, "conv_id repaired_sha256")
    if digest:
        yield _batch([(now, digest.hexdigest())], "conv_id repaired_sha256")


def repair_report(rows: DataFrame) -> DataFrame:
    """``audit_conversations`` with the digest of each repaired conversation, of nothing where no turn is left."""
    audits = checkpointed(audit_conversations(rows))
    digests = repaired_turns(rows, audits).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    known = digests.withColumnRenamed("conv_id", "same")
    found = audits.join(known, audits.conv_id.eqNullSafe(known.same), "left").drop("same")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
