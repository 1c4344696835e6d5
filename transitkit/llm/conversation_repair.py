"""Repair of chat conversations whose turns are missing, repeated or cut off.

A sound conversation has the roles (s?(ua)+)?: perhaps a system turn, then user
and assistant in turn.  Each conversation is reduced to a signature, one sign
per turn for its role and fault, and every distinct signature is solved once.

Signatures that end alike share the nodes of an automaton built from the end:
one node for each distinct ending.  A node holds, for every state of the role
grammar, what repairing the ending costs and the edits that do it cheapest.
Signatures are dealt to tasks by their endings, so an ending is worked out once
for all conversations (again only where it reaches over the edge of a task).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitkit.session import store

BLANKS = " \t\n\x0b\x0c\r"

#: Costs of the edits; a turn that is cut off adds one unless it is deleted.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: Grammar states: nothing yet, after system, after user, after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after the user or assistant turn that a state asks for.
WANTED = (2, 2, 3, 2)
ROLE_OF = {2: "user", 3: "assistant"}

_END = ((0, "", 0), (2 * INSERT, "II", 3), (INSERT, "I", 3), (0, "", 3))


def _better(a: tuple, b: tuple) -> tuple:
    """The cheaper choice; of equal ones that whose edits come first in ASCII."""
    return min(a, b, key=lambda choice: choice[:2])


@cache
def _node(sign: str, costs: tuple[int, ...]) -> tuple[tuple, tuple[int, ...], int]:
    """The node for a turn ``sign`` before an ending of relative ``costs``: a
    (cost, edits, next state) per grammar state, its own relative costs, and
    how much dearer it is than the ending."""
    extra = CUT_OFF * sign.isupper()

    def choices(state: int) -> Iterator[tuple]:
        yield DELETE + costs[state], "D", state
        if sign != "x":
            if (after := NEXT[state].get(sign.lower())) is not None:
                yield extra + costs[after], "K", after
            yield REROLE + extra + costs[WANTED[state]], "R", WANTED[state]
    plain = [min(choices(state), key=lambda choice: choice[:2]) for state in range(4)]

    def inserted(best: list[tuple]) -> list[tuple]:
        """Each state's best choice if one turn may be inserted before those of ``best``."""
        return [_better(plain[s], (INSERT + best[WANTED[s]][0], "I" + best[WANTED[s]][1], best[WANTED[s]][2])) for s in range(4)]
    best = inserted(inserted(plain))  # a third insertion returns to the same state
    least = min(cost for cost, _, _ in best)
    return tuple(best), tuple(cost - least for cost, _, _ in best), least


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reversed signatures in order to their cheapest edits."""
    before, nodes, costs, total = "", [_END], [tuple(c for c, _, _ in _END)], [0]
    for batch in batches:
        found = []
        for ending in batch.column(0).to_pylist():
            shared = 0
            for a, b in zip(before, ending):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1:], costs[shared + 1:], total[shared + 1:]
            for sign in ending[shared:]:
                node, relative, least = _node(sign, costs[-1])
                nodes.append(node)
                costs.append(relative)
                total.append(total[-1] + least)
            state, edits = 0, []
            for node in reversed(nodes):
                edits.append(node[state][1])
                state = node[state][2]
            found.append((ending[::-1], total[-1] + costs[-1][0], "".join(edits)))
            before = ending
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))],
                                             names=["signature", "cost", "audit"])


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit`` for each distinct value of the column ``signature``.

    A signature has one sign per turn: s, u, a or o for the role's initial (o:
    any other), in capitals if the text is cut off, or x for a turn that must
    go.  ``audit`` has K for a turn kept, R for one given another role, D for one
    deleted and I for one inserted."""
    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    return endings.repartitionByRange("ending").sortWithinPartitions("ending") \
        .mapInArrow(_solve, "signature string, cost bigint, audit string")


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def signatures(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, signature`` per
    conversation: missing turn numbers, turns by their first fault, and
    neighbours whose roles may not follow each other."""
    text = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(text == "", "blank").when(again, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.when(_initial(F.col("role")).isin("s", "u", "a"), _initial(F.col("role"))).otherwise("o")
    placed = turns.repartition("conv_id").withColumn("fault", fault).withColumn("initial", initial).withColumns({
        "place": F.row_number().over(order), "before": F.lag("initial").over(order),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    pair = F.concat("before", "initial")
    signs = F.array_sort(F.collect_list(F.struct("place", sign.alias("sign"))))
    return placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(signs, lambda s: s["sign"]), "").alias("signature"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit, then its turns in order, to the repaired turns."""
    audit, at, state, place = "", 0, 0, 0
    for batch in batches:
        out = []

        def add(edit: str, role: str | None, text: str) -> None:
            nonlocal state, place
            if edit == "K":
                state = NEXT[state][role[:1]]
            else:
                state = WANTED[state]
                role = ROLE_OF[state]
            place += 1
            out.append((conv, place, edit, role, text))

        for conv, edits, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if edits is not None:
                audit, at, state, place = edits, 0, 0, 0
            else:
                if audit[at] != "D":
                    add(audit[at], role, text)
                at += 1
            while audit[at:at + 1] == "I":
                add("I", None, "")
                at += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), *[pa.string()] * 3))],
                                             names=["conv_id", "turn", "edit", "role", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns to one digest per conversation."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, turn, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turn == 1:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            digest.update(f"{'' if turn == 1 else chr(10)}{role}:{text}".encode())
        if done:
            yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows])], names=["conv_id", "sha256"])


class ConversationRepair:
    """The repair of the conversations in ``turns``: columns ``conv_id`` (whole
    numbers), ``turn``, ``role`` and ``text``; others are ignored.

    Turns are taken by ``turn``, NULL first, then role and text.  A NULL role or
    text is an empty one, an empty text is blank, and a NULL ``conv_id`` is a
    conversation of its own.  A conversation is read in order by one task,
    which holds its signs but not its texts.
    """

    def __init__(self, turns: DataFrame):
        self._turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                   *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        signed = store(signatures(self._turns), "conversation_signatures")
        solved = store(cheapest_edits(signed), "cheapest_edits")
        #: Per conversation: the columns of :func:`signatures`, ``cost`` and ``audit``.
        self.report = store(signed.join(solved, "signature").drop("signature"), "conversation_report")

    def _in_order(self) -> DataFrame:
        nothing = F.lit(None).cast("string")
        audits = self.report.select("conv_id", "audit", nothing.alias("role"), nothing.alias("text"), F.lit(None).cast("bigint").alias("turn"), F.lit(0).alias("part"))
        rows = self._turns.select("conv_id", nothing.alias("audit"), "role", "text", "turn", F.lit(1).alias("part"))
        return audits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text") \
            .select("conv_id", "audit", "role", "text")

    def turns(self) -> DataFrame:
        """``conv_id, turn, edit, role, text``: the repaired turns, counted from 1."""
        return self._in_order().mapInArrow(_repaired, "conv_id bigint, turn bigint, edit string, role string, text string")

    def digests(self) -> DataFrame:
        """``conv_id, sha256`` of the repaired ``role:text`` lines, for
        conversations of which any turn is left."""
        return self._in_order().mapInArrow(lambda batches: _digests(_repaired(batches)), "conv_id bigint, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256`` for each distinct ``conv_id`` of ``conversations``.

    Conversations without turns need no repair: zeros, no edits, and the
    digest of an empty text, as for one whose turns are all deleted."""
    repair = ConversationRepair(turns)
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    found = repair.report.withColumnRenamed("conv_id", "_conv")
    texts = repair.digests().withColumnRenamed("conv_id", "_hashed")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left") \
        .join(texts, F.col("conv_id").eqNullSafe(F.col("_hashed")), "left") \
        .select("conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
