import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from transitkit.llm.conversation_repair import ConversationRepair, cheapest_edits, repair_report

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def all_repairs(signature):
    """Every way to edit the turns, at most two insertions before each and at the end: (cost, audit, roles)."""
    inserts = [(2 * len(p), "I" * len(p), "".join(p)) for n in range(3) for p in product("ua", repeat=n)]
    found = {(0, "", "")}
    for sign in signature:
        cut = sign.isupper()
        own = {(3, "D", "")}
        if sign != "x":
            own |= {(cut, "K", sign.lower()), (2 + cut, "R", "u"), (2 + cut, "R", "a")}
        found = {tuple(a + b + c for a, b, c in zip(x, i, o)) for x in found for i in inserts for o in own}
    return min(tuple(a + b for a, b in zip(x, i)) for x in found for i in inserts if SOUND.fullmatch(x[2] + i[2]))


@pytest.mark.parametrize("length", [0, 1, 2])
def test_edits_match_enumeration_of_all_repairs(spark, length):
    every = ["".join(p) for p in product("suaoSUAOx", repeat=length)]
    got = cheapest_edits(spark.createDataFrame([(s,) for s in every * 2], "signature string")).collect()
    assert {r.signature: (r.cost, r.audit) for r in got} == {s: all_repairs(s)[:2] for s in every}
    assert len(got) == len(every)


@cache
def plain_edits(signature, last="", inserted=0):
    """(cost, audit) from the front, after a turn with the role initial ``last``."""
    expected = "a" if last == "u" else "u"
    steps = [(2, "I", expected, signature, inserted + 1)] if inserted < 2 else []
    if signature:
        sign, rest = signature[0], signature[1:]
        cut = sign.isupper()
        steps.append((3, "D", last, rest, 0))
        if sign != "x":
            steps.append((2 + cut, "R", expected, rest, 0))
            if sign.lower() == expected or sign.lower() == "s" and not last:
                steps.append((cut, "K", sign.lower(), rest, 0))
    found = [(0, "")] if not signature and last in ("", "a") else []
    for cost, edit, role, rest, row in steps:
        if more := plain_edits(rest, role, row):
            found.append((cost + more[0], edit + more[1]))
    return min(found, default=None)


def plain_report(turns, ids):
    out = []
    for conv in ids:
        mine = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in turns if c == conv)
        numbers = [t[1] for t, _, _ in mine if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        counts, signature, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
        for _, role, text in mine:
            body = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            signature += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        initials = [r[:1] for _, r, _ in mine]
        illegal = sum(len(a) != 1 or len(b) != 1 or a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = plain_edits(signature)
        lines, rest, last = [], iter(mine), ""
        for edit in audit:
            _, role, text = ("", "", "") if edit == "I" else next(rest)
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out.append((conv, gaps, *counts.values(), illegal, cost, audit, digest))
    return sorted(out, key=str)


def invented_turns(rng, conversations):
    """Chat turns made up for the test, many of them faulty."""
    texts = ["Hello there.", "Is it?", "No", "", "  \t", "Fine!  \n", "one two three", None]
    return [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
            for c in range(conversations) for _ in range(rng.randint(0, 12))]


def test_report_matches_plain_version(spark):
    turns = invented_turns(random.Random(3), 80)
    turns += [(90, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(200)] + [(None, 1, "user", "Nobody's."), (None, 2, "assistant", "Yes.")]
    ids = [*range(82), 90, None]
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], COLUMNS + ", audit string, cost int").repartition(5)
    got = repair_report(df, spark.createDataFrame([(i,) for i in ids * 2], "conv_id bigint"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_report(turns, ids)


def test_repaired_turns_are_sound(spark):
    turns = invented_turns(random.Random(4), 60)
    repair = ConversationRepair(spark.createDataFrame(turns, COLUMNS))
    roles = {}
    for r in sorted(repair.turns().collect(), key=lambda r: (r.conv_id, r.turn)):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert roles and all(SOUND.fullmatch(r) for r in roles.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert repair_report(none, none).count() == 0
    assert [r.cost for r in repair_report(none, spark.createDataFrame([(1,)], "conv_id int")).collect()] == [0]
