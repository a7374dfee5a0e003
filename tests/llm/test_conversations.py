"""Conversation repair against all possible edits of small made-up conversations."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from docketgeo.llm import conversations


@lru_cache(None)
def cheapest(codes):
    """Least (cost, audit) over every way to edit turns, at most two insertions in a row."""
    best = None
    choices = []
    for c in codes:
        own = [("D", "", 3)]
        if not c.isdigit():
            extra = int(c.isupper())
            own += [("K", c.lower(), extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        choices.append(own)
    slots = [[("I" * n, "".join(x), 2 * n) for n in range(3) for x in itertools.product("ua", repeat=n)] for _ in range(len(codes) + 1)]
    woven = [slots[0]]
    for own, slot in zip(choices, slots[1:]):
        woven += [own, slot]
    ways = {("", ""): 0}
    for step in woven:  # unfinished role strings that no ending can mend are dropped
        new = {}
        for (audit, roles), cost in ways.items():
            for a, r, c in step:
                if re.fullmatch("s?(ua)*u?", roles + r) and cost + c <= 3 * len(codes):
                    key = (audit + a, roles + r)
                    new[key] = min(new.get(key, 999), cost + c)
        ways = new
    return min((cost, audit) for (audit, roles), cost in ways.items() if re.fullmatch("(s?(ua)+)?", roles))


def repair(codes, cut):
    blocks = [{"block": k, "ways": conversations._block_ways(codes[i:i + cut])} for k, i in enumerate(range(0, len(codes), cut))]
    cost, parts = conversations._whole(blocks)
    return cost, "".join(p["edits"] for p in parts)


@pytest.mark.parametrize("cut", [1, 2, 9])
def test_edits_are_cheapest_and_least(cut):
    rng = random.Random(5)
    for n in range(1, 6):
        for _ in range(60):
            codes = "".join(rng.choices("suaxSUA123", [2, 5, 5, 1, 1, 2, 2, 1, 1, 1], k=n))
            assert repair(codes, cut) == cheapest(codes), codes


def plain(turns):
    """Report and repaired lines of one conversation, from its rows."""
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    rows = [(r or " ", x if x is not None else " ") for _, r, x in turns]
    faults, codes = [], ""
    for i, (role, text) in enumerate(rows):
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in rows[:i] else "truncated" if body[-1] not in ".!?" else None
        initial = role[0] if role[0] in "sua" else "x"
        faults.append(fault)
        codes += {"blank": conversations._GONE[initial], "duplicate": conversations._GONE[initial], "truncated": initial.upper(), None: initial}[fault]
    cost, audit = cheapest(codes)
    lines, rest = [], iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(rest)
        if edit != "D":
            roles = "".join(x[0] for x in lines)
            role = row[0] if edit == "K" else "assistant" if roles.endswith("u") else "user"
            lines.append(f"{role}:{row[1] if row else ''}")
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = zip(rows, rows[1:])
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_and_texts_match_plain_version(spark, monkeypatch):
    # all turns are made up for the test
    rng = random.Random(6)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(["user", "assistant", "system", "tool", None]),
                         rng.choice(["Yes.", "No!", "é?\n", "and", "", None, " \t", f"It is {turn}. "])))
    rows += [(100, k // 3, "user", "Go on." if k % 2 else f"Step {k}.") for k in range(9)] + [(None, 1, "user", "Lost.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, digest string")
    monkeypatch.setattr(conversations, "_BLOCK_BITS", 1)  # most conversations lie in several blocks
    report, repaired = conversations.plan_repairs(frame)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(conversations.repaired_turns(frame, repaired)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], nothing)) for r in report.collect()}
    assert got == {c: plain([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows if r[0] is not None}}


def test_empty_table(spark):
    report, repaired = conversations.plan_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
