"""Repair of conversation structure by the cheapest edits, found as lightest derivations."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, materialise
from docketgeo.session import ship_package

#: What may come next, by the initials of roles: an optional system turn, then user and assistant in turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Costs of a new role, a deletion, an inserted turn, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_BLOCK_BITS = 10  # a long conversation is searched in blocks of at most 2**10 turns
_SPACE = " \t\n\x0b\x0c\r"
#: Codes of turns that must go, by initial; a sound turn is coded by its initial and a truncated one by the capital.
_GONE = {"s": "1", "u": "2", "a": "3", "x": "0"}
_INITIAL = {code: i for i, gone in _GONE.items() for code in (i, i.upper(), gone)}

Value = tuple[int, int, object]  # cost, turns derived, audit
Item = tuple[int, int]  # turn or block that comes next, and the state in front of it


def lightest(goal_at: int, axioms: dict[Item, Value], rules: Callable[[Item], Iterable[tuple[Item, int, int, object]]],
             join: Callable[[object, object], object]) -> dict[int, Value]:
    """The least value of each state at ``goal_at``, by an agenda of derived items.

    ``rules`` gives for a finished item what follows from it: item, cost,
    turns and audit to put in front.  Every rule adds to the cost or to the
    turns and keeps the order of what it is applied to, so an item is final when
    it first comes off the agenda.
    """
    agenda = [(value, item) for item, value in axioms.items()]
    agenda.sort()
    done, found = set(), {}
    while agenda:
        value, item = heappop(agenda)
        if item in done:
            continue
        done.add(item)
        if item[0] == goal_at:
            found[item[1]] = value
        cost, turns, audit = value
        for new, more, passed, edit in rules(item):
            if new not in done:
                heappush(agenda, ((cost + more, turns + passed, join(edit, audit)), new))
    return found


def _block_ways(codes: str) -> list[dict[str, object]]:
    """For each state before and after a block of turns the cheapest edits between them, ties ASCII-least."""
    into = [[(p, initial) for (p, initial), q in MOVES.items() if q == state] for state in range(4)]

    def rules(item: Item) -> Iterator[tuple[Item, int, int, str]]:
        i, state = item
        for before, initial in into[state]:
            if initial != "s":
                yield (i, before), INSERT, 0, "I"
        if i:
            code = codes[i - 1]
            yield (i - 1, state), DELETE, 1, "D"
            if not code.isdigit():
                extra = TRUNCATED if code.isupper() else 0
                for before, initial in into[state]:
                    if initial == code.lower():
                        yield (i - 1, before), extra, 1, "K"
                    if initial != "s":
                        yield (i - 1, before), REROLE + extra, 1, "R"

    return [{"before": before, "after": after, "cost": cost, "audit": audit} for after in range(4) for before, (cost, _, audit) in
            lightest(0, {(len(codes), after): (0, 0, "")}, rules, str.__add__).items()]


@lru_cache(maxsize=50_000)
def _short_ways(codes: str) -> list[dict[str, object]]:
    """The same for short blocks, most of which occur often."""
    return _block_ways(codes)


class Audit:
    """Edits of a block followed by those of later blocks; compared like the joined text, without joining it."""

    __slots__ = ("before", "edits", "rest")

    def __init__(self, way: tuple[int, str], rest: Audit | None):
        (self.before, self.edits), self.rest = way, rest

    def __lt__(self, other: Audit) -> bool:
        x, y, a, b = "", "", self, other
        while True:
            while not x and a:
                x, a = a.edits, a.rest
            while not y and b:
                y, b = b.edits, b.rest
            if x == y and a is b:
                return False
            n = min(len(x), len(y))
            if not n or x[:n] != y[:n]:
                return x < y
            x, y = x[n:], y[n:]


def _whole(blocks: list[dict]) -> tuple[int, list[dict[str, object]]]:
    """Cost of the cheapest repair of a conversation, and its edits and state before for each block."""
    by_state = [[[w for w in b["ways"] if w["after"] == state] for state in range(4)] for b in blocks]

    def rules(item: Item) -> Iterator[tuple[Item, int, int, tuple[int, str]]]:
        k, state = item
        if k:
            for w in by_state[k - 1][state]:
                yield (k - 1, w["before"]), w["cost"], 1, (w["before"], w["audit"])

    end = Audit((START, ""), None)
    cost, _, audit = lightest(0, {(len(blocks), s): (0, 0, end) for s in (START, ASSISTANT)}, rules, Audit)[START]
    parts = []
    for b in blocks:
        parts.append({"block": b["block"], "before": audit.before, "edits": audit.edits})
        audit = audit.rest
    return cost, parts


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without their texts, numbered in the order of conversations, with their first fault."""
    body = F.rtrim("text", F.lit(_SPACE))
    initial = F.substring("role", 1, 1)
    light = turns.select(
        "conv_id", "turn", "role", F.substring("text", 1, 40).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), (body == "").alias("blank"),
        (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("open"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "head"]
    placed = materialise(light.repartitionByRange(*order).sortWithinPartitions(*order, "digest").drop("head")
                         .withColumn("at", F.monotonically_increasing_id()))
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    return placed.join(first, "at", "left").select("at", "conv_id", "turn", "role", "digest", "initial", fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that turn every conversation into ``system? (user assistant)+`` or nothing.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    taken by ``turn``, nulls first, and among equals by role and text.  A turn
    is blank without any character but white space, else a duplicate if the
    conversation had its role and text before, else truncated if it doesn't
    end in a full stop, exclamation or question mark.  Turns are kept (K),
    given another role (R), deleted (D, a must for blank and duplicate ones)
    or inserted (I).

    Blocks of a conversation are searched apart, in parallel, for each state
    before and after them; a second search joins them, so a very long
    conversation is no single task's work.

    Returns two tables.  The first has a row per conversation: ``conv_id``,
    ``gaps`` (numbers missing between its turns), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``.  The second has the repaired turns without
    texts: ``conv_id``, ``block`` and ``place`` (their order), ``edit``,
    ``role``, ``old_role`` and ``digest``, null for inserted turns.

    A null role or text counts as one space.  Turns without ``conv_id`` belong
    to no conversation and are left out; an empty table gives two empty ones.
    """
    spark = turns.sparkSession
    ship_package(spark)
    marked = _ordered(_filled(turns))
    gone = F.col("fault").isin("blank", "duplicate")
    code = (F.when(gone, F.translate("initial", "".join(_GONE), "".join(_GONE.values())))
            .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    marked = materialise(marked.withColumn("code", F.coalesce(code, F.col("initial"))))
    in_order = F.sort_array(F.collect_list(F.struct("at", "code", "role", "digest")))
    blocks = materialise(marked.groupBy("conv_id", F.shiftright("at", _BLOCK_BITS).alias("block")).agg(in_order.alias("turns"))
                         .withColumn("codes", F.array_join("turns.code", "")))

    def search(batch: pa.RecordBatch) -> dict[str, object]:
        codes = batch.column("codes").to_pylist()
        return {"conv_id": batch.column("conv_id"), "block": batch.column("block"), "codes": codes,
                "ways": [_short_ways(c) if len(c) <= 40 else _block_ways(c) for c in codes]}

    ways = map_batches(blocks.select("conv_id", "block", "codes"), search, "conv_id long, block long, codes string, "
                       "ways array<struct<before: int, after: int, cost: long, audit: string>>")
    # a conversation's list is no longer than a few times the audit that it ends in
    listed = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "codes", "ways"))).alias("blocks"))

    def join(batch: pa.RecordBatch) -> dict[str, object]:
        out = {"conv_id": batch.column("conv_id"), "illegal": [], "cost": [], "parts": []}
        for found in batch.column("blocks").to_pylist():
            roles = "".join([_INITIAL[c] for b in found for c in b["codes"]])
            out["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            cost, parts = _whole(found)
            out["cost"].append(cost)
            out["parts"].append(parts)
        return out

    plans = materialise(map_batches(listed, join, "conv_id long, illegal long, cost long, "
                                    "parts array<struct<block: long, before: int, edits: string>>"))
    number = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    report = marked.groupBy("conv_id").agg(gaps.alias("gaps"), *map(number, ("blank", "duplicate", "truncated"))).join(
        plans.select("conv_id", "illegal", "cost", F.array_join("parts.edits", "").alias("audit")), "conv_id")

    def edit(batch: pa.RecordBatch) -> dict[str, object]:
        return {"conv_id": batch.column("conv_id"), "block": batch.column("block"), "out": [
            _edited(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("before", "edits", "turns")))]}

    chosen = plans.select("conv_id", F.inline("parts")).join(blocks.select("conv_id", "block", "turns"), ["conv_id", "block"])
    repaired = map_batches(chosen, edit, "conv_id long, block long, out array<struct<place: int, edit: string, role: string, "
                           "old_role: string, digest: binary>>").select("conv_id", "block", F.inline("out"))
    return report, repaired


def _filled(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def _edited(state: int, edits: str, turns: list[dict]) -> list[dict[str, object]]:
    """The turns of a block after its edits, which begin in ``state``."""
    out, rest = [], iter(turns)
    for place, edit in enumerate(edits):
        old = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = old["role"] if edit == "K" else "assistant" if state == USER else "user"
        state = MOVES[state, role[0]]
        out.append({"place": place, "edit": edit, "role": role, "old_role": old and old["role"], "digest": old and old["digest"]})
    return out


def repaired_turns(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``place``, ``edit``, ``role`` and ``text`` of the turns that ``plan_repairs`` leaves.

    A repaired conversation holds no role and text twice, so these find a
    turn's text; inserted turns have an empty one.
    """
    key = ["conv_id", "old_role", "digest"]
    texts = (_filled(turns).select("conv_id", F.col("role").alias("old_role"), F.unhex(F.sha2("text", 256)).alias("digest"), "text")
             .groupBy(*key).agg(F.any_value("text").alias("text")))
    return repaired.join(texts, key, "left").select(
        "conv_id", "block", "place", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, joined by line feeds.

    A checksum has to see a text in order; turns stream through it, and only
    its state is held.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").cast(pa.binary()).to_pylist()):
                if conv_id != now:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conv_id, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], pa.int64()), "sha256": pa.array([s for _, s in done], pa.string())})
        if now is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [now], "sha256": [state.hexdigest()]})

    lines = turns.select("conv_id", "block", "place", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").select("conv_id", "line")
            .mapInArrow(run, "conv_id long, sha256 string"))
