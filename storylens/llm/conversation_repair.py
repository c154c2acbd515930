"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn can be kept, given another role or
deleted, and empty turns can be inserted. The cheapest edits are a shortest
path over a lattice: its nodes are the places between turns, each with what the
conversation so far ends in, and its arcs are edits.

The path is found by auction. Every node has a price that never exceeds the
cost of the rest of the way. A path grows along an arc whose cost is exactly
the difference of the prices at its ends; where there is none, the last node's
price rises and the path gives that node up. Origins are taken from the end of
the conversation backwards, so a path is complete when it meets a node settled
before. Then the arcs that fit their prices are exactly those of the cheapest
ways, and following the least letter at each node gives the first of them.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3      # costs; the last one for a truncated turn that stays
FAULTS = ("sound", "blank", "duplicate", "truncated")
SPACES = " \t\n\x0b\f\r"

# What a conversation can end in; a turn of the given initial leads from one to the next.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = (USER, USER, ASSISTANT, USER)                       # the role that is missing next
_ROLES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=1 << 16)
def settle(initial: str, fault: str, later: tuple[int, ...] | None) -> tuple[tuple[int, ...], int, tuple]:
    """Prices and best edits of the place before one turn.

    ``later`` has the prices of the place after it, less the least of them, or
    is None at the end of the conversation. Returns the prices in the same
    form, what was taken off them, and per node the edit with where it leads.
    """
    arcs = []
    for node in range(4):
        ways = [("I", INSERT, _NEXT[node], True)]
        if later is None:
            ways += [("", 0, None, False)] if node in (START, ASSISTANT) else []
        else:
            ways.append(("D", DELETE, node, False))
            if fault in ("sound", "truncated"):
                stays = CUT_OFF if fault == "truncated" else 0
                ways.append(("R", REROLE + stays, _NEXT[node], False))
                if (node, initial) in _AFTER:
                    ways.append(("K", KEEP + stays, _AFTER[node, initial], False))
        arcs.append(ways)
    price = [0] * 4

    def length(way: tuple) -> int:
        _, cost, to, here = way
        return cost + (price[to] if here else later[to] if later else 0)

    settled = set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            way = min(arcs[node], key=length)
            if price[node] < length(way):
                price[node] = length(way)
                if len(path) > 1:
                    path.pop()
            elif way[3]:
                path.append(way[2])
            else:
                break
        settled.update(path)
    best = tuple(min((way[0], way[2]) for way in arcs[node] if length(way) == price[node]) for node in range(4))
    least = min(price)
    return tuple(p - least for p in price), least, best


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``(role initial, fault)`` turns:
    K(eep), R(erole), D(elete) and I(nsert). Of equally cheap ones, the first by
    letters."""
    later, cost, best = settle("", "", None)
    places = [best]
    for initial, fault in reversed(turns):
        later, more, best = settle(initial, fault, later)
        cost += more
        places.append(best)
    node, letters = START, []
    while places:
        letter, to = places[-1][node]
        letters.append(letter)
        if letter != "I":
            places.pop()
        node = to
    return cost + later[START], "".join(letters)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one partition, in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "mark")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.xxhash64(text).alias("mark"))


def _report(turns: list[tuple[str, str]], numbers: list[int]) -> dict:
    """Faults and repair of one conversation; ``numbers`` has its different turn numbers' least, greatest and count."""
    cost, audit = cheapest_edits(turns)
    faults = [fault for _, fault in turns]
    return {"gaps": numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0,
            **{fault: faults.count(fault) for fault in FAULTS[1:]},
            "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])),
            "cost": cost, "audit": audit}


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by ``turn``,
    nulls first, then by role. Null roles and texts count as empty, and a null
    ``conv_id`` is a conversation of its own. Returns per conversation:

    * ``gaps``: turn numbers missing between the least and the greatest;
    * ``blank``, ``duplicate`` (role and text as in an earlier turn),
      ``truncated`` (no end of sentence): turns by their first fault;
    * ``illegal``: neighbours whose roles do not follow each other;
    * ``cost`` and ``audit``: the edits, one letter each. Blank and duplicate
      turns are always deleted.

    Texts stay where they are read. A conversation needs a few bytes per turn.
    """
    word = F.rtrim("text", F.lit(SPACES))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy(F.asc_nulls_first("turn")))
    marked = _turns(turns).select("conv_id", "turn", "role", "mark", (word == "").alias("blank"), F.right(word, F.lit(1)).isin(".", "!", "?").alias("ends"))
    rows = marked.select("conv_id", "turn", "role", "mark", F.substring("role", 1, 1).alias("initial"),
                         F.when(F.col("blank"), "blank").when(seen > 1, "duplicate").when(~F.col("ends"), "truncated").otherwise("sound").alias("fault"))
    names = ["gaps", *FAULTS[1:], "illegal", "cost"]

    def run(batches):
        same = {}                                           # equal turns share one object
        turns, numbers, now, schema = [], [], None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *((name, pa.int64()) for name in names), ("audit", pa.string())])
            done = []
            for conv, number, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and conv != now:
                    done.append({"conv_id": now, **_report(turns, numbers)})
                    turns, numbers = [], []
                now = conv
                turns.append(same.setdefault((initial, fault), (initial, fault)))
                if number is not None:
                    numbers = [numbers[0], number, numbers[2] + (number != numbers[1])] if numbers else [number, number, 1]
            yield pa.RecordBatch.from_pylist(done, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, **_report(turns, numbers)}], schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(rows).select("conv_id", "turn", "initial", "fault").mapInArrow(
        run, f"conv_id {kind}, {' long, '.join(names)} long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their repair: ``conv_id, turn, role, text``.

    ``plans`` comes from ``plan_repairs`` of the same turns. Inserted turns have
    no ``turn`` and an empty text. The rows of a conversation lie together in
    one partition, in their new order. Each conversation's edits are sorted
    before its turns, so the turns pass by one at a time.
    """
    plan = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                        F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("mark"), "audit")
    both = _turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(plan)

    def run(batches):
        audit, at, node, conv = "", 0, START, None
        for batch in batches:
            out = []

            def insert():
                nonlocal at, node
                while audit[at:at + 1] == "I":
                    node, at = _NEXT[node], at + 1
                    out.append((conv, None, _ROLES[node], ""))

            for conv_id, number, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit"))):
                if edits is not None:
                    audit, at, node, conv = edits, 0, START, conv_id
                else:
                    edit, at = audit[at], at + 1
                    if edit == "R":
                        node = _NEXT[node]
                        out.append((conv, number, _ROLES[node], text))
                    elif edit == "K":
                        node = _AFTER[node, role[:1]]
                        out.append((conv, number, role, text))
                insert()
            columns = zip(*out) if out else ([], [], [], [])
            fields = [batch.schema.field(c) for c in ("conv_id", "turn", "role", "text")]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields)], [f.name for f in fields])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _ordered(both, F.col("audit").isNull()).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One SHA-256 per conversation over its ``role:text`` lines: ``conv_id, sha256``.

    The rows of a conversation have to lie together in order, as
    ``repaired_turns`` leaves them; they are hashed as they pass by.
    """
    def run(batches):
        now, digest, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())])
            done = []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest and conv != now:
                    done.append({"conv_id": now, "sha256": digest.hexdigest()})
                    digest = None
                line = f"{role}:{text}".encode()
                if digest:
                    digest.update(b"\n" + line)
                else:
                    digest = sha256(line)
                now = conv
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": digest.hexdigest()}], schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
