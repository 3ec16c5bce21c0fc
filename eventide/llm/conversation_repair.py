"""Finds structural faults in conversations and the cheapest edits that mend them.

A sound conversation may open with the system, then user and assistant take turns, user first. Each
row is kept, given another role or deleted, and empty rows may be inserted. Blank and repeated rows
must go; one that breaks off costs extra if it stays.

The cheapest edits come from a dynamic program over four states: who spoke last. Equal neighbouring
rows, by role and fault, form a run. A row turns the costs of all states by a matrix of minima of
sums, so a run of any length is passed by a few cached powers of its matrix. Then the choices are
unrolled from the front; of equally cheap edits those come out that are first in the alphabet.

The edits of a conversation are one value of the result, so a task decides one conversation at a
time, from some 30 bytes a row. Texts take no part in that: they only stream by when edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
ROLES = "sua"
#: Rows by role, in capitals if they break off; X must be deleted.
SYMBOLS = "suaoSUAOX"
DELETE, REROLE, INSERT, BROKEN = 2, 1, 5, 5
#: States: nothing yet, or who spoke last. The next speaker is a user but after a user.
START, USER, ASSISTANT = 0, 2, 3
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 50
#: Rows of a run whose costs are held at a time while choices are unrolled.
STRETCH = 4096

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edit, next state and cost of all that may be done with a row."""
    found = [("D", state, DELETE)]
    if symbol != "X":
        extra, role = BROKEN * symbol.isupper(), ROLES.find(symbol.lower()) + 1
        if role and (state == START if role == 1 else role == NEXT[state]):
            found.append(("K", role, extra))
        found.append(("R", NEXT[state], REROLE + extra))
    return found


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The min-plus product."""
    return np.minimum((left[:, :, None] + right[None]).min(axis=1), NEVER)


@cache
def inserts() -> np.ndarray:
    """The cheapest way from state to state by inserted rows alone."""
    once = np.full((4, 4), NEVER)
    np.fill_diagonal(once, 0)
    once[range(4), NEXT] = INSERT
    return joined(once, once)


@cache
def power(symbol: str, k: int) -> np.ndarray:
    """Costs from state to state over ``2 ** k`` rows of one symbol, with rows inserted before each."""
    if k:
        return joined(power(symbol, k - 1), power(symbol, k - 1))
    row = np.full((4, 4), NEVER)
    for state in range(4):
        for _, after, cost in choices(symbol, state):
            row[state, after] = min(row[state, after], cost)
    return joined(inserts(), row)


def before(symbol: str, rows: int, costs: np.ndarray) -> np.ndarray:
    """The cost of all that is left, by state, in front of a run whose end has ``costs``."""
    for k in range(rows.bit_length()):
        if rows >> k & 1:
            costs = (power(symbol, k) + costs).min(axis=1)
    return costs


@lru_cache(1 << 12)
def edits(symbols: str) -> tuple[int, str]:
    """The least cost and its edits: K(eep), R(erole), D(elete), I(nsert)."""
    runs = [(symbol, sum(1 for _ in rows)) for symbol, rows in groupby(symbols)]
    left = [np.array([0, *[NEVER] * 2, 0])]
    left[0] = (inserts() + left[0]).min(axis=1)
    for symbol, rows in reversed(runs):
        left.append(before(symbol, rows, left[-1]))
    cost, state, audit = int(left[-1][START]), START, []

    def insert(costs: list[int], state: int) -> bool:
        return costs[state] == INSERT + costs[NEXT[state]]

    for (symbol, rows), last in zip(runs, left[-2::-1]):
        options = [choices(symbol, s) for s in range(4)]
        for done in range(0, rows, STRETCH):
            n = min(STRETCH, rows - done)
            costs = [before(symbol, rows - done - n, last)]
            for _ in range(n):
                costs.append(before(symbol, 1, costs[-1]))
            costs = [c.tolist() for c in reversed(costs)]
            for here, after in zip(costs, costs[1:]):
                while True:
                    best = [(edit, to) for edit, to, price in options[state] if price + after[to] == here[state]]
                    if best and best[0][0] == "D" or not insert(here, state):
                        break
                    audit.append("I")
                    state = NEXT[state]
                audit.append(best[0][0])
                state = best[0][1]
    end = left[0].tolist()
    while end[state]:
        audit.append("I")
        state = NEXT[state]
    return cost, "".join(audit)


def order() -> list[Column]:
    """Rows by turn, nulls first; those of one turn by role and how the text opens."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 32).alias("opening"), F.xxhash64("text").alias("digest")]


ORDER = ["turn", "role", "opening", "digest"]


def spoken(turns: DataFrame) -> DataFrame:
    """The columns needed here, with nulls in role and text as empty strings."""
    return turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def changes(keys: pa.Array) -> np.ndarray:
    """Where a sorted column takes a new value, the first row aside."""
    left, right = keys[:-1], keys[1:]
    same = pc.or_(pc.fill_null(pc.equal(left, right), False), pc.and_(left.is_null(), right.is_null()))
    return np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no table ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tail = [held[-1][key][-1:]] if held else []
        at = changes(pa.concat_arrays([*tail, batch[key]])) - len(tail)
        if at.size:
            yield pa.Table.from_batches([*held, batch[:int(at[-1])]])
            held = []
        held.append(batch[int(at[-1]) if at.size else 0:])
    if held:
        yield pa.Table.from_batches(held)


def reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the least cost of mending it, and the edits (``audit``).

    ``gaps`` counts the turns missing between the first and the last. A row is ``blank``, else a
    ``duplicate`` of an earlier one in role and text, else ``truncated`` if it does not end in a
    closing mark. ``illegal`` counts neighbours whose roles may not follow each other. Conversations
    listed only in ``conversations`` have no rows: all zeros and no edits. Null ids form one conversation.
    """
    rows = spoken(turns)
    text = F.rtrim("text", F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    kind = F.when(text == "", 8).otherwise(role + F.when(F.right(text, F.lit(1)).isin(*".!?"), 0).otherwise(4))
    small = rows.select("conv_id", *order(), role.cast("long").alias("speaker"), kind.cast("long").alias("kind"),
                        F.xxhash64("role", "text").alias("same"))
    if conversations is not None:
        small = small.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    names = [f.split()[0] for f in REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            keys = table["conv_id"].combine_chunks()
            starts = np.concatenate([[0], changes(keys)])
            group = np.repeat(np.arange(starts.size), np.diff(np.append(starts, len(keys))))
            real = table["kind"].is_valid().to_numpy()
            group, rows = group[real], table.filter(pa.array(real))
            speaker, kind, same = (rows[c].to_numpy() for c in ("speaker", "kind", "same"))
            count = lambda marked: np.bincount(group[marked], minlength=starts.size)

            by_text = np.lexsort((np.arange(same.size), same, group))
            again = np.zeros(same.size, dtype=bool)
            again[by_text[1:]] = (np.diff(same[by_text]) == 0) & (np.diff(group[by_text]) == 0)
            blank = kind == 8
            again &= ~blank
            broken = (kind > 3) & ~blank & ~again
            pair = np.diff(group, prepend=-1) == 0
            follows = speaker * 4 + np.roll(speaker, 1)
            legal = np.isin(follows, [1 * 4 + 0, 2 * 4 + 1, 1 * 4 + 2])

            timed = rows["turn"].is_valid().to_numpy()
            turn, of = rows["turn"].drop_null().to_numpy(), group[timed]
            opens = np.diff(of, prepend=-1) != 0
            fresh = opens | (np.diff(turn, prepend=0) != 0)
            gaps = np.zeros(starts.size, np.int64)
            first = np.flatnonzero(opens)
            ends = np.append(first, turn.size)[1:] - 1
            gaps[of[first]] = turn[ends] - turn[first] + 1
            gaps -= np.bincount(of[fresh], minlength=starts.size)

            codes = np.frombuffer(SYMBOLS.encode(), np.uint8)[np.where(again, 8, kind)].tobytes().decode()
            cuts = np.searchsorted(group, np.arange(starts.size + 1)).tolist()
            cost, audit = zip(*(edits(codes[a:b]) for a, b in zip(cuts, cuts[1:])))
            columns = [gaps, count(blank), count(again), count(broken), count(pair & ~legal), cost, audit]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), *map(pa.array, columns)], ["conv_id", *names])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (small.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
            .mapInArrow(run, f"conv_id {kind}, {REPORT}"))


def with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Conversations in order, each led by its row of ``found`` and followed by its rows in order."""
    rows = spoken(turns).select("conv_id", *order(), "text", F.lit(True).alias("spoken"))
    led = rows.unionByName(found.withColumn("spoken", F.lit(False)), allowMissingColumns=True)
    return led.repartition("conv_id").sortWithinPartitions("conv_id", "spoken", *ORDER).drop("opening", "digest")


def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str, str]]:
    """The rows of :func:`with_edits` after their edits: edit, role and text, led by the report of each conversation."""
    audit, at, state = "", 0, START

    def inserted() -> Iterator[tuple[None, str, str, str]]:
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield None, "I", SPEAKER[state], ""

    for batch in batches:
        for row in batch.to_pylist():
            if not row["spoken"]:
                yield from inserted()
                audit, at, state = row["audit"], 0, START
                yield row, "", "", ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            role = row["role"]
            state = 1 if edit == "K" and role.startswith("s") else NEXT[state]
            yield None, edit, SPEAKER[state] if edit == "R" else role, row["text"]
    yield from inserted()


def repaired(turns: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id, position, role, text, edit``, counted from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, key, position, held = ["conv_id", "position", "role", "text", "edit"], [], None, 0, 0
        for lead, edit, role, text in applied(batches):
            if lead is not None:
                key, position = lead["conv_id"], 0
                continue
            rows.append((key, position, role, text, edit))
            position, held = position + 1, held + len(text) + 100
            if held > 1 << 23:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema)

    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", pa.string() if kind.simpleString() == "string" else pa.int64()), ("position", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return with_edits(turns, reports(turns)).mapInArrow(
        run, f"conv_id {kind.simpleString()}, position long, role string, text string, edit string")


def repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The :func:`reports` with a digest of each mended conversation (``role:text``, one row a line)."""
    found = reports(turns, conversations)
    names = found.columns
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads: list[dict] = []
        digest, gap = hashlib.sha256(), b""

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: [lead[c] for lead in leads] for c in [*names, "repaired_sha256"]})

        for lead, _, role, text in applied(batches):
            if lead is None:
                digest.update(gap + f"{role}:{text}".encode())
                gap = b"\n"
                continue
            if leads:
                leads[-1]["repaired_sha256"] = digest.hexdigest()
            if len(leads) == 10_000:
                yield packed()
                leads = []
            leads.append(lead)
            digest, gap = hashlib.sha256(), b""
        if leads:
            leads[-1]["repaired_sha256"] = digest.hexdigest()
            yield packed()

    return with_edits(turns, found).mapInArrow(run, f"conv_id {kind}, {REPORT}, repaired_sha256 string")
