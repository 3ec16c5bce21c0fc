"""Conversation repair against all edits tried one by one. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from eventide.llm import conversation_repair as repair


def cheapest(symbols):
    """The least cost and, of its edits, the first in the alphabet, by plain recursion."""
    @cache
    def best(k, state, inserted):
        found = [(0, "")] if k == len(symbols) and state in (0, 3) else []
        if inserted < 3:
            cost, audit = best(k, 3 if state == 2 else 2, inserted + 1)
            found.append((cost + 5, "I" + audit))
        if k < len(symbols):
            s = symbols[k]
            cost, audit = best(k + 1, state, 0)
            found.append((cost + 2, "D" + audit))
            if s != "X":
                extra, turn = 5 * s.isupper(), 3 if state == 2 else 2
                cost, audit = best(k + 1, turn, 0)
                found.append((cost + 1 + extra, "R" + audit))
                keep = {"s": 1 if state == 0 else None, "u": 2 if turn == 2 else None, "a": 3 if turn == 3 else None}.get(s.lower())
                if keep:
                    cost, audit = best(k + 1, keep, 0)
                    found.append((cost + extra, "K" + audit))
        return min(found) if found else (10**9, "")
    return best(0, 0, 0)


def test_edits_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(3000):
        symbols = "".join(rng.choice(repair.SYMBOLS) * rng.choice([1, 1, 2, 5]) for _ in range(rng.randrange(7)))
        assert repair.edits(symbols) == cheapest(symbols), symbols


def test_long_runs():
    for symbols in ("u" * 20_001, "ua" * 3000 + "a" * 9000, "X" * 10_000, "U" * 5000 + "s" * 5000):
        cost, audit = repair.edits(symbols)
        assert cost == sum(p * audit.count(e) for e, p in zip("DRI", (2, 1, 5))) + 5 * sum(
            s.isupper() and e != "D" for s, e in zip(symbols, audit.replace("I", "")))
        assert len(audit.replace("I", "")) == len(symbols)


def plain_report(rows):
    """The whole result for the rows of one conversation, row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0], r[1], r[2]))
    seen, symbols, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.rstrip(repair.SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "X" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(symbols)
    out, left, plan = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            speaker = "user" if plan[-1:] != "u" else "assistant"
            out.append((role if edit == "K" else speaker, text))
            plan += out[-1][0][0]
    assert re.fullmatch("(s?(ua)+)?", plan)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *faults.values(), illegal, cost, audit, digest), out


def made_up(rng):
    texts = ["Fine.", "Why?", "and then", "", " ", "Yes!\n", "é 日本.", None, "a" * 50 + ".", "b" * 50 + "."]
    return [(rng.choice([None, *range(6)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""]), rng.choice(texts))
            for _ in range(rng.randrange(1, 9))]


@pytest.fixture()
def conversations():
    rng = random.Random(6)
    return {key: made_up(rng) for key in [None, *range(250)]}


def test_reports_equal_plain_ones(spark, conversations, monkeypatch):
    rows = [(key, *row) for key, rows in conversations.items() for row in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(3,), (999,), (999,)], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = {r["conv_id"]: tuple(r)[1:] for r in repair.repairs(turns.withColumn("audit", F.lit(1)), listed).collect()}
        mended = repair.repaired(turns).orderBy("conv_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    want = {key: plain_report(rows) for key, rows in conversations.items()}
    assert got == {999: empty, **{key: report for key, (report, _) in want.items()}}
    for key, (_, out) in want.items():
        assert [(r["role"], r["text"]) for r in mended if r["conv_id"] == key] == out


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repairs(turns).count() == 0 and repair.repaired(turns).count() == 0
