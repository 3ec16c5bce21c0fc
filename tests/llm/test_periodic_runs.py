"""Periodic runs against brute force."""

import hashlib
import random

import pytest

from eventide.llm import periodic_runs


def brute_force(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            shorter = any(all(stretch[k] == stretch[k - p] for k in range(p, len(stretch))) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not shorter:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def made_up(rng):
    words = rng.choices("abcd"[:rng.randrange(1, 5)], k=rng.randrange(12))
    for _ in range(rng.randrange(4)):
        words += rng.choices("abcdef", k=rng.randrange(1, 6)) * rng.randrange(1, 9) + rng.choices("abx", k=rng.randrange(4))
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up(rng)
        assert periodic_runs.runs([ord(w) for w in words]) == brute_force(words)


def test_texts_equal_brute_force(documents):
    rng = random.Random(2)
    texts = [rng.choice([" ", "\n", " \t "]).join(made_up(rng)) for _ in range(400)]
    texts += ["", None, " ", "ha " * 3000, "é x " * 7, "one two three", "a " * 5, "a " * 6]
    rows = list(enumerate(texts)) + [(None, "b " * 9), (3, texts[3])]
    got = periodic_runs.periodic_runs(documents(*rows)).collect()
    assert len(got) == len(rows)
    want = []
    for key, text in rows:
        words = (text or "").encode().split()
        found = brute_force(words) if len(words) < 1000 else [(0, 3000, 1)]
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        want.append((str(key), found, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got) == sorted(want)


def test_summary(documents):
    text = "x " * 6 + "a b a b a b a b " + "y " * 8
    row, none = periodic_runs.summary(periodic_runs.periodic_runs(documents((1, text), (2, None)))).orderBy("doc_id").collect()
    runs = "0,6,1\n6,8,2\n14,8,1\n"
    assert tuple(row) == (1, 3, 6, 8, 2, 4000, hashlib.sha256(runs.encode()).hexdigest(), hashlib.sha256(b"x a b y").hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


@pytest.mark.parametrize("repeat", [1, 40])
def test_no_documents_and_long_texts(documents, repeat):
    assert periodic_runs.periodic_runs(documents()).count() == 0
    phrase = [f"w{k}" for k in range(97)]
    row = periodic_runs.periodic_runs(documents((1, " ".join(phrase * repeat)))).first()
    assert [tuple(r) for r in row["runs"]] == ([(0, 97 * repeat, 97)] if repeat > 3 else [])
