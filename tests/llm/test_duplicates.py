"""Repeated passages and near duplicates against brute force on made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import ngram_join, repeated_passages
from eventide.llm.components import components
from eventide.llm.suffix_sort import Strings

WORDS = [f"w{k}" for k in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_suffixes_come_in_order():
    rng = np.random.default_rng(3)
    for _ in range(60):
        depth = int(rng.choice([4, 9, 20]))
        texts = [bytes(rng.integers(97, 97 + rng.integers(1, 4), rng.integers(depth, 60)).astype(np.uint8)) for _ in range(4)]
        strings = Strings(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), depth)
        wanted = np.zeros(strings.chars.size, dtype=bool)
        for start, text in zip(strings.starts, texts):
            wanted[start:start + len(text) - depth + 1] = True
        order = strings.suffixes(wanted)
        joined = b"".join(t + b"\0" for t in texts)
        found = [joined[k:k + depth] for k in order]
        assert sorted(order) == list(np.flatnonzero(wanted)) and found == sorted(found)


@pytest.mark.parametrize("part_bytes", [repeated_passages.PART_BYTES, 300])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, part_bytes):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part_bytes)
    shared, junk = prose(1, 60), "ha " * 200
    rows = [(1, prose(2, 150) + shared + prose(3, 100)), (2, shared + prose(4, 90)), (3, prose(5, 200)), (4, prose(5, 200)),
            (5, junk), (6, ""), (7, None), (8, "é" * 300), (9, prose(6, 40) + shared), (9, prose(6, 40) + shared), (None, "x" * 90)]
    length = 100
    seen = {}
    for _, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            seen[data[k:k + length]] = seen.get(data[k:k + length], 0) + 1
    want = []
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone.update(range(k, k + length))
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        want.append((str(doc_id), len(data), sum(k not in gone or k - 1 not in gone for k in gone), kept))
    spans = repeated_passages.repeats(documents(*rows).withColumn("row", F.xxhash64("doc_id", "text")), length, anchor=40)
    assert spans.count() > 0
    got = []
    joined = documents(*rows).withColumn("row", F.xxhash64("doc_id", "text")).join(spans, "row", "left").collect()
    for r in joined:
        data, cuts = (r["text"] or "").encode(), repeated_passages.merged([s.asDict() for s in r["spans"] or []])
        borders = [0, *(x for cut in cuts for x in cut), len(data)]
        got.append((str(r["doc_id"]), len(data), len(cuts), b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))))
    assert sorted(got) == sorted(want)


def test_common_passage_between_different_texts_is_parted(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)
    sizes, cut = [], repeated_passages.cut_texts

    def watched(texts, wanted, length):
        sizes.append(wanted.groupBy("key").count().agg(F.max("count")).first()[0])
        return cut(texts, wanted, length)

    monkeypatch.setattr(repeated_passages, "cut_texts", watched)
    shared = prose(1, 60)
    docs = documents(*((k, prose(2 * k + 10, 30) + shared + prose(2 * k + 11, 30)) for k in range(120)))
    spans = repeated_passages.repeats(docs.withColumn("row", F.col("doc_id")), 100, anchor=40).collect()
    assert len(spans) == 120 and sizes[0] < 50


def test_repetitive_stretch_between_different_texts_stays_few_rows(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)
    sizes, store = [], repeated_passages.stored

    def watched(rows):
        table = store(rows)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(repeated_passages, "stored", watched)
    texts = {k: prose(2 * k + 10, 30) + "-=+ " * 500 + prose(2 * k + 11, 30) for k in range(60)}
    seen = Counter(text[k:k + 100] for text in texts.values() for k in range(len(text) - 99))
    want = {row: repeated_passages.merged([{"start": k, "end": k + 100} for k in range(len(text) - 99) if seen[text[k:k + 100]] > 1])
            for row, text in texts.items()}
    spans = repeated_passages.repeats(documents(*texts.items()).withColumn("row", F.col("doc_id")), 100, anchor=40).collect()
    assert {r["row"]: repeated_passages.merged([s.asDict() for s in r["spans"]]) for r in spans} == want
    assert max(sizes) < 60 * 2000 / 10


def test_equal_rows_do_not_multiply_spans(documents):
    rows = documents(*[(1, prose(1, 300))] * 40).withColumn("row", F.xxhash64("doc_id", "text"))
    found = repeated_passages.repeats(rows, 100, anchor=40).collect()
    assert len(found) == 1 and len(found[0]["spans"]) < 100


def test_no_documents(documents):
    assert repeated_passages.without_repeats(documents()).count() == 0
    assert ngram_join.near_duplicates(documents()).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


@pytest.mark.parametrize("limits", [{}, {"SHARE_BYTES": 2000, "SENT": 500, "BLOCK": 5, "COLUMNS": 7}])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rng, rows = random.Random(5), []
    for group in range(6):
        base = prose(group, 120).split()
        for _ in range(7 + 20 * (group == 0)):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
            rows.append((1000 - len(rows), " ".join(text)))
    rows += [(1, "one two"), (2, "ONE two"), (3, ""), (4, None), (5, None), (6, "one")]
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(*rows)).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}


def test_one_of_each_keeps_columns_and_rows_without_id(documents):
    text = prose(9, 80)
    kept = ngram_join.one_of_each(documents((3, text, "a"), (2, text, "b"), (None, text, "c")).withColumn("size", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "source", "size"]
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["2", "None"]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links.union(spark.createDataFrame([(100, 90)], "a long, b long"))).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(1, 41), 1), 90: 90, 100: 90}


def test_digest_of_what_is_kept(spark, data_dir):
    rows = repeated_passages.repeated_passages(spark, data_dir).where("n_spans = 0").join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").collect()
    assert rows and all(r["kept_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in rows)
