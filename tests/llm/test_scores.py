"""Models on held-out folds, language-model laws, and odd inputs of every scorer."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import katz, quality_gam, quality_rules, toxicity
from eventide.llm.folds import in_fold


@pytest.fixture(scope="module")
def larger(data_dir):
    return data_dir.replace("sf0.001", "sf0.01")


def accuracy(spark, folder, scored, label, verdict):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").select(F.col(label).alias("y"), F.col(verdict).cast("int").alias("p")).collect()
    return np.mean([r["y"] == r["p"] for r in rows])


def test_quality_of_held_out_texts(spark, larger):
    scored = quality_gam.quality_scores(spark, larger)
    assert scored.count() == spark.read.parquet(f"{larger}/documents.parquet").count()
    assert accuracy(spark, larger, scored.where("held_out"), "quality", "predicted") > 0.95


@pytest.mark.parametrize("folder,least", [("sf0.01", 0.5), ("sf0.1", 0.85)])
def test_toxicity_of_held_out_texts(spark, data_dir, folder, least):
    folder = data_dir.replace("sf0.001", folder)
    scored = toxicity.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r["toxic"]: r["p"] for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert shares[1] >= least and shares[0] < 0.05


def test_rule_counts(spark, documents):
    model = quality_rules.LinearModel(np.zeros(3 << quality_rules.BITS))
    window = "a b c d e f g h"
    rows = [(1, f"x\nx\n \n\n{window} # {window}\nx"), (2, "é*ö"), (3, ""), (4, None)]
    got = {r["doc_id"]: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.assess(documents(*rows), model).collect()}
    assert got == {1: (20, 20, 1, 2, 16), 2: (1, 3, 1, 0, 0), 3: (0, 0, 0, 0, 0), 4: (0, 0, 0, 0, 0)}


def test_scorers_take_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 1), (None, 1, 1), (3, None, 7)], "doc_id long, quality int, toxic int")
    docs = documents((1, "fine words"), (2, "bad *** words"), (2, "bad *** words"), (3, ""), (4, None), (None, "x " * 5000))
    docs = docs.withColumn("toxicity", F.lit("clash"))
    for scored, column in ((toxicity.score(docs, toxicity.train(docs, labels)), "toxicity"),
                           (quality_gam.score(docs, quality_gam.train(docs, labels)), "score"),
                           (quality_rules.assess(docs, quality_rules.train(docs, labels)), "score")):
        values = [r[column] for r in scored.collect()]
        assert len(values) == 6 and all(0 <= v <= 1 for v in values)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_network_slopes_match_differences():
    rng = np.random.default_rng(1)
    model = toxicity.RecurrentNetwork(np.arange(1, 6, dtype=np.uint64), rng)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rows = rng.integers(0, 5, (20, 3))
    starts, lengths, y = np.array([0, 12]), np.array([12, 8]), np.array([1.0, 0.0])

    def loss():
        z = model.forward(model.inputs(rows), starts, lengths)[0]
        return float((np.log1p(np.exp(z)) - y * z).mean())

    slopes = model.slopes(rows, starts, lengths, y, np.full(2, 0.5))
    for name in ("words", "ahead_in", "back_state", "ahead_bias", "attend", "out", "bias"):
        at = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        held = model.p[name][at]
        model.p[name][at] = held + 1e-2
        up = loss()
        model.p[name][at] = held - 1e-2
        down = loss()
        model.p[name][at] = held
        assert math.isclose((up - down) / 2e-2, slopes[name][at], rel_tol=0.05, abs_tol=1e-4)


def test_backoff_probabilities_sum_to_one(documents):
    texts = [(1, "a b a c"), (2, "a b b"), (3, "A  d"), (4, ""), (5, None), (6, "b new")]
    docs = documents(*texts).withColumn("learn", F.col("doc_id") != 6)
    got = {r["doc_id"]: r for r in katz.scores(docs).collect()}
    assert got[6]["train_tokens"] == 4 + 3 + 2 + 5 and (got[6]["n_tokens"], got[6]["n_known"]) == (3, 2)
    assert math.isclose(got[5]["base_score"], math.log10(6 / (14 + 5 + 1)))
    assert all(r["score"] < 0 for r in got.values())
    seen = np.array([3, 1, 0, 0, 0, 1])
    words = katz.WordModel(3 + 2 + 6, 5, seen)
    assert math.isclose(words(np.array([1, 1, 1, 2, 6])).sum() + words.new * (seen[0] + 1), 1)
    facts = np.array([[1, 1, 0, 0, 0, 0, words(np.array([1, 2])).sum()]] * 6)
    alone = np.append(words(np.array([1, 2, 1, 1, 6])), words.new * (seen[0] + 1))
    each = katz.log_probabilities(np.array([1, 2, 0, 0, 0, 0]), facts, alone, katz.discounts(np.array([5, 2, 1, 1, 1, 1])))
    assert math.isclose((10 ** each).sum(), 1)


def test_followers_of_a_common_word_are_spread(documents, monkeypatch):
    docs = documents(*((k, " ".join(f"the w{k * j % 977}" for j in range(1, 60))) for k in range(80))).withColumn(
        "learn", F.col("doc_id") % 5 != 0)
    whole = {r["doc_id"]: r["score"] for r in katz.scores(docs).collect()}
    tables, add = [], katz.sum_spectra
    monkeypatch.setattr(katz, "sum_spectra", lambda answers: tables.append(answers) or add(answers))
    monkeypatch.setattr(katz, "PART_TOKENS", 1000)
    monkeypatch.setattr(katz, "SPREAD_TOKENS", 100, raising=False)
    parted = {r["doc_id"]: r["score"] for r in katz.scores(docs).collect()}
    assert parted == pytest.approx(whole, rel=1e-5)
    sizes = {}
    for r in tables[1].collect():
        sizes[r["part"]] = sizes.get(r["part"], 0) + katz.unpack(r["counts"], np.uint32).size
    assert max(sizes.values()) < 0.4 * sum(sizes.values())


def test_ids_come_back_as_they_are(documents):
    ids = [None, 2 ** 60 + 1, 2 ** 60 + 1, 5, None]
    docs = documents(*((i, "a b a") for i in ids)).withColumn("learn", F.lit(True))
    got = katz.scores(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 0, 5, 2 ** 60 + 1, 2 ** 60 + 1]
    assert [r["doc_id"] for r in got].count(None) == 2 and len({r["score"] for r in got}) == 1


def test_no_texts_to_score(documents):
    assert katz.scores(documents().withColumn("learn", F.lit(True))).count() == 0


def test_folds(spark):
    rows = spark.createDataFrame([(k,) for k in [*range(50), None]], "doc_id long")
    assert rows.where(in_fold("doc_id", 5, 0)).count() + rows.where(~in_fold("doc_id", 5, 0)).count() == 51
