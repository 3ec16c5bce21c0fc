"""Quality score from an additive model with pairwise interactions.

Each measure of a text's form is cut into bins, and boosting in turns over the measures fits
one small tree at a time to what the others leave unexplained. The trees of a measure add up
to one lookup table; pairs of measures that still explain something get a table each. A score
is then the sum of a few table entries, taken for whole Arrow batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.folds import in_fold, labelled_texts
from eventide.llm.quality_features import MEASURES, measures
from eventide.llm.textbytes import Hasher, pieces

SAMPLE = 12_000


def small_tree(gain: np.ndarray, weight: np.ndarray, leaves: int = 3, smooth: float = 5.0) -> np.ndarray:
    """Step heights per bin of a tree over ordered bins, grown by its best splits.

    ``gain`` and ``weight`` are the summed gradients and curvatures of the bins.
    """
    cuts = [0, gain.size]
    g, w = np.concatenate([[0], np.cumsum(gain)]), np.concatenate([[0], np.cumsum(weight)])

    def worth(lo, hi):
        return (g[hi] - g[lo]) ** 2 / (w[hi] - w[lo] + smooth)

    for _ in range(leaves - 1):
        best, at = 1e-9, None
        for lo, hi in zip(cuts, cuts[1:]):
            mid = np.arange(lo + 1, hi)
            if mid.size:
                better = worth(lo, mid) + worth(mid, hi) - worth(lo, hi)
                if better.max() > best:
                    best, at = better.max(), int(mid[better.argmax()])
        if at is None:
            break
        cuts = sorted([*cuts, at])
    out = np.empty(gain.size)
    for lo, hi in zip(cuts, cuts[1:]):
        out[lo:hi] = (g[hi] - g[lo]) / (w[hi] - w[lo] + smooth)
    return out


def small_grid_tree(gain: np.ndarray, weight: np.ndarray, smooth: float = 5.0) -> tuple[np.ndarray, float]:
    """The best single cut on both axes of a grid: heights per cell, and what they explain."""
    g, w = gain.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(t):
        a, right, below, all_ = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1], t[-1, -1]
        return np.stack([a, right - a, below - a, all_ - right - below + a])

    gs, ws = quarters(g), quarters(w)
    worth = (gs ** 2 / (ws + smooth)).sum(0)
    i, j = np.unravel_index(worth.argmax(), worth.shape)
    height = gs[:, i, j] / (ws[:, i, j] + smooth)
    out = np.empty_like(gain)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = height
    return out, float(worth[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + smooth))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; with no tables it gives every text its base rate."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total, at = np.full(len(x), self.base), self.bins(x)
        for table, b in zip(self.tables, at):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 300, pair_rounds: int = 100, most_bins: int = 32,
        most_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Boost in turns over single measures, then over the pairs that explain most of the rest."""
    mean = (y.sum() + 0.5) / (y.size + 1)
    model = AdditiveModel(base=float(np.log(mean / (1 - mean))))
    if not 0 < y.sum() < y.size:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, most_bins + 1)[1:-1])) for c in x.T]
    sizes = [e.size + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    at, total = model.bins(x), np.full(y.size, model.base)

    def sums(cell, n):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, n), np.bincount(cell, p * (1 - p), n)

    for _ in range(rounds):
        for k, n in enumerate(sizes):
            step = rate * small_tree(*sums(at[k], n))
            model.tables[k] += step
            total += step[at[k]]
    cells = {(i, j): at[i] * sizes[j] + at[j] for i, j in combinations(range(len(sizes)), 2)
             if sizes[i] > 1 and sizes[j] > 1}

    def grid(pair):
        i, j = pair
        return (s.reshape(sizes[i], sizes[j]) for s in sums(cells[pair], sizes[i] * sizes[j]))

    found = sorted(cells, key=lambda pair: (-small_grid_tree(*grid(pair))[1], pair))[:most_pairs]
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in found}
    for _ in range(pair_rounds):
        for pair in found:
            step = rate * small_grid_tree(*grid(pair))[0]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def measured(texts: DataFrame) -> DataFrame:
    """``label`` and one column per measure for a table of labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows = [measures(p, hasher) for p in pieces(batch["text"])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.string()), batch["label"].cast(pa.int32()),
                     *map(pa.array, np.concatenate(rows).T)], ["doc_id", "label", *MEASURES])

    return texts.select("doc_id", "text", "label").mapInArrow(
        run, "doc_id string, label int, " + ", ".join(f"{m} double" for m in MEASURES))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> AdditiveModel:
    """Fit on at most ``sample`` labelled documents; only their measures reach the driver."""
    rows = measured(labelled_texts(documents, labels, label, sample)).toPandas().sort_values("doc_id")
    return fit(rows[list(MEASURES)].to_numpy(float), rows["label"].to_numpy(float))


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for every document; a null or empty text is scored as one without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [model.score(measures(p, hasher)) for p in pieces(batch["text"])]
            if found:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(found))],
                                                 ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    One fold of five is held out of training, so its scores show how well the model does on
    texts it has not seen. ``predicted`` is 1 from a score of 0.3.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = train(documents, labels.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
