"""Keep-or-drop rules for documents: counts with fixed limits, then a linear text classifier.

The classifier is a logistic regression over hashed word and character n-grams, fitted to
labelled documents and calibrated on a part of them that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.folds import labelled_texts
from eventide.llm.quality_features import SYMBOLS, repeated_lines, repeated_window_words
from eventide.llm.textbytes import Hasher, Piece, gram_starts, grams, pieces

SAMPLE = 3_000
BITS = 16
KEEP_FROM = 0.3


def hashed_grams(piece: Piece, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(document, bin) of every character trigram (by bytes), word and word pair.

    Each of the three kinds has ``2 ** BITS`` bins of its own.
    """
    data = piece.data.astype(np.uint32)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if data.size > 2 else data[:0]
    chars = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
    doc = np.repeat(np.arange(piece.rows), np.diff(piece.edges))
    whole = doc[:chars.size] == doc[2:]
    pairs = np.flatnonzero(gram_starts(piece.bounds, 2))
    of_word, top = piece.of_words(), np.uint64(64 - BITS)
    return [(doc[:chars.size][whole], chars[whole]),
            (of_word, (words >> top).astype(np.int64) + (1 << BITS)),
            (of_word[pairs], (grams(words, 2)[pairs] >> top).astype(np.int64) + (2 << BITS))]


@dataclass
class LinearModel:
    """Weights per bin; the score is a calibrated sigmoid of the mean weight of each kind."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, piece: Piece, words: np.ndarray) -> np.ndarray:
        total = np.zeros(piece.rows)
        for doc, cell in hashed_grams(piece, words):
            n = np.bincount(doc, minlength=piece.rows)
            total += np.bincount(doc, self.weights[cell], piece.rows) / np.maximum(n, 1)
        return total

    def score(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -30, 30)))


def gram_shares(texts: DataFrame) -> DataFrame:
    """Each labelled text as its bins and their shares, two arrays packed as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            cells, shares = [], []
            for piece in pieces(batch["text"], limit=1 << 16):
                words = hasher.spans(hasher.running(piece.data), piece.starts, piece.ends)
                kinds = [np.unique(doc << 20 | cell, return_counts=True) for doc, cell in hashed_grams(piece, words)]
                for row in range(piece.rows):
                    cell, share = [], []
                    for keys, counts in kinds:
                        lo, hi = np.searchsorted(keys, [row << 20, (row + 1) << 20])
                        cell.append((keys[lo:hi] & 0xFFFFF).astype(np.int32))
                        share.append((counts[lo:hi] / max(1, counts[lo:hi].sum())).astype(np.float32))
                    cells.append(np.concatenate(cell).tobytes())
                    shares.append(np.concatenate(share).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.string()), batch["label"].cast(pa.int32()), pa.array(cells, pa.binary()),
                 pa.array(shares, pa.binary())], ["doc_id", "label", "cells", "shares"])

    return texts.select("doc_id", "text", "label").mapInArrow(
        run, "doc_id string, label int, cells binary, shares binary")


def fit(rows: pd.DataFrame, rounds: int = 120, rate: float = 2.0, decay: float = 1e-6) -> LinearModel:
    """Gradient descent with a step size per weight, then a calibration on every fifth row."""
    rows = rows.sort_values("doc_id").reset_index(drop=True)
    y = rows["label"].to_numpy(float)
    cells = [np.frombuffer(c, np.int32) for c in rows["cells"]]
    doc = np.repeat(np.arange(len(rows)), [c.size for c in cells])
    cell = np.concatenate([*cells, np.empty(0, np.int32)])
    share = np.concatenate([*(np.frombuffer(s, np.float32) for s in rows["shares"]), np.empty(0, np.float32)])
    model = LinearModel(np.zeros(3 << BITS))
    held = np.arange(len(rows)) % 5 == 4
    rate_of_1 = (y.sum() + 0.5) / (y.size + 1)
    model.offset = float(np.log(rate_of_1 / (1 - rate_of_1)))
    if not 0 < y[~held].sum() < y[~held].size:
        return model
    learn = ~held[doc]
    ldoc, lcell, lshare = doc[learn], cell[learn], share[learn]
    balance = np.where(y == 1, 0.5 / max(1, y[~held].sum()), 0.5 / max(1, (1 - y)[~held].sum())) * (~held)
    squares, bias, bias_squares = np.full(model.weights.size, 1e-12), 0.0, 1e-12
    for _ in range(rounds):
        z = np.bincount(ldoc, model.weights[lcell] * lshare, len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        slope = np.bincount(lcell, error[ldoc] * lshare, model.weights.size) + decay * model.weights
        squares += slope ** 2
        model.weights -= rate * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= 0.2 * error.sum() / np.sqrt(bias_squares)
    raw = np.bincount(doc, model.weights[cell] * share, len(rows))
    model.slope, model.offset = calibration(raw[held], y[held], bias)
    return model


def calibration(raw: np.ndarray, y: np.ndarray, offset: float, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw sums into probabilities (Newton steps, smoothed targets)."""
    ones, zeros = y.sum(), y.size - y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    at = np.array([1.0, offset])
    x = np.stack([raw, np.ones_like(raw)], axis=1)
    for _ in range(steps if ones and zeros else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (at - [1.0, offset])), -1, 1)
    return float(at[0]), float(at[1])


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> LinearModel:
    """Fit on at most ``sample`` labelled documents; their n-gram shares reach the driver."""
    return fit(gram_shares(labelled_texts(documents, labels, label, sample)).toPandas())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(documents: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id``, the counts that the rules use and the classifier's ``score``, for every document.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words`` are
    words inside 8-word windows that the text holds twice or more. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = []
            for piece in pieces(batch["text"]):
                running = hasher.running(piece.data)
                words = hasher.spans(running, piece.starts, piece.ends)
                found.append([piece.n_words, piece.count(piece.solid & ((piece.data & 0xC0) != 0x80)),
                              piece.count(SYMBOLS[piece.data]), repeated_lines(piece, hasher, running)[1],
                              repeated_window_words(piece, words, 8), model.score(model.raw(piece, words))])
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(c.astype(np.int64)) for c in columns[:-1]), pa.array(columns[-1])],
                    ["doc_id", *COUNTS, "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, with the counts behind the verdict.

    A text under 20 words, or with more than 30 % of its words in repeated windows, fails
    outright; of the others, those stay whose score reaches :data:`KEEP_FROM`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return assess(documents, train(documents, labels)).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= KEEP_FROM)).alias("kept"), "score")
