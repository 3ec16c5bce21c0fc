"""Toxicity of texts from a small two-way recurrent network over words and their letters.

A text is read in overlapping windows. In each window a gated recurrent layer runs over the
words in both directions, attention pools its states, and a logistic output gives the
window's toxicity; the most toxic window decides about the text. A word enters as the sum of
three learned vectors: one for the word itself, if it is in the vocabulary, and one each for
its first and its last letters, which also tell about words never seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventide.llm.folds import in_fold, labelled_texts
from eventide.llm.tables import unused
from eventide.llm.textbytes import Hasher, Piece, pieces

SAMPLE = 3_000
WINDOW, STRIDE = 32, 16
WIDTH, HIDDEN = 8, 8
EDGE_BINS = 1 << 13
VOCABULARY = 30_000
REJECT_FROM = 0.3
#: The learned vectors, and how far each step draws them back to where they began. Without that, a few
#: hundred texts are learned by heart: of 14 toxic texts held out, 1 is found instead of 9.
TABLES, HOLD = ("words", "first", "last"), 0.01

#: Every ASCII character but letters parts words here, so that punctuation sticks to none.
NO_LETTERS = np.zeros(256, dtype=bool)
NO_LETTERS[:128] = ~np.char.isalpha(np.array([chr(c) for c in range(128)]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_keys(piece: Piece, hasher: Hasher) -> np.ndarray:
    """Three columns per word: its hash, and bins for its first and last four bytes."""
    running = hasher.running(piece.data)
    whole = hasher.spans(running, piece.starts, piece.ends)
    shift = np.uint64(64 - EDGE_BINS.bit_length() + 1)
    first = hasher.spans(running, piece.starts, np.minimum(piece.starts + 4, piece.ends)) >> shift
    last = hasher.spans(running, np.maximum(piece.ends - 4, piece.starts), piece.ends) >> shift
    return np.stack([whole, first, last], axis=1)


def window_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and document of every window; a text without words has one of length 0."""
    n = np.diff(bounds)
    count = np.maximum(1, -(-(n - (WINDOW - STRIDE)) // STRIDE))
    doc = np.repeat(np.arange(n.size), count)
    nth = np.arange(doc.size) - np.repeat(np.cumsum(count) - count, count)
    return bounds[:-1][doc] + nth * STRIDE, np.minimum(WINDOW, n[doc] - nth * STRIDE), doc


class RecurrentNetwork:
    """The parameters, by name in ``p``, with forward and backward passes over window batches."""

    def __init__(self, vocabulary: np.ndarray, rng: np.random.Generator):
        self.vocabulary = vocabulary
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {**{name: draw(rows, WIDTH) * np.float32(0.1) for name, rows in zip(
                      TABLES, (vocabulary.size + 1, EDGE_BINS, EDGE_BINS))},
                  "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for way in ("ahead", "back"):
            self.p |= {f"{way}_in": draw(WIDTH, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN),
                       f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Table rows of each word; words outside the vocabulary share the last one."""
        at = np.minimum(np.searchsorted(self.vocabulary, keys[:, 0]), max(0, self.vocabulary.size - 1))
        known = self.vocabulary[at] == keys[:, 0] if self.vocabulary.size else np.zeros(len(keys), bool)
        return np.stack([np.where(known, at, self.vocabulary.size), keys[:, 1].astype(np.int64),
                         keys[:, 2].astype(np.int64)], axis=1)

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        return self.p["words"][rows[:, 0]] + self.p["first"][rows[:, 1]] + self.p["last"][rows[:, 2]]

    def read(self, way: str, x: np.ndarray, at: np.ndarray, live: np.ndarray, trace: list | None) -> np.ndarray:
        """States (step, window, unit) of one direction; past a window's end the state stays."""
        fed = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        turn, h = self.p[f"{way}_state"], np.zeros((at.shape[1], HIDDEN), np.float32)
        states = np.empty((at.shape[0], at.shape[1], HIDDEN), np.float32)
        for t in range(len(at)) if way == "ahead" else range(len(at) - 1, -1, -1):
            a, b = fed[at[t]], h @ turn
            gates = sigmoid(a[:, :2 * HIDDEN] + b[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(a[:, 2 * HIDDEN:] + reset * b[:, 2 * HIDDEN:])
            new = np.where(live[t][:, None], fresh + keep * (h - fresh), h)
            if trace is not None:
                trace.append((t, h, keep, reset, fresh, b[:, 2 * HIDDEN:]))
            states[t] = h = new
        return states

    def forward(self, x: np.ndarray, starts: np.ndarray, lengths: np.ndarray, traces: dict | None = None) -> tuple:
        """The logit of each window, and what the backward pass needs."""
        steps = np.arange(WINDOW)[:, None]
        live = steps < lengths
        at = np.where(live, starts + steps, 0)
        x = x if len(x) else np.zeros((1, WIDTH), np.float32)
        ways = [self.read(way, x, at, live, None if traces is None else traces.setdefault(way, []))
                for way in ("ahead", "back")]
        states = np.concatenate(ways, axis=2)
        pull = np.where(live, states @ self.p["attend"], -1e9)
        share = np.exp(pull - pull.max(0)) * live
        share /= np.maximum(share.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ self.p["out"] + self.p["bias"][0], states, share, pooled, at, live

    def slopes(self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, y: np.ndarray,
               weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over a batch of windows."""
        traces: dict = {}
        x = self.inputs(rows)
        logit, states, share, pooled, at, live = self.forward(x, starts, lengths, traces)
        error = ((sigmoid(logit) - y) * weight).astype(np.float32)
        out = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_pull = share * (d_share - (share * d_share).sum(0))
        out["attend"] = np.einsum("tb,tbh->h", d_pull, states)
        d_states = share[:, :, None] * d_pooled + d_pull[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for k, way in enumerate(("ahead", "back")):
            turn, d_turn = self.p[f"{way}_state"], np.zeros((HIDDEN, 3 * HIDDEN), np.float32)
            d_fed, d_h = np.zeros((*at.shape, 3 * HIDDEN), np.float32), np.zeros((at.shape[1], HIDDEN), np.float32)
            for t, h, keep, reset, fresh, inner in reversed(traces[way]):
                d_h = d_h + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                on = d_h * live[t][:, None]
                d_fresh = on * (1 - keep) * (1 - fresh ** 2)
                d_keep = on * (h - fresh) * keep * (1 - keep)
                d_reset = d_fresh * inner * reset * (1 - reset)
                d_fed[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
                through = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
                d_turn += h.T @ through
                d_h = d_h - on + on * keep + through @ turn.T
            flat = d_fed[live]
            out[f"{way}_state"], out[f"{way}_bias"] = d_turn, flat.sum(0)
            out[f"{way}_in"] = x[at[live]].T @ flat
            np.add.at(d_x, at[live], flat @ self.p[f"{way}_in"].T)
        for k, name in enumerate(TABLES):
            out[name] = np.zeros_like(self.p[name])
            np.add.at(out[name], rows[:, k], d_x)
        return out

    def window_logits(self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, block: int = 4096) -> np.ndarray:
        """The logit of every window, some thousand windows at a time; ``starts`` ascend."""
        parts = [np.empty(0)]
        for k in range(0, starts.size, block):
            lo, ends = starts[k], starts[k:k + block] + lengths[k:k + block]
            x = self.inputs(self.rows(keys[lo:ends.max()]))
            parts.append(self.forward(x, starts[k:k + block] - lo, lengths[k:k + block])[0])
        return np.concatenate(parts)


def score_piece(model: RecurrentNetwork, piece: Piece, hasher: Hasher) -> np.ndarray:
    """Toxicity of each text of a piece: that of its most toxic window."""
    starts, lengths, doc = window_starts(piece.bounds)
    logits = model.window_logits(word_keys(piece, hasher), starts, lengths)
    return sigmoid(np.maximum.reduceat(logits, np.searchsorted(doc, np.arange(piece.rows))))


def fit(keys: np.ndarray, bounds: np.ndarray, y: np.ndarray, rounds: int = 4, steps: int = 200,
        batch: int = 256, rate: float = 0.01, seed: int = 7) -> RecurrentNetwork:
    """Train on texts given as word keys (see :func:`word_keys`) with borders and labels.

    Only texts are labelled, not windows. In the first round the window stands for its text
    that has the words most typical of toxic texts, later the one that the network itself
    finds most toxic. The number of steps is fixed, so training costs the same at every size.
    """
    rng = np.random.default_rng(seed)
    doc = np.repeat(np.arange(y.size), np.diff(bounds))
    words, known = np.unique(keys[:, 0], return_inverse=True)
    once = np.unique(known * y.size + doc)  # a word counts once a text
    held = np.bincount(once // y.size, minlength=words.size)
    toxic = np.bincount(once // y.size, y[once % y.size], words.size)
    odds = (np.log((toxic + 0.1) / (y.sum() + 1)) - np.log((held - toxic + 0.1) / (y.size - y.sum() + 1)))
    odds *= held / (held + 4)
    usual = np.flatnonzero(held >= 3)
    usual = np.sort(usual[np.argsort(-held[usual], kind="stable")[:VOCABULARY]])
    model = RecurrentNetwork(words[usual], rng)
    if not 0 < y.sum() < y.size:
        return model
    model.p["words"][:-1] += (odds[usual, None] * rng.choice([-0.3, 0.3], WIDTH)).astype(np.float32)
    starts, lengths, of = window_starts(bounds)
    telling = np.concatenate([[0], np.cumsum(np.maximum(odds[known], 0))]) if len(keys) else np.zeros(1)
    logits = telling[np.maximum(starts + lengths, 0)] - telling[np.minimum(starts, len(keys))]
    rows, ones, zeros = model.rows(keys), np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    begun = {k: model.p[k].copy() for k in TABLES}
    moment = {k: np.zeros_like(v) for k, v in model.p.items()}
    spread = {k: np.zeros_like(v) for k, v in model.p.items()}
    done = 0
    for turn in range(rounds):
        if turn:
            logits = model.window_logits(keys, starts, lengths)
        top = np.lexsort((logits, of))[np.searchsorted(of, np.arange(y.size), "right") - 1]
        for _ in range(steps):
            done += 1
            of_ones, of_zeros = rng.choice(ones, batch // 4), rng.choice(zeros, batch // 4)
            others = rng.integers(0, starts.size, batch)
            others = others[y[of[others]] == 0][:batch // 2]
            chosen = np.concatenate([top[of_ones], top[of_zeros], others])
            spans = np.arange(WINDOW) + starts[chosen][:, None]
            inside = np.arange(WINDOW) < lengths[chosen][:, None]
            goal = y[of[chosen]]
            first = np.cumsum(lengths[chosen]) - lengths[chosen]
            slopes = model.slopes(rows[spans[inside]], first, lengths[chosen], goal, np.full(goal.size, 1 / goal.size))
            for k, g in slopes.items():
                moment[k] += 0.1 * (g - moment[k])
                spread[k] += 0.01 * (g * g - spread[k])
                step = moment[k] / (1 - 0.9 ** done) / (np.sqrt(spread[k] / (1 - 0.99 ** done)) + 1e-6)
                model.p[k] -= (rate * step).astype(np.float32)
                if k in begun:
                    model.p[k] -= np.float32(HOLD) * (model.p[k] - begun[k])
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> RecurrentNetwork:
    """Fit on at most ``sample`` labelled documents, whose words reach the driver as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            keys = []
            for piece in pieces(batch["text"], lower=True, gaps=NO_LETTERS):
                own = word_keys(piece, hasher)
                keys += [own[lo:hi].tobytes() for lo, hi in zip(piece.bounds, piece.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.string()), batch["label"].cast(pa.int32()), pa.array(keys, pa.binary())],
                ["doc_id", "label", "keys"])

    rows = (labelled_texts(documents, labels, label, sample).select("doc_id", "text", "label")
            .mapInArrow(run, "doc_id string, label int, keys binary").toPandas().sort_values("doc_id"))
    edges = np.cumsum([0, *(len(k) // 24 for k in rows["keys"])])
    keys, y = np.frombuffer(b"".join(rows.pop("keys")), np.uint64).reshape(-1, 3), rows["label"].to_numpy(float)
    return fit(keys, edges, y)


def score(documents: DataFrame, model: RecurrentNetwork, name: str = "toxicity") -> DataFrame:
    """``documents`` with a column ``name`` for every whole text; a null one counts as empty.

    A column of that name in ``documents`` is replaced.
    """
    documents = documents.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [score_piece(model, p, hasher) for p in pieces(batch["text"], lower=True, gaps=NO_LETTERS)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate(found).astype(np.float64))], [*batch.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema, StructField(name, DoubleType())]))


def without_toxic(documents: DataFrame, model: RecurrentNetwork) -> DataFrame:
    """The documents that are not toxic, with their columns as they are."""
    name = unused("toxicity", documents)
    return score(documents, model, name).where(F.col(name) < REJECT_FROM).drop(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    One fold of four is held out of training. ``predicted`` is 1 from :data:`REJECT_FROM`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 4, 2)
    return score(documents, train(documents, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"))
