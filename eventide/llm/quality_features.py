"""Measures of a document's form, taken from whole texts on their bytes."""

from __future__ import annotations

import numpy as np

from eventide.llm.textbytes import Hasher, Piece, gram_starts, grams, repeated

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))

MEASURES = ("log_words", "word_length", "symbols", "upper", "digits", "marks", "same_as_previous",
            "distinct_words", "repeated_lines", "repeated_windows", "line_length")


def repeated_lines(piece: Piece, hasher: Hasher, running: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines that hold a word, and those of them equal to an earlier one."""
    cuts = np.flatnonzero(piece.data == 10)
    of_cut = np.searchsorted(piece.edges, cuts, "right") - 1
    starts = np.concatenate([piece.edges[:-1], cuts + 1])
    doc = np.concatenate([np.arange(piece.rows), of_cut])
    order = np.lexsort((starts, doc))
    starts, doc = starts[order], doc[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = np.flatnonzero(np.diff(doc, append=piece.rows))
    ends[last] = piece.edges[1:]
    worded = np.searchsorted(piece.starts, ends) > np.searchsorted(piece.starts, starts)
    starts, ends, doc = starts[worded], ends[worded], doc[worded]
    keys = hasher.spans(running, starts, ends)
    order = np.lexsort((keys, doc))
    same = (keys[order][1:] == keys[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return (np.bincount(doc, minlength=piece.rows),
            np.bincount(doc[order][1:][same], minlength=piece.rows))


def repeated_window_words(piece: Piece, words: np.ndarray, size: int) -> np.ndarray:
    """Per document, the words inside any ``size``-word window that its text holds twice or more."""
    own = grams(words, size)
    inside = np.flatnonzero(gram_starts(piece.bounds, size))
    doc = piece.of_words()
    hit = inside[repeated(own[inside] ^ (doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    steps = np.zeros(words.size + 1, dtype=np.int64)
    steps[hit] += 1
    steps[hit + size] -= 1
    return np.bincount(doc[np.cumsum(steps[:-1]) > 0], minlength=piece.rows)


def measures(piece: Piece, hasher: Hasher) -> np.ndarray:
    """A row of :data:`MEASURES` for each document; shares are 0 for texts without words."""
    running = hasher.running(piece.data)
    words = hasher.spans(running, piece.starts, piece.ends)
    n, doc = piece.n_words, piece.of_words()
    solid = np.maximum(piece.count(piece.solid), 1)
    some = np.maximum(n, 1)
    lines, again = repeated_lines(piece, hasher, running)
    echo = np.zeros(words.size, dtype=bool)
    echo[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    own = words ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    fresh = np.ones(words.size, dtype=bool)
    fresh[1:] = own[order][1:] != own[order][:-1]
    columns = [np.log1p(n), solid / some]
    columns += [piece.count(kind[piece.data]) / solid for kind in (SYMBOLS, UPPER, DIGITS, MARKS)]
    columns += [np.bincount(doc[echo], minlength=piece.rows) / some,
                np.bincount(doc[order][fresh], minlength=piece.rows) / some,
                again / np.maximum(lines, 1),
                repeated_window_words(piece, words, 8) / some,
                np.log1p(n / np.maximum(lines, 1))]
    return np.stack(columns, axis=1).astype(np.float64)
