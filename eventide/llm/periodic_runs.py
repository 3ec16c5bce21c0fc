"""Stretches of a text that repeat with a period, such as a phrase written over and over.

A run is a stretch of words in which words ``period`` apart are equal, which is at least four
periods and six words long, and which no neighbouring word extends.

Runs are found by a suffix automaton over words. Its suffix links form a tree in which the
suffixes of a prefix lie on one path to the root. Words are taken in order, and each access
recolours the path of its prefix with the place where these suffixes end now. Where the old colour
says that a suffix ended less than its own length ago, the two occurrences form a square, and the
longest such suffix gives the whole run to the left; accesses for later words carry it on to the
right. The tree is built before the accesses and does not change, so heavy paths with a stack of
colours take the place of the splay trees of a link-cut tree.

Only stretches that can hold a run get an automaton: within one, any three consecutive words occur
three times. They are found for many texts at a time. An automaton takes some 500 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.textbytes import Hasher, Piece, gram_starts, grams, mix, pieces

PERIODS, SHORTEST = 4, 6
#: Consecutive words whose count shows where a run may be, and how often they occur in any run.
PROBE, TIMES = 3, 3
RUN = "struct<start: long, length: long, period: long>"


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Of a suffix automaton: the suffix link and longest string of each state, and the state of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, longest, prefixes, last = [-1], [0], [], 0
    for word in words:
        state, at = len(link), last
        follow.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if longest[target] > longest[at] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = copy
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int], prefixes: list[int]) -> list[int]:
    """The top state of the heavy path of each state."""
    below = [0] * len(link)
    for state in prefixes:
        below[state] = 1
    down = sorted(range(1, len(link)), key=longest.__getitem__)
    heavy = [0] * len(link)
    for state in reversed(down):
        above = link[state]
        below[above] += below[state]
        if not heavy[above] or below[state] > below[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in down:
        above = link[state]
        if above and heavy[above] == state:
            top[state] = top[above]
    return top


def runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence, in order."""
    link, longest, prefixes = suffix_tree(words)
    top = heavy_paths(link, longest, prefixes)
    # Of each heavy path, from the bottom up: how far down each colour reaches, and the colour,
    # which is the last word at which the strings of its states ended.
    colours: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        seen = -1
        while state > 0:
            head, depth = top[state], longest[state]
            path = colours.setdefault(head, [])
            old = []
            while path and path[-1][0] <= depth:
                old.append(path.pop())
            if path:
                old.append((depth, path[-1][1]))
            path.append((depth, now))
            for length, before in reversed(old):
                period = now - before
                # A colour that goes on above on the next heavy path was judged by its longest string.
                if before != seen and length >= (PERIODS - 1) * period:
                    ends[before - length + 1, period] = now
                seen = before
            state = link[head]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items()
                  if end - start + 1 >= SHORTEST)


def often(keys: np.ndarray, times: int) -> np.ndarray:
    """A boolean for each key that occurs at least so many times."""
    ordered = np.sort(keys)
    found = np.unique(ordered[times - 1:][ordered[times - 1:] == ordered[:keys.size - times + 1]])
    if not found.size:
        return np.zeros(keys.size, dtype=bool)
    return found[np.minimum(np.searchsorted(found, keys), found.size - 1)] == keys


def stretches(piece: Piece, words: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last word (exclusive) of all stretches in a piece that may hold runs."""
    probes, at = grams(words, PROBE), np.flatnonzero(gram_starts(piece.bounds, PROBE))
    group = piece.of_words()[at]
    while at.size:
        keep = often(mix(probes[at] ^ mix(group.astype(np.uint64) + np.uint64(1))), TIMES)
        at, before = at[keep], at.size
        if not at.size:
            return
        # A stretch ends where the next probe is missing or lies in another text.
        opens = np.ones(at.size, dtype=bool)
        opens[1:] = (np.diff(at) > 1) | (np.diff(group[keep]) != 0)
        group = np.cumsum(opens)
        first = np.flatnonzero(opens)
        sizes = np.diff(np.append(first, at.size))
        if at.size == before:
            for k in np.flatnonzero(sizes + PROBE - 1 >= SHORTEST):
                yield int(at[first[k]]), int(at[first[k]] + sizes[k] + PROBE - 1)
            return


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without what any run repeats after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in found):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its ``runs`` in order of start and period, and the text ``collapsed``.

    Words are numbered from 0. Each run keeps its first period in ``collapsed``, where one space
    parts the words. A null text counts as an empty one, which has no runs; every row gives one row.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found, texts = [], []
            for piece in pieces(batch["text"]):
                words = hasher.spans(hasher.running(piece.data), piece.starts, piece.ends)
                of_text: dict[int, list] = {}
                for first, last in stretches(piece, words):
                    row = int(np.searchsorted(piece.bounds, first, "right")) - 1
                    shift = first - int(piece.bounds[row])
                    of_text.setdefault(row, []).extend(
                        (start + shift, length, period) for start, length, period in runs(words[first:last].tolist()))
                for row in range(piece.rows):
                    mine = of_text.get(row, [])
                    found.append([dict(zip(("start", "length", "period"), r)) for r in mine])
                    texts.append(collapsed(piece.data[piece.edges[row]:piece.edges[row + 1]].tobytes().split(), mine))
            kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kinds), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def summary(found: DataFrame) -> DataFrame:
    """Of the rows of :func:`periodic_runs`: how many runs, the longest, and digests of all and of the text.

    Among runs of equal length the first counts, then that of the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
