"""Two-stage suffix sorting of many short strings in numpy.

Only suffixes smaller than the one that starts a byte later are compared with each other. The
others follow from them: going through the sorted suffixes bucket by bucket, each one puts its
larger predecessor next in line in the bucket of that one's first byte.
"""

from __future__ import annotations

import numpy as np

from eventide.llm.textbytes import Hasher, mix

STOP = 0  # parts the strings; smaller than any byte, which are stored one higher


class Strings:
    """Strings laid end to end, each with a stop behind it, and room to read ``depth`` past the end."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, depth: int):
        self.depth, n = depth, np.diff(edges)
        self.starts = edges[:-1] + np.arange(n.size)
        self.size = int(edges[-1]) + n.size
        stops = edges[1:] + np.arange(n.size)
        self.chars = np.full(self.size + depth + 8, STOP, dtype=np.int64)
        text = np.ones(self.size, dtype=bool)
        text[stops] = False
        self.chars[:self.size][text] = data.astype(np.int64) + 1
        self.hasher = Hasher()
        values = mix(self.chars.astype(np.uint64) + np.uint64(1))
        no_text = np.flatnonzero(self.chars == STOP)
        values[no_text] = mix(no_text.astype(np.uint64) + np.uint64(1 << 32))  # no stop equals another
        self.running = self.hasher.running_values(values)
        key, alive = np.zeros(self.chars.size, dtype=np.int64), np.ones(self.chars.size, dtype=bool)
        for k in range(7):
            char = np.append(self.chars[k:], np.zeros(k, np.int64)) * alive
            key, alive = key << 9 | char, alive & (char != STOP)
        self.head = key  # the next seven characters, for comparing them at once

    def equal(self, a: np.ndarray, b: np.ndarray, n) -> np.ndarray:
        """Whether the next ``n`` characters at ``a`` and ``b`` agree."""
        r, back = self.running, self.hasher.inverses
        return (r[a + n] - r[a]) * back[a] == (r[b + n] - r[b]) * back[b]

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefixes at ``a`` and ``b``, up to ``depth``."""
        low, high = np.zeros(a.size, np.int64), np.full(a.size, self.depth)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def falling(self) -> np.ndarray:
        """Whether each suffix is larger than the one that starts a character later."""
        chars = self.chars
        turns = np.flatnonzero(chars[:-1] != chars[1:])
        larger = np.repeat(chars[turns] > chars[turns + 1], np.diff(turns, prepend=-1))
        return np.append(larger, np.zeros(chars.size - larger.size, dtype=bool))

    def compared(self, at: np.ndarray) -> np.ndarray:
        """``at`` in the order of the suffixes there, as far as ``depth`` characters tell.

        Suffixes that begin alike are put around the first of them: by how long they agree
        with it, on which side they leave it, and how they go on from there.
        """
        at = at[np.argsort(self.head[at], kind="stable")]
        fresh = np.append(True, self.head[at][1:] != self.head[at][:-1]) if at.size else np.empty(0, bool)
        group = np.cumsum(fresh)
        open_ = np.flatnonzero(np.bincount(group)[group] > 1) if at.size else np.empty(0, np.int64)
        group = group[open_]
        while open_.size:
            here = at[open_]
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            lead = np.repeat(here[first], np.diff(np.append(first, here.size)))
            n = self.common_prefix(here, lead)
            side = np.sign(self.chars[here + n] - self.chars[lead + n])
            side[n == self.depth] = 0
            place = np.where(side < 0, n, np.where(side > 0, 2 * self.depth + 2 - n, self.depth + 1))
            rest = np.where(side == 0, 0, self.head[here + n])
            order = np.lexsort((rest, place, group))
            at[open_] = here[order]
            group, place, rest, side = group[order], place[order], rest[order], side[order]
            new = np.append(True, (group[1:] != group[:-1]) | (place[1:] != place[:-1]) | (rest[1:] != rest[:-1]))
            group = np.cumsum(new)
            more = (np.bincount(group)[group] > 1) & (side != 0)
            open_, group = open_[more], group[more]
        return at

    def suffixes(self, wanted: np.ndarray) -> np.ndarray:
        """The positions that ``wanted`` marks, in the order of their suffixes.

        Others are sorted only where a wanted one follows from them.
        """
        falling = self.falling()
        rising = np.flatnonzero(~falling[:self.size])
        inner = np.flatnonzero(wanted)
        last = inner[np.append(np.diff(inner) > 1, True)] if inner.size else inner
        needed = np.zeros(self.chars.size, dtype=np.int64)
        needed[inner] = 1
        until = rising[np.searchsorted(rising, last)]  # a stop at the latest, as it is smaller than what follows
        steps = np.zeros(self.chars.size + 1, dtype=np.int64)
        np.add.at(steps, last, 1)
        np.add.at(steps, until + 1, -1)
        needed = (needed + np.cumsum(steps[:-1])) > 0
        falls = falling & needed
        direct = self.compared(np.flatnonzero(needed & ~falling))
        cuts = np.searchsorted(self.chars[direct], np.arange(258))
        waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
        out = []
        for char in range(257):
            parts = waiting[char]
            front = np.concatenate(parts) if parts else np.empty(0, np.int64)
            bucket = [front]
            while front.size:  # runs of one character lead to each other
                front = front[front > 0] - 1
                front = front[falls[front] & (self.chars[front] == char)]
                bucket.append(front)
            bucket = np.concatenate([*bucket, direct[cuts[char]:cuts[char + 1]]])
            out.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[falls[before] & (self.chars[before] > char)]
            if before.size:
                before = before[np.argsort(self.chars[before].astype(np.uint16), kind="stable")]
                of = self.chars[before]
                first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                for lo, hi in zip(first, np.append(first[1:], of.size)):
                    waiting[of[lo]].append(before[lo:hi])
        out = np.concatenate(out)
        return out[wanted[out]]
