"""A compact trie of word pairs: Elias-Fano levels in one buffer, which may be a memory-mapped file.

The first level holds the contexts, with monotone pointers to where their followers begin. The second
holds each context's followers in order, as numbers relative to the context so that the whole level
ascends, and the logarithm of each smoothed probability in steps of 1 / STEPS. A pair is looked up by
successor search among its context's followers.
"""

from __future__ import annotations

import numpy as np

#: Steps for one unit of a base-10 logarithm.
STEPS = 4096
#: Taken from every count of a pair and given to the pairs that a context hasn't been seen with.
DISCOUNT = 0.75


def pack_ascending(values: np.ndarray, universe: int) -> list[np.ndarray]:
    """Elias-Fano code of ascending numbers below ``universe``: whole low bytes, and the rest in unary bits."""
    n, width = len(values), 0
    while universe >> 8 * width > max(n, 1):
        width += 1
    bits = np.zeros(n + (universe >> 8 * width) + 1, bool)
    bits[(values >> 8 * width) + np.arange(n)] = True
    low = values.astype("<i8").view(np.uint8).reshape(n, 8)[:, :width]
    return [np.array([n, width, len(bits)], "<i8"), np.ascontiguousarray(low).ravel(), np.packbits(bits)]


class Ascending:
    """Reads what ``pack_ascending`` made."""

    def __init__(self, header: np.ndarray, low: np.ndarray, bits: np.ndarray):
        self.n, self.width, length = (int(x) for x in header)
        self.low = low.reshape(self.n, self.width)
        self.bits = np.unpackbits(bits, count=length).view(bool)
        zeros = np.flatnonzero(~self.bits)
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros))])

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for i in range(self.width):
            out |= self.low[at, i].astype(np.int64) << 8 * i
        return out

    def all(self) -> np.ndarray:
        return (np.flatnonzero(self.bits) - np.arange(self.n) << 8 * self.width) | self._low(np.arange(self.n))

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number that isn't below each target, and whether it equals the target."""
        part, target = targets >> 8 * self.width, targets & (1 << 8 * self.width) - 1
        low, end = self.starts[part], self.starts[part + 1]
        high = end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = low[open_] + high[open_] >> 1
            below = self._low(middle) < target[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        there = low < end
        there[there] = self._low(low[there]) == target[there]
        return low, there


class NgramTrie:
    """``contexts`` and ``followers`` are word keys; ``context_counts`` the contexts' numbers of occurrences."""

    _KINDS = ("<u8", "<i8", "<u8", "<i8", np.uint8, np.uint8, "<i8", np.uint8, np.uint8, "<u2")

    def __init__(self, buffer: bytes | memoryview):
        sizes, at, parts = np.frombuffer(buffer, "<i8", len(self._KINDS)), 8 * len(self._KINDS), []
        for kind, size in zip(self._KINDS, sizes):
            parts.append(np.frombuffer(buffer, kind, size, at))
            at += parts[-1].nbytes
        self.contexts, self.context_counts, self.names = parts[:3]
        self.pointers, self.followers = Ascending(*parts[3:6]).all(), Ascending(*parts[6:9])
        self.steps = parts[9]

    @classmethod
    def pack(cls, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray) -> bytes:
        """From counted pairs in ascending order of context, then follower."""
        known, starts = np.unique(contexts, return_index=True)
        context_counts = np.add.reduceat(counts, starts) if len(known) else np.zeros(0, np.int64)
        names, named = np.unique(followers, return_inverse=True)
        sizes = np.diff(np.append(starts, len(contexts)))
        relative = np.repeat(np.arange(len(known)), sizes) * len(names) + named
        logs = -np.log10((counts - DISCOUNT) / np.repeat(context_counts, sizes))
        parts = [known.astype("<u8"), context_counts.astype("<i8"), names.astype("<u8"),
                 *pack_ascending(np.append(starts, len(contexts)), len(contexts) + 1),
                 *pack_ascending(relative, len(known) * len(names) + 1), np.minimum(np.rint(logs * STEPS), 65535).astype("<u2")]
        return b"".join([np.array([p.size for p in parts], "<i8").tobytes(), *(p.tobytes() for p in parts)])

    def counts(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each context, and the logarithm of the share left for followers it hasn't been seen with."""
        at = np.minimum(np.searchsorted(self.contexts, contexts), max(len(self.contexts) - 1, 0))
        if not len(self.contexts):
            return np.zeros(len(contexts), np.int64), np.zeros(len(contexts))
        known = self.contexts[at] == contexts
        kinds = self.pointers[at + 1] - self.pointers[at]
        left = np.where(known, np.log10(DISCOUNT * kinds / self.context_counts[at]), 0.0)
        return np.where(known, self.context_counts[at], 0), left

    def log_probability(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """log10 of each seen pair's probability; not a number for the others."""
        out = np.full(len(contexts), np.nan)
        at, name = np.searchsorted(self.contexts, contexts), np.searchsorted(self.names, followers)
        ask = np.flatnonzero((at < len(self.contexts)) & (name < len(self.names)))
        ask = ask[(self.contexts[at[ask]] == contexts[ask]) & (self.names[name[ask]] == followers[ask])]
        place, there = self.followers.successor(at[ask] * len(self.names) + name[ask])
        out[ask[there]] = self.steps[place[there]] / -STEPS
        return out
