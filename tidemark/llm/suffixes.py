"""Suffix sorting by induction, with common-prefix values and queues that spill to disk.

The order of a few suffixes (those that start a rising stretch after a falling
one) decides that of all others: scanning the sorted suffixes, each one puts the
suffix that starts a byte earlier into the queue of its first byte. Whole
batches move at a time, in numpy. The queues are a priority queue by first byte;
what doesn't fit in memory waits in unnamed temporary files.
"""

from __future__ import annotations

import tempfile

import numpy as np

LONGEST = 56  # common prefixes are counted up to here
WORDS = range(0, LONGEST, 8)
BYTE_SIZES = np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8))  # least number of 1, 2, ... bytes


class _Queue:
    """Batches of (position, common prefix with the one before), first in, first out."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.file = None
        self.sizes: list[int] = []

    def put(self, positions: np.ndarray, shared: np.ndarray) -> int:
        self.parts.append((positions, shared))
        return positions.nbytes + shared.nbytes

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for positions, shared in self.parts:
            positions.tofile(self.file)
            shared.tofile(self.file)
            self.sizes.append(len(positions))
        self.parts = []

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        if self.file:
            self.file.seek(0)
            parts = [(np.fromfile(self.file, np.int64, n), np.fromfile(self.file, np.uint8, n)) for n in self.sizes]
            self.file.close()
            self.file, self.sizes = None, []
        parts += self.parts
        self.parts = []
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint8)
        return np.concatenate([p for p, _ in parts]), np.concatenate([s for _, s in parts])


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as numbers that sort like them; ``text`` is padded."""
    return np.lib.stride_tricks.sliding_window_view(text, 8)[at].view(">u8")[:, 0].astype(np.uint64)


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share from the start, up to LONGEST."""
    out = np.full(len(a), LONGEST, np.uint8)
    alive = np.arange(len(a))
    for skip in WORDS:
        differ = _words(text, a[alive] + skip) ^ _words(text, b[alive] + skip)
        ended = differ > 0
        # The numbers are big-endian, so each leading byte of zeros is a shared byte.
        out[alive[ended]] = skip + 8 - np.searchsorted(BYTE_SIZES, differ[ended], "right")
        alive = alive[~ended]
        if not len(alive):
            break
    return out


def _sort_seeds(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """``seeds`` in the order of their suffixes' first LONGEST bytes."""
    seeds = seeds[np.argsort(_words(text, seeds), kind="stable")]
    word = _words(text, seeds)
    new = np.concatenate([[True], word[1:] != word[:-1]]) if len(seeds) else np.zeros(0, bool)
    for skip in WORDS[1:]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(new)[at]
        word = _words(text, seeds[at] + skip)
        order = np.lexsort((word, group))
        seeds[at], word = seeds[at][order], word[order]
        new[at] |= np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
    return seeds


def _induce(text: np.ndarray, wanted: np.ndarray, start: tuple[np.ndarray, np.ndarray] | None, order: range, known: list,
            memory: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each first byte, in ``order``: the ``wanted`` suffixes in scan order with their common prefixes.

    ``known`` has for each byte the sorted suffixes that the scan meets after the induced ones.
    """
    queues = [_Queue() for _ in range(256)]
    closest = np.zeros(256, np.uint8)  # common prefix of the suffix now scanned with the last one that fed each queue
    held = 0
    if start:
        queues[text[start[0][0]]].put(*start)

    def scan(positions: np.ndarray, shared: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Feed the queues from a batch; returns what belongs to the byte ``own`` itself."""
        nonlocal held
        feeds = np.flatnonzero((positions > 0) & wanted[positions - 1])
        before = positions[feeds] - 1
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        feeds, before, first = feeds[by_byte], before[by_byte], first[by_byte]
        heads = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else np.zeros(0, int)
        tails = np.append(heads[1:], len(first)) - 1 if len(first) else heads
        padded = np.append(shared, 255)
        from_ = np.append(0, feeds[:-1] + 1) if len(feeds) else feeds
        from_[heads] = 0
        least = np.minimum.reduceat(padded, np.column_stack([from_, feeds + 1]).ravel())[::2] if len(feeds) else shared[:0]
        fed = first[heads]
        least[heads] = np.minimum(least[heads], closest[fed])
        least = np.minimum(least, LONGEST - 1).astype(np.uint8) + np.uint8(1)
        np.minimum(closest, shared.min(), out=closest)
        if len(feeds):
            closest[fed] = np.minimum.reduceat(padded, np.column_stack([feeds[tails] + 1, np.full(len(tails), len(shared))]).ravel())[::2]
            closest[fed[feeds[tails] + 1 == len(shared)]] = 255
        mine = (before[:0], least[:0])
        for byte, i, j in zip(fed.tolist(), heads.tolist(), (tails + 1).tolist()):
            if byte == own:
                mine = before[i:j], least[i:j]
            else:
                held += queues[byte].put(before[i:j].copy(), least[i:j].copy())
        if held > memory:
            for queue in queues:
                queue.spill()
            held = 0
        return mine

    out = []
    for byte in order:
        batch, done = queues[byte].take(), []
        if len(batch[0]):
            batch[1][0] = 0  # the first with this byte shares nothing with what was scanned before
        while len(batch[0]):
            done.append(batch)
            batch = scan(*batch, byte)
        done = tuple(np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0, np.uint8))
        out.append(done)
        positions, shared = known[byte]
        if len(positions):
            shared = shared.copy()
            shared[0] = common_prefix(text, done[0][-1:], positions[:1])[0] if len(done[0]) else 0
            scan(positions, shared, byte)
    return out


def sort_suffixes(text: np.ndarray, memory: int = 64 << 20) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` (bytes) in order of their first LONGEST bytes, and what each shares with the one before.

    Shared bytes are counted up to LONGEST. ``memory`` bounds the bytes that wait in the queues.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    at = changes[np.searchsorted(changes, np.arange(n))]
    rises = np.append(text, 0)[at] < np.append(text, 0)[at + 1]
    rises[at == n - 1] = False
    padded = np.concatenate([text, np.zeros(LONGEST + 8, np.uint8)])

    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    seeds = _sort_seeds(padded, seeds)
    shared = np.append(0, common_prefix(padded, seeds[1:], seeds[:-1])).astype(np.uint8)[:len(seeds)]
    cuts = np.searchsorted(text[seeds], np.arange(257))
    known = [(seeds[i:j], shared[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    last = np.array([n - 1]), np.zeros(1, np.uint8)
    falling = _induce(padded, ~rises, last, range(256), known, memory)

    # The second scan runs downwards, so each suffix is compared with the next larger one.
    known = [(p[::-1], np.append(0, s[:0:-1]).astype(np.uint8)[:len(p)]) for p, s in falling]
    rising = _induce(padded, rises, None, range(255, -1, -1), known, memory)[::-1]
    order, values = [], []
    for (low, low_shared), (high, high_shared) in zip(falling, rising):
        high_up = high[::-1]
        up = np.append(0, high_shared[:0:-1]).astype(np.uint8)[:len(high)]
        if len(low) and len(high):
            up[0] = common_prefix(padded, low[-1:], high_up[:1])[0]
        order += [low, high_up]
        values += [low_shared, up]
    return np.concatenate(order), np.concatenate(values)
