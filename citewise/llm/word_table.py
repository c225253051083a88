"""Token ids of words, remembered in flat arrays so that whole batches of text are looked up at once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from citewise.llm.hashing import mix


class WordTable:
    """Hash table from 64-bit word hashes to lists of ids. ``learn`` gives the ids of words not met before.

    The table doubles when half its slots are taken. At ``MOST_BITS`` it starts afresh instead, which bounds its memory.
    """

    MOST_BITS = 22

    def __init__(self, learn: Callable[[list[str]], list[list[int]]]):
        self._learn = learn
        self._bits = 16
        self._forget()

    def _clear(self) -> None:
        size = 1 << self._bits
        self._keys = np.zeros(size, np.uint64)
        self._starts, self._counts = np.zeros(size, np.int32), np.zeros(size, np.int32)

    def _forget(self) -> None:
        self._clear()
        self._pool, self._used, self._words = np.zeros(1 << 20, np.uint32), 0, 0

    def _grow(self) -> None:
        """Twice the slots, with the same words."""
        taken = self._keys != 0
        words = self._keys[taken], self._starts[taken], self._counts[taken]
        self._bits += 1
        self._clear()
        self._put(*words)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or the free slot where it would go."""
        slots = (keys >> np.uint64(64 - self._bits)).astype(np.int64)
        held = self._keys[slots]
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & (len(self._keys) - 1)
            held = self._keys[slots[left]]
            left = left[(held != keys[left]) & (held != 0)]
        return slots

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        ids = self._learn(words)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        while self._used + len(flat) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used : self._used + len(flat)] = flat
        starts = self._used + np.cumsum(counts) - counts
        self._used += len(flat)
        self._words += len(keys)
        self._put(keys, starts, counts)

    def _put(self, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        left = np.arange(len(keys))
        while len(left):  # of new words that meet in a free slot, one takes it and the others look on
            slots = self._find(keys[left])
            _, first = np.unique(slots, return_index=True)
            slots, taken = slots[first], left[first]
            self._keys[slots], self._starts[slots], self._counts[slots] = keys[taken], starts[taken], counts[taken]
            left = np.delete(left, first)

    def look_up(self, keys: np.ndarray, words_at: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the n + 1 offsets of the words in them; ``words_at`` gives the words at some places."""
        keys = mix(keys) | np.uint64(1)
        slots = self._find(keys)
        new = np.flatnonzero(self._keys[slots] == 0)
        if len(new):
            new = new[np.unique(keys[new], return_index=True)[1]]
            while self._words + len(new) > len(self._keys) // 2 and self._bits < self.MOST_BITS:
                self._grow()
            if self._words + len(new) > len(self._keys) // 2:
                self._forget()
                new = np.unique(keys, return_index=True)[1]
            while len(new) > len(self._keys) // 2:
                self._bits += 1
                self._forget()
            self._add(keys[new], words_at(new))
            slots = self._find(keys)
        counts = self._counts[slots].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        return self._pool[np.arange(before[-1]) + np.repeat(self._starts[slots] - before[:-1], counts)], before
