"""Hashes of words, word runs and substrings over whole Arrow batches of text at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
# Texts that are hashed together; working arrays take some 100 bytes for each byte of text.
BATCH_BYTES = 1 << 19
# Bytes whose sums are worked out together.
STEP = 1 << 16

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def byte_batches(batches: Iterable[pa.RecordBatch], size: str | None = None, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text and one text more at most; ``size`` may name a column with the texts' bytes.

    Arrow and the C library keep what is freed for later use. That is given back after every cut, as workers stay alive between tasks.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = batch[size] if size else pc.fill_null(pc.binary_length(batch["text"]), 0)
        sizes = np.asarray(lengths.to_numpy(zero_copy_only=False), np.int64)
        group = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)
            give_back_memory()
        del batch, lengths
    give_back_memory()


def give_back_memory() -> None:
    """Return unused memory of this worker to the system; only the GNU C library has a call for its own part."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and the n + 1 offsets of the texts in it. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE ** k and its inverse for each k below STEP."""
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(STEP, BASE, np.uint64), np.full(STEP, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHash:
    """Polynomial prefix sums of a byte array: the hash of any span takes constant time and depends on its bytes only."""

    def __init__(self, raw: np.ndarray):
        up, self._down = _powers()
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        steps = len(raw) // STEP + 1
        self._step_down = np.array([pow(BASE, -STEP * k, 1 << 64) for k in range(steps)], np.uint64)
        for k in range(steps):  # powers of a whole text would take more memory than its sums
            part, at = raw[k * STEP : (k + 1) * STEP], k * STEP
            sums = np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)])
            self._sums[at + 1 : at + 1 + len(part)] = sums * np.uint64(pow(BASE, at, 1 << 64)) + self._sums[at]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = self._down[starts & (STEP - 1)] * self._step_down[starts // STEP]
        return mix((self._sums[ends] - self._sums[starts]) * down)


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it (n + 1 values)."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[raw]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    begins[edges] |= inside[edges + 1]
    finishes[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within a text, and the n + 1 offsets of the texts' runs.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(firsts[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    last = np.repeat(firsts[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for k in range(length):
        out = out * np.uint64(BASE) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), offsets


def text_runs(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``run_hashes`` of an Arrow column of texts."""
    raw, bounds = text_bytes(column)
    starts, ends, firsts = word_spans(raw, bounds)
    return run_hashes(SpanHash(raw).of(starts, ends), firsts, length)
