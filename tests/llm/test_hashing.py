"""Span hashes over texts that are longer than one step of their sums, and what they take in memory."""

import tracemalloc

import numpy as np

from citewise.llm.hashing import STEP, SpanHash


def test_equal_bytes_have_equal_hashes_wherever_they_stand():
    part = np.random.default_rng(0).integers(0, 256, 1000).astype(np.uint8)
    raw = np.zeros(3 * STEP + 10, np.uint8)
    starts = np.array([0, STEP - 500, 2 * STEP, 3 * STEP - 990])
    for start in starts:
        raw[start : start + len(part)] = part
    hashes = SpanHash(raw).of(np.append(starts, 5000), np.append(starts, 5000) + len(part))
    assert len(set(hashes[:-1].tolist())) == 1 and hashes[-1] != hashes[0]


def test_long_texts_take_little_more_than_their_sums():
    raw = np.ones(3_000_000, np.uint8)
    tracemalloc.start()
    try:
        spans = SpanHash(raw)
        assert tracemalloc.get_traced_memory()[1] < 10 * len(raw)
    finally:
        tracemalloc.stop()
    assert spans.of(np.array([0]), np.array([9])) == spans.of(np.array([2_000_000]), np.array([2_000_009]))
