"""Whole texts as numpy arrays: blocks of UTF-8 bytes, word hashes and shingle sets.

The operators that read every byte of a corpus work on Arrow batches. The
helpers here hand out the texts of a batch as one flat byte array with offsets,
in blocks of bounded size, so a task never holds more than a block (or one
single longer text) in numpy form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_RANDOM = np.random.default_rng(20)
BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def frees_memory(step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step``, returning Arrow's unused memory to the system once its task ends.

    Spark keeps idle Python workers for later tasks. Each would go on holding what
    its largest task needed.
    """

    @wraps(step)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from step(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of each batch with their texts as (bytes, offsets); a null text is empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.binary()).fill_null(b"")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        ends = ends.astype(np.int64)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            last = min(last, len(texts))
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of each text, and the texts' offsets among the words.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = BYTE_CODE[_LOWER[data[starts[0] :]]] * powers(int(spans.max()))[place]
    codes[~inside[starts[0] :]] = 0
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, ends: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    salts = [np.uint64((2 * i + 1) * int(_BASE) % 2**64) for i in range(size)]
    n = len(words) - size + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        rolled = (rolled ^ words[i : i + n]) * salts[i]
    rolled = mix(rolled)
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for i in range(b - a):
                whole = (whole ^ words[a + i]) * salts[i]
            yield mix(whole ^ _BASE)
        else:
            yield np.zeros(0, np.uint64)
