"""Benchmark passages inside documents, found by shared q-grams and banded alignment.

A document leaks an item when it holds the item's text with at most a given
share of edits. Two strings within ``k`` edits share at least ``m - q + 1 - kq``
of the item's q-grams, all on diagonals at most ``k`` apart. So the shared
q-grams of a text are counted in overlapping bands of diagonals, and only
bands that reach this bound are aligned.

Short items have too few q-grams for that. They are searched for as exact runs of words.

Texts are compared as UTF-8 bytes, A-Z as a-z and any ASCII white space as a blank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import frees_memory, mix, text_blocks, word_hashes

Q = 8
_SAME = np.arange(256, dtype=np.uint8)
_SAME[65:91] += 32
_SAME[9:14] = 32
_SLOTS = np.uint64(44)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CUT = np.full(256, 32, np.uint8)  # letters and digits stay, all else parts words
_IN_WORD = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_CUT[_IN_WORD] = _IN_WORD
_LEAK = "doc_id long, item_id long, start long, end long, edits int"


def _grams(data: np.ndarray) -> np.ndarray:
    """Every ``Q`` consecutive bytes as one integer."""
    n = max(len(data) - Q + 1, 0)
    return np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)).copy() if n else np.zeros(0, np.uint64)


def banded_end(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits of ``item`` against any part of ``text`` within a band, and that part's end.

    The band holds the cells whose text position less item position lies in
    ``low .. low + width``.
    """
    far = len(item) + width + 1
    step = np.arange(width + 1)
    row = np.where((low + step >= 0) & (low + step <= len(text)), 0, far)
    for i, byte in enumerate(item, 1):
        at = low + step + i
        valid = (at >= 0) & (at <= len(text))
        same = text[np.clip(at - 1, 0, len(text) - 1)] == byte
        now = row + np.where(same & (at >= 1), 0, np.where(at >= 1, 1, far))
        now[:-1] = np.minimum(now[:-1], row[1:] + 1)
        now = np.where(valid, now, far)
        row = np.minimum(now, np.minimum.accumulate(now - step) + step)
        row[~valid] = far
    best = int(row.argmin())
    return int(row[best]), low + best + len(item)


class Items:
    """The q-gram index of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], edits: float):
        self.ids = [i for i, _ in items]
        self.texts = [_SAME[np.frombuffer(t, np.uint8)] for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        self.budget = (sizes * edits).astype(np.int64)
        self.least = np.maximum(sizes - Q + 1 - self.budget * Q, 1)
        # each item's bands are as wide as its own edits ask for
        self.step = self.budget + 1
        grams = [_grams(t) for t in self.texts]
        codes = np.concatenate(grams)
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.codes * _FACTOR) >> _SLOTS] = True

    def bands(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals of the bands with enough shared q-grams."""
        codes = _grams(data)
        at = np.flatnonzero(self.likely[(codes * _FACTOR) >> _SLOTS])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[found] == codes[at]
        at, found = at[real], found[real]
        counts = self.first[found + 1] - self.first[found]
        entry = np.repeat(self.first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[entry]
        longest = max(map(len, self.texts))
        half = (np.repeat(at, counts) - self.place[entry] + longest) // self.step[item]
        key, shared = np.unique(item * (1 << 32) + half, return_counts=True)
        # a band is two neighbouring halves
        after = np.minimum(np.searchsorted(key, key + 1), len(key) - 1)
        total = shared + np.where(key[after] == key + 1, shared[after], 0) if len(key) else shared
        before = np.searchsorted(key, key - 1)
        alone = key[np.minimum(before, len(key) - 1)] != key - 1 if len(key) else np.zeros(0, bool)
        enough = total >= self.least[key >> 32]
        first = enough | (alone & (shared >= self.least[key >> 32]))
        key = key[first]
        return key >> 32, (key & (2**32 - 1)) * self.step[key >> 32] - longest


def _find(items: Items):
    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            data = _SAME[data]
            ids, out = batch.column("doc_id").to_pylist(), {}
            for item, low in zip(*map(np.ndarray.tolist, items.bands(data))):
                text, budget, width = items.texts[item], int(items.budget[item]), 2 * int(items.step[item])
                # the band may touch several documents
                first, last = np.searchsorted(offsets, np.clip([low - budget, low + width + len(text) + budget], 0, len(data) - 1), "right") - 1
                for doc in range(int(first), int(last) + 1):
                    a = max(int(offsets[doc]), low - budget)
                    own = data[a : min(int(offsets[doc + 1]), low + width + len(text) + budget)]
                    if len(own) < len(text) - budget:
                        continue
                    exact = own.tobytes().find(text.tobytes())
                    if exact >= 0:
                        edits, start, end = 0, exact, exact + len(text)
                    elif not budget or not len(own):
                        continue
                    else:
                        edits, end = banded_end(text, own, low - a - budget, width + 2 * budget)
                        if edits > budget:
                            continue
                        back = own[:end][::-1]
                        start = end - banded_end(text[::-1], back, -budget, 2 * budget)[1]
                    begin = int(a - offsets[doc])
                    found = (edits, begin + max(start, 0), begin + end)
                    # neighbouring bands report the same passage
                    place = (doc, item, found[1] // max(len(text), 1))
                    near = [p for p in ((doc, item, place[2] + d) for d in (-1, 0, 1)) if p in out and abs(out[p][1] - found[1]) < len(text) // 2]
                    if near:
                        out[near[0]] = min(out[near[0]], found)
                    else:
                        out[place] = found
            rows = [(ids[d], items.ids[i], s, e, n) for (d, i, _), (n, s, e) in out.items()]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "end", "edits"])

    return run


def _phrases(words: np.ndarray, count: int) -> np.ndarray:
    """A hash of each ``count`` words in a row."""
    total = np.zeros(max(len(words) - count + 1, 0), np.uint64)
    for i in range(count if len(total) else 0):
        total = mix(total * np.uint64(3) + words[i : i + len(total)])
    return total


def _find_short(items: list[tuple[int, bytes]]):
    """Items as runs of words, whatever signs stand between them."""
    data = np.frombuffer(b"".join(t for _, t in items), np.uint8)
    words, ends = word_hashes(_CUT[data], np.cumsum([0, *(len(t) for _, t in items)]))
    known: dict[int, dict[int, list[int]]] = {}
    for (item_id, _), a, b in zip(items, ends[:-1], ends[1:]):
        if b > a:
            known.setdefault(int(b - a), {}).setdefault(int(_phrases(words[a:b], b - a)[0]), []).append(item_id)
    codes = {count: np.array(list(found), np.uint64) for count, found in known.items()}

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            cut = _CUT[data]
            words, ends = word_hashes(cut, offsets)
            # a text's edge parts words too
            inside = np.insert(cut != 32, offsets[1:-1], False)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
            shift = np.searchsorted(offsets[1:-1] + np.arange(len(offsets) - 2), edges)
            begin, end = (edges - shift)[::2], (edges - shift)[1::2]
            doc = np.searchsorted(ends, np.arange(len(words)), "right") - 1
            ids, rows = batch.column("doc_id").to_pylist(), []
            for count, found in known.items():
                phrases = _phrases(words, count)
                for i in np.flatnonzero(np.isin(phrases, codes[count])).tolist():
                    if doc[i] == doc[i + count - 1]:
                        at = int(offsets[doc[i]])
                        rows += [(ids[doc[i]], item, int(begin[i]) - at, int(end[i + count - 1]) - at, 0) for item in found[int(phrases[i])]]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], ["doc_id", "item_id", "start", "end", "edits"])

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = 0.08, shortest: int = 40, block_bytes: int = 4 << 20) -> DataFrame:
    """Each benchmark passage in a document: ``doc_id, item_id, start, end, edits`` (byte span).

    ``edits`` is the share of an item's bytes that may differ, up to 0.1. Items
    under ``shortest`` bytes must occur word for word, as a near match would often be
    chance; one without letters or digits is never found. The items are sent to the executors in blocks of ``block_bytes``; a larger benchmark takes
    several passes over the documents. Null and empty texts hold no passage.
    Other columns are ignored.
    """
    if not 0 <= edits <= 0.1:
        raise ValueError("edits must lie between 0 and 0.1")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    spark = documents.sparkSession
    leaks = spark.createDataFrame([], _LEAK)
    searches = (
        (items.filter(F.octet_length("text") >= shortest), lambda block: _find(Items(block, edits))),
        (items.filter(F.octet_length("text") < shortest), _find_short),
    )
    for some, search in searches:
        block, size = [], 0
        for item_id, text in some.toLocalIterator():
            block.append((item_id, bytes(text)))
            size += len(text)
            if size >= block_bytes:
                leaks = leaks.union(texts.mapInArrow(search(block), _LEAK))
                block, size = [], 0
        if block:
            leaks = leaks.union(texts.mapInArrow(search(block), _LEAK))
    return leaks


def run_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
