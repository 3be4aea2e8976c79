"""Document quality from a generalised additive model with pairwise interactions.

The score is the logistic function of a sum of lookup tables: one per text
feature and one per pair of features that interact. The tables are learned by
cyclic boosting. In turn, each feature gets a shallow tree fitted to the current
errors, and the tree is added to the feature's table in small steps. Afterwards
the pairs that explain most of the remaining error are boosted the same way.
Scoring looks up a bin per feature and adds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import frees_memory, text_blocks, word_hashes

_CLASS = np.zeros(256, np.uint8)  # 1 lower case, 2 upper case, 3 digit, 4 sign, 5 bar or bracket, 6 line break
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[ord(c) for c in "!#$%&*+=@^~?"]] = 4
_CLASS[[ord(c) for c in "|<>[]{}\\/_`"]] = 5
_CLASS[10] = 6

FEATURES = (
    "log_bytes", "upper", "digits", "signs", "brackets", "line_breaks", "word_bytes",
    "distinct_words", "repeated_next", "commonest_word", "repeated_lines", "worst_signs",
)
SAMPLE_ROWS, BINS, ROUNDS, PAIRS, RATE = 20_000, 32, 150, 6, 0.15


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; all but the first are shares or means."""
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), len(FEATURES)))
    out[:, 0] = np.log1p(sizes)
    kind = _CLASS[data]
    whole = np.maximum(sizes, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / whole

    for i in range(2, 7):
        out[:, i - 1] = share(kind == i)
    words, ends = word_hashes(data, offsets)
    counts = np.maximum(np.diff(ends), 1)
    out[:, 6] = sizes / counts
    next_same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    signs = np.concatenate([[0], np.cumsum(kind == 4)])
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if a == b:
            continue
        own = np.sort(words[a:b])
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        out[i, 7] = (len(cuts) - 1) / (b - a)
        out[i, 8] = (next_same[b - 1] - next_same[a]) / (b - a)
        out[i, 9] = np.diff(cuts).max() / (b - a)
        text = data[offsets[i] : offsets[i + 1]]
        lines = text.tobytes().split(b"\n")
        out[i, 10] = 1 - len(set(lines)) / len(lines)
        steps = signs[offsets[i] : offsets[i + 1] + 1 : 200]
        out[i, 11] = np.diff(steps).max() / 200 if len(steps) > 1 else out[i, 3]
    return out


def _tree(errors: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin of a shallow regression tree over ordered bins."""
    e, w = np.concatenate([[0], np.cumsum(errors)]), np.concatenate([[0], np.cumsum(weights)])
    out = np.zeros(len(errors))

    def grow(a: int, b: int, left: int) -> None:
        if left and b - a > 1:
            cut = np.arange(a + 1, b)
            gain = (e[cut] - e[a]) ** 2 / (w[cut] - w[a] + 1) + (e[b] - e[cut]) ** 2 / (w[b] - w[cut] + 1)
            if gain.max() > (e[b] - e[a]) ** 2 / (w[b] - w[a] + 1) + 1e-9:
                best = int(cut[gain.argmax()])
                grow(a, best, left - 1)
                grow(best, b, left - 1)
                return
        out[a:b] = (e[b] - e[a]) / (w[b] - w[a] + 1)

    grow(0, len(errors), depth)
    return out


def _pair_tree(errors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Best split into four quadrants of a grid of bins, and what it explains."""
    e, w = errors.cumsum(0).cumsum(1), weights.cumsum(0).cumsum(1)
    parts = []
    for s in (e, w):
        row, column = s[:, -1:], s[-1:, :]
        parts.append(np.stack([s, row - s, column - s, s[-1, -1] - row - column + s]))
    value = parts[0] / (parts[1] + 1)
    gain = (parts[0] * value).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty(errors.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value[:, i, j]
    return out, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables per feature and per pair of features, learned from ``rows`` labels."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    rows: int = 0

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive label for each row."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels 0 or 1; without rows every score is 0.5."""
    if not len(y):
        return AdditiveModel(0.0, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    mean = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges], rows=len(y))
    bins, total = model.bins(x), np.full(len(y), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            errors, weights = residuals()
            step = RATE * _tree(np.bincount(b, errors, len(table)), np.bincount(b, weights, len(table)))
            table += step
            total += step[b]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.tables[i]), len(model.tables[j])
        return np.bincount(bins[i] * shape[1] + bins[j], values, shape[0] * shape[1]).reshape(shape)

    errors, weights = residuals()
    gains = {p: _pair_tree(grid(*p, errors), grid(*p, weights))[1] for p in itertools.combinations(range(len(bins)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            errors, weights = residuals()
            step = RATE * _pair_tree(grid(i, j, errors), grid(i, j, weights))[0]
            table += step
            total += step[bins[i], bins[j]]
    return model


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); null labels are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    known = known.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            x = text_features(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(x.tolist(), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    rows = sorted(texts.mapInArrow(run, "doc_id long, quality double, x array<double>").collect())
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.quality for r in rows]))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for every row; a null text is scored as an empty one. Other columns are ignored."""

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(text_features(data, offsets)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Train on the labelled documents that are not held out and score all documents."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train_quality(documents, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out()))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
