"""Language of a text by cross-parsing against sample text of each language.

Each language keeps a suffix automaton of its sample, which accepts every
substring. A text is cut into phrases: each is the longest match from the current
position on. Text in the sample's own language gives long matches and thus few
phrases. ``phrases * log2(sample length)`` estimates the bits needed, and the
cheapest language wins.

The automata are flat transition tables, so numpy follows many stretches of text
at once: a step advances all of them by one byte in every language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import text_blocks

SAMPLE_TEXTS, SAMPLE_CHARS, SHORT_CHARS, STRETCH = 60, 20_000, 1_000, 512
_NUMERAL_OR_LETTER = re.compile(r"[^\W\d_]")
_SYMBOL = np.zeros(256, np.uint8)  # 1 blank, 2-27 letters, 28 others, then bytes of longer characters
_SYMBOL[:128], _SYMBOL[[9, 10, 13, 32]] = 28, 1
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(2, 28)
_SYMBOL[128:192] = 29 + np.arange(64) % 64
_SYMBOL[192:] = 93 + np.arange(64) % 35
SYMBOLS = 128


def suffix_automaton(symbols: Iterable[int]) -> np.ndarray:
    """Transitions of the smallest automaton for all substrings; -1 where there is none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    table = np.full((len(moves), SYMBOLS), -1, np.int32)
    for state, to in enumerate(moves):
        table[state, list(to)] = list(to.values())
    return table


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; numerals such as ``½`` and ``Ⅷ`` are none."""
    return any(m.group().isalpha() for m in _NUMERAL_OR_LETTER.finditer(text or ""))


@dataclass
class LanguageModel:
    """One transition table for all languages; a negative entry also ends a phrase."""

    names: list[str]
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits needed for each text (row) in each language (column)."""
        sizes = np.diff(offsets)
        parts = -(-sizes // STRETCH)
        doc = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = offsets[doc] + nth * STRETCH
        long = np.minimum(offsets[doc + 1] - start, STRETCH)
        order = np.argsort(-long, kind="stable")
        doc, start, long = doc[order], start[order], long[order]
        state = np.repeat(self.roots[:, None], len(doc), axis=1)
        phrases = np.ones((len(self.names), len(doc)), np.int32)
        symbols = _SYMBOL[data].astype(np.int64)
        alive = np.searchsorted(-long, -np.arange(int(long.max(initial=0))), "left")
        for step, n in enumerate(alive):
            to = self.table[state[:, :n] * SYMBOLS + symbols[start[:n] + step]]
            ended = to < 0
            phrases[:, :n] += ended
            state[:, :n] = np.where(ended, ~to, to)
        out = np.stack([np.bincount(doc, p, len(sizes)) for p in phrases], axis=1)
        return out * self.bits


def fit(samples: dict[str, bytes]) -> LanguageModel:
    """Build the automata of all sample texts."""
    names, tables, roots, at = sorted(samples), [], [], 0
    for name in names:
        table = suffix_automaton(_SYMBOL[np.frombuffer(samples[name], np.uint8)].tolist())
        # without a match the phrase ends and the next one starts with this byte
        restart = np.maximum(table[0], 0)
        tables.append(np.where(table >= 0, table + at, ~(restart + at)))
        roots.append(at)
        at += len(table)
    bits = np.array([np.log2(len(samples[n]) + 2) for n in names])
    return LanguageModel(names, np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32), np.array(roots, np.int64), bits)


def train_languages(documents: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit on a bounded sample of labelled documents: up to ``texts`` of each language, ``chars`` in all.

    Texts are taken whole, and those of up to ``SHORT_CHARS`` first, as many short texts show
    more of a language than a few long ones. Only a language whose shortest text exceeds
    ``chars`` learns from a part of it.
    """
    size = F.length("text")
    known = documents.filter("lang IS NOT NULL AND length(text) > 0").select("doc_id", "lang", size.alias("size"))
    first = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(SHORT_CHARS)), F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= texts)
    picked = picked.withColumn("total", F.sum("size").over(Window.partitionBy("lang").orderBy("nth"))).filter((F.col("total") <= chars) | (F.col("nth") == 1))
    rows = documents.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi").filter("lang IS NOT NULL")
    samples: dict[str, list[str]] = {}
    for row in sorted(rows.select("lang", F.substring("text", 1, chars).alias("text")).collect()):
        samples.setdefault(row.lang, []).append(row.text or "")
    return fit({k: "\n".join(v[:texts]).encode() for k, v in samples.items()})


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``; ``und`` with score 0 for a text that is null or has no letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch, data, offsets in text_blocks(batches):
            letters = np.array([has_letter(t) for t in batch.column("text").to_pylist()])
            if own.names:
                cost = own.costs(data, offsets)
                score = 1 / np.exp2(np.minimum(cost.min(axis=1, keepdims=True) - cost, 0)).sum(axis=1)
                names = np.where(letters, np.array(own.names, object)[cost.argmin(axis=1)], "und")
            else:
                score, names = np.zeros(len(letters)), np.full(len(letters), "und", object)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the labelled documents that are not held out; predict for all documents."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    predicted = predict_languages(documents, train_languages(documents.filter(~apart)))
    return predicted.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
