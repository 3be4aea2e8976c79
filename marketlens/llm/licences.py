"""Licence notices in documents, found by a trained paragraph classifier.

Every line of a text is looked at alone and, as notices are often wrapped, together
with its neighbours up to the next line without words. A multinomial logistic
regression over the words and word pairs names the licence family or ``none``. It is trained here on
known notices, varied at random, and on ordinary paragraphs of the corpus. A
*temperature*, fitted on variations kept apart, makes its probabilities honest; a
paragraph whose best family stays below the bar counts as unknown. A prediction
holds only if the paragraph also contains most of the words of one of the
family's notices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import mix, text_blocks, word_hashes

# Short notices by licence family, as projects and works carry them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "proprietary": ["All rights reserved.", "Unauthorized copying of this file, via any medium, is strictly prohibited."],
}
SLOTS, VARIANTS, STEPS, ORDINARY = 4096, 40, 100, 1000
_CUT = np.full(256, ord(" "), np.uint8)  # letters and digits stay, all else parts words
_KEEP = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 10]
_CUT[_KEEP] = _KEEP
_FOUND = "doc_id long, line int, family string, probability double, overlap double, text string"


def _line_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines as offsets in the bytes and among the words; word hashes; slots of words and pairs."""
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.unique(np.concatenate([offsets, breaks]))
    words, ends = word_hashes(_CUT[data], lines)
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = mix(words[:-1] * np.uint64(3) + words[1:])
    heads = ends[:-1][ends[:-1] < len(words)]
    pairs[heads] = words[heads]
    return lines, ends, words, np.stack([words, pairs]) % np.uint64(SLOTS)


@dataclass
class LicenceModel:
    """Weights per n-gram slot and class (``none`` first), with the notices' word sets."""

    weights: np.ndarray
    base: np.ndarray
    temperature: float
    notices: list[list[np.ndarray]]

    def __post_init__(self):
        # per family the notices of others that hold all words of one of its own, and more
        inside = lambda short, long: len(short) < len(long) and np.isin(short, long).all()
        self.longer = [
            sorted(
                ((other, n) for other, notices in enumerate(self.notices) if notices is not own for n in notices if any(inside(m, n) for m in own)),
                key=lambda found: -len(found[1]),
            )
            for own in self.notices
        ]

    def sums(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Summed weights of each line."""
        full = np.flatnonzero(np.diff(ends))
        out = np.zeros((len(ends) - 1, len(self.base)), np.float32)
        if len(full):
            out[full] = np.add.reduceat(self.weights[slots[0]] + self.weights[slots[1]], ends[:-1][full], axis=0)
        return out

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Class probabilities of passages of ``counts`` words; one without words is ``none``."""
        logits = (sums / np.sqrt(2 * np.maximum(counts, 1))[:, None] + self.base) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        out = odds / odds.sum(axis=1, keepdims=True)
        out[counts == 0] = np.arange(len(self.base)) == 0
        return out

    def overlap(self, family: int, words: np.ndarray) -> float:
        """The largest share of a notice's words that the line holds."""
        return max(float(np.isin(n, words).mean()) for n in self.notices[family])

    def named(self, chances: np.ndarray, words: np.ndarray) -> tuple[int, float]:
        """The family of a passage and its probability.

        Some notices differ by one word only, as GPL and LGPL do. If the passage holds
        the whole longer notice, that one's family takes over the other's chance; of several, the longest counts.
        """
        family = int(chances[1:].argmax())
        for other, notice in self.longer[family]:
            if np.isin(notice, words).all():
                return other, float(chances[family + 1] + chances[other + 1])
        return family, float(chances[family + 1])


def _windows(sums: np.ndarray, ends: np.ndarray, heads: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring lines that a notice of ``longest`` words may be wrapped over.

    Yields the number of lines, the first lines and the summed weights. ``heads``
    are the first lines of texts. A window holds no line without words, and the
    lines between its first and last have fewer words than the notice.
    """
    counts = np.diff(ends)
    breaks = counts == 0
    breaks[heads] = True
    part = np.cumsum(breaks)
    first, total, size = np.flatnonzero(counts), sums[counts > 0], 1
    while len(first):
        size += 1
        last = first + size - 1
        fits = last < len(counts)
        fits[fits] = part[last[fits]] == part[first[fits]]
        fits[fits] = ends[last[fits]] - ends[first[fits] + 1] < longest
        first, total = first[fits], total[fits] + sums[last[fits]]
        if len(first):
            yield size, first, total


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.replace("\n", " ").encode() + b"\n" for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def fit(ordinary: list[str], notices: dict[str, list[str]] = NOTICES, seed: int = 0) -> LicenceModel:
    """Train on varied notices and ordinary paragraphs; every fourth row only sets the temperature."""
    rng = np.random.default_rng(seed)
    filler = np.array(" ".join(ordinary).split() or ["and"])
    texts, labels = list(ordinary), [0] * len(ordinary)
    for label, family in enumerate(notices.values(), 1):
        for notice in family:
            for i in range(VARIANTS):
                words = [w for w in notice.split() if i == 0 or rng.random() > 0.05]
                around = [str(rng.choice(filler)) for _ in range(rng.integers(0, 5) if i else 0)]
                texts.append(" ".join(words + around if i % 2 else around + words))
                labels.append(label)
        # words of notices in another order are no licence
        for _ in range(VARIANTS // 4):
            texts.append(" ".join(rng.permutation(family[0].split())[:3].tolist() + [str(rng.choice(filler)) for _ in range(9)]))
            labels.append(0)
    _, ends, _, slots = _line_grams(*_joined(texts))
    x = np.zeros((len(texts), SLOTS), np.float32)
    line = np.repeat(np.arange(len(texts)), np.diff(ends))
    for s in slots:
        np.add.at(x, (line, s.astype(np.int64)), 1)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    y = np.eye(len(notices) + 1, dtype=np.float32)[labels]
    apart = np.arange(len(texts)) % 4 == 3
    weights, base = np.zeros((SLOTS, y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    balance = 1 / np.maximum(y.sum(axis=0), 1)[np.array(labels)][~apart]
    balance = (balance / balance.mean())[:, None]

    def predicted(rows: np.ndarray, temperature: float = 1.0) -> np.ndarray:
        logits = (rows @ weights + base) / temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    own, truth = x[~apart], y[~apart]
    for _ in range(STEPS):
        error = (truth - predicted(own)) * balance / len(own)
        weights += 20 * (own.T @ error) - 1e-4 * weights
        base += 5 * error.sum(axis=0)
    loss = lambda t: -float(np.log((predicted(x[apart], t) * y[apart]).sum(axis=1) + 1e-9).mean())
    temperature = min(np.geomspace(0.2, 5, 30).tolist(), key=loss)
    sets = [[np.unique(_line_grams(*_joined([n]))[2]) for n in family] for family in notices.values()]
    return LicenceModel(weights, base, temperature, sets)


def find_licences(documents: DataFrame, model: LicenceModel, families: Iterable[str] = NOTICES, least: float = 0.6, overlap: float = 0.75) -> DataFrame:
    """Each licence notice: ``doc_id, line, family, probability, overlap, text``.

    A notice wrapped over several lines is one row with its first line's number and
    the text of all its lines. A passage that is no ``none`` but reaches neither ``least`` for one family nor
    ``overlap`` with its notices is reported as ``unknown`` if it speaks of a licence
    with at least half of a notice's words, and left out otherwise. Null and empty
    texts hold no notice. Other columns are ignored.
    """
    names = list(families)
    # the model keeps distinct words; a notice has less than twice as many in all
    longest = max(len(notice) for family in model.notices for notice in family) * 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            lines, ends, words, slots = _line_grams(data, offsets)
            sums = model.sums(slots, ends)
            heads = np.searchsorted(lines, offsets[:-1][offsets[:-1] < len(data)])
            found = []
            for size, first, total in chain([(1, np.arange(len(sums)), sums)], _windows(sums, ends, heads, longest)):
                chances = model.probabilities(total, ends[first + size] - ends[first])
                for at in np.flatnonzero(chances[:, 0] < 0.5).tolist():
                    i = int(first[at])
                    own = words[ends[i] : ends[i + size]]
                    family, chance = model.named(chances[at], own)
                    share = model.overlap(family, own)
                    sure = chance >= least and share >= overlap
                    if sure or share >= 0.5:
                        # single lines that name a family come first, then the fullest and shortest windows
                        found.append((not sure, size > 1, -share, size, i, family, chance))
            rows, ids, taken = [], batch.column("doc_id").to_pylist(), np.zeros(len(sums), bool)
            for unsure, _, share, size, i, family, chance in sorted(found):
                if not taken[i : i + size].any():
                    taken[i : i + size] = True
                    doc = int(np.searchsorted(offsets, lines[i], "right")) - 1
                    nth = i - int(np.searchsorted(lines, offsets[doc]))
                    text = data[lines[i] : lines[i + size]].tobytes().decode(errors="replace").strip()
                    rows.append((ids[doc], nth, "unknown" if unsure else names[family], chance, -share, text))
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _FOUND.split(", ")])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _FOUND)


def train_licences(documents: DataFrame, rows: int = ORDINARY) -> LicenceModel:
    """Fit with one line each of at most ``rows`` documents, picked by a hash, as ordinary text."""
    picked = documents.filter("text IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.join(F.broadcast(picked.distinct()), "doc_id", "left_semi")
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int"))
    ordinary = texts.select(line.alias("line")).filter("line != '' AND NOT line ILIKE '%licen%'")
    return fit(sorted(r.line for r in ordinary.collect())[:rows])


def run_licences(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in all documents."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return find_licences(documents, train_licences(documents))
