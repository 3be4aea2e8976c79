"""Repeat removal against a brute-force scan of every window."""

import hashlib
import random

import numpy as np

from marketlens.llm.substring_dedup import front_code, merge_runs, remove_repeats


def brute(docs: list[tuple[int, str | None]], length: int) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            window = raw[i : i + length]
            if window in seen:
                gone[i : i + length] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc] = (len(raw), hashlib.sha256(kept).hexdigest(), spans)
    return out


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts with whole and partial copies, edits, runs and odd rows."""
    rng = random.Random(seed)
    words = ["alpha", "bé", "gam", "delta", "ep", "zêta", "eta", "th", "iota", "kap"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))
    shared = text(40)
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "x" * 700), (3, "ab " * 300), (4, "short")]
    for i in range(5, 60):
        kind, own = i % 5, text(rng.randrange(5, 90))
        if kind == 1:
            own = own[: rng.randrange(len(own))] + shared[rng.randrange(60) :] + own
        elif kind == 2:
            own = docs[rng.randrange(5, i)][1]
        elif kind == 3:
            base = docs[rng.randrange(5, i)][1]
            cut = rng.randrange(len(base))
            own = base[:cut] + "#" + base[cut:] + shared[:150]
        docs.append((i, own))
    # shared endings of 32 to 99 bytes, too short to count as repeats
    ending = text(40).replace("é", "e").replace("ê", "e")[:99]
    docs += [(60 + i, text(30) + ending[-n:]) for i, n in enumerate([*range(32, 100, 3), 99, 98])]
    return docs


def test_equals_brute_force(spark):
    for seed in (1, 2):
        docs = corpus(seed)
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {
            r.doc_id: (r.n_bytes, hashlib.sha256(r.kept).hexdigest(), len(r.removed))
            for r in remove_repeats(df).collect()
        }
        assert got == brute(docs, 100)


def test_long_windows(spark):
    docs = corpus(3) + [(200, "y" * 900), (201, "z" + "y" * 700)]
    got = {r.doc_id: (r.n_bytes, hashlib.sha256(r.kept).hexdigest(), len(r.removed)) for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 300).collect()}
    assert got == brute(docs, 300)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, core string, place string, settled int, starts int"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "q" * 250, "a", "b", 1, 2), (None, "q" * 250, "a", "b", 1, 2)]
    got = {r.doc_id: len(r.kept) for r in remove_repeats(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: 1, None: 250}


def test_merge_of_front_coded_runs():
    rng = np.random.default_rng(3)
    runs = [np.array(sorted(rng.integers(1, 3, (n, 8), dtype=np.uint8).tolist()), np.uint8).reshape(-1, 8) for n in (5, 1, 40, 17, 9)]
    coded = [(a.astype(np.uint8).tobytes(), b) for a, b in map(front_code, runs)]
    heads, merged, shares = [0] * len(runs), [], []
    for run, shared in merge_runs(coded, 8):
        merged.append(runs[run][heads[run]].tolist())
        heads[run] += 1
        shares.append(shared)
    assert merged == sorted(sum((r.tolist() for r in runs), []))
    for a, b, n in zip(merged, merged[1:], shares[1:]):
        assert n == next((i for i in range(8) if a[i] != b[i]), 8)
