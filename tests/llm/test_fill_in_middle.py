"""Rearranged texts against a plain version that cuts with a pattern, and exact restoration."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fill_in_middle as fim

# Texts made up for the test.
TEXTS = [
    None, "", " ", "\n\t", "one", " one", "one ", "a b c  d\n\ne ", "já é 🎉  fim\x0b\x0c", "holds <P> a mark", "<S>", "<M", "< P>",
    "ends <", "S> begins", "<<<>>>", "long " * 9000, "x" * 3000, "é" * 2000, "\x00 a\x1f b",
]


def plain_version(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    spm = h[3] % 100 < suffix_first
    out = f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(units), "spm" if spm else "psm", len(p), len(m), out


def test_equals_plain_version_and_restores(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(None, "no id at all"), (3, "twice"), (3, "twice")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash")).withColumn("output", F.lit(1))
    done = fim.restore_texts(fim.fill_in_middle(df, percent=70)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in done), key=key) == sorted((plain_version(*r, percent=70) for r in rows), key=key)
    assert {r.form for r in done} == {"plain", "psm", "spm"}
    texts = sorted((r.doc_id or -1, r.restored) for r in done)
    assert texts == sorted((i or -1, t or "") for i, t in rows)


@pytest.mark.parametrize("window", [1, 2, 3, 100])
def test_windows_of_any_size_give_the_same_places(monkeypatch, window):
    monkeypatch.setattr(fim, "WINDOW", window)
    found = fim.places(10, np.array([0, 3, 3, 8]), np.array([5, 9, -3, 0]))
    assert np.concatenate([place for _, place in found]).tolist() == [5, 6, 7, 0, 1, 2, 3, 4, 8, 9]


def test_no_documents(spark):
    assert fim.restore_texts(fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
