"""Benchmark leaks against plain edit distances, with made-up items and documents."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.decontamination import banded_end, find_leaks


def fewest_edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1))
    return min(row)


def changed(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "#", text[i] + "#"]) + text[i + 1 :]
    return text


def test_banded_alignment():
    rng = random.Random(4)
    for _ in range(40):
        item = "".join(rng.choice("abcd ") for _ in range(60))
        lead = rng.randrange(12)
        text = "x" * lead + changed(rng, item, rng.randrange(5)) + "yy"
        a, b = (np.frombuffer(t.encode(), np.uint8) for t in (item, text))
        assert banded_end(a, b, lead - 8, 16)[0] == fewest_edits(item.encode(), text.encode())


def test_equals_plain_search(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choice(["the", "of", "and", "ring", "éto", "ing"]) + rng.choice(["", "th", "er", "nd"]) for _ in range(n))
    items = [(i, words(rng.randrange(14, 60))) for i in range(12)] + [(50, None), (51, ""), (52, "the of")]
    docs = [(0, None), (1, ""), (2, "the of")]
    for i in range(3, 45):
        text = words(rng.randrange(1, 90))
        if i % 2:
            item = items[rng.randrange(12)][1]
            item = changed(rng, item, rng.randrange(0, len(item) // 8)) if i % 4 == 1 else item.upper().replace(" ", "\n")
            text = text + " " + item + rng.choice(["", " " + text])
        docs.append((i, text))
    low = lambda t: (t or "").encode().lower().replace(b"\n", b" ")
    want = {(d, i) for d, t in docs for i, x in items if len(low(x)) >= 40 and fewest_edits(low(x), low(t)) <= int(len(low(x)) * 0.08)}
    for size in (4 << 20, 300):
        found = find_leaks(
            spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"),
            block_bytes=size,
        ).collect()
        short = {(r.doc_id, r.start) for r in found if r.item_id == 52}
        assert short == {(d, len(t[: m.start()].encode())) for d, t in docs for m in re.finditer(r"\bthe\s(?=of\b)", t or "", re.I)}
        found = [r for r in found if r.item_id != 52]
        assert {(r.doc_id, r.item_id) for r in found} == want
        assert len(found) == len(want)
        for r in found:
            part = low(dict(docs)[r.doc_id])[r.start : r.end]
            assert fewest_edits(low(dict(items)[r.item_id]), part) == r.edits


def test_long_and_short_items_together(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    items = [(1, letters(60)), (2, letters(5000))]
    docs = [(i, letters(100)) for i in range(90)]
    docs[40] = (40, letters(20) + items[0][1] + letters(20))
    docs[60] = (60, letters(20) + changed(rng, items[0][1], 2) + letters(20))
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(40, 1), (60, 1)]


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote it?"), (2, "who"), (3, "?!"), (4, "größte Stadt"), (5, "it who"), (6, "who")]
    docs = [(1, "Q: who  WROTE, it"), (1, "Q: who  WROTE, it"), (2, "whoever wrote it"), (3, "die GRößTE stadt"), (4, None), (5, ""), (6, "it"), (7, "who"), (None, "who")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(0)).withColumn("start", F.lit(0)).coalesce(1)
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted(((r.doc_id or 0, r.item_id, r.start, r.end) for r in found))
    assert got == sorted([(1, 1, 3, 17), (1, 2, 3, 6), (1, 6, 3, 6)] * 2 + [(3, 4, 4, 18), (7, 2, 0, 3), (7, 6, 0, 3), (0, 2, 0, 3), (0, 6, 0, 3)])


def test_repeated_rows_and_a_very_long_text(spark):
    item = "a question that a model must not have read before it is asked"
    long = "filler words " * 80_000 + item + " more" * 1000
    df = spark.createDataFrame([(1, long), (2, item), (2, item)], "doc_id long, text string")
    found = find_leaks(df, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(1, 13 * 80_000), (2, 0), (2, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a" * 99)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a" * 60)], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs, items).first().edits == 0
