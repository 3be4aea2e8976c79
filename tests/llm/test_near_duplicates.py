"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

import pytest

from marketlens.llm import near_duplicates as module
from marketlens.llm.components import components
from marketlens.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(docs: list[tuple[int, str | None]]) -> dict:
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [module.BLOCK_MEMBERS, 2])
def test_equals_all_pairs(spark, monkeypatch, block):
    """Made-up texts: chains of edited copies, exact copies, short and odd ones."""
    monkeypatch.setattr(module, "BLOCK_MEMBERS", block)
    rng = random.Random(5)
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "É two"), (6, "é two")]
    for i in range(7, 160):
        words = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(5, 300))]
        if i % 3 and i > 10:
            words = (docs[rng.randrange(7, i)][1] or "").split()
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "edit" + str(rng.randrange(9))
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == brute(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string, id int, component string, band int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c", 1, "", 1), (4, "a b c", 1, "", 1), (4, "a b c", 1, "", 1), (9, "a b c", 1, "", 1)]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 40)] + [(3, 39)]
    got = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, *range(7, 40)]}
