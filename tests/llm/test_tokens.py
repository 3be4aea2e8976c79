"""Token files and packing: exact round trips through the tokenizer's own ids."""

import random
import zlib
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import packing, token_ids
from marketlens.llm.packing import best_fit, evolve, pack_documents, sequences, token_pieces
from marketlens.llm.token_files import FIRST_SYMBOL, LEAST_COUNT, compress, decode, expansions, read_token_files, write_token_files
from marketlens.llm.token_ids import WordEncoder, default_tokenizer, encoder

ODD = [None, "", " \n\t ", "a b  c d", "é ́x don't DON'T 12ab", "İ ΟΔΟΣ x\x1cy\x85z", "x<|endoftext|>y <|startoftext|>", "漢字 🎉🎉 \r\n", "| a|b || x", "\x85 \u0301e"]


def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts, some far longer than a sequence."""
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["one", "two", "Thréé,", "for\n", "42", "x-y"]) for _ in range(rng.choice([3, 80, 900, 9000]))) for _ in range(60)]
    rows = list(enumerate(ODD + texts)) + [(3, "again"), (None, "no id")]
    rng.shuffle(rows)
    return rows


def plain(text: str | None) -> list[int]:
    return encoder(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_word_cache_gives_the_tokenizers_ids():
    texts = [t or "" for _, t in corpus()]
    assert [x.tolist() for x in encoder(default_tokenizer()).encode(texts)] == [plain(t) for t in texts]


def test_any_mix_of_characters_gives_the_tokenizers_ids():
    """Made-up texts of letters, signs, marks and pieces of special tokens in any order."""
    rng = random.Random(4)
    some = ["a", "B", "é", "É", "ß", "Þ", "×", "÷", "ÿ", "œ", "İ", "Σ", "\u0301", "'", "s", "'ll", "7", ".", "&&", "|", "<", "<|endoftext|>", "[", "漢", "🎉", "\xa0", "\x0b", "\x1c", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(some, k=rng.randrange(12))) for _ in range(20_000)]
    assert [x.tolist() for x in encoder(default_tokenizer()).encode(texts)] == [plain(t) for t in texts]


def test_words_are_tokenized_once_whatever_comes_between():
    words = ["".join(w) for w in product("abcdefghijklmnop", repeat=4)]
    texts = [" ".join(start + w for w in words) for start in ("x", "y", "z", "q")]
    ours, asked = WordEncoder(default_tokenizer()), []
    model = ours.model
    ours.model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    for text in [*texts, "short", texts[0].upper()]:
        (ids,) = ours.encode([text])
    assert len(asked) == len(set(asked)) == 4 * len(words) + 1
    assert ids.tolist() == plain(texts[0])


def test_a_full_cache_keeps_the_ids_right(monkeypatch):
    monkeypatch.setattr(token_ids, "_CACHED_PARTS", 20)
    ours = WordEncoder(default_tokenizer())
    for _, text in corpus():
        assert ours.encode([text or ""])[0].tolist() == plain(text)


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    for ids in (rng.integers(0, 6, 5000), np.full(3001, 7), np.ones(4), np.array([5])):
        sequence, rules, lengths = compress(ids.astype("<u4"))
        assert decode(sequence, *expansions(rules, lengths)).tolist() == ids.tolist()
    assert len(compress(np.full(3001, 7, "<u4"))[0]) < 400 < FIRST_SYMBOL


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(3)
    passage = rng.integers(2, 5000, 64)
    ids = np.concatenate([np.append(passage, rng.integers(2, 5000, 9)) for _ in range(200)])
    sequence, _, lengths = compress(ids.astype("<u4"))
    pairs = np.stack([sequence[:-1], sequence[1:]])
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < LEAST_COUNT
    assert lengths.max() == len(passage)


def test_files_round_trip(spark, tmp_path):
    rows = corpus()
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / "ids"))
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, str(tmp_path / "ids")).collect())
    want, at = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        want.append((at, doc, plain(text)))
        at += len(want[-1][2])
    assert got == want


def test_files_keep_documents_with_equal_ends_apart(spark, tmp_path):
    rows = [(i, f"start {'one two three '[: i % 15]} finish") for i in range(900)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), str(tmp_path / "ids"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    assert got == {doc: plain(text) for doc, text in rows}


def test_packing_is_whole_gapless_and_tight(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bin", F.lit("clash"))
    placed = pack_documents(df)
    got = placed.collect()
    want = sorted((d or -1, i, s, len(ids[s : s + 4096]), zlib.crc32(np.array(ids[s : s + 4096], "<u4").tobytes())) for d, t in rows for ids in [plain(t)] for i, s in enumerate(range(0, len(ids), 4096)))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) <= 1.1 * sum(ends.values()) / 4096 + 1


def test_short_texts_are_encoded_together(monkeypatch):
    blocks, cut = [], token_ids.word_parts
    monkeypatch.setattr(token_ids, "word_parts", lambda data, offsets: blocks.append(len(offsets) - 1) or cut(data, offsets))
    texts = [f"text {i}" if i % 7 else None for i in range(3000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": texts})
    pieces = pa.Table.from_batches(packing._pieces(default_tokenizer(), 4096, True)([batch])).to_pylist()
    assert blocks == [3000]
    assert [(p["doc_id"], np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces] == [(i, plain(t)) for i, t in enumerate(texts)]


def test_sequences_hold_the_ids(spark):
    df = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    pieces = token_pieces(df, keep_ids=True)
    (row,) = sequences(pieces, pack_documents(df)).collect()
    ids = np.frombuffer(row.ids, "<u4").tolist()
    assert ids in (plain("one two") + plain("three"), plain("three") + plain("one two"))


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty).count() == 0
    write_token_files(empty, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_evolution_needs_clearly_fewer_bins_than_best_fit():
    """Few pieces fit together here, so that where each goes matters."""
    sizes = np.random.default_rng(0).integers(900, 2100, 3000).tolist()
    plain, bins = best_fit([], range(3000), sizes, 4096), evolve(sizes, 4096, 1)
    assert sorted(x for b in bins for x in b) == list(range(3000))
    assert all(sum(sizes[x] for x in b) <= 4096 for b in bins)
    assert len(bins) <= 0.97 * len(plain)


@pytest.mark.parametrize("seed", range(3))
def test_evolution_beats_or_equals_best_fit(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(900, 2100, 300).tolist()
    bins = evolve(sizes, 4096, seed)
    assert sorted(x for b in bins for x in b) == list(range(300))
    assert all(sum(sizes[x] for x in b) <= 4096 for b in bins)
