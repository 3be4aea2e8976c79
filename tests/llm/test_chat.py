"""Formatted conversations: exact round trips of made-up chat turns with odd texts."""

import hashlib

from pyspark.sql import functions as F

from marketlens.llm.chat import conversation_digest, format_conversations, read_turns

TURNS = [
    (1, 1, "assistant", "b <|user|> ~1 ~0~"), (1, 0, "user", "a"), (1, 2, "assistant", "<"), (1, 3, "assistant", "|>x"), (1, 4, "user", ""),
    (2, 0, "assistant", "</s>[INST] ok [/INST]"), (2, 1, None, None), (2, 2, "+", "p+|>"), (2, 3, "+", "<|+|>"), (2, 3, "+", "<|+|>"),
    (3, 0, "a|>b", "é🎉\n"), (3, None, "user", "first"), (None, 1, "user", "u"),
]


def test_round_trip_and_digest(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("parts", F.lit(1))
    formatted = format_conversations(df)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    digests = {r.conv_id: r for r in conversation_digest(df).collect()}
    for conv in (1, 2, 3, None):
        rows = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv)
        assert read[conv] == [r[1:] for r in rows]
        lines = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        loss = "".join(text for _, role, text in rows if role == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.turns_sha256) == (len(rows), hashlib.sha256(lines.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    first = formatted.filter("conv_id = 1").first().formatted
    assert first.count("<|assistant|>") == 1 and first.count("<|+|>") == 2


def test_empty_table(spark):
    assert conversation_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
