"""Language prediction: phrase counts against a plain parse, and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.language import STRETCH, fit, predict_languages, run_languages, train_languages
from tests.conftest import data_dir


def phrases(sample: str, text: str) -> int:
    """One phrase, and one more for each character that no match can take in."""
    count, match = 1, ""
    for c in text:
        if match + c in sample:
            match += c
        else:
            count, match = count + 1, c if c in sample else ""
    return count


def test_phrase_counts():
    samples = {"a": "the cat sat on the mat and that was that", "b": "der hund lag auf dem bett und das war das"}
    texts = ["that cat was on the bed", "das bett und der hat", "q", "on the mat " * 9]
    assert max(map(len, texts)) < STRETCH
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    model = fit({k: v.encode() for k, v in samples.items()})
    costs = model.costs(data, np.cumsum([0, *map(len, texts)])) / model.bits
    assert costs.round().astype(int).tolist() == [[phrases(samples[n], t) for n in "ab"] for t in texts]


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(data_dir() + "/documents.parquet").select("doc_id", "lang")
    out = run_languages(spark, data_dir()).join(truth, "doc_id").filter("held_out AND lang IS NOT NULL")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "le chat et la souris", "fr"), (2, "the cat and the mouse", "en"), (3, None, "en"), (4, "", None), (5, "12 _ ?! ½ ² ① Ⅷ", "fr"), (None, "the mouse", None)],
        "doc_id long, text string, lang string",
    )
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, train_languages(docs)).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, None)] == ["fr", "en", "und", "und", "und", "en"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert predict_languages(docs, train_languages(docs.limit(0))).filter("lang_pred != 'und'").isEmpty()
