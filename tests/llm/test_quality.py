"""Quality scores: tables learned from made-up rows, odd texts, and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.quality import FEATURES, fit, run_quality, score_quality, text_features, train_quality
from tests.conftest import data_dir


def test_score_is_a_sum_of_looked_up_tables():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # only the pair tells
    model = fit(x, y)
    assert (0, 1) in model.pairs
    assert ((model.score(x) > 0.5) == y).mean() > 0.97
    for row in x[:20]:
        at = [int(np.searchsorted(e, v, "right")) for e, v in zip(model.edges, row)]
        total = model.base + sum(t[i] for t, i in zip(model.tables, at)) + sum(t[at[i], at[j]] for (i, j), t in model.pairs.items())
        assert model.score(row[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_features_do_not_depend_on_neighbours():
    texts = ["", "One two two\n\n9 %%%", "x" * 3000, "a b\na b\na b"]
    raw = [t.encode() for t in texts]
    together = text_features(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    alone = [text_features(np.frombuffer(r, np.uint8), np.array([0, len(r)]))[0] for r in raw]
    assert together.shape == (4, len(FEATURES)) and np.allclose(together, alone)


def test_odd_rows(spark):
    good, bad = "a plain sentence with words in it", "###!!! $$$ ### |||"
    rows = [(i, (good if i % 2 else bad) + f" {i}") for i in range(60)] + [(None, good), (90, None), (91, ""), (92, good * 30_000), (1, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, train_quality(docs.drop("quality"), labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in got if (r.doc_id or 99) < 60)
    assert len({r.score for r in got if r.doc_id in (90, 91)}) == 1
    assert score_quality(docs.limit(0), fit(np.zeros((0, len(FEATURES))), np.zeros(0))).count() == 0


def test_without_labels_no_document_goes(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 2


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(data_dir() + "/labels.parquet").select("doc_id", "quality")
    out = run_quality(spark, data_dir()).join(labels, "doc_id").filter("held_out AND quality IS NOT NULL")
    assert out.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
