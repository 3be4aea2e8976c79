"""Each stage of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from marketlens.llm.near_duplicates import band_count
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicates_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]
    edited = lambda places: " ".join("new" + w if i in places else w for i, w in enumerate(words))
    # 90 of 110 and 85 of 115 shingles are shared
    rows = [(1, " ".join(words)), (2, edited({30, 60})), (3, edited({10, 45, 80}))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
    assert [(1 - (p / 100) ** 4) ** band_count(p) < 1e-5 for p in (80, 85)] == [True, True]


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "quis"]) + rng.choice("aeiou") * rng.randrange(3) for _ in range(n))
    item, passage = words(40), words(60)
    junk = lambda: " ".join(w + "###" for w in words(80).split())
    texts = [junk() if i % 4 == 0 else words(120) for i in range(120)]
    texts[2] = texts[1] + " more"
    texts[3], texts[5] = words(30) + passage + words(30), words(50) + passage + words(80)
    texts[7] = words(40) + item + words(40)
    rows = [(i, t, None, "s", len(t)) for i, t in enumerate(texts)] + [(None, words(90), None, None, None), (500, None, "en", "s", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        kept.write.parquet(str(tmp_path / f"kept{i}"))
        docs = spark.read.parquet(str(tmp_path / f"kept{i}"))
    left = {r.doc_id: r.text for r in docs.collect()}
    good = {i for i in range(120) if i % 4}
    assert set(left) - {None, 500} == good - {2, 7}
    assert None in left
    assert left[3] == texts[3] and passage[9:-9] not in left[5]
    # the neighbouring letters may happen to agree as well
    assert 0 <= len(texts[5]) - len(passage) - len(left[5]) < 9
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()
