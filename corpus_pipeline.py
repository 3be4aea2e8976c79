"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before
it kept and returns those that it keeps, with the same columns; the last returns
the packed pieces. Every result is written to the shared folder and read again,
so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_leaks
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import held_out, score_quality, train_quality
from marketlens.llm.substring_dedup import clean_documents
from marketlens.session import new_run_id, shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.7; all of them if there are no labels to learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    model = train_quality(docs, labels)
    if not model.rows:
        return docs
    poor = score_quality(docs, model).filter("score < 0.7").select("doc_id")
    return docs.join(poor.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share 80 percent of their shingles."""
    copies = near_duplicates(docs, percent=80).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that occur earlier.

    A document of which nothing but white space is left goes.
    """
    cleaned = clean_documents(docs).filter("NOT changed OR text RLIKE '[^ \\t\\r\\n]'")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("changed"), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark, 'corpus')}/run={new_run_id()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={i}")
        docs = spark.read.parquet(f"{folder}/stage={i}")
    return docs
