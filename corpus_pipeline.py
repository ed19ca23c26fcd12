"""Prepares a document corpus for training: five stages, each working on what the last one kept.

``STAGES`` lists (name, function); a function takes ``(spark, docs, root)``, where
``docs`` has the columns of the documents table and ``root`` is the folder of the
other tables.  ``run`` applies them in turn and saves what each stage keeps, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontaminate, language, packing, simhash, toxicity
from headway.llm.queries import table
from headway.sources.store import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic, by a model of the labelled ones."""
    model = toxicity.learn(docs, table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model).filter("predicted = 0").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with text in some language, missing labels filled in by the nearest that the corpus has labels for."""
    parser = language.learn(docs)
    told = language.with_language(docs, parser).filter(F.col("lang_pred") != language.UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that come from benchmark items."""
    cut = decontaminate.without_benchmark(docs, table(spark, root, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every sequence in the training batches."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", cut_benchmarks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table of ``root``."""
    docs = table(spark, root, "documents")
    folder = run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
