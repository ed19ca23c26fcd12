"""Named queries over a folder of document tables.

Each takes ``(spark, root)``; ``<root>/documents.parquet`` and the like are whole
tables.  Models are taught on one fold of the documents, told by a hash of their id,
so the other fold shows how well they do on texts they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import alignment, decontaminate, language, language_model, main_text, packing, personal, simhash, toxicity
from headway.sources.store import run_dir
from headway.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = main_text.with_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How well a word model of nine tenths of the documents predicts each of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = language_model.score(docs, ~held_out(10, 0))
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, root, "labels").filter(~held_out(3, 1)))
    return toxicity.with_toxicity(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_hits(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document as told by its text."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    parser = language.learn(docs.filter(~held_out(3, 1)))
    return language.with_language(docs, parser).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every sequence of every document in the training batches."""
    return packing.pack(table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, and how much of the kinds that need no announcement."""
    found = personal.with_personal_data(table(spark, root, "documents").select("doc_id", "text"))

    def of(*kinds):
        return F.filter("personal", lambda s: s["kind"].isin(*kinds))

    plain = of(*personal.PLAIN_KINDS)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal.PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("personal")).alias("spans"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match up in each document.

    ``tokenizers`` is the folder of both vocabularies, named by TOKENIZER_DIR unless given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = alignment.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = alignment.align(table(spark, root, "documents").select("doc_id", "text"), pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "links", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )
    path = run_dir(spark, "aligned")
    aligned.write.parquet(path)
    counted = alignment.with_link_counts(spark.read.parquet(path), pair)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
