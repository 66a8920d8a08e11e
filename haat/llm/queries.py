"""Ready-to-run text jobs: each takes ``(spark, root)``, where ``root`` is the folder that
holds the tables, applies its operator with production parameters to a whole table and
returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm import (decontamination, divergence, filter_audit, languages, main_text, mixing, near_duplicates as duplicates,
                      neighbours, quality, secrets, tokens, toxicity, warc)
from haat.llm.samples import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 80 % of their runs of four words."""
    return duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=4, similarity=0.8)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in the documents, with its place, kind and score."""
    docs = _table(spark, root, "documents")
    return secrets.find_secrets(docs, secrets.train(docs, path="source"), path="source")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    labels = _table(spark, root, "labels").where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, by windows of 13 words."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window_words=13)
    return decontamination.contaminated(hits).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = _table(spark, root, "documents")
    found = languages.identify_languages(docs, docs.where(fold(5) != 0).select("doc_id", "lang"))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to.  ``tokenizer``: a
    definition file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoded = tokens.encode_documents(_table(spark, root, "documents"), file.read())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, without hand labels."""
    return quality.score_quality(_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of every source differ from those of the others in its language."""
    return divergence.source_divergence(_table(spark, root, "documents"), least_docs=30, most_terms=50)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often to take every document so that the sources meet their target weights."""
    return mixing.mix_sources(_table(spark, root, "documents"), weights=(5, 2, 1), most_repeats=3)
