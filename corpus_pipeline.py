"""From raw documents to tokens: drops toxic, repeated and benchmark-contaminated documents,
masks secrets and encodes what is left.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last return the columns of
the documents table.  ``root`` holds the labels and the benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm import decontamination, secrets, tokens, toxicity
from haat.llm.near_duplicates import near_duplicates
from haat.llm.storage import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.3."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.keep_civil(docs, toxicity.train(docs, labels), 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class that shares 80 % of runs of five
    words, once if its row is repeated.  Rows without an id cannot be told apart and stay."""
    kept = near_duplicates(docs, shingle_words=5, similarity=0.8).where("kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    same = F.struct("doc_id", F.xxhash64("text"))
    return (named.withColumn("same row", same).dropDuplicates(["same row"]).drop("same row")
            .unionByName(docs.where("doc_id is null")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark windows cover a twentieth of the words or more."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"), window_words=13)
    found = decontamination.contaminated(hits).where("contaminated and doc_id is not null").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret and count the characters anew."""
    masked = secrets.redact_secrets(docs, secrets.train(docs, path="source"), path="source")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``token_ids`` and the text
    that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokens.encode_documents(docs, file.read()).select(
            "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
