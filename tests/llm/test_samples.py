"""Samples for fitting hold the ids with the smallest hashes of each label."""

from __future__ import annotations

from pyspark.sql import functions as F

from haat.llm.samples import sampled_texts


def test_frequent_labels_are_sampled_by_hash(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 1000 == 0, "rare").otherwise("common").alias("label"))
    labels = labels.unionByName(labels.where("label = 'rare'")).unionByName(spark.createDataFrame([(None, "rare"), (1, None)], "doc_id long, label string"))
    got = {(r.doc_id, r.label) for r in sampled_texts(docs, labels, 50, 1000).collect()}
    ranked = labels.where("label = 'common'").orderBy(F.xxhash64("doc_id")).limit(50)
    assert got == {(r.doc_id, "common") for r in ranked.collect()} | {(n, "rare") for n in range(0, 20000, 1000)}


def test_no_labels_give_no_sample(spark):
    empty = spark.createDataFrame([], "doc_id long, label int, text string")
    assert sampled_texts(empty, empty, 5, 5).count() == 0
