"""Bounded samples of documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haat.llm.storage import materialise


def fold(parts: int):
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int, most: int) -> DataFrame:
    """``doc_id``, ``label``, ``text`` of at most ``per_label`` documents for each label and
    ``most`` (a little over, if ids repeat) in all, chosen by a hash of the id.

    ``labels``: ``doc_id``, ``label``, with few different labels.  Only ids are ranked, and of
    a frequent label only those with small hashes; texts are read for the chosen ones."""
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    known = materialise(known.withColumn("place", F.xxhash64("doc_id")), "labels")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    # Hashes are even, so this share holds per_label ids for certain and about twice as many.
    share = (2 * per_label + 1000) / F.col("n")
    near = known.join(F.broadcast(sizes), "label").where((F.col("place") / 2.0 ** 64 + 0.5) <= share)
    order = Window.partitionBy("label").orderBy("place", "doc_id")
    chosen = (near.select("doc_id", "label", F.row_number().over(order).alias("place")).where(F.col("place") <= per_label)
              .orderBy("place", "label").limit(most).groupBy("doc_id").agg(F.min("label").alias("label")))
    return materialise(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
                       .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"), "sample")
