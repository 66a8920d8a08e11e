"""How the wording of each source differs from the rest of its language.

A text is split into terms by one table lookup that lowers A-Z and blanks every separator, then
counted as a whole.  Only these sparse counts travel on: a worker adds up the counters of its
documents before Spark does, and a term that a source never uses takes no row anywhere.

The rate of a term is a smoothed share of the words, in billionths, so that all sums are
exact whole numbers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haat.llm.storage import materialise

#: Bytes of terms, A-Z lowered; every other byte becomes a blank.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of a text that are split at once, and different terms that a worker adds up before it hands them on.
PIECE, HELD_TERMS = 1 << 20, 200_000
#: Rates that a task compares at once, pairs of sources that it returns, and sources whose sizes are broadcast.
RATES, PAIRS, BROADCAST_SOURCES = 500_000, 500_000, 100_000
#: Words added to the count of every term, and the parts in which a rate is counted.
SMOOTHING, PARTS = 5, 1_000_000_000


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term of a UTF-8 text.  A long text is cut between terms."""
    blanked, counts, at = text.translate(LOWERED), Counter(), 0
    while at < len(blanked):
        end = blanked.find(b" ", at + PIECE)
        end = len(blanked) if end < 0 else end
        counts.update(blanked[at:end].split())
        at = end
    return counts


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``lang``, ``source``, ``text``: occurrences (``n``) of each term in each source and
    the documents that hold it (``docs``), added up over many documents."""
    held: dict = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> pa.RecordBatch:
        table = [(lang, source, term, n, docs[term]) for (lang, source), (total, docs) in held.items() for term, n in total.items()]
        held.clear()
        lang, source, term, n, docs = zip(*table)
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()),
                                           pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
            counts = term_counts(text.as_py())
            if counts:
                total, docs = held[lang.as_py(), source.as_py()]
                size -= len(total)
                total.update(counts)
                docs.update(counts.keys())
                size += len(total)
            if size > HELD_TERMS:
                yield rows()
                size = 0
    if held:
        yield rows()


def rate(count: Column, words: str, terms: str) -> Column:
    """Smoothed share of ``count`` in ``words``, in billionths from 1 up; null without terms."""
    wide = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    share = F.call_function("div", wide, (F.col(words) + F.col(terms) * SMOOTHING).cast("decimal(20,0)"))
    return F.when(F.col(terms) > 0, share + 1)


def source_distances(rates: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed difference of the rates of each two sources of a language, as ``lang``,
    ``source``, ``item`` (the other source), ``value``.

    ``rates``: ``lang``, ``source``, ``term``, ``p``.  ``sources``: ``lang``, ``source``, ``terms``
    (kept in the language) and ``absent``, the rate of a term that the source never uses.
    Terms are dealt to blocks, each a table of sources by terms small enough for any task."""
    languages = sources.groupBy("lang").agg(F.count("*").alias("all"), F.max("terms").alias("terms"))
    languages = languages.select(
        "lang", F.greatest(F.ceil(F.col("terms") * F.col("all") / RATES), F.lit(1)).cast("int").alias("blocks"),
        F.ceil(F.col("all") * F.col("all") / PAIRS).cast("int").alias("turns"))
    each = lambda many: F.explode(F.sequence(F.lit(0), F.col(many) - 1))
    turns = languages.withColumn("turn", each("turns"))
    used = rates.join(F.broadcast(turns) if languages.count() <= 1000 else turns, "lang").withColumn(
        "block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    every = sources.select("lang", "source", "absent").join(turns, "lang").withColumn("block", each("blocks"))
    every = every.toDF(*every.columns)  # columns of its own, for the two sides stem from the same tables

    def compare(key: tuple, used: pd.DataFrame, every: pd.DataFrame) -> pd.DataFrame:
        every = every.sort_values("source", ignore_index=True)
        names, turn, turns = every["source"].to_numpy(), key[2], int(every["turns"].iloc[0])
        term, terms = pd.factorize(used["term"])
        table = np.repeat(every["absent"].fillna(0).to_numpy(np.int64)[:, None], len(terms), 1)
        table[pd.Index(names).get_indexer(used["source"]), term] = used["p"]
        out = []
        for i in range(turn, len(names), turns):
            far = np.abs(table - table[i]).sum(1)
            other = np.arange(len(names)) != i
            out.append(pd.DataFrame({"lang": key[0], "source": names[i], "item": names[other], "value": far[other]}))
        return pd.concat(out)

    by = ["lang", "block", "turn"]
    return (used.groupBy(by).cogroup(every.groupBy(by))
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Sources and terms that set each source of ``docs`` (``lang``, ``source``, ``text``) apart:
    ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language, by the summed difference of all rates.
    Part ``term`` has the ``most_terms`` terms that the source uses most above the language's own
    rate.  Terms are runs of letters (A-Z lowered) and characters outside ASCII; a language keeps
    those in at least ``least_docs`` of its documents.  Ranks fall with the value; ties go to the
    smaller item, by its UTF-8 bytes.

    A null language, source or text counts as empty, and a repeated row as a document of its own.
    A source without terms is compared like any other, and in a language that keeps no term all
    differences are 0.  An empty table gives no rows.  Other columns are ignored."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term binary, n long, docs long")
    counts = materialise(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "lang_n"))
    used = materialise(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept_terms")
    sources = materialise(
        texts.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words")), "lang", "left")
        .fillna(0).withColumn("absent", rate(F.lit(0), "words", "terms")), "sources")
    sizes = sources.select("lang", "source", "words", "lang_words", "terms")
    rates = used.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_SOURCES else sizes, ["lang", "source"]).select(
        "lang", "source", "term", rate(F.col("n"), "words", "terms").alias("p"), rate(F.col("lang_n"), "lang_words", "terms").alias("q"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    pairs = source_distances(rates.drop("q"), sources)
    terms = rates.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= most_terms))
