"""Mixing sources to target weights, down to the word.

Documents of a source are counted by their exact length.  A source that gives more than it has
repeats all its documents; what is then missing is filled by a subset of lengths: most of it in
the proportions of the source, the last few thousand words by a bounded knapsack that finds the
sum nearest to the target.  Which documents of a length are taken is drawn with a seed."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haat.llm.storage import materialise

#: Words that are left to the knapsack, and draws that a length is dealt to.
LAST_WORDS, DRAWS = 4096, 1 << 16


def source_targets(sizes: list[int], weights: list[int], most_repeats: int = 3) -> list[Fraction]:
    """Shares of all words by weight.  No source gives over ``most_repeats`` times its size; what it
    can't give is shared among the others, again by weight."""
    targets, open_, left = [Fraction(0)] * len(sizes), list(range(len(sizes))), Fraction(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = Fraction(most_repeats * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def nearest_sum(lengths: list[int], counts: list[int], words: int) -> list[int]:
    """How many of each length to take so that they sum up to ``words``, or as near as can be.

    Bit i of a number says whether i words can be reached.  Counts are cut into powers of two,
    each an item that is taken or not, and the search ends once ``words`` is reached."""
    reach, items, mask = 1, [], (1 << (2 * words + 1)) - 1
    for i, (length, count) in enumerate(zip(lengths, counts)):
        count, many = min(count, 2 * words // length), 1
        while count > 0 and not reach >> words & 1:
            many = min(many, count)
            items.append((i, many, reach))
            reach |= reach << many * length & mask
            count, many = count - many, 2 * many
    below = (reach & ((1 << (words + 1)) - 1)).bit_length() - 1
    above = reach >> words
    above = words + (above & -above).bit_length() - 1 if above else 2 * words + 1
    at, taken = below if words - below <= above - words else above, [0] * len(lengths)
    for i, many, before in reversed(items):
        if not before >> at & 1:
            at -= many * lengths[i]
            taken[i] += many
    return taken


def fit_lengths(lengths: list[int], counts: list[int], words: int) -> list[int]:
    """How many documents of each length to take so that they hold about ``words`` words, with
    lengths in the proportions of ``counts``.  A length of 0 words is never taken."""
    total = sum(length * count for length, count in zip(lengths, counts))
    taken, seen, held = [0] * len(lengths), 0, 0
    bulk = max(words - LAST_WORDS, 0)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if lengths[i]:
            seen += lengths[i] * counts[i]
            taken[i] = min((bulk * seen // total - held) // lengths[i], counts[i])
            held += lengths[i] * taken[i]
    left = [i for i in range(len(lengths)) if lengths[i] and counts[i] > taken[i]]
    left.sort(key=lambda i: lengths[i])
    for i, more in zip(left, nearest_sum([lengths[i] for i in left], [counts[i] - taken[i] for i in left], words - held)):
        taken[i] += more
    return taken


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Mix the sources of ``docs`` (``doc_id``, ``source``, ``text``) to shares of all words.

    Sources take ``weights`` in turn, in the order of their names, a null source last.  Returns per
    document ``doc_id``, ``size`` (words, runs without white space), ``source_size``, ``target`` (words
    that its source should give) and ``taken`` (words that the document gives, repeats counted).
    Each document is taken a whole number of times, ``most_repeats`` at most.  Runs agree.

    A null text has no words.  A repeated row is a document of its own.  Documents without an id
    come in no set order, which shows in no result.  An empty table gives no rows.  Other columns are ignored.

    Two small tables reach single tasks: one row per source, and per source one row per length."""
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))  # "null" sorts after every "="
    draw = F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))
    sized = materialise(docs.select(F.col("doc_id").cast("long"), name.alias("name"), words.cast("long").alias("size"), draw.alias("draw"))
                        .withColumn("part", F.pmod("draw", F.lit(DRAWS)).cast("int")), "sizes")
    lengths = materialise(sized.groupBy("name", "size").agg(F.count("*").alias("n")), "lengths")
    sources = lengths.groupBy("name").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).orderBy("name").collect()
    sizes = [row.source_size for row in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    # A target rounds to whole words, so that it can be met.
    plans = [(row.name, row.source_size, float(target), *(divmod(round(target), row.source_size) if row.source_size else (0, 0)))
             for row, target in zip(sources, targets)]
    plans = spark.createDataFrame(plans, "name string, source_size long, target double, rounds long, missing long")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        return rows.assign(take=fit_lengths(rows["size"].tolist(), rows["n"].tolist(), int(rows["missing"].iloc[0])))

    planned = lengths.join(plans, "name").groupBy("name").applyInPandas(
        fit, "name string, size long, n long, source_size long, target double, rounds long, missing long, take long")
    # A length may hold a third of all documents, so it is dealt to parts, which are taken one after the other.
    before = Window.partitionBy("name", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sized.groupBy("name", "size", "part").agg(F.count("*").alias("docs"))
             .withColumn("before", F.coalesce(F.sum("docs").over(before), F.lit(0))).join(planned, ["name", "size"]))
    order = Window.partitionBy("name", "size", "part").orderBy("draw", "doc_id")
    extra = F.row_number().over(order) + F.col("before") <= F.col("take")
    return (sized.join(parts, ["name", "size", "part"])
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("rounds") + extra.cast("long"))).alias("taken")))
