"""Following links between rows, in as many steps as the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.sources.versions import keep


def follow_links(links: DataFrame, heads: DataFrame, node: list[str], target: str) -> DataFrame:
    """All nodes that the chains from ``heads`` pass, heads included.

    ``links`` has one row for each node that leads on: the columns ``node`` and ``target``, the value
    of the last node column at the next one (the others stay the same).  Each round doubles the
    length of all links, and what is reached after n steps leads to what is reached after 2n, so a chain
    of a million nodes takes 20 rounds of equi-joins, none of which groups a chain in one task."""
    *same, moving = node
    reached, found = heads.select(*node).distinct(), -1
    while True:
        further = reached.join(links, node).select(*same, F.col(target).alias(moving))
        reached = keep(reached.unionByName(further).distinct(), "reached")
        before, found = found, reached.count()
        if found == before:
            return reached
        onward = links.select(*same, F.col(moving).alias(target), F.col(target).alias("__onward"))
        links = keep(links.join(onward, [*same, target]).select(*node, F.col("__onward").alias(target)), "links")
