"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node with a link.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Each round hangs
    larger neighbours of a node on its smallest neighbour, then smaller ones,
    which leaves one star for each component after a number of rounds that
    grows with the logarithm of its size. A round's links are written to the
    shared folder, never gathered.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
        after = keep(small.where("a <> b").distinct(), "links")
        changed = after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty()
        links = after
        if changed:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
