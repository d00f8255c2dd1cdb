"""Connected components of a link table, by passing minima along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each pass hangs the larger neighbours of every node on its smallest one,
    then the smaller neighbours as well, which keeps the number of links and
    shortens paths fast; it ends when all links lead straight to a root.  A
    node's smallest neighbour comes from a partial aggregation, so a node with
    very many links is no burden for one task.
    """
    now = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("low").alias("a"), "b").filter("a < b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(down, "b").select("low", F.explode(F.array("a", "b")).alias("b"))
        now = saved(small.filter("low < b").select(F.col("low").alias("a"), "b").distinct(), "links")
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
