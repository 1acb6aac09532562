"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored


def connected(links: DataFrame) -> DataFrame:
    """Find which nodes are connected, however long the way.

    ``links`` has two long columns, the ends of each link.  In each round
    every node joins the neighbour (or itself) that comes first in a random
    order, and links then run between what has been joined; a good part of the
    nodes goes in each round, so few are needed.  No node's neighbours are
    gathered in one place.

    Returns ``node`` and ``group``, the smallest node connected to it, for all
    nodes with a link.
    """
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    joined, turn = None, 0
    while joined is None or not links.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("at"), F.col(c).alias("node"))
        ends = links.unionAll(links.select("b", "a"))
        to = ends.groupBy(F.col("a").alias("from")).agg(F.min(first("b")).alias("next"))
        own = F.struct(F.xxhash64(F.lit(turn), "from").alias("at"), F.col("from").alias("node"))
        to = stored(to.select("from", F.least("next", own)["node"].alias("to")), "joins")
        if joined is None:
            joined = to.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            joined = joined.join(to, F.col("root") == F.col("from"), "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        joined = stored(joined, "joined")
        left, right = to.toDF("a", "to_a"), to.toDF("b", "to_b")
        links = links.join(left, "a").join(right, "b").where("to_a != to_b")
        links = stored(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    groups = stored(joined.groupBy("root").agg(F.min("node").alias("group")), "groups")
    return joined.join(groups, "root").select("node", "group")
