"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``a``, ``b`` (64-bit ids) in; ``node`` and ``root``, its component's smallest id, out.

    In each round every node hands the smallest root among its neighbours to its old root as
    well, so long chains shrink by a constant factor a round.  A popular node is an aggregation
    key whose partial minima are built before the shuffle.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    roots = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = (edges.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("least")))
        offered = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "least").alias("least"))
        hooked = (offered.select("node", "least").union(offered.select(F.col("root").alias("node"), "least"))
                  .groupBy("node").agg(F.min("least").alias("up")))
        jump = hooked.select(F.col("node").alias("via"), F.col("up").alias("beyond"))
        after = hooked.join(jump, F.col("up") == F.col("via")).select("node", F.least("up", "beyond").alias("root"))
        after = cut_lineage(after)
        changed = not after.join(roots.withColumnRenamed("root", "old"), "node").filter("root != old").isEmpty()
        roots = after
        if not changed:
            return roots
