"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with directly or through others.

    ``links`` has two integer columns, ``a`` and ``b``; their direction, repeats
    and self-links do not matter, and nodes without a link to another are left
    out.  Every round hangs each node's larger, then its smaller neighbours on
    the smallest one, which takes about log(n) rounds on chains and one or two
    on stars.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .distinct().checkpoint())
    state = None
    while True:
        # both ends see each other; larger neighbours move to the smallest one around
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = both.groupBy("node").agg(F.min("near").alias("least"))
        hung = (both.join(smallest, "node").where("near > node")
                .select(F.col("near").alias("node"), F.least("least", "node").alias("near")).distinct())
        # then the smaller neighbours of a node, and the node, move to the smallest of them
        smallest = hung.groupBy("node").agg(F.min("near").alias("least"))
        moved = hung.join(smallest, "node")
        edges = (moved.where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .union(smallest.select("node", F.col("least").alias("near"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("near").alias("node"), "near").distinct()
            return edges.union(roots).select("node", F.col("near").alias("component"))
        state = now
