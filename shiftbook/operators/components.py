"""Connected components by star contraction.

Each round hangs every node's larger neighbours onto its smallest one (large
star) and then every node and its smaller neighbours onto the smallest of them
(small star).  Both steps take a map-side combined ``min`` per node and join it
to the edges, where adaptive execution can split a node with very many edges.
The number of rounds grows with the logarithm of the longest path, and the loop
ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by
    its smallest node.  Edges with a NULL end are ignored, repeated edges and
    loops do no harm."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    stars = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        ways = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = ways.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Nodes that are the smallest of their neighbourhood keep no edge of their own here.
        large = large.unionAll(least.where("m < u").select("u", F.col("m").alias("v"))).distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        stars = small.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(stars.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))
