"""Connected components of an undirected graph held as an edge DataFrame.

Two steps alternate until the edges no longer change: every node hands its larger
neighbours to the smallest node it knows (large star), then its smaller ones
(small star). Paths shorten by a constant factor each time, so a chain of n nodes
takes about log n rounds. A node's neighbourhood is never gathered: its smallest
neighbour is an aggregate that is joined back, and hot nodes can be split in that
join. Each round is checkpointed into the shared folder named by
``spark.checkpoint.dir``, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import ensure_checkpoint_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``low``: the smallest of ``a`` and its neighbours ``b``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").withColumn("low", F.least("a", "low"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _with_smallest(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    small = _with_smallest(large)
    moved = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(src, dst)`` that is not its component's smallest."""
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, stars = now, _round(stars).checkpoint()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component, size)``: component is the smallest node of its group.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` has column ``node`` and
    must include every edge end. Isolated nodes form groups of one.
    """
    labels = (nodes.select("node").distinct().join(component_roots(edges), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
