"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.sinks.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours.  Each component becomes a star around its
    smallest node in a number of rounds that grows with the logarithm of its size.  Minima are
    combined before they are shuffled, so a node with very many neighbours is no bottleneck, and
    each round is written to the shared checkpoint folder.  Loops and null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = _settled(links)
    while state[0]:
        # Larger neighbours of each node move to its smallest neighbour (or itself).
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours of each node, and the node itself, move to the smallest of them.
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, after = _settled(moved.union(least.select("a", F.col("m").alias("b"))).distinct())
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, written to the checkpoint folder, with a fingerprint of their set."""
    links = links.checkpoint()
    count, total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, (count, total)
