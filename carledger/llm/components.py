"""Connected components of a graph of links, by alternating star contraction.

Each round hangs the neighbours of every node on the smallest of them, first
the larger neighbours, then the smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The number of rounds grows with
the logarithm of the graph. A hub is handled by a map-side ``min`` and a join
that adaptive execution can split, never by one task or one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carledger.llm.common import staged


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two long columns ``u`` and ``v``; order, repeats, loops and
    rows with a null don't matter. Returns ``node`` and ``component`` for all
    nodes except those that are the smallest of their component. No links
    give no rows.
    """
    edges = (
        links.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    edges, before = _round_end(edges)
    for _ in range(max_rounds):
        edges, after = _round_end(_small_star(_large_star(edges)))
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _round_end(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Stage the edges and give their count and an order-free checksum."""
    edges = staged(edges, "component-edges")
    mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return edges, tuple(mark)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("root"))
    moved = edges.join(least, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(least.select("u", F.col("root").alias("v"))).distinct()
