"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into
a star around its smallest node in O(log^2 n) rounds.  A round is a few
aggregations and joins on node ids; no node's neighbourhood is gathered
into one task or onto the driver: each node's smallest neighbour is
combined inside the tasks and stored first, so that the join which hands
it to the node's edges reads both sides plainly and adaptive execution can
split the edges of a hub.  Each round's edges are stored too, so the plan
does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.storing import stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, no self loops, no repeats."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = stored(both.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    star = (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.least("m", "u").alias("dst")))
    return stored(_canonical(star), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    low = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    to_min = edges.join(low, "a").select(F.col("b").alias("src"), F.col("m").alias("dst"))
    centre = low.select(F.col("a").alias("src"), F.col("m").alias("dst"))
    return stored(_canonical(to_min.unionByName(centre)), "links")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; a component is named by its smallest node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    Rounds go on until the edges stay the same, judged by their number and
    a hash over all of them.
    """
    current = stored(_canonical(edges), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _small_star(_large_star(current))
    label = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.join(label, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
