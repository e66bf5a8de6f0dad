"""Where a random walk along weighted links ends up, as a share per node (PageRank)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.storing import stored

#: Links that one task solves alone, at most.
BLOCK_LINKS = 1_000_000


def _solved(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """The visits of all nodes: those that begin there (``visits``) and those along links."""
    place = pd.Series(np.arange(len(nodes)), index=nodes["node"])
    src, dst = place[links["src"]].to_numpy(), place[links["dst"]].to_numpy()
    passed, outside = links["passed"].to_numpy(), nodes["visits"].to_numpy()
    visits, moved = outside, np.inf
    while moved > 1e-13 * visits.sum():
        new = outside + np.bincount(dst, passed * visits[src], len(nodes))
        visits, moved = new, np.abs(new - visits).sum()
    return pd.DataFrame({"node": nodes["node"], "visits": visits})


def walk_shares(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-10,
                block_links: int = BLOCK_LINKS) -> DataFrame:
    """(node, share): the share of time that an endless walk spends at each node.

    At a node the walk follows a link with probability ``follow``, chosen by
    ``weight`` among the links from ``src`` to ``dst``; otherwise, and where no
    link leaves, it goes on at any node.  Shares add up to 1 and are off by at
    most ``tolerance`` in total.

    Going on anywhere adds the same to every node, so the shares are
    proportional to the solution of ``visits = 1 + visits passed along links``.
    One task solves up to ``block_links`` links alone.  With more, all visits
    are passed on by joins until nothing moves.  After each such round they are
    scaled so that as many begin as end, which their total would otherwise
    approach slowly.
    """
    links = stored(links, "weighted-links")
    out = links.groupBy("src").agg(F.sum("weight").alias("out"))
    ends = F.when(F.col("out").isNull(), 1.0).otherwise(1 - follow)
    nodes = stored(nodes.select("node").distinct().join(out.withColumnRenamed("src", "node"), "node", "left")
                   .select("node", F.lit(1.0).alias("visits"), ends.alias("ends"), F.lit(0).alias("all")), "walk-nodes")
    few = links.count() <= block_links
    links = stored(links.join(out, "src").select(
        "src", "dst", F.lit(0).alias("all"), (follow * F.col("weight") / F.col("out")).alias("passed")), "walk-links")
    once = nodes.select("node", "visits")
    if few:
        visits = stored(nodes.groupBy("all").cogroup(links.groupBy("all")).applyInPandas(
            _solved, once.schema), "walk-visits")
        total = visits.agg(F.sum("visits")).first()[0]
        return visits.select("node", (F.col("visits") / F.lit(total)).alias("share"))

    begun, visits = nodes.count(), once
    while True:
        passed = (links.join(visits.select(F.col("node").alias("src"), "visits"), "src")
                  .select(F.col("dst").alias("node"), (F.col("visits") * F.col("passed")).alias("visits")))
        new = stored(once.unionByName(passed).groupBy("node").agg(F.sum("visits").alias("visits")), "walk-visits")
        moved, total, ended = (new.join(visits.select("node", F.col("visits").alias("before")), "node")
                               .join(nodes.select("node", "ends"), "node")
                               .agg(F.sum(F.abs(F.col("visits") - F.col("before"))), F.sum("visits"),
                                    F.sum(F.col("visits") * F.col("ends"))).first())
        # each round brings the visits closer by the factor `follow` at least, which bounds what is left
        if moved * follow / (1 - follow) <= tolerance * total / 2:
            return new.select("node", (F.col("visits") / F.lit(total)).alias("share"))
        visits = new.withColumn("visits", F.col("visits") * F.lit(begun / ended))
