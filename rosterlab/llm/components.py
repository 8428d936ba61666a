"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.session import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) from edges (``node``, ``low``); a component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Each round at least halves long chains,
    and no step gathers the neighbours of a node in one place. Nodes without an edge to
    another node have no row.
    """
    edges = edges.filter("node <> low").select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    edges = cut_lineage(edges.distinct())
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        edges = cut_lineage(smaller.filter("node <> low").distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy(F.col("low").alias("node")).agg(F.min("low").alias("component"))
    return edges.select("node", F.col("low").alias("component")).union(roots)
