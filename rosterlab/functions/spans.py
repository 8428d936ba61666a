"""Joining ranges with the points inside them by equality alone.

Whole numbers form a binary tree: node ``n`` of level ``l`` covers ``n * 2^l`` up to
``(n + 1) * 2^l``. A range is the union of a few disjoint nodes, and exactly one of them is
an ancestor of each point inside it. Rows exploded to these nodes meet in an equi-join,
which neither compares all pairs of a key nor gathers a key in one task. Either side can be
aggregated by node before the join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _node(level: Column, node: Column) -> Column:
    return F.named_struct(F.lit("level"), level, F.lit("node"), node)


def covering_nodes(first: Column, end: Column, levels: int) -> Column:
    """Disjoint nodes that cover ``first`` up to but not including ``end``; for values below ``2^levels``."""

    def of_level(level: Column) -> Column:
        low = F.call_function("shiftright", first + F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1, level)
        high = F.call_function("shiftright", end, level)
        left = F.when((low < high) & (low % 2 == 1), low)
        right = F.when((low < high) & (high % 2 == 1), high - 1)
        return F.transform(F.array(left, right), lambda node: _node(level, node))

    nodes = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of_level))
    return F.filter(nodes, lambda n: n["node"].isNotNull())


def nodes_above(point: Column, levels: int) -> Column:
    """The nodes of all levels that contain ``point``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(levels)),
        lambda level: _node(level, F.call_function("shiftright", point, level)),
    )
