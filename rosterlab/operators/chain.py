"""Chains of chiefs: how far up each employee's reporting line goes, and how it ends.

Every employee holds a pointer up their line. In each round all pointers take over the
pointer of the person they lead to, and so reach twice as far. The number of rounds thus
grows with the logarithm of the longest line, and no row carries a path. Lines that never
end lead into a cycle; only those few rows are looked at again. Many pointers lead to the
same chief (everyone in a big department reaches its head at once); that join side has one
row per key, so adaptive execution can split the hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.session import stored


def chiefs(employees: DataFrame) -> DataFrame:
    """One row per distinct id: its chief (smallest non-NULL chief id) and whether that chief exists."""
    nodes = employees.groupBy("eid").agg(F.min("chief_id").alias("chief"))
    known = nodes.select(F.col("eid").alias("chief"), F.lit(True).alias("chief_exists"))
    return nodes.join(known, "chief", "left").select(
        "eid", "chief", F.coalesce("chief_exists", F.lit(False)).alias("chief_exists")
    )


def line_ends(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``links`` (``eid``, ``up``: the next id, NULL at an end) to the ends of all lines.

    Returns (``eid``, ``top_id``, ``depth``) of the lines that end, and the ``links`` of those
    that never do. After a round in which no line ends, none of the others can.
    """
    ends = F.col("up").isNull()
    reach = stored(
        links.select("eid", F.coalesce("up", "eid").alias("top_id"), F.when(ends, 0).otherwise(1).alias("depth"), ends.alias("ended"))
    )
    open_lines = reach.filter("not ended").count()
    while open_lines:
        next_part = reach.select(
            F.col("eid").alias("top_id"), F.col("top_id").alias("_top"), F.col("depth").alias("_more"), F.col("ended").alias("_ended")
        )
        moved = reach.filter("not ended").join(next_part, "top_id")
        moved = moved.select("eid", F.col("_top").alias("top_id"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_ended").alias("ended"))
        reach = stored(reach.filter("ended").unionByName(moved))
        before, open_lines = open_lines, reach.filter("not ended").count()
        if open_lines == before:
            break
    endless = links.join(reach.filter("not ended").select("eid"), "eid", "left_semi")
    return reach.filter("ended").select("eid", "top_id", "depth"), endless


def cycle_members(links: DataFrame) -> DataFrame:
    """(``eid``, ``up``, ``cycle``: its smallest id) of all who stand on a cycle of endless ``links``.

    Pointers that reach far enough lead onto a cycle from everywhere, and to all of its members.
    They do so once neither the ids that they lead to nor the smallest ids on the way change.
    """
    jumps = stored(links.select("eid", "up", F.least("eid", "up").alias("cycle")))
    seen = None
    while True:
        state = jumps.agg(F.count_distinct("up"), F.sum(F.col("cycle").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        further = jumps.select(F.col("eid").alias("up"), F.col("up").alias("_up"), F.col("cycle").alias("_cycle"))
        jumps = stored(jumps.join(further, "up").select("eid", F.col("_up").alias("up"), F.least("cycle", "_cycle").alias("cycle")))
    members = jumps.select(F.col("up").alias("eid")).distinct()
    return stored(links.join(members, "eid").join(jumps.select("eid", "cycle"), "eid"))


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Per distinct id: steps to the last existing chief, that chief, and TOP, DANGLING or CYCLE.

    On a line into a cycle, the last chief is the one whose own chief was already passed.
    """
    nodes = stored(chiefs(employees))
    ended, endless = line_ends(nodes.select("eid", F.when(F.col("chief_exists"), F.col("chief")).alias("up")))
    tops = nodes.select(F.col("eid").alias("top_id"), F.when(F.col("chief").isNull(), "TOP").otherwise("DANGLING").alias("chain_end"))
    found = ended.join(tops, "top_id").select("eid", "depth", "top_id", "chain_end")
    if endless.isEmpty():
        return found

    members = cycle_members(endless)
    sizes = members.groupBy("cycle").agg(F.count("*").cast("int").alias("size"))
    # Whoever enters the cycle at ``top_id`` goes once around it, up to the member below.
    around = members.join(sizes, "cycle").select(F.col("up").alias("top_id"), F.col("eid").alias("last"), "size")
    on_cycle = members.select("eid", F.lit(True).alias("on_cycle"))
    entries, _ = line_ends(endless.join(on_cycle, "eid", "left").select("eid", F.when(F.col("on_cycle").isNull(), F.col("up")).alias("up")))
    circling = entries.join(around, "top_id").select(
        "eid", (F.col("depth") + F.col("size") - 1).alias("depth"), F.col("last").alias("top_id"), F.lit("CYCLE").alias("chain_end")
    )
    return found.unionByName(circling)


REPORTING_CHAIN_SQL = """
WITH RECURSIVE n AS (SELECT eid, min(chief_id) AS chief FROM employees GROUP BY eid),
w(s, cur, depth, path) AS (
  SELECT eid, eid, 0, [eid] FROM n
  UNION ALL
  SELECT w.s, n.chief, w.depth + 1, list_append(w.path, n.chief)
  FROM w JOIN n ON n.eid = w.cur
  WHERE n.chief IS NOT NULL AND n.chief IN (SELECT eid FROM n) AND NOT list_contains(w.path, n.chief)),
l AS (SELECT s, arg_max(cur, depth) AS cur, max(depth) AS depth FROM w GROUP BY s)
SELECT l.s AS eid, l.depth::INTEGER AS depth, l.cur AS top_id,
  CASE WHEN n.chief IS NULL THEN 'TOP' WHEN n.chief NOT IN (SELECT eid FROM n) THEN 'DANGLING' ELSE 'CYCLE' END AS chain_end
FROM l JOIN n ON n.eid = l.cur
"""
