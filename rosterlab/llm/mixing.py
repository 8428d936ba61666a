"""Mixing sources to target weights by hierarchical token budgets.

Documents form a tree, such as domain, language, source. A budget of tokens is handed down
it in proportion to the weights of the nodes. A node can give at most its tokens times the
permitted epochs. What a node cannot give goes to its siblings first, and only what all of
them lack to the siblings of their parent. Each leaf then gives whole epochs, and of one
more epoch, in a seeded order, the longest prefix that fits its budget.

All steps are DataFrame operations. Only per-leaf and per-bucket token sums are gathered.
The cuts of the leaves form a small stored table; while Spark can broadcast it, texts are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.llm.storage import written
from rosterlab.session import cut_lineage

#: Slices of a leaf's seeded order whose token sums are gathered before the cut is placed.
BUCKETS = 4096


def count_words(text: Column) -> Column:
    """Tokens of a text as its blanks and line ends plus one; none for null or empty texts."""
    blanks = F.length(text) - F.length(F.translate(text, " \n\t", ""))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, up to their ``capacity``.

    Nodes fill up in the order of capacity by weight. The first that does not fill up sets
    the tokens per unit of weight that it and all later ones get.
    """
    rank = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(rank.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rank.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.filter("weight > 0 and capacity > 0").select("*", before.alias("_before"), weight_left.alias("_left"))
    full = F.col("_before") + F.col("capacity") / F.col("weight") * F.col("_left") <= F.col("budget")
    per_weight = F.max(F.when(~full, (F.col("budget") - F.col("_before")) / F.col("_left"))).over(Window.partitionBy(*parent))
    given = F.when(full, F.col("capacity")).otherwise(per_weight * F.col("weight"))
    return nodes.withColumn("given", F.greatest(F.lit(0.0), F.least(given, "capacity"))).drop("_before", "_left")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float, max_epochs: int
) -> DataFrame:
    """Tokens that each leaf gives, from ``leaves`` (the ``levels`` and their ``tokens``).

    ``weights`` names nodes by their path, such as ``web/en``; all others weigh 1. Returns
    the levels, ``tokens`` and ``given``; leaves that give nothing have no row.
    """
    known = F.create_map(*[F.lit(x) for item in {"": 1.0, **weights}.items() for x in item])
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *levels[:depth])
        leaves = leaves.withColumn(f"_w{depth}", F.coalesce(F.try_element_at(known, path), F.lit(1.0)))
    usable = " and ".join(f"_w{d} > 0" for d in range(1, len(levels) + 1))
    leaves = leaves.filter(usable).withColumn("capacity", F.col("tokens") * float(max_epochs))
    held = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(
            F.sum("capacity").alias("capacity"), F.max(f"_w{depth}").alias("weight"), F.sum("tokens").alias("tokens")
        ).withColumn("node", F.concat_ws("/", *path))
        if held is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(held, path[:-1])
        shared = share_out(nodes, path[:-1])
        held = shared.select(*path, F.col("given").alias("budget"))
    return shared.select(*levels, "tokens", "given")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    share: float = 1.0,
    max_epochs: int = 4,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    seed: int = 17,
    epoch: str | None = "epoch",
) -> DataFrame:
    """Repeat and select documents so that their tokens follow ``weights``.

    ``levels`` maps the names of the tree's levels, from the top, to expressions over
    ``docs``; null values form a node named ``unknown``. The budget is ``share`` of all
    tokens. Rows come out once for each epoch they are in, with all their columns and,
    unless null, the column ``epoch`` (from 1). Rows without tokens are in no leaf's prefix
    and come out once for each whole epoch. Rows of equal id stand or fall together.
    """
    names = [f"_level{n}" for n in range(len(levels))]
    tokens = count_words(F.col("text")) if tokens is None else tokens
    tagged = docs.select(
        "*", *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())]
    )
    sizes = cut_lineage(tagged.select(*names, F.col(id_col).alias("_id"), tokens.alias("_tokens")))
    leaves = cut_lineage(sizes.groupBy(*names).agg(F.sum("_tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = leaf_budgets(leaves, names, weights, share * total, max_epochs)
    whole = F.least(F.floor(F.col("given") / F.col("tokens") + 1e-9), F.lit(max_epochs)).cast("int")
    given = given.select(*names, whole.alias("_whole"), (F.col("given") - whole * F.col("tokens")).alias("_rest"))
    given = cut_lineage(given)

    def place(whole: Column, id_: Column) -> Column:
        """The place of a document in the seeded order of its leaf's last epoch."""
        return F.xxhash64(F.lit(seed), whole, id_)

    bucket = F.shiftright(F.col("_place"), 64 - (BUCKETS.bit_length() - 1))
    placed = sizes.join(given, names).select("*", place(F.col("_whole"), F.col("_id")).alias("_place"))
    placed = placed.withColumn("_bucket", bucket)
    running = Window.partitionBy(*names).orderBy("_bucket")
    sums = placed.groupBy(*names, "_bucket").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    sums = sums.withColumn("_upto", F.sum("_sum").over(running))
    cut = sums.filter("_upto > _rest").groupBy(*names).agg(
        F.min_by(F.struct("_bucket", (F.col("_upto") - F.col("_sum")).alias("_before")), "_bucket").alias("_cut")
    )
    cut = cut.select(*names, "_cut._bucket", "_cut._before")
    inside = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        placed.join(cut, [*names, "_bucket"])
        .withColumn("_upto", F.col("_before") + F.sum("_tokens").over(inside))
        .groupBy(*names)
        .agg(F.min(F.when(F.col("_upto") > F.col("_rest"), F.col("_place"))).alias("_end"))
    )
    ends = written(given.join(last, names, "left"))  # its size is known, so texts stay in place
    in_rest = (F.col("_rest") > 0) & (place(F.col("_whole"), F.col(id_col)) < F.coalesce("_end", F.lit(2**63 - 1)))
    copies = F.col("_whole") + F.when(in_rest & (F.col("_whole") < max_epochs), 1).otherwise(0)
    chosen = tagged.join(ends, names).filter(copies > 0)
    repeated = chosen.select(*[F.col(c) for c in docs.columns if c != epoch], F.explode(F.sequence(F.lit(1), copies)).alias("_epoch"))
    return repeated.withColumnRenamed("_epoch", epoch) if epoch else repeated.drop("_epoch")
