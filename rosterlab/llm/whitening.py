"""Whitening of embeddings: uncorrelated components of variance one, fitted on distinct vectors.

Vectors are placed on a grid, so that copies become exactly equal. Equal vectors are grouped
first. Each distinct vector then enters the fit once, weighing one or as many as it has
copies, is whitened once, and is joined back to the rows that hold it.

The covariance is a sum of weighted products of centred vectors. Each task multiplies its
rows batch by batch and sends one matrix, and the matrices are added up line by line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.storage import written
from rosterlab.llm.vectors import matrix

#: Grid steps in a unit.
GRID = 256
#: Entries from this size on have no place on the grid.
LIMIT = 2.0**31
#: Tasks that add up the lines of a matrix.
ADDERS = 8


class Whitening(NamedTuple):
    """A fit: ``n`` (total weight), ``sums`` (weighted, of each dimension), ``axes`` (a column
    for each component, over its standard deviation), ``explained`` (shares of the variance)
    and ``identity_error`` (how far the covariance of the whitened vectors is from the identity).
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten rows of grid vectors, centred in whole numbers before dividing."""
        return (vectors * self.n - self.sums) / self.n @ self.axes


def add_up(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all batches of ``measure(vectors, weights)``, a matrix of ``kind``; null for no rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield lines(range(len(total)), total)

    def lines(numbers, values: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
        held = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int32()), held], names=["line", "held"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, held in zip(batch.column(0).to_pylist(), matrix(batch.column(1)) if len(batch) else ()):
                totals[line] = totals[line] + held if line in totals else held
        if totals:
            yield lines(totals, np.stack([*totals.values()]))

    schema = f"line int, held array<{kind}>"
    partial = rows.select("vector", "weight").mapInArrow(summed, schema)
    found = partial.repartition(ADDERS, "line").mapInArrow(joined, schema).collect()
    return np.array([r.held for r in sorted(found, key=lambda r: r.line)]) if found else None


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on ``distinct`` (``vector`` of whole numbers, ``weight``); null for no rows.

    Only sums and one matrix of the dimensions' size reach the driver. Components without
    variance are left out, so there may be fewer than asked for.
    """
    totals = add_up(distinct, lambda v, w: np.append(w @ v, w.sum())[None], "bigint")
    if totals is None:
        return None
    sums, n = totals[0, :-1], int(totals[0, -1])

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (vectors * n - sums) / n
        return (centred * weights[:, None]).T @ centred

    covariance = add_up(distinct, products, "double") / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > np.trace(covariance) * len(sums) * np.finfo(float).eps
    values, vectors = values[varied], vectors[:, varied]
    fit = Whitening(n, sums, vectors / np.sqrt(values), values / (np.trace(covariance) or 1.0), 0.0)
    if not len(values):
        return fit
    means = add_up(distinct, lambda v, w: (w @ fit.apply(v))[None], "double")[0] / n

    def whitened_products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = fit.apply(vectors) - means
        return (centred * weights[:, None]).T @ centred

    error = np.abs(add_up(distinct, whitened_products, "double") / n - np.eye(len(values))).max()
    return fit._replace(identity_error=float(error))


def on_grid(vector: Column) -> Column:
    """The vector in whole grid steps, rounded down; null if an entry is null or not finite.

    Entries of 2^31 and more are treated like ones that are not finite.
    """
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LIMIT))
    return F.when(usable, F.transform(values, lambda v: F.floor(v * GRID).cast("long")))


def whiten(
    rows: DataFrame, components: int = 4, weigh_copies: bool = False, vector: str = "embedding"
) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened`` and ``deviation`` to every row with a usable vector; also returns the fit.

    ``deviation`` is the sum over the dimensions of (n x - sum)^2, exact. Rows whose vector is
    null or has entries that are null or not finite are left out, as are vectors of another
    length than most. Repeated rows stay repeated, and columns named like the added ones are
    replaced. An empty table gives an empty table and no fit.
    """
    added = ["whitened", "deviation"]
    placed = rows.drop(*added).withColumn("_grid", on_grid(F.col(vector))).filter("_grid is not null")
    usual = placed.groupBy(F.size("_grid").alias("_size")).count().orderBy(F.desc("count"), "_size").first()
    size = usual[0] if usual else 0
    placed = placed.filter(F.size("_grid") == size)
    groups = placed.groupBy(F.col("_grid").alias("vector")).agg(F.count("*").alias("copies"))
    distinct = written(groups.select("vector", (F.col("copies") if weigh_copies else F.lit(1)).cast("long").alias("weight")))
    fit = fit_whitening(distinct, components) if size else None
    if fit is None:
        empty = rows.drop(*added).withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("decimal(38,0)")})
        return empty.limit(0), None
    shared = rows.sparkSession.sparkContext.broadcast(fit)

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        found = shared.value.apply(matrix(vectors))
        offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))

    def key(grid: str) -> Column:
        """128 bits that stand for a vector, so that the join does not move vectors twice."""
        return F.struct(F.xxhash64(grid), F.xxhash64(F.lit(fit.n), grid))

    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    off = F.zip_with("vector", sums, lambda x, s: (x * F.lit(fit.n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    once = written(distinct.select(key("vector").alias("_key"), whitened("vector").alias("whitened"), deviation.alias("deviation")))
    kept = [c for c in rows.columns if c not in added]
    return placed.select(*kept, key("_grid").alias("_key")).join(once, "_key").select(*kept, *added), fit
