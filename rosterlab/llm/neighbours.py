"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

A p-stable hash projects a vector on a few random directions and rounds each projection to
a slot; the slots of one table name a bucket. A neighbour's projections scatter around
those of the query with a known spread, so each slot has a probability of holding it.
A query visits the buckets of every table in descending order of that probability, until
the tables together hold a neighbour with the target recall.

A row's buckets in all tables together name its cell. Every row is stored once, under its
cell, and a query goes to all cells that lie in a bucket it visits in any table. Candidates
of the tables are thus merged before they are ranked by exact inner product, and no pair is
compared twice. Large tables have more cells. Clustered vectors visit few of them, vectors
without structure most.

Largest inner products become smallest distances by one more dimension, which brings all
vectors to the length of the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.llm.storage import written
from rosterlab.llm.vectors import map_vectors, matrix, usable_vectors

TABLES = 2
#: Directions of each table, from small tables of vectors to large ones.
DIRECTIONS = range(3, 7)
SLOT = 0.4
#: Slots on each side of zero; the outermost take in all larger projections.
SLOTS = 1
SAMPLE_ROWS = 4096
RECALL = 0.98
BLOCK_ROWS = 4096


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """The standard normal distribution, by a rational approximation good to 1e-7."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * t * (
        0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))
    )
    return np.where(x >= 0, 1 - tail, tail)


class ProbingHash:
    """Random directions and offsets of all tables, for vectors of one length.

    ``per_table`` is the number of directions of each table.
    """

    def __init__(self, width: int, longest: float, similarity: float, per_table: int = DIRECTIONS[0], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.per_table = per_table
        self.buckets = (2 * SLOTS) ** per_table
        self.directions = rng.normal(size=(width + 1, TABLES * per_table))
        self.offsets = rng.uniform(0, SLOT, TABLES * per_table)
        self.longest = longest
        self.similarity = similarity

    def _projections(self, vectors: np.ndarray, extended: bool) -> np.ndarray:
        if extended:
            scaled = vectors / self.longest
            rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
        else:
            scaled = vectors / np.sqrt((vectors**2).sum(1, keepdims=True))
            rest = np.zeros((len(vectors), 1))
        return np.hstack([scaled, rest]) @ self.directions

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its slots in all directions of all tables, as one number."""
        slots = np.floor((self._projections(vectors, True) + self.offsets) / SLOT).astype(int)
        slots = np.clip(slots, -SLOTS, SLOTS - 1) + SLOTS
        return slots @ (2 * SLOTS) ** np.arange(slots.shape[1])

    def probes(self, queries: np.ndarray, held: np.ndarray, least: int) -> np.ndarray:
        """Which cells a query visits: a matrix (query, cell).

        ``held`` counts the rows of each cell. In each table, a query goes on until it has met
        ``least`` rows, or all.
        """
        held = held.reshape((self.buckets,) * TABLES)  # the last table comes first
        held = np.stack([held.sum(tuple(n for n in range(TABLES) if n != TABLES - 1 - table)) for table in range(TABLES)])
        spread = math.sqrt(max(1e-6, 1 - self.similarity**2))
        borders = np.concatenate([[-np.inf], np.arange(1 - SLOTS, SLOTS) * SLOT, [np.inf]])
        centre = self._projections(queries, False) * self.similarity
        inside = np.diff(normal_cdf((borders - (centre + self.offsets)[:, :, None]) / spread), axis=2)
        inside = inside.reshape(len(queries), TABLES, self.per_table, 2 * SLOTS)
        chance = inside[:, :, 0]
        for n in range(1, self.per_table):
            chance = (inside[:, :, n, :, None] * chance[:, :, None, :]).reshape(len(queries), TABLES, -1)
        order = np.argsort(-chance, axis=2)
        ranked = np.take_along_axis(chance, order, 2)
        per_table = 1 - (1 - RECALL) ** (1 / TABLES)
        visited = np.zeros(chance.shape, bool)
        sizes = np.take_along_axis(np.broadcast_to(held, chance.shape), order, 2)
        unlikely_left = np.cumsum(ranked, 2) - ranked >= per_table
        np.put_along_axis(visited, order, ~unlikely_left | (np.cumsum(sizes, 2) - sizes < least), 2)
        cells = visited[:, 0]
        for table in range(1, TABLES):
            cells = (visited[:, table, :, None] | cells[:, None, :]).reshape(len(queries), -1)
        return cells


def fit_hash(usable: DataFrame, nearest: int) -> ProbingHash | None:
    """Fit the hash to a sample of ``SAMPLE_ROWS`` vectors and the length of the longest vector.

    The similarity of the ``nearest``-th neighbour within the sample is below that within
    all rows, so queries visit rather too many buckets than too few.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    longest, count = usable.agg(F.max(length), F.count("*")).first()
    if longest is None:
        return None
    rows = matrix(usable.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks())
    queries = rows[:256] / np.sqrt((rows[:256] ** 2).sum(1, keepdims=True))
    products = np.sort(queries @ rows.T / longest, axis=1)[:, ::-1]
    last = products[:, min(nearest, len(rows) - 1)]
    fitting = round(math.log(max(1, count / BLOCK_ROWS), (2 * SLOTS) ** TABLES))
    per_table = min(max(fitting, DIRECTIONS[0]), DIRECTIONS[-1])
    return ProbingHash(rows.shape[1], longest, float(np.clip(np.quantile(last, 0.05), 0, 0.999)), per_table)


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, nearest: int = 20, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``nearest`` rows found for each query: query_id, rank (from 1), ``id_col``, score.

    ``score`` is the inner product in double precision; ties go to the smaller id. A row
    with the id of the query is not a candidate. Vectors that are null, zero or not finite
    take no part on either side, and rows of equal id count once.
    """
    spark = rows.sparkSession
    usable = written(usable_vectors(rows, id_col, vector))
    asked = usable_vectors(queries, id_col, vector)
    result = f"query_id long, rank int, {id_col} long, score double"
    hashing = fit_hash(usable, nearest)
    if hashing is None:
        return spark.createDataFrame([], result)
    shared = spark.sparkContext.broadcast(hashing)

    def index(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
        cells = pa.array(shared.value.cells(vectors).astype(np.int32))
        return pa.RecordBatch.from_arrays([*batch.columns, cells], names=["id", "vector", "cell"])

    def probe(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
        visited = shared.value.probes(vectors, filled, nearest + 1) & (filled > 0)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(visited.sum(1))), pa.int32()), pa.array(np.nonzero(visited)[1].astype(np.int32))
        )
        return pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "vector", "cells"])

    def blocks(found: DataFrame, items: str) -> DataFrame:
        """Gather the rows of each cell in blocks of bounded size."""
        sizes = found.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
        found = found.join(F.broadcast(sizes), "cell").select("cell", block, F.struct("id", "vector").alias("item"))
        return found.groupBy("cell", "block").agg(F.collect_list("item").alias(items)).drop("block")

    indexed = written(map_vectors(usable, "id long, vector array<double>, cell int", index))
    filled = np.zeros(hashing.buckets**TABLES, np.int64)
    for r in indexed.groupBy("cell").count().collect():  # one row a cell
        filled[r.cell] = r["count"]
    probing = map_vectors(asked, "id long, vector array<double>, cells array<int>", probe)
    probing = probing.select("id", "vector", F.explode("cells").alias("cell"))
    pairs = blocks(probing, "asked").join(blocks(indexed, "held"), "cell").select("asked", "held")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column(0), batch.column(1)):
                (query_ids, of_queries), (ids, vectors) = (
                    (x.values.field(0).to_numpy(zero_copy_only=False), matrix(x.values.field(1))) for x in (asked, held)
                )
                order = np.argsort(ids)
                ids, vectors = ids[order], vectors[order]
                products = of_queries @ vectors.T
                products[query_ids[:, None] == ids] = -np.inf
                count = min(nearest, len(ids))
                best = np.argsort(-products, axis=1, kind="stable")[:, :count]
                offsets = pa.array(np.arange(len(query_ids) + 1) * count, pa.int32())
                scores = np.take_along_axis(products, best, 1).ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(query_ids),
                        pa.ListArray.from_arrays(offsets, pa.array(ids[best].ravel())),
                        pa.ListArray.from_arrays(offsets, pa.array(scores)),
                    ],
                    names=["query_id", "ids", "scores"],
                )

    best = pairs.mapInArrow(rank, "query_id long, ids array<long>, scores array<double>")
    found = best.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    found = found.select("query_id", F.col("hit.ids").alias("id"), F.col("hit.scores").alias("score"))
    found = found.filter(F.col("score") > float("-inf"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= nearest)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
