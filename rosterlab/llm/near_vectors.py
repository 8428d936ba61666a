"""Near-duplicate embeddings: vectors of equal label with a cosine of 0.93 or more.

Spherical k-means divides the directions into cells. Vectors are compared in blocks, each from
one cell, by exact cosine products. A close pair can lie on two sides of a border, so a block
also meets the blocks of every earlier cell that a vector close to one of its own could belong
to. This makes the search exact: blocks of clustered vectors meet few others, while those of
unstructured ones meet most. Each vector is stored once, however many blocks its own one meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.llm.blocks import find_links, pack
from rosterlab.llm.components import connected_components
from rosterlab.llm.storage import written
from rosterlab.llm.vectors import map_vectors, matrix, unit_rows, usable_vectors

COSINE = 0.93
#: Vectors of one label that a cell should hold, and vectors used to place each cell's centre.
CELL_ROWS = 4096
SAMPLE_PER_CELL = 64
#: Bounds the sample on the driver, the broadcast centres and the cells that a block can
#: reach. Cells of larger tables hold more vectors, which are compared in more blocks.
MOST_CELLS = 1024
SLICE_ROWS = 8192
BLOCK_ROWS = 1024


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centres of spherical k-means over unit vectors; cells that run empty keep their centre."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        parts = (sample[n : n + SLICE_ROWS] for n in range(0, len(sample), SLICE_ROWS))
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in parts])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> np.ndarray:
    """Which cells each unit vector takes part in: its own and earlier ones within reach.

    A vector of the cell j lies on its side of the border between i and j. If a vector of
    cell i is farther from that border than similar vectors are apart, none can be there.
    """
    near = vectors @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    margin = (near[np.arange(len(near)), own][:, None] - near) / apart[own]
    visits = (margin <= np.sqrt(2 - 2 * cosine) + 1e-9) & (np.arange(len(centres)) < own[:, None])
    visits[np.arange(len(near)), own] = True
    return visits


def alike_vectors(cosine: float):
    """Compare the directions of vectors of equal label."""

    def compare(one: dict, two: dict | None) -> np.ndarray:
        a, b = one, two or one
        links = unit_rows(matrix(a["vector"])) @ unit_rows(matrix(b["vector"])).T >= cosine
        rows, columns = np.nonzero(links)
        label_a, label_b = (x["label"].to_numpy(zero_copy_only=False) for x in (a, b))
        links[rows, columns] = label_a[rows] == label_b[columns]
        return links

    return compare


def meeting_blocks(blocks: DataFrame) -> DataFrame:
    """Every block alone (``other`` is null), and every two blocks that can share a link once.

    The blocks are read again for each part of the table that they meet, and not shuffled.
    """
    others = blocks.select(*[F.col(c).alias(f"_{c}") for c in ("place", "block", "items")])
    once = F.when(F.col("place.cell") == F.col("_place.cell"), F.col("block") <= F.col("_block"))
    meet = (F.col("place.labels") == F.col("_place.labels")) & once.otherwise(F.array_contains("reach", F.col("_place.cell")))
    itself = (F.col("place") == F.col("_place")) & (F.col("block") == F.col("_block"))
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), meet)
    return pairs.select("items", F.when(~itself, F.col("_items")).alias("other"))


def similar_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE
) -> DataFrame:
    """One row for every id: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the vectors of equal label at ``cosine`` or above. ``component_id`` is
    the smallest id that links lead to, and only that vector of a component is kept. Vectors
    that are null, zero or not finite, and those without a label, link with nothing. Rows of
    equal id count once; rows without an id have no result.
    """
    usable = usable_vectors(rows.filter(F.col(label).isNotNull()), id_col, vector, F.col(label).alias("label"))
    if rows.schema[vector].dataType.simpleString() == "array<float>":  # tasks widen these again
        usable = usable.withColumn("vector", F.col("vector").cast("array<float>"))
    usable = written(usable)
    count, most = usable.groupBy("label").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    cells = min(max(1, round(most / CELL_ROWS)), MOST_CELLS)
    sample = usable.select("id", "vector").orderBy(F.xxhash64("id")).limit(cells * SAMPLE_PER_CELL).toArrow()
    if count:
        centres = fit_cells(unit_rows(matrix(sample["vector"].combine_chunks())), cells)
    else:
        centres = np.zeros((1, 1))
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
        return batch.append_column("cell", pa.array((unit_rows(vectors) @ shared.value.T).argmax(1), pa.int32()))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (items.values.field("vector") for items in batch.column("items"))
            cells = [cells_to_visit(unit_rows(matrix(v)), shared.value, cosine).any(0).nonzero()[0] for v in vectors]
            yield batch.append_column("reach", pa.array(cells, pa.list_(pa.int32())))

    # Rare labels share blocks, so that their number follows that of the vectors.
    groups = max(1, count // (cells * BLOCK_ROWS))
    placed = map_vectors(usable, T.StructType([*usable.schema.fields, T.StructField("cell", T.IntegerType())]), assign)
    place = F.struct(F.pmod(F.xxhash64("label"), F.lit(groups)).alias("labels"), "cell").alias("place")
    blocks = pack(placed.select(place, "id", "label", "vector"), "place", BLOCK_ROWS, least=1)
    reaching = T.StructType([*blocks.schema.fields, T.StructField("reach", T.ArrayType(T.IntegerType()))])
    blocks = written(blocks.mapInArrow(reach, reaching))
    links = written(find_links(meeting_blocks(blocks), alike_vectors(cosine)))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("node", "low"))
    ids = rows.select(F.col(id_col).cast("long").alias("node")).filter("node is not null").distinct()
    component = F.coalesce("component", "node")
    return ids.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("node").alias(id_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("node") == component).alias("kept"),
    )
