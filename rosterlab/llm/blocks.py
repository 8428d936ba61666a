"""Comparing all rows of a group with each other, in blocks of bounded size.

Groups of any size are cut into blocks. A pair of blocks is compared within one task, which
returns for each row the number of its links and one link that ties it to its neighbours.
Pairs of rows are never written out, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(rows: DataFrame, group: str, weight: int, size: str | None = None, least: int = 2) -> DataFrame:
    """Gather ``rows`` (``group``, id, ...) into blocks of about ``weight``, the sum of ``size``.

    Returns ``group``, ``block``, ``blocks`` (of the group) and ``items``, an array of all
    other columns. Ids are unique within a group. Groups of fewer than ``least`` rows are left out.
    """
    measure = F.sum(size) if size else F.count("*")
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows"), measure.alias("_size")).filter(F.col("_rows") >= least)
    sizes = sizes.select(group, F.ceil(F.col("_size") / weight).cast("int").alias("blocks"))
    items = F.struct(*[c for c in rows.columns if c not in (group, size)])
    return (
        rows.join(sizes, group)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .groupBy(group, "blocks", "block")
        .agg(F.collect_list(items).alias("items"))
    )


def block_pairs(blocks: DataFrame, group: str) -> DataFrame:
    """Every block alone (``other`` is null), and every pair of two blocks of a group once."""
    single = blocks.select("items", F.lit(None).cast(blocks.schema["items"].dataType).alias("other"))
    many = blocks.filter("blocks > 1")
    other = many.select(group, F.col("block").alias("_block"), F.col("items").alias("other"))
    return single.union(many.join(other, group).filter("block < _block").select("items", "other"))


def local_roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and columns of a matrix of links between two blocks."""
    rows, columns = links.shape
    row_root, column_root = np.arange(rows), np.arange(rows, rows + columns)
    while True:
        new_rows = np.minimum(row_root, np.where(links, column_root, rows + columns).min(1, initial=rows + columns))
        new_columns = np.minimum(column_root, np.where(links.T, new_rows, rows + columns).min(1, initial=rows + columns))
        if (new_rows == row_root).all() and (new_columns == column_root).all():
            return row_root, column_root
        row_root, column_root = new_rows, new_columns


def _summary(ids: np.ndarray, counts: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked rows with the smallest id of their local component."""
    linked = counts > 0
    ids, counts, roots = ids[linked], counts[linked], roots[linked]
    if not len(ids):
        return ids, counts, ids
    _, place = np.unique(roots, return_inverse=True)
    least = np.full(place.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, place, ids)
    return ids, counts, least[place]


def find_links(
    pairs: DataFrame, compare: Callable[[dict[str, list], dict[str, list] | None], np.ndarray]
) -> DataFrame:
    """Apply ``compare`` to every pair of blocks; returns (``node``, ``links``, ``low``).

    ``compare`` gets the columns of two blocks (the second null: compare the first with
    itself) and returns a matrix of booleans. A column ``copies`` says how many rows an item
    stands for. ``low`` is a row that ``node`` is connected with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n in range(len(batch)):
                one, two = (
                    {f.name: scalar.values.field(i) for i, f in enumerate(scalar.type.value_type)} if scalar.is_valid else None
                    for scalar in (batch.column(0)[n], batch.column(1)[n])
                )
                links = compare(one, two)
                ids = one["id"].to_numpy(zero_copy_only=False)
                copies = one["copies"].to_numpy(zero_copy_only=False) if "copies" in one else np.ones(len(ids), np.int64)
                if two is None:
                    np.fill_diagonal(links, True)  # ties each row to its own column
                    found.append(_summary(ids, links @ copies - copies, local_roots(links)[0]))
                else:
                    other = two["id"].to_numpy(zero_copy_only=False)
                    more = two["copies"].to_numpy(zero_copy_only=False) if "copies" in two else np.ones(len(other), np.int64)
                    a, b = links.any(1), links.any(0)  # mostly few rows are linked
                    links, ids, copies, other, more = links[np.ix_(a, b)], ids[a], copies[a], other[b], more[b]
                    roots = local_roots(links)
                    found.append(_summary(np.append(ids, other), np.append(links @ more, links.T @ copies), np.append(*roots)))
            node, links, low = (np.concatenate(c).astype(np.int64) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (node, links, low)], names=["node", "links", "low"])

    return pairs.mapInArrow(run, "node long, links long, low long")
