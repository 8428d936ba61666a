"""Reading embedding columns inside tasks, shared by the vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def usable_vectors(rows: DataFrame, id_col: str, vector: str, *more: str) -> DataFrame:
    """(id, ``more``, vector as 64-bit numbers) of the rows that can be compared.

    Left out are rows without an id and vectors that are null, empty, all zero, or have null
    or non-finite components. Of rows with equal ids one is used.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = finite & F.exists(values, lambda v: v != 0)
    return (
        rows.filter(usable & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), *more, F.col(vector).alias("vector"))
        .dropDuplicates(["id"])
        .withColumn("vector", F.col("vector").cast("array<double>"))
    )


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safely for very large and very small components."""
    rows = rows.astype(np.float64, copy=False)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def map_vectors(rows: DataFrame, schema: str | StructType, use: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Apply ``use`` to every batch of ``rows`` and the matrix of its column ``vector``."""
    at = rows.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield use(batch, matrix(batch.column(at)))

    return rows.mapInArrow(run, schema)
