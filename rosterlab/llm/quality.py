"""Quality classifier: a factorisation machine over hashed words and text structure.

A score is ``sigmoid(w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)``. The pair term is
computed in linear time as ``((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2``. Inputs are
hashed word counts of the whole text, statistics of its structure, and numeric metadata.

Fitting uses a sample of at most ``max_rows`` labelled rows; every row is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.llm.words import hash_words, in_slices, split_words

HASHED = 1024
RANK = 6
SLICE_CHARS = 4_000_000
#: Characters counted for the structure of a text; all others share one class for each kind.
MARKS = b"!%*&$#|.,?<>{}[]()=/\\-_:;\"'@+~^`"
KINDS = len(MARKS) + 7
STRUCTURE = KINDS + 6


def _kinds() -> np.ndarray:
    kinds = np.full(256, len(MARKS), np.uint8)
    for at, mark in enumerate(MARKS):
        kinds[mark] = at
    for byte in range(256):
        c = chr(byte)
        if byte >= 128:
            kinds[byte] = len(MARKS) + 1
        elif c == "\n":
            kinds[byte] = len(MARKS) + 2
        elif c.isspace():
            kinds[byte] = len(MARKS) + 3
        elif c.isdigit():
            kinds[byte] = len(MARKS) + 4
        elif c.isupper():
            kinds[byte] = len(MARKS) + 5
        elif c.islower():
            kinds[byte] = len(MARKS) + 6
    return kinds


KIND_OF_BYTE = _kinds()


def text_features(texts: Sequence[str | None], metadata: np.ndarray) -> np.ndarray:
    """One row per text: hashed word weights, structure statistics, log-scaled metadata."""
    rows = len(texts)
    out = np.zeros((rows, HASHED + STRUCTURE + metadata.shape[1]), np.float32)
    for n, text in enumerate(texts):
        if not text:
            continue
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        words = hash_words(split_words(text))
        out[n, HASHED : HASHED + KINDS] = np.sqrt(np.bincount(KIND_OF_BYTE[raw], minlength=KINDS) / len(raw))
        if not len(words):
            continue
        counts = np.bincount((words >> np.uint64(20)).astype(np.int64) % HASHED, minlength=HASHED)
        out[n, :HASHED] = np.sqrt(counts / len(words))
        distinct = np.unique(words, return_counts=True)[1]
        out[n, HASHED + KINDS : HASHED + STRUCTURE] = (
            np.log1p(len(words)),
            len(raw) / len(words) / 10,
            len(distinct) / len(words),
            distinct.max() / len(words),
            np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0,
            text.count("\n") / len(words),
        )
    out[:, HASHED + STRUCTURE :] = np.log1p(np.maximum(metadata, 0))
    return out


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) * self.scale
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30).astype(np.float64)))


def fit_machine(features: np.ndarray, labels: np.ndarray, steps: int = 500, seed: int = 7) -> FactorisationMachine:
    """Minimise the regularised log loss with Adam, over all given rows in each step."""
    rng = np.random.default_rng(seed)
    centre, spread = features.mean(0), features.std(0)
    scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0).astype(np.float32)
    scale[:HASHED] *= 0.1  # each hashed word counts for less than a statistic of the whole text
    x = np.clip((features - centre) * scale, -8, 8)
    squares = x**2
    mean = np.clip(labels.mean(), 0.01, 0.99)
    values = [
        np.array([np.log(mean / (1 - mean))]),
        np.zeros(x.shape[1]),
        rng.normal(0, 0.01, (x.shape[1], RANK)),
    ]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        bias, weights, factors = (v.astype(np.float32) for v in values)
        summed = x @ factors
        logits = bias + x @ weights + (summed**2 - squares @ factors**2).sum(1) / 2
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels).astype(np.float32) / len(labels)
        slopes = [
            error.sum(keepdims=True),
            x.T @ error + 1e-4 * weights,
            x.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * factors + 1e-3 * factors,
        ]
        for n, slope in enumerate(slopes):
            first[n] = 0.9 * first[n] + 0.1 * slope
            second[n] = 0.999 * second[n] + 0.001 * slope**2
            update = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
            values[n] = values[n] - 0.01 * update
    bias, weights, factors = (v.astype(np.float32) for v in values)
    return FactorisationMachine(float(bias[0]), weights, factors, centre, scale)


def _feature_batches(batch: pa.RecordBatch, text: int, metadata: Sequence[int]) -> Iterator[tuple]:
    lengths = pc.fill_null(pc.utf8_length(batch.column(text)), 0)
    for start, stop in in_slices(lengths.to_pylist(), SLICE_CHARS):
        part = batch.slice(start, stop - start)
        numbers = [pc.fill_null(part.column(m).cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False) for m in metadata]
        numbers = np.nan_to_num(np.stack(numbers, 1)) if numbers else np.zeros((len(part), 0))
        yield part, text_features(part.column(text).to_pylist(), numbers)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_col: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = (),
    max_rows: int = 6_000,
) -> FactorisationMachine:
    """Fit a machine to ``label`` (0 or 1) of the rows of ``labels`` that ``docs`` has.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id. Rows without
    an id or a label are left out. Without any labelled row every score is one half.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label"))
        .filter("_id is not null and _label in (0, 1)")
        .groupBy("_id").agg(F.max("_label").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"), *metadata)
    rows = rows.join(F.broadcast(chosen), "_id")
    text_at, label_at, numbers = (rows.columns.index("_text"), rows.columns.index("_label"), [rows.columns.index(m) for m in metadata])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _feature_batches(batch, text_at, numbers):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(label_at), pa.array([v.tobytes() for v in x], pa.binary())],
                    names=["id", "label", "x"],
                )

    kind = rows.schema["_id"].dataType.simpleString()
    got = rows.mapInArrow(run, f"id {kind}, label double, x binary").toArrow().to_pandas().sort_values("id")
    width = HASHED + STRUCTURE + len(metadata)
    if not len(got):
        nothing = np.zeros(width, np.float32)
        return FactorisationMachine(0.0, nothing, np.zeros((width, RANK), np.float32), nothing, nothing)
    x = np.frombuffer(b"".join(got["x"]), np.float32).reshape(len(got), width)
    return fit_machine(x, got["label"].to_numpy(np.float32))


def score(
    docs: DataFrame,
    machine: FactorisationMachine,
    text: str = "text",
    metadata: Sequence[str] = (),
    out: str = "score",
) -> DataFrame:
    """Add the column ``out``, from 0 to 1, for every row; null and empty texts get one too.

    All other columns are kept; a column already named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    kept = docs.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())])
    names, at = schema.names, kept.columns.index(text)
    numbers = [kept.columns.index(m) for m in metadata]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _feature_batches(batch, at, numbers):
                scores = pa.array(shared.value.scores(x))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=names)

    return kept.mapInArrow(run, schema)


def held_out(id_col: str):
    """True for the fifth of all ids that is kept from fitting, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
