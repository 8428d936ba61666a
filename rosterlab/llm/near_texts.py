"""Similarity join of texts: pairs whose sets of word shingles have a Jaccard index of 0.8 or more.

Candidates come from banded min-hashes: texts that agree in all min-hashes of a band stand
together. The bands have one fixed length, the longest at which all of them together find a
pair at the threshold with the target recall. One bit of each min-hash screens the
candidates, and connected candidates are then compared exactly, on their whole sets of
shingles.

Equal texts are compared once, as a class. Texts of fewer words than a shingle count as one
shingle. Null and empty texts link with nothing. The id names a document: rows of equal id
count once, and rows without an id have no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.blocks import block_pairs, find_links, pack
from rosterlab.llm.components import connected_components
from rosterlab.llm.storage import written
from rosterlab.llm.words import hash_words, in_slices, mix, split_words, window_hashes

TREES = 24
DEPTH = 12
SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
SLICE_CHARS = 2_000_000
#: Multipliers of the min-hashes; any odd numbers do.
MULTIPLIERS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
BIT_COUNTS = np.array([bin(n).count("1") for n in range(256)], np.uint8)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest band, up to ``DEPTH``, with which ``TREES`` bands reach ``recall`` at ``threshold``."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words; of all words together if there are fewer."""
    hashed = hash_words(split_words(text))
    return window_hashes(hashed, min(words, len(hashed))) if len(hashed) else hashed


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` min-hashes of each non-empty set, as a matrix of 32-bit values."""
    out = np.empty((len(sets), count), np.uint32)
    for start, stop in in_slices(map(len, sets), 32_768):
        flat = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[start : stop - 1])])
        scrambled = np.empty_like(flat)
        for n in range(count):
            np.multiply(flat, MULTIPLIERS[n], out=scrambled)
            out[start:stop, n] = np.minimum.reduceat(scrambled, starts)
    return out


def signatures(docs: DataFrame, id_col: str, text: str, length: int) -> DataFrame:
    """(id, class_key, prefixes, bits) of every document; all but the id null without words."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).filter("id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in in_slices(pc.utf8_length(batch.column(1)).to_pylist(), SLICE_CHARS):
                part = batch.slice(start, stop - start)
                hashed = [hash_words(split_words(t)) for t in part.column(1).to_pylist()]
                has_words = np.array([len(h) > 0 for h in hashed], bool)
                hashed = [h for h in hashed if len(h)]
                keys = [xxhash.xxh3_128_digest(h.tobytes()) for h in hashed]
                sets = [window_hashes(h, min(SHINGLE_WORDS, len(h))) for h in hashed]
                least = min_hashes(sets, TREES * length)
                prefixes = np.zeros((len(hashed), TREES), np.uint64)
                for depth in range(length):
                    prefixes = mix(prefixes * np.uint64(31) + least[:, depth::length] + np.arange(TREES, dtype=np.uint64))
                bits = np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31), axis=1)
                place = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
                offsets = pa.array(np.arange(len(hashed) + 1) * TREES, pa.int32())
                columns = (
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(prefixes.view(np.int64).ravel())),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[c.take(place) for c in columns]], names=["id", "class_key", "prefixes", "bits"]
                )

    return rows.mapInArrow(run, "id long, class_key binary, prefixes array<long>, bits binary")


def alike_bits(count: int, threshold: float):
    """Compare texts by one bit of each min-hash; such bits agree at a rate of (1 + similarity) / 2.

    Texts pass down to 4.5 standard deviations below the rate of the threshold.
    """
    rate = (1 + threshold) / 2
    most = int(count * (1 - rate) + 4.5 * (count * rate * (1 - rate)) ** 0.5)

    def compare(one: dict, two: dict | None) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x["bits"].to_pylist()), np.uint8).reshape(len(x["bits"]), -1) for x in (one, two or one))
        differing = np.zeros((len(a), len(b)), np.uint16)
        for n in range(a.shape[1]):
            differing += BIT_COUNTS[a[:, n, None] ^ b[None, :, n]]
        return differing <= most

    return compare


def alike_sets(threshold: float):
    """Compare sets of shingles exactly."""

    def compare(one: dict, two: dict | None) -> np.ndarray:
        sides = [[np.frombuffer(s, np.uint64) for s in x["shingles"].to_pylist()] for x in ((one,) if two is None else (one, two))]
        sizes = [np.array(list(map(len, s)), np.float32) for s in sides]
        flat = np.concatenate([s for side in sides for s in side])
        owner = np.repeat(np.arange(sum(map(len, sides))), np.concatenate(sizes).astype(int))
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        shared = count > 1
        number = np.cumsum(shared) - 1
        keep = shared[column]
        owner, column = owner[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        rows = len(sides[0])
        common = np.zeros((rows, len(sides[-1])), np.float32)
        total, width = int(shared.sum()), 4096
        for start in range(0, total, width):
            a, b = np.searchsorted(column, (start, start + width))
            held = np.zeros((sum(map(len, sides)), min(width, total - start)), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            common += held[:rows] @ (held if two is None else held[rows:]).T
        union = sizes[0][:, None] + sizes[-1][None, :] - common
        return common >= np.float32(threshold) * union - 1e-3

    return compare


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row for every id in ``docs``: ``id_col``, ``n_links`` and ``class_id``.

    ``n_links`` counts the other documents at ``threshold`` or above, equal texts included.
    ``class_id`` is the smallest id that such links lead to, the document's own included.
    """
    length = prefix_length(threshold, recall)
    known = written(signatures(docs, id_col, text, length).dropDuplicates(["id"]))
    classes = written(
        known.filter("class_key is not null")
        .groupBy("class_key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("bits").alias("bits"))
    )
    leaves = classes.select("id", "bits", F.explode("prefixes").alias("prefix"))
    screened = find_links(block_pairs(pack(leaves, "prefix", 1024), "prefix"), alike_bits(TREES * length, threshold))
    candidates = connected_components(screened.select("node", "low"))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    members = candidates.join(classes.select(F.col("id").alias("node"), "copies"), "node")
    members = texts.join(members.withColumnRenamed("node", "id"), "id").dropDuplicates(["id"])
    members = members.select("component", "id", "copies", "text")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in in_slices(pc.fill_null(pc.utf8_length(batch.column(3)), 0).to_pylist(), SLICE_CHARS):
                part = batch.slice(start, stop - start)
                sets = [np.unique(shingles(t)) for t in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
                    names=["component", "id", "copies", "shingles", "size"],
                )

    sets = members.mapInArrow(hash_texts, "component long, id long, copies long, shingles binary, size long")
    links = written(find_links(block_pairs(pack(sets, "component", 400_000, "size"), "component"), alike_sets(threshold)))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("node", "low"))
    found = (
        classes.select("class_key", F.col("id").alias("node"), "copies")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "class_key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("class_id"),
        )
    )
    return known.select("id", "class_key").join(found, "class_key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
