"""Removing passages that occur more than once, in one document or in several.

A word is removed if a window of ``window`` words around it also starts at another place.
Every such window holds one whole block of a grid of half its length, wherever it starts.
So the non-overlapping blocks of all texts form the index, and every rolling window of a
block's length probes it. Hits are then extended: the full windows around them are matched
against each other, and windows next to each other join to maximal repeats.

Texts are packed into chunks that stay in place. Only hashes travel, grouped by range, and
one bit for each comes back, so hash groups and results are small and of bounded size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.llm.storage import written, written_buckets
from rosterlab.llm.words import hash_words, in_slices, split_words, window_hashes

CHUNK_CHARS = 4_000_000
#: Characters of text whose hashes form one range.
RANGE_CHARS = 16_000_000


def pack_texts(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rows of (chunk, chars, ids, texts), each of about ``CHUNK_CHARS``; a null text is empty."""
    kind = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("chunk", T.StringType()),
            T.StructField("chars", T.LongType()),
            T.StructField("ids", T.ArrayType(kind)),
            T.StructField("texts", T.ArrayType(T.StringType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(1)).to_pylist()
            for start, stop in in_slices(lengths, CHUNK_CHARS):
                offsets = pa.array([0, stop - start], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, c.slice(start, stop - start)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.array([sum(lengths[start:stop])], pa.int64()), *lists], names=schema.names
                )

    return docs.select(id_col, F.coalesce(text, F.lit(""))).mapInArrow(run, schema)


class Chunk:
    """The words of a chunk's texts in a row, and hashes of their windows."""

    def __init__(self, texts: list[str], window: int, ranges: int):
        self.texts, self.window, self.ranges = texts, window, ranges
        self.anchor = (window + 1) // 2
        hashed = [hash_words(split_words(t)) for t in texts]
        self.sizes = np.array(list(map(len, hashed)), np.int64)
        self.words = np.concatenate(hashed)
        self.ends = np.cumsum(self.sizes)
        self.left = np.repeat(self.ends, self.sizes) - np.arange(len(self.words))  # words up to the end of the text

    def starts(self, length: int) -> np.ndarray:
        """Places where a window of ``length`` fits into its text."""
        return np.flatnonzero(self.left >= length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """All rolling windows of a block's length: their places and hashes."""
        at = self.starts(self.anchor)
        return at, window_hashes(self.words, self.anchor)[at]

    def blocks(self, at: np.ndarray) -> np.ndarray:
        """Which of these places begin a block of the grid."""
        return (np.repeat(self.sizes, self.sizes)[at] - self.left[at]) % self.anchor == 0

    def windows(self, hits: list) -> tuple[np.ndarray, np.ndarray]:
        """Full windows that hold an anchor found elsewhere: their places and hashes."""
        at, hashes = self.anchors()
        found = np.zeros(len(self.words) + 1, np.int64)
        found[at + 1] = self.spread(hits, hashes, 32)
        found = np.cumsum(found)
        at = self.starts(self.window)
        at = at[found[at + self.window - self.anchor + 1] > found[at]]
        return at, window_hashes(self.words, self.window)[at] if len(at) else np.zeros(0, np.uint64)

    def covered(self, hits: list, repeats: list) -> np.ndarray:
        """Which words lie in a repeated window."""
        at, hashes = self.windows(hits)
        at = at[self.spread(repeats, hashes, 64)]
        edges = np.zeros(len(self.words) + 1, np.int64)
        edges[at] += 1
        edges[at + self.window] -= 1
        return np.cumsum(edges)[:-1] > 0

    def by_range(self, hashes: np.ndarray, bits: int, blocks: np.ndarray | None = None) -> Iterator[tuple]:
        """Distinct hashes cut by range: (range, keys, flags); only ``bits`` of each are kept.

        The flags tell whether a hash occurs more than once here, and whether it is a block.
        """
        distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        is_block = np.bincount(place, blocks, len(distinct)) > 0 if blocks is not None else np.ones(len(distinct), bool)
        keys = distinct if bits == 64 else ((distinct << np.uint64(self.ranges)) >> np.uint64(32)).astype(np.uint32)
        cuts = self.cuts(distinct)
        for n in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[n], cuts[n + 1])
            flags = np.packbits(np.concatenate([count[part] > 1, is_block[part]]))
            yield n, keys[part].tobytes(), flags.tobytes()

    def cuts(self, distinct: np.ndarray) -> np.ndarray:
        tops = (distinct >> np.uint64(40)).astype(np.int64) >> (24 - self.ranges)
        return np.searchsorted(tops, np.arange(2**self.ranges + 1))

    def spread(self, answers: list, hashes: np.ndarray, bits: int) -> np.ndarray:
        """One boolean for each of ``hashes`` from the answers for each range."""
        distinct, place = np.unique(hashes, return_inverse=True)
        found = np.zeros(len(distinct), bool)
        cuts = self.cuts(distinct)
        for answer in answers or ():
            a, b = cuts[answer["range"]], cuts[answer["range"] + 1]
            found[a:b] = np.unpackbits(np.frombuffer(answer["found"], np.uint8), count=b - a).astype(bool)
        return found[place]


def match_range(key_type: type) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Within a range: which hashes of each chunk are blocks somewhere and occur twice or more."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, key_type) for k in group["keys"]]
        flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=2 * len(k)).reshape(2, -1) for f, k in zip(group["flags"], keys)]
        repeated, block = np.hstack(flags)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(place, 1 + repeated, len(distinct))
        found = ((count > 1) & (np.bincount(place, block, len(distinct)) > 0))[place]
        parts = np.split(found, np.cumsum(list(map(len, keys)))[:-1])
        some = [p.any() for p in parts]
        return pd.DataFrame(
            {"chunk": group["chunk"], "range": group["range"], "found": [np.packbits(p).tobytes() for p in parts]}
        )[some]

    return run


def each_chunk(chunks: DataFrame, schema: str | T.StructType, use: Callable[[dict], dict[str, list]]) -> DataFrame:
    """Apply ``use`` to one chunk at a time; it returns columns of rows."""
    names = T._parse_datatype_string(schema).names if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                columns = use({name: batch.column(i)[n] for i, name in enumerate(batch.schema.names)})
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

    return chunks.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """(``id_col``, n_words, n_removed, kept) for every row of ``docs``.

    Words are runs of characters other than ASCII white space. ``kept`` has the words that
    are left, joined by one space. Windows are judged on the input, so every copy of a
    repeated passage goes, the first one too. Null and empty texts have no words.
    """
    packed = pack_texts(docs, id_col, text)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = written_buckets(packed, "chunk", buckets)
    chars = chunks.agg(F.sum("chars")).first()[0] or 0
    ranges = min(24, max(0, (chars // RANGE_CHARS).bit_length()))

    def load(row: dict) -> Chunk:
        return Chunk(row["texts"].as_py(), window, ranges)

    def rows_by_range(row: dict, found: Iterator[tuple]) -> dict[str, list]:
        number, keys, flags = list(zip(*found)) or ((), (), ())
        return {
            "chunk": pa.array([row["chunk"].as_py()] * len(number), pa.string()),
            "range": pa.array(number, pa.int32()),
            "keys": pa.array(keys, pa.binary()),
            "flags": pa.array(flags, pa.binary()),
        }

    def probe(row: dict) -> dict[str, list]:
        chunk = load(row)
        at, hashes = chunk.anchors()
        return rows_by_range(row, chunk.by_range(hashes, 32, chunk.blocks(at)))

    def extend(row: dict) -> dict[str, list]:
        chunk = load(row)
        return rows_by_range(row, chunk.by_range(chunk.windows(row["hits"].as_py())[1], 64))

    def cut(row: dict) -> dict[str, list]:
        chunk = load(row)
        covered = chunk.covered(row["hits"].as_py(), row["repeats"].as_py())
        kept, removed, start = [], [], 0
        for value, end in zip(chunk.texts, chunk.ends.tolist()):
            gone = covered[start:end]
            words = split_words(value)
            if gone.any():
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept.append(b" ".join(words).decode("utf-8", "replace"))
            removed.append(int(gone.sum()))
            start = end
        return {
            id_col: row["ids"].values,
            "n_words": pa.array(chunk.sizes),
            "n_removed": pa.array(removed, pa.int64()),
            "kept": pa.array(kept, pa.string()),
        }

    by_range, answer = "chunk string, range int, keys binary, flags binary", "chunk string, range int, found binary"

    def answers(rows: DataFrame, key_type: type, name: str) -> DataFrame:
        found = rows.groupBy("range").applyInPandas(match_range(key_type), answer)
        return written(found.groupBy("chunk").agg(F.collect_list(F.struct("range", "found")).alias(name)))

    hits = answers(each_chunk(chunks.select("chunk", "texts"), by_range, probe), np.uint32, "hits")
    hit = chunks.join(hits.hint("shuffle_hash"), "chunk").select("chunk", "texts", "hits")
    repeats = answers(each_chunk(hit, by_range, extend), np.uint64, "repeats")
    judged = chunks.join(hits.hint("shuffle_hash"), "chunk", "left").join(repeats.hint("shuffle_hash"), "chunk", "left")
    out = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
        ]
    )
    return each_chunk(judged.select("ids", "texts", "hits", "repeats"), out, cut)
