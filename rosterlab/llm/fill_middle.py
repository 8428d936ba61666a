"""Fill-in-the-middle examples: texts reordered so that a model learns to fill a gap.

A text is cut at two random borders between its units: words of ASCII letters, and all other
characters one by one. The borders are found eight bytes at a time. The UTF-8 bytes of a
batch are viewed as 64-bit words, and arithmetic on whole words marks each byte that ends a
unit. Bit counts and their running totals lead to the word that holds a given unit's end,
and one multiplication finds the byte within it.

Columns that this module adds replace columns of the same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.words import in_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Text bytes that a task marks at once; a longer text is taken whole.
SLICE_BYTES = 4 << 20

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
EIGHT, TOP = np.uint64(8), np.uint64(56)


def _from_next(marks: np.ndarray) -> np.ndarray:
    """Move every byte's mark to the byte before it."""
    moved = marks >> EIGHT
    moved[:-1] |= marks[1:] << TOP
    return moved


class Marks:
    """Marked bytes of a buffer: how many lie before a place, and where the n-th one is."""

    def __init__(self, marks: np.ndarray):
        self.words = marks >> np.uint64(7)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte offset."""
        word = places >> 3
        lower = (np.uint64(1) << ((places & 7).astype(np.uint64) * EIGHT)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & lower)

    def after(self, ranks: np.ndarray) -> np.ndarray:
        """The byte offset right after the n-th marked byte, counted from 1; 0 for none."""
        word = np.maximum(np.searchsorted(self.before, ranks) - 1, 0)
        left = ranks - self.before[word]
        running = (self.words[word] * ONES).astype("<u8").view(np.uint8).reshape(-1, 8)
        return np.where(ranks > 0, word * 8 + (running < left[:, None]).sum(1) + 1, 0)


def mark_units(text: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """The bytes that end a unit and those that begin a character.

    ``text`` holds whole texts one after another as 64-bit words, with a zero word at the
    end; ``ends`` are the offsets of their last bytes.
    """
    continued = text & ~(text << np.uint64(1)) & HIGH
    low = (text | ONES << np.uint64(5)) & ~HIGH
    letters = (low + ONES * np.uint64(0x80 - ord("a"))) & ~(low + ONES * np.uint64(0x7F - ord("z"))) & ~text & HIGH
    units = ~_from_next(continued) & ~(letters & _from_next(letters)) & HIGH
    units.view(np.uint8)[ends] = 0x80
    return Marks(units), Marks(~continued & HIGH)


def cut_texts(texts: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and characters of its prefix and of its middle.

    ``one`` and ``two`` are random numbers; their remainders by the number of borders are the
    borders where the prefix and the middle end. A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, stops = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    words = np.zeros(len(data) // 8 + 2, "<u8")
    words.view(np.uint8)[: len(data)] = data
    units, characters = mark_units(words, stops[stops > starts] - 1)
    before = units.rank(starts)
    count = units.rank(stops) - before
    borders = np.sort([one % (count + 1), two % (count + 1)], axis=0)
    places = [np.where(b > 0, units.after(before + b), starts) for b in borders]
    first, second = (characters.rank(p) for p in places)
    return count, first - characters.rank(starts), second - first


def cut_batch(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """:func:`cut_texts` for one Arrow batch, in slices of bounded size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    draws = [x.to_numpy(zero_copy_only=False) for x in (one, two)]
    found = [
        cut_texts(texts.slice(start, stop - start), *(d[start:stop] for d in draws))
        for start, stop in in_slices(sizes, SLICE_BYTES)
    ]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["units", "prefix", "middle"])


def draw(id_: Column, seed: int, n: int) -> Column:
    """The ``n``-th random number (from 0 to 7) of a row: 32 bits of a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")


def move_middle(
    docs: DataFrame,
    seed: int = 1,
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the example made from every whole text, its form and its cuts.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``. ``example`` holds the parts in that order behind their markers, or the plain
    text. ``n_units`` counts the units; ``prefix_chars`` and ``middle_chars`` give the cuts
    in characters, null for plain texts. Null and empty texts, and texts that hold a marker
    themselves, stay plain. Rows of equal id and text come out equal; a null id draws like
    an empty one.
    """
    whole, id_ = F.coalesce(F.col(text), F.lit("")), F.col(id_col)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(marker))
    form = (
        F.when((whole == "") | marked | (draw(id_, seed, 2) % 100 >= moved_percent), "plain")
        .when(draw(id_, seed, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    added = ["form", "example", "n_units", "prefix_chars", "middle_chars"]
    kept = [F.col(c) for c in docs.columns if c not in added]
    cuts = F.arrow_udf(cut_batch, "struct<units: bigint, prefix: bigint, middle: bigint>")
    cut = docs.select(
        *kept, whole.alias("_whole"), form.alias("form"), cuts(F.col(text), draw(id_, seed, 0), draw(id_, seed, 1)).alias("_cut")
    )
    whole, prefix, middle = F.col("_whole"), F.col("_cut.prefix"), F.col("_cut.middle")
    head = F.concat(F.lit(PREFIX), F.substr(whole, F.lit(1), prefix.cast("int")))
    tail = F.concat(F.lit(SUFFIX), F.substr(whole, (prefix + middle + 1).cast("int")))
    gap = F.concat(F.lit(MIDDLE), F.substr(whole, (prefix + 1).cast("int"), middle.cast("int")))
    example = F.when(F.col("form") == "psm", F.concat(head, tail, gap)).when(F.col("form") == "spm", F.concat(tail, head, gap))
    moved = F.col("form") != "plain"
    return cut.select(
        *[c for c in docs.columns if c not in added],
        "form",
        F.coalesce(example, whole).alias("example"),
        F.col("_cut.units").alias("n_units"),
        F.when(moved, prefix).alias("prefix_chars"),
        F.when(moved, middle).alias("middle_chars"),
    )


def original_text(example: Column, form: Column) -> Column:
    """The text that an example of the given form was made from."""
    parts = F.split(example, "<[PSM]>", 4)
    part = lambda n: F.get(parts, F.lit(n))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(example)
    )
