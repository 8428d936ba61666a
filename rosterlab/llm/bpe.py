"""Byte-pair encoding and decoding with a published vocabulary.

Encoding speculates and verifies. Words are first covered greedily by the longest
tokens of the vocabulary. Such a cover equals the result of byte-pair merging exactly
when no merge would cross the border of any two neighbouring tokens, so all borders of
all new words are tested at once with array operations. Only words with a failing
border go through exact merging.

A null text counts as an empty one and has no tokens. Texts are encoded whole.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.llm.words import in_slices

NEVER = np.int64(2**62)
CACHE_LIMIT = 250_000
SLICE_CHARS = 1_500_000
MERGE_SYMBOLS = 500_000
#: Characters that str.split() takes for white space, unlike the vocabulary's own rule.
SEPARATORS = regex.compile("[\x1c-\x1f]")
NOT_SPACE = regex.compile(r"[^\s]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(spare)) for b in range(256)}


class Ragged:
    """Token ids of many keys, stored in one array."""

    def __init__(self) -> None:
        self.at: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)

    def add(self, keys: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.at.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(keys))))
        self.ids = np.append(self.ids, ids.astype(np.int32))
        self.sizes = np.append(self.sizes, sizes)

    def look_up(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all keys in a row, and the number of ids of each."""
        at = np.fromiter(map(self.at.__getitem__, keys), np.int64, len(keys))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        shift = (np.cumsum(self.sizes) - self.sizes)[at] - ends + sizes
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes)], sizes


class WordEncoder:
    """Encode texts with a byte-level vocabulary that marks the ends of words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"] + r"|\n")
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({names})") if names else None
        self._forget()
        self._index_merges([m if isinstance(m, list) else m.split(" ") for m in model["merges"]])

    def _forget(self) -> None:
        self.pieces = Ragged()
        self.words = Ragged()

    # Merge tables

    def _index_merges(self, merges: list[list[str]]) -> None:
        size = max(self.ids.values()) + 1
        self.width = np.int64(size)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        self.born = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        repeated = set()
        for rank, (a, b) in enumerate(merges):
            pair, token = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.ranks[pair] = (rank, token)
            if self.born[token] >= 0:
                repeated.add(a + b)
            else:
                self.born[token], self.left[token], self.right[token] = rank, *pair
        pairs = np.array([a * self.width + b for a, b in self.ranks], np.int64)
        order = np.argsort(pairs)
        self.pair_keys = pairs[order]
        self.pair_ranks = np.array([rank for rank, _ in self.ranks.values()], np.int64)[order]
        self.made_by = np.array([token for _, token in self.ranks.values()], np.int64)
        for text in repeated:
            self._set_last_merge(text)
        made = np.flatnonzero(self.born >= 0)
        whole = ~self._crossed(self.left[made], self.right[made], self.born[made])
        usable = set(made[whole].tolist()) | set(np.flatnonzero(self.born < 0).tolist())
        self.covers = {text: i for text, i in self.ids.items() if i in usable}
        #: The longest token that starts with the same two characters.
        self.reach: dict[str, int] = {}
        for token in self.covers:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 0))

    def _set_last_merge(self, text: str) -> None:
        """Find by merging which of several merges makes the token ``text``."""
        parts, last = self._merge(self._symbols(text))
        if len(parts) == 1:
            self.left[parts[0]], self.right[parts[0]] = last
            self.born[parts[0]] = self.ranks[last][0]

    def _symbols(self, text: str) -> list[int]:
        """Ids of the single characters of a word, its end marked if ``text`` has it marked."""
        if self.suffix and text.endswith(self.suffix):
            text = text[: -len(self.suffix)]
            return [self.ids[c] for c in text[:-1]] + [self.ids[text[-1] + self.suffix]]
        return [self.ids[c] for c in text]

    def _merge(self, parts: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        last = None
        while len(parts) > 1:
            found = [(self.ranks[p][0], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
            if not found:
                break
            at = min(found)[1]
            last = (parts[at], parts[at + 1])
            parts = [*parts[:at], self.ranks[last][1], *parts[at + 2 :]]
        return parts, last

    def _crossed(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of tokens: would a merge cross their border before ``until``?

        Going back in time, the token made last is taken apart again. At each step the
        two pieces at the border existed together from the later birth of the two until
        the first of them was used up. A merge of the two in that time crosses it. At
        equal rank the leftmost merge comes first.
        """
        left, right = left.astype(np.int64), right.astype(np.int64)
        left_used = np.full(len(left), NEVER) if until is None else until.copy()
        right_used = np.full(len(left), NEVER) if until is None else until - 1
        crossed = np.zeros(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            a, b = left[rows], right[rows]
            rank = self._rank(a, b)
            hit = (rank < left_used[rows]) & (rank <= right_used[rows]) & (rank < NEVER)
            crossed[rows[hit]] = True
            born_a, born_b = self.born[a], self.born[b]
            undo_left = born_a > born_b
            open_ = ~hit & (np.maximum(born_a, born_b) >= 0)
            l, r = rows[open_ & undo_left], rows[open_ & ~undo_left]
            left_used[l], right_used[r] = self.born[left[l]], self.born[right[r]]
            left[l], right[r] = self.right[left[l]], self.left[right[r]]
            rows = rows[open_]
        return crossed

    # Words

    def _cover(self, word: str) -> list[int]:
        """Longest tokens from left to right; the last one carries the mark of the word's end."""
        marked, covers, reach, out, at = word + self.suffix, self.covers, self.reach, [], 0
        length, end = len(word), len(word) + len(self.suffix)
        while at < length:
            stop = min(at + reach.get(marked[at : at + 2], 1), end)
            if length <= stop < end:
                stop = length - 1
            while marked[at:stop] not in covers:
                stop = stop - 1 if stop < end else length - 1
            if stop <= at:
                stop = end
            out.append(covers[marked[at:stop]])
            at = stop
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def _merge_all(self, words: list[list[int]]) -> list[list[int]]:
        """Exact merging of many words at once: each round merges one pair of every word."""
        sizes = np.array(list(map(len, words)), np.int64)
        columns = np.arange(sizes.max() + 1)
        parts = np.full((len(words), len(columns)), self.width - 1, np.int64)
        parts[columns < sizes[:, None]] = np.fromiter((t for w in words for t in w), np.int64)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        ranks[columns[1:] >= sizes[:, None]] = NEVER
        rows = np.arange(len(words))
        while len(rows):
            at = ranks[rows].argmin(1)
            best = ranks[rows, at]
            rows, at, best = (x[best < NEVER] for x in (rows, at, best))
            if not len(rows):
                break
            shift = np.minimum(columns + (columns > at[:, None]), columns[-1])
            parts[rows] = np.take_along_axis(parts[rows], shift, 1)
            parts[rows, at] = self.made_by[best]
            moved = np.minimum(columns[:-1] + (columns[:-1] > at[:, None]), columns[-2])
            ranks[rows] = np.take_along_axis(ranks[rows], moved, 1)
            sizes[rows] -= 1
            for side in (at - 1, at):
                near = (side >= 0) & (side + 1 < sizes[rows])
                r, c = rows[near], side[near]
                ranks[r, c] = self._rank(parts[r, c], parts[r, c + 1])
            last = sizes[rows] - 1
            ranks[rows, last] = NEVER
        return [p[:n] for p, n in zip(parts.tolist(), sizes.tolist())]

    def _learn_words(self, words: list[str]) -> None:
        spelled = [
            w if w.isascii() and w.isprintable() else "".join([self.letters[b] for b in w.encode("utf-8", "replace")])
            for w in words
        ]
        covers = [self._cover(w) for w in spelled]
        sizes = np.fromiter(map(len, covers), np.int64, len(covers))
        flat = np.fromiter((t for c in covers for t in c), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(covers)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inside[self._crossed(flat[inside], flat[inside + 1])]])
        failed = failed[np.argsort([len(spelled[n]) for n in failed.tolist()], kind="stable")].tolist()
        sizes_failed = [len(spelled[n]) for n in failed]
        for start, stop in in_slices(sizes_failed, MERGE_SYMBOLS):
            group = failed[start:stop]
            for n, ids in zip(group, self._merge_all([self._symbols(spelled[n] + self.suffix) for n in group])):
                covers[n] = ids
        sizes = np.fromiter(map(len, covers), np.int64, len(covers))
        self.words.add(words, np.fromiter((t for c in covers for t in c), np.int32, int(sizes.sum())), sizes)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of text without white space and keep the results."""
        text = unicodedata.normalize("NFC", "".join([p + "\n" for p in pieces]))
        text = text.lower() if "Σ" not in text else "".join([c.lower() for c in text])
        words = self.pattern.findall(text)
        new = [w for w in dict.fromkeys(words) if w not in self.words.at]
        if "\n" in new:
            new.remove("\n")
            self.words.add(["\n"], np.zeros(0), np.zeros(1, np.int64))
        if new:
            self._learn_words(new)
        ids, sizes = self.words.look_up(words)
        ends = np.cumsum(sizes)[np.fromiter((w == "\n" for w in words), bool, len(words))]
        self.pieces.add(pieces, ids, np.diff(ends, prepend=0))

    def _split(self, text: str) -> list[str]:
        return NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text."""
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            before = len(pieces)
            if text and self.special_pattern and "<|" in text:
                for part in self.special_pattern.split(text):
                    # White space cannot occur in other pieces, so it marks the special ones.
                    pieces.extend([" " + part] if part in self.special else self._split(part))
            elif text:
                pieces.extend(self._split(text))
            counts[n] = len(pieces) - before
        missing = [p for p in dict.fromkeys(pieces) if p not in self.pieces.at]
        if len(self.pieces.at) + len(missing) > CACHE_LIMIT or len(self.words.at) > CACHE_LIMIT:
            self._forget()
            missing = list(dict.fromkeys(pieces))
        special = [p for p in missing if p[0] == " "]
        if special:
            self.pieces.add(special, np.array([self.special[p[1:]] for p in special]), np.ones(len(special), np.int64))
            missing = [p for p in missing if p[0] != " "]
        if missing:
            self._learn(missing)
        ids, sizes = self.pieces.look_up(pieces)
        borders = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return ids, np.diff(borders)


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_for(definition: str) -> WordEncoder:
    """The encoder of a vocabulary, built once in each worker process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the array column ``ids`` with the tokens of the whole ``text``.

    ``definition`` is the content of a tokenizer file (JSON); it has a fixed size and is
    broadcast. All other columns are kept; a column already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])
    names, at = schema.names, kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_pylist()
            for start, stop in in_slices(sizes, SLICE_CHARS):
                part = batch.slice(start, stop - start)
                flat, counts = encoder.encode(part.column(at).to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=names)

    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the tokens of ``ids`` written out, joined by one space.

    Ids outside the vocabulary are left out; null or empty arrays give an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = docs.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())])
    names, at = schema.names, kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        written = {i: t for t, i in spec["model"]["vocab"].items()}
        written |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = pa.array([written.get(i) for i in range(max(written) + 1)], pa.string())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_pylist()
            for start, stop in in_slices(sizes, SLICE_CHARS):
                part = batch.slice(start, stop - start)
                lists = part.column(at)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(len(part)), counts)
                valid = (flat >= 0) & (flat < len(tokens))
                valid[valid] = tokens.is_valid().to_numpy(zero_copy_only=False)[flat[valid]]
                offsets = np.append(0, np.cumsum(np.bincount(owner[valid], minlength=len(part))))
                words = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.take(pa.array(flat[valid])))
                joined = pc.binary_join(words, " ")
                yield pa.RecordBatch.from_arrays([*part.columns, joined], names=names)

    return kept.mapInArrow(run, schema)


def id_digest(ids: str):
    """Hex digest of the decimal ids joined by one space."""
    return F.sha2(F.concat_ws(" ", F.col(ids).cast("array<string>")), 256)
