"""Scanning texts for secrets with many rules, through an inverted index of trigrams.

A rule is a regular expression. From each one follow the trigrams (runs of three characters)
that a text must hold to match: a choice of sets, each complete in itself. The index lists,
for each trigram that some rule asks for, the texts that hold it. Intersecting these lists
leaves few candidates for each rule, and only these are matched. A rule without mandatory
trigrams is matched against every text.

Everything runs as Spark expressions and joins. Texts stand in the index by a hash, so copies
share their entries; a text wrongly listed by a collision fails the match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.storage import written


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(?:gh[opsu]_|github_pat_)[A-Za-z0-9_]{30,}"),
    Rule("url_password", r"[a-z]{2,10}://[^\s:@/]+:[^\s:@/]+@"),
)

#: Texts that are followed side by side when trigrams are derived from a pattern.
CHOICES = 64

_SPAN = "array<struct<start: int, rank: int, stop: int, kind: string>>"


# Mandatory trigrams ---------------------------------------------------------------------


def _texts(node: tuple) -> set[str] | None:
    """All texts that a node of a parsed pattern matches, if these are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "AT":
        return {""}
    if kind == "IN" and all(str(part) == "LITERAL" for part, _ in value):
        return {chr(code) for _, code in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[1] <= 2:
        once = _joined(value[2])
        return once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def _joined(nodes: Iterable[tuple]) -> set[str] | None:
    texts = {""}
    for node in nodes:
        more = _texts(node)
        if more is None or len(texts) * len(more) > CHOICES:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3].lower() for i in range(len(text) - 2))


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, in small letters, one of which every match holds in full; none if unknown."""
    runs, texts = [], {""}
    for node in regex_parser.parse(pattern):
        more = _texts(node)
        if more is None or len(texts) * len(more) > CHOICES:
            runs.append(texts)
            texts = more or {""}
            if more is None:
                continue
        else:
            texts = {a + b for a in texts for b in more}
    needed = [frozenset()]
    for run in [*runs, texts]:
        sets = {trigrams(t) for t in run}
        if frozenset() not in sets and len(needed) * len(sets) <= CHOICES:
            needed = [a | b for a in needed for b in sets]
    needed = sorted(set(needed), key=lambda s: (len(s), sorted(s)))
    return [s for n, s in enumerate(needed) if s and not any(t <= s for t in needed[:n])]


# Index ------------------------------------------------------------------------------------


def trigram_index(texts: DataFrame, wanted: Iterable[str], text: str = "text") -> DataFrame:
    """(``trigram``, ``text_hash``) for each text and each of the ``wanted`` trigrams in it."""
    # Letters are made small once for a text. Each plain search in it then costs far less than
    # one pattern of all trigrams, which tries every one of them at every character.
    small = texts.select(F.xxhash64(text).alias("text_hash"), F.lower(text).alias("small"))
    held = F.array_compact(F.array(*[F.when(F.contains("small", F.lit(t)), F.lit(t)) for t in sorted(wanted)]))
    return small.select("text_hash", F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(``text_hash``, ``rules``): texts whose trigrams satisfy the query of a rule."""
    asking: dict[str, list[Column]] = {}
    for rule, choices in queries.items():
        for n, choice in enumerate(choices):
            asked = F.struct(F.lit(rule).alias("rule"), F.lit(n).alias("choice"), F.lit(len(choice)).alias("needed"))
            for trigram in choice:
                asking.setdefault(trigram, []).append(asked)
    askers = F.create_map(*[x for trigram, asked in asking.items() for x in (F.lit(trigram), F.array(*asked))])
    hits = index.select("text_hash", F.explode(F.element_at(askers, F.col("trigram"))).alias("asked"))
    met = hits.groupBy("text_hash", "asked").count().filter(F.col("count") == F.col("asked.needed"))
    return met.groupBy("text_hash").agg(F.collect_set("asked.rule").alias("rules"))


# Matching -----------------------------------------------------------------------------------


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of all matches of a rule, in characters, the end exclusive.

    Matches follow each other without overlap, and those too short are dropped afterwards.
    Splitting the text at them gives the gaps between them, and gaps and matches add up to
    their places.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda group: F.transform(F.regexp_extract_all(text, pattern, group), F.length)
    whole = lengths(0)
    inner = lengths(rule.group) if rule.group else whole
    found = F.arrays_zip(F.transform(F.split(text, rule.pattern), F.length).alias("gap"), whole.alias("size"), inner.alias("inner"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(so_far: Column, match: Column) -> Column:
        begin = so_far["at"] + match["gap"]
        stop = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(rule.kind).alias("kind"))
        more = F.when(match["inner"] >= rule.least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(stop.alias("at"), more.cast(_SPAN).alias("spans"))

    return F.aggregate(found, start, step, lambda last: last["spans"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, rank, stop, kind) ordered by place.

    ``rank`` is the rule's position in ``rules`` and orders secrets that start together.
    Null and empty texts have none. Repeated rows get equal results, and a column named
    ``secrets`` is replaced.
    """
    queries = {r.kind: found for r in rules if (found := mandatory_trigrams(r.pattern))}
    kept = docs.drop("secrets")
    rows = kept.withColumn("_hash", F.xxhash64(text))
    if queries:
        index = trigram_index(kept, set().union(*[c for choices in queries.values() for c in choices]), text)
        listed = written(candidates(index, queries))
        rows = rows.join(listed.select(F.col("text_hash").alias("_hash"), F.col("rules").alias("_rules")), "_hash", "left")
    none = F.array().cast(_SPAN)
    found = []
    for rank, rule in enumerate(rules):
        listed_for = F.array_contains("_rules", rule.kind) if rule.kind in queries else F.lit(True)
        matches = listed_for & F.rlike(F.col(text), F.lit(rule.pattern))
        found.append(F.when(matches, spans(F.col(text), rule, rank)).otherwise(none))
    return rows.select(*kept.columns, F.array_sort(F.concat(*found)).alias("secrets"))


def span_list(secrets: Column, kinds: Iterable[str] | None = None) -> Column:
    """Secrets as ``kind:start:end``, joined by commas; only those of ``kinds`` if given."""
    if kinds is not None:
        secrets = F.filter(secrets, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
