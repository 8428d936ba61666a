"""Format-preserving pseudonyms for personal data and credentials in texts.

Each value is checked (check digits, calendar, number ranges) and then replaced through a
keyed Feistel permutation of all values of its own format. Equal values get equal
pseudonyms in every document, different values get different ones, and the holder of the
key can turn them back. Nothing is shared between tasks but the key.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

DIGITS = "0123456789"
HEX = "0123456789abcdef"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
#: Twice each digit, as the sum of its own digits.
DOUBLED = str.maketrans(DIGITS, "0246813579")
CARD_DIGITS = range(13, 20)
#: Sizes of the groups in which card numbers are printed.
CARD_GROUPS = {(n,) for n in CARD_DIGITS} | {
    (4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 5, 6), (4, 4, 4, 1), (4, 4, 4, 4, 1), (4, 4, 4, 4, 2), (4, 4, 4, 4, 3), (6, 13), (8, 8),
}
MOST_GROUPS = max(map(len, CARD_GROUPS))
#: Countries by the length of their account numbers, which tells where a number in groups ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_GROUPS = "|".join(
    f"(?:{'|'.join(countries.split())})\\d{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}" + f"(?: [A-Z0-9]{{{length % 4}}})" * (length % 4 > 0)
    for length, countries in IBAN_COUNTRIES.items()
)
#: Telephone codes of countries: those of one and two digits, all others have three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
GROUP = re.compile("[0-9]+")
NEXT_GROUPS = re.compile(f"(?:[ -][0-9]+){{0,{MOST_GROUPS - 1}}}")


def permute(value: int, size: int, key: bytes, name: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``; ``name`` separates formats of equal size.

    A balanced Feistel network permutes the next even number of bits; values that land
    outside the range are permuted again until they are inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width, mask = (half + 7) // 8, (1 << half) - 1
    rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)

    def scramble(side: int, turn: int) -> int:
        text = b"%b/%d/%d/" % (name.encode(), size, turn) + side.to_bytes(width, "big")
        found = b""
        while len(found) < width:
            found += blake2b(text + b"/%d" % len(found), key=key).digest()
        return int.from_bytes(found[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in rounds:
            if back:
                left, right = right ^ scramble(left, turn), left
            else:
                left, right = right, left ^ scramble(right, turn)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, name: str, back: bool = False, hexadecimal: bool = False) -> str:
    """Permute letters and digits within their kinds; all other characters stay in place."""
    kinds = (HEX,) if hexadecimal else (DIGITS, LOWER, UPPER)
    spots = [(i, next((k for k in kinds if c in k), None)) for i, c in enumerate(text)]
    spots = [(i, k) for i, k in spots if k]
    value, size = 0, 1
    for i, kind in spots:
        value, size = value * len(kind) + kind.index(text[i]), size * len(kind)
    if size == 1:
        return text
    shape = name + re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text))) * (not hexadecimal)
    value, out = permute(value, size, key, shape, back), list(text)
    for i, kind in reversed(spots):
        value, digit = divmod(value, len(kind))
        out[i] = kind[digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that completes the card number ``digits``."""
    return str(-sum(map(int, digits[-2::-2] + digits[::-2].translate(DOUBLED))) % 10)


def next_card(text: str, at: int = 0, usual: bool = True) -> tuple[int, int] | None:
    """Where the first valid card number from ``at`` on stands in a run of digit groups.

    It is the one that ends first and, of those, the shortest, so that a security code or a
    year beside it stays apart. ``usual`` looks for the groups in which cards are printed,
    otherwise for any groups from ``at`` on that end with a blank or with the run.
    """
    groups: list[re.Match] = []
    for last in GROUP.finditer(text, at):
        groups.append(last)
        if not usual and last.end() - groups[0].start() > 2 * CARD_DIGITS[-1]:
            return None
        goes_on = text[last.end() : last.end() + 1] == "-"
        if goes_on and (not usual or len(last[0]) < 4):  # the start of another number, such as 123-45-6789
            continue
        for n in range(1, 1 + min(len(groups), MOST_GROUPS)) if usual else [len(groups)]:
            part = groups[-n:]
            if usual and tuple(len(g[0]) for g in part) not in CARD_GROUPS:
                continue
            digits = "".join(g[0] for g in part)
            if len(digits) in CARD_DIGITS and luhn_digit(digits[:-1]) == digits[-1]:
                return part[0].start(), last.end()
    return None


def card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card", back)
    new = str(body).zfill(len(digits) - 1)
    fresh = iter(new + luhn_digit(new))
    return re.sub(r"\d", lambda _: next(fresh), text)


def address(text: str, key: bytes, back: bool) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def date(text: str, key: bytes, back: bool) -> str | None:
    """Dates from 1900 to 2099, year first or last; 03/04/2001 is read as day, month.

    A day has one pseudonym in every order of its parts. Days after the 12th stay among
    themselves, so that 12/31/2001 becomes a date that can only be read as month, day, too.
    """
    a, mark, b, _, c = re.split(r"([-/.])", text)
    orders = {"%Y-%m-%d": (a, b, c)} if len(a) == 4 else {"%d-%m-%Y": (c, b, a), "%m-%d-%Y": (c, a, b)}
    for order, parts in orders.items():
        try:
            found = datetime.date(*map(int, parts))
            break
        except ValueError:
            continue
    else:
        return None
    day = found.toordinal() - FIRST_DAY
    if not 0 <= day < DAYS:
        return None
    while True:
        day = permute(day, DAYS, key, "date", back)
        new = datetime.date.fromordinal(FIRST_DAY + day)
        if (new.day > 12) == (found.day > 12):
            return new.strftime(order.replace("-", mark))


def social(text: str, key: bytes, back: bool) -> str | None:
    """Numbers of the form 123-45-6789 whose three parts are all in use."""
    area, group, serial = map(int, text.split("-"))
    areas = [n for n in range(1, 900) if n != 666]
    if area not in areas or not group or not serial:
        return None
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "social", back), 9999)
    area, group = divmod(value, 99)
    return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def iban(text: str, key: bytes, back: bool) -> str | None:
    """Account numbers with a valid remainder; the country stays, the check digits follow.

    Blanks between the groups count for nothing and stay in place.
    """
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    plain = text.replace(" ", "")
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_text(plain[4:], key, "iban" + plain[:2], back)
    fresh = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02d}{body}")
    return re.sub("[^ ]", lambda _: next(fresh), text)


def phone(text: str, key: bytes, back: bool) -> str | None:
    """Telephone numbers keep their country code and have one pseudonym in every spelling.

    Numbers without a country code have the North American form and belong to code 1.
    """
    digits = re.sub(r"\D", "", text)
    code = COUNTRY_CODE.match(digits)[0] if text[0] == "+" else ""
    number = digits[len(code) :]
    new = permute(int(number), 10 ** len(number), key, "phone" + (code or "1"), back)
    fresh = iter(code + str(new).zfill(len(number)))
    return re.sub(r"\d", lambda _: next(fresh), text)


def email(text: str, key: bytes, back: bool) -> str | None:
    """The name before the @ is permuted; the domain stays."""
    name, at, domain = text.partition("@")
    return permute_text(name, key, "email", back) + at + domain


def credential(text: str, key: bytes, back: bool) -> str | None:
    """The secret after ``password=`` or ``token = "``, or an access key after its prefix."""
    head = re.match(r"(?i)AKIA|[a-z_ -]+\s*[:=]\s*[\"']?", text).end()
    secret = text[head:]
    return text[:head] + permute_text(secret, key, "secret", back, bool(re.fullmatch("[0-9a-f]+", secret)))


#: Formats that hold for every text of their form. They are looked for first.
NAMED: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "email": (r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", email),
    "credential": (
        r"\bAKIA[0-9A-Z]{16}\b|\b(?i:password|passwd|pwd|token|secret|api[_-]?key)\s*[:=]\s*[\"']?[A-Za-z0-9+/_-]{8,}",
        credential,
    ),
}
#: Formats of numbers but cards, in the order in which they are tried at a place in the text.
NUMBERS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "iban": (rf"\b(?:[A-Z]{{2}}\d{{2}}[A-Z0-9]{{11,30}}|{IBAN_GROUPS})\b", iban),
    "date": (r"(?<![\w.-])(?:\d{4}(?P<m1>[-/.])\d{2}(?P=m1)\d{2}|\d{2}(?P<m2>[-/.])\d{2}(?P=m2)\d{4})(?=T\d\d:?\d\d|(?![\w-]))", date),
    "social": (r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])", social),
    "address": (r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", address),
    "phone": (
        r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
        r"|(?<![\w.])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\w)",
        phone,
    ),
}


def any_of(formats: dict) -> str:
    return "|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in formats.items())


NAMED_PATTERN = re.compile(any_of(NAMED))
#: Matches are empty, so that a number that fails its check hides none that begins inside it.
NUMBER_PATTERN = re.compile(f"(?=[A-Z0-9+(])(?={any_of(NUMBERS)})")
#: Digit groups with single blanks or hyphens between them, long enough for a card.
RUN = re.compile(r"(?<![\w.-])(?=\d(?:[ -]?\d){12})\d+(?:[ -]\d+)*(?![\w-])")
#: Every format has one of these; most texts have none and are passed on as they are.
HINT = re.compile(r"[0-9@]|(?i:password|passwd|pwd|token|secret|api.?key)")

Found = list[tuple[int, int, str]]


def find_values(text: str, pattern: re.Pattern, formats: dict, key: bytes, back: bool) -> Found:
    """Start, end and pseudonym of every valid value, from the left and without overlaps."""
    found, end = [], 0
    for match in pattern.finditer(text):
        if match.start() >= end:
            kind = next(n for n in formats if match[n] is not None)
            new = formats[kind][1](match[kind], key, back)
            if new is not None:
                end = match.end(kind)
                found.append((match.start(), end, new))
    return found


def find_cards(text: str, key: bytes, back: bool, usual: bool) -> Found:
    """Start, end and pseudonym of every card number.

    A pseudonym is permuted again until it is found at the same place as the number, so that
    it can be turned back beside other digits. This can fail, very rarely, where digits in
    unusual groups that pass as a card stand right before a card in groups.
    """

    def stands(before: str, new: str, after: str) -> bool:
        if next_card(before + new, 0, usual) != (len(before), len(before + new)):
            return False
        return usual or not (next_card(new + after) or find_values(new, NUMBER_PATTERN, NUMBERS, key, back))

    found = []
    for run in RUN.finditer(text):
        digits, at = run[0], 0
        while place := next_card(digits, at, usual):
            start, end = place
            groups = [g.start() for g in GROUP.finditer(digits, max(at, start - 100), start)]
            before = digits[groups[-MOST_GROUPS] if len(groups) > MOST_GROUPS else at : start]
            after = NEXT_GROUPS.match(digits, end)[0]
            new = card(digits[start:end], key, back)
            while not stands(before, new, after):
                new = card(new, key, back)
            found.append((run.start() + start, run.start() + end, new))
            at = end
    return found


def replace(text: str, found: Found, hide: bool = False) -> str:
    """Put the pseudonyms in place, or hide the values from the formats that follow."""
    parts, end = [], 0
    for start, stop, new in found:
        parts += [text[end:start], "_" * (stop - start) if hide else new]
        end = stop
    return "".join([*parts, text[end:]]) if found else text


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with every valid value replaced, and the number of values replaced."""
    if not HINT.search(text):
        return text, 0
    steps = (
        lambda rest: find_values(rest, NAMED_PATTERN, NAMED, key, back),
        lambda rest: find_values(rest, NUMBER_PATTERN, NUMBERS, key, back),
        lambda rest: find_cards(rest, key, back, usual=True),
        lambda rest: find_cards(rest, key, back, usual=False),
    )
    rest, found = text, []
    for step in steps:
        new = step(rest)
        rest, found = replace(rest, new, hide=True), found + new
    return replace(text, sorted(found)), len(found)


def replace_private(
    docs: DataFrame, key: bytes, text: str = "text", count: str | None = "n_replaced", back: bool = False
) -> DataFrame:
    """Replace personal data in the whole ``text`` of every row.

    ``count`` names a column for the number of values replaced; null leaves it out. A null
    text stays null with none replaced. All other columns are kept; one named ``count`` is
    replaced. ``back`` restores the original values.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key)
    kept = docs.drop(count) if count else docs
    schema = T.StructType([*kept.schema.fields, *([T.StructField(count, T.LongType())] if count else [])])
    names, at = schema.names, kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(at):
                new, n = pseudonymise(value.as_py(), shared.value, back) if value.is_valid else (None, 0)
                texts.append(new)
                counts.append(n)
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())][: len(names)], names=names)

    return kept.mapInArrow(run, schema)
