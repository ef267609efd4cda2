"""Finding personal data in texts: patterns propose spans, checksums confirm, context scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crowdlens.llm.columns import add_columns

#: Kinds of span, in the order in which they are listed where two start together.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Those that count by their form and checksum alone.
FORM_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looks ahead only, so that a match which takes in the beginning of the next account doesn't hide it.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b)")
_NATIONAL = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")

#: Characters of an account number, by country.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTHS = {country: n for n, countries in _IBAN_COUNTRIES.items() for country in countries.split()}

#: Words near a span that speak for its kind, or for a number that is no personal data.
_NEAR = re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank|ssn|social|security|identity|passport|tax)\b", re.I)
_AGAINST = re.compile(r"\b(?:order|invoice|isbn|part|serial|version|model|ticket)\b", re.I)
NEAR_CHARS = 48


def luhn(digits: str) -> bool:
    """The check of card numbers: with every second digit from the right doubled, the sum ends in 0."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """The check of account numbers: country and check digits moved to the end, letters as 10 to 35, leave 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from the left that pass their check.

    Words and numbers that follow can look like further groups of the number, so it is first
    taken to end at its country's length, and only then where the groups end.
    """
    free = 0
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        if start < free:
            continue
        places = [i for i in range(start, end) if text[i] != " "]
        own = places[: IBAN_LENGTHS.get(text[start : start + 2], 0)][-1:]
        for stop in [i + 1 for i in own if i + 1 == end or text[i + 1] == " "] + [end]:
            if mod_97(text[start:stop].replace(" ", "")):
                free = stop
                yield start, stop
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; each ``@`` is looked at once, so long runs of letters cost nothing extra."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            free = m.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find(text: str, least_score: float = 0.5) -> list[tuple[int, str, int]]:
    """All spans of one text as (start, kind, end), in code points, ordered by start and kind.

    Addresses, network addresses, card and phone numbers count by their form and checksum.
    Account numbers and national numbers start with a score (0.9 with a passed checksum, which no
    context overrules, 0.4 without one) that words nearby raise or lower by 0.3, and count from ``least_score`` on.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    for kind, spans, score in ((4, _accounts(text), 0.9), (5, (m.span() for m in _NATIONAL.finditer(text)), 0.4)):
        for start, end in spans:
            near = text[max(0, start - NEAR_CHARS) : end + NEAR_CHARS]
            if score + 0.3 * bool(_NEAR.search(near)) - 0.3 * bool(_AGAINST.search(near)) >= least_score:
                found.append((start, kind, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span, or spans that overlap, replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_spans(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the spans of each whole text as an array of (kind, start, end); null and empty texts have none."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        spans = [[{"kind": k, "start": s, "end": e} for s, k, e in find(t)] if t else [] for t in texts.to_pylist()]
        return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return add_columns(df, text, f"`{into}` array<struct<kind:string,start:long,end:long>>", compute)


def mask_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data in each text by its kind; null texts stay null."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([mask(t, find(t)) if t else t for t in texts.to_pylist()], pa.string())]

    return add_columns(df, text, f"`{text}` string", compute).select(*df.columns)
