"""Personal data in texts, plain or disguised, with its place in the source.

Plain identifiers are found in the text as it is.  Disguised ones are found
through transducers: each rewrites one kind of disguise (look-alike letters,
spelled digits, "at" and "dot") and keeps, for every character it writes, the
source characters that this character stands for.  What is then detected in the
rewritten text maps back to a span of the source.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run: what fails there fails further on in the run too.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Each ``@`` with its longest local part to the left and domain to the right."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end, "email"
        else:
            end = max(end, at + 1)
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> list[Span]:
    """Plain identifiers as ``(start, end, kind)``, by start and then by kind."""
    found = list(_emails(text))
    if re.search("[0-9]", text):
        found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
        found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Tracked:
    """A rewritten text; character ``i`` stands for source characters ``starts[i]`` to ``ends[i]``."""

    text: str
    starts: array[int]
    ends: array[int]

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> Tracked:
        """Every match replaced; all that is written for it stands for the whole match."""
        text, starts, ends, last = [], array("i"), array("i"), 0
        for m in pattern.finditer(self.text):
            new = write(m)
            text += self.text[last : m.start()], new
            starts += self.starts[last : m.start()] + self.starts[m.start() : m.start() + 1] * len(new)
            ends += self.ends[last : m.start()] + self.ends[m.end() - 1 : m.end()] * len(new)
            last = m.end()
        text.append(self.text[last:])
        return Tracked("".join(text), starts + self.starts[last:], ends + self.ends[last:])


# Cyrillic and Greek letters that look like Latin ones, and the latter.
_ALIKE = dict(zip("аеорсухіјѕԁһкмтвΑΒΕΖΗΙΚΜΝΟΡΤΥΧονАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhkmtbABEZHIKMNOPTYXovABEKMHOPCTYXIJS", strict=True))
# Invisible characters that split an identifier for a program but not for a reader.
_HIDDEN = "­​‌‍⁠﻿"
_FULL_WIDTH = "！-～"
_GLYPH = re.compile(f"[{''.join(_ALIKE)}{_HIDDEN}{_FULL_WIDTH}]")
# The digits' names in English, German, French and Spanish; "o" and "oh" are said for zero.
_NAMES = (
    "zero oh null zéro cero",
    "one eins un uno",
    "two zwei deux dos",
    "three drei trois tres",
    "four vier quatre cuatro",
    "five fünf cinq cinco",
    "six sechs seis",
    "seven sieben sept siete",
    "eight acht huit ocho",
    "nine neun neuf nueve",
)
_DIGIT = {name: str(i) for i, names in enumerate(_NAMES) for name in names.split()}
_TELLING = frozenset(_DIGIT) - {"un", "uno"}
_ONE = "(?:" + "|".join(sorted(_DIGIT, key=len, reverse=True)) + ")"
_POINT = "(?:dot|point|punkt|punto)"
# Fewer than four digit names in a row are ordinary prose.
_SPELLED = re.compile(rf"\b(?:plus[ ,-]+)?{_ONE}(?:[ ,-]+(?:{_POINT}[ ,-]+)?{_ONE}\b){{3,}}", re.I)
_SPELLED_PART = re.compile(rf"plus|{_POINT}|{_ONE}", re.I)
_BRACKETED = re.compile(r"\s?[\[({<]\s?(at|@|dot|\.|punkt|punto)\s?[\])}>]\s?", re.I)
# A whole address of which some is spoken: names joined by "dot", "at" or @, and labels joined by "dot".
# Without a "dot" in the name, the domain needs one, as "at" alone is ordinary prose.
_NAME = r"[a-z0-9._%+-]++"
_LABEL = r"[a-z0-9-]++"
_TOP = r"[a-z]{2,}(?![a-z0-9-])"
# After "at", one of these and "dot" are prose ("look at the dot on it") unless a common domain ending follows.
_PROSE = r"(?:an?|the|this|that|each|every|one|another|any|some|no|which|my|your|his|her|its|our|their|red|polka)"
_ENDING = r"(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|ch|at)\b"
_SPOKEN = re.compile(
    # Only the first name of a row starts a match, so a long row is read once.
    rf"(?<![a-z0-9._%+-])(?<![a-z0-9._%+-]\x20dot\x20){_NAME}(\x20dot\x20{_NAME})*+"
    rf"(?:@|\x20at\x20(?!{_PROSE}\x20dot\x20(?!{_ENDING})))"
    rf"(?(1)|(?=(?:{_LABEL}\.)*+{_LABEL}\x20dot\x20))(?:{_LABEL}(?:\.|\x20dot\x20))+{_TOP}",
    re.I | re.A,
)
_SPOKEN_PART = re.compile(r"\x20(at|dot)\x20", re.I)


def _glyph(m: re.Match) -> str:
    c = m[0]
    return "" if c in _HIDDEN else _ALIKE.get(c) or chr(ord(c) - 0xFEE0)


def _may_spell(text: str) -> bool:
    """A quick look for a digit's name that isn't also an article."""
    return not _TELLING.isdisjoint(text.lower().replace(",", " ").replace("-", " ").split())


def _spelled(m: re.Match) -> str:
    parts = _SPELLED_PART.findall(m[0].lower())
    return "".join("+" if p == "plus" else _DIGIT.get(p, ".") for p in parts)


def _written(m: re.Match) -> str:
    return _SPOKEN_PART.sub(lambda part: "@" if part[1].lower() == "at" else ".", m[0])


#: The disguises in the order in which they are taken off.
TRANSDUCERS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (_GLYPH, _glyph),
    (_SPELLED, _spelled),
    (_BRACKETED, lambda m: "@" if m[1].lower() in ("at", "@") else "."),
    (_SPOKEN, _written),
)

# Cheap looks that tell most texts without a disguise.
_QUICK: dict[re.Pattern, Callable[[str], bool]] = {
    _GLYPH: lambda text: not text.isascii(),
    _SPELLED: _may_spell,
    _SPOKEN: lambda text: " dot " in text.lower(),
}


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show, or show in full, only once disguises are off.

    Left out are those that lie within a plain one of their kind.  A plain one may
    be a fragment of a disguised one, as when only the first letter is disguised.
    """
    tracked = None
    for pattern, write in TRANSDUCERS:
        now = tracked.text if tracked else text
        if (quick := _QUICK.get(pattern)) and not quick(now):
            continue
        if pattern.search(now):
            tracked = tracked or Tracked(text, array("i", range(len(text))), array("i", range(1, len(text) + 1)))
            tracked = tracked.rewrite(pattern, write)
    if tracked is None:
        return []
    found = [(tracked.starts[a], tracked.ends[b - 1], kind) for a, b, kind in identifiers(tracked.text)]
    # Plain ones of a kind don't overlap, so only the last that starts no later can hold one.
    known = {kind: [p for p in plain if p[2] == kind] for kind in KINDS}
    held = lambda s: (i := bisect_right(known[s[2]], s[0], key=lambda p: p[0])) and s[1] <= known[s[2]][i - 1][1]
    return [s for s in found if not held(s)]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``, ``n_disguised``.

    The counts and ``base_sha256`` cover plain identifiers, ``spans`` also the
    disguised ones, which may overlap a plain fragment.  Places are code points,
    ends exclusive.  A null or empty text has none.  Repeated rows give repeated
    results; an empty table none.
    """
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string, n_disguised long")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            plain = identifiers(t or "")
            more = disguised(t or "", plain)
            n = [sum(s[2] == kind for s in plain) for kind in KINDS]
            rows.append((*n, hashlib.sha256(listed(plain).encode()).hexdigest(), listed(plain + more), len(more)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])

    return docs.select(F.col(key).alias("_key"), search(F.col(text)).alias("_found")).select(F.col("_key").alias(key), "_found.*")


def redacted(text: Column) -> Column:
    """The text with every identifier replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact_text(t))

    return redact(text)


def redact_text(text: str) -> str:
    """Overlapping identifiers are replaced together, by the kind that starts first."""
    plain = identifiers(text)
    out, end = [], 0
    for a, b, kind in sorted(plain + disguised(text, plain), key=lambda s: (s[0], KINDS.index(s[2]))):
        if a >= end:
            out += text[end:a], f"<{kind.upper()}>"
        end = max(end, b)
    return "".join([*out, text[end:]])
