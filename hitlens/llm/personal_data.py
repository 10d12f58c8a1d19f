"""Personal data in texts: cheap anchors from one Aho-Corasick pass, expanded and checked by small parsers.

An automaton finds at-signs, plus signs, digits, URL schemes and identifier cues. Around each anchor a
parser for that kind reads the longest span its grammar allows, and drops it if a checksum or range
fails. Texts without anchors cost one pass; no pattern is ever tried at every character, so long runs
of letters or digits take linear time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed; the first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "url_login", "iban", "national_id", "access_key", "secret", "private_key")
BASE = KINDS[:4]
#: Words that announce an identifier, with the kind that follows or begins there.
CUES = {"IBAN": "iban", "iban": "iban", "SSN": "national_id", "ssn": "national_id", "Social Security": "national_id",
        "AKIA": "access_key", "ASIA": "access_key", "ghp_": "access_key", "-----BEGIN ": "private_key"} | {
    spelled: "secret" for word in ("password", "passwd", "pwd", "token", "secret", "api_key", "api-key", "apikey", "bearer")
    for spelled in (word, word.capitalize(), word.upper())}
#: Characters of an international bank account number by the country code that begins it.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]++:[^\s/@]++@[^\s/?#]+")
_AFTER_CUE = {
    "iban": re.compile(r"[ :#=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"),
    "national_id": re.compile(r"(?: [Nn]umber)?[ :#=]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])"),
    # A plain word is no secret after a colon, as in "the secret: patience".
    "secret": re.compile(r" ?(?:[:=] ?|(?<=earer) |(?<=EARER) )(?:[Bb]earer )?[\"']?((?!(?<=: )[A-Za-z]?[a-z]*+(?:[\s,.;!?\"']|$))[^\s,;\"']{4,})"),
    "private_key": re.compile(r"[A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)"),
}
_KEY = re.compile(r"A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])|ghp_[0-9A-Za-z]{36,}")


def luhn(digits: str) -> bool:
    """The check digit rule of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """The remainder rule of international bank account numbers."""
    s = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def iban_length(text: str) -> int:
    """Characters at the start of ``text``, blanks included, that are a valid account number; 0 if none are.

    The country code tells where the number ends. With an unknown one it may end before any blank.
    """
    ends = [i for i, c in enumerate(text, 1) if c != " "]
    size = IBAN_SIZES.get(text[:2])
    tried = ends[size - 1 : size] if size else [e for e in reversed(ends[14:]) if text[e : e + 1] in ("", " ")]
    return next((e for e in tried if iban_valid(text[:e])), 0)


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789"), *CUES.items()]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then in the order of KINDS.

    Spans of one kind don't overlap, those of different kinds may. A null or empty text has none.
    """
    if not text:
        return []
    out: list[tuple[str, int, int]] = []
    ends = dict.fromkeys(("digits", *KINDS), 0)  # the next span of a kind begins here at the earliest
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at < ends["digits"]:
                continue
            ends["digits"] = _DIGITS.match(text, at).end()
            if at >= ends["ip"] and (m := _IP.match(text, at)):
                ends["ip"] = m.end()
                if all(len(p := x.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for x in m.groups()):
                    out.append(("ip", at, m.end()))
            if at >= ends["card"] and (m := _CARD.match(text, at)):
                ends["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    out.append(("card", at, m.end()))
        elif anchor == "at":
            start, least = at, ends["email"]
            while start > least and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                ends["email"] = m.end()
                out.append(("email", start, m.end()))
        elif anchor == "plus":
            if at >= ends["phone"] and (m := _PHONE.match(text, at)):
                ends["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    out.append(("phone", at, m.end()))
        elif anchor == "scheme":
            if at >= ends["url_login"] and (m := _LOGIN.match(text, last + 1)):
                start = at
                while start > max(0, at - 16) and text[start - 1].isalnum():
                    start -= 1
                ends["url_login"] = m.end()
                out.append(("url_login", start, m.end()))
        elif at >= ends[anchor]:
            m = _KEY.match(text, at) if anchor == "access_key" else _AFTER_CUE[anchor].match(text, last + 1)
            if m:
                start, end = m.span(m.lastindex or 0)
                if anchor == "iban":
                    end = start + iban_length(m[1])
                if end > start:
                    ends[anchor] = end
                    out.append((anchor, start, end))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind in angle brackets."""
    spans = find_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, a count per base kind, base_sha256, spans.

    base_sha256 is the digest of the listed base spans, ``spans`` lists all of them. Null and empty
    texts have zero counts and no spans; repeated rows and null ids are returned as they are.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t.as_py()) for t in batch.column("text")]
            base = [[s for s in own if s[0] in BASE] for own in spans]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                **{f"n_{k}": pa.array([sum(s[0] == k for s in own) for own in base], pa.int64()) for k in BASE},
                "base_sha256": pa.array([hashlib.sha256(listed(own).encode()).hexdigest() for own in base], pa.string()),
                "spans": pa.array([listed(own) for own in spans], pa.string()),
            })

    counts = ", ".join(f"n_{k} long" for k in BASE)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, {counts}, base_sha256 string, spans string")


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in column ``text`` replaced by the names of its kinds; all else stays."""

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))
