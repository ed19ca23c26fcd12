"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the anchors of a text: at-signs, plus
signs, digits, the ``://`` of an address and words such as ``iban`` or ``token``
that announce an identifier.  A small parser per kind then expands an anchor to the
boundaries of what it belongs to and checks it (number ranges, check digits), so the
text between anchors is read once and never matched against patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.words import add_columns

#: Kinds of spans, in the order in which spans that start together are listed.
PLAIN_KINDS = ("email", "ip", "card", "phone")
ANNOUNCED_KINDS = ("login", "iban", "ssn", "account", "secret")
KINDS = PLAIN_KINDS + ANNOUNCED_KINDS

#: Words that announce an identifier, and its kind.
CUES = {
    "iban": "iban",
    "ssn": "ssn", "social security": "ssn",
    "account": "account", "acct": "account", "passport": "account",
    "token": "secret", "password": "secret", "passwd": "secret", "secret": "secret", "api_key": "secret", "api key": "secret",
    "apikey": "secret", "access_key": "secret", "private_key": "secret",
}  # fmt: off

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
LOGIN = re.compile(r"://[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@]+")
#: What may stand between a cue and its identifier, and the identifier itself.
ANNOUNCED = {
    "iban": re.compile(r"(?:\s*(?:number|no\.?|is|[:=#]))*\s*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "ssn": re.compile(r"(?:\s*(?:number|no\.?|is|[:=#]))*\s*((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])"),
    "account": re.compile(r"(?:\s*(?:number|no\.?|is|[:=#]))+\s*([A-Z]{0,3}[0-9](?:-?[0-9]){5,19})(?![A-Za-z0-9])"),
    "secret": re.compile(r"""["']?\s*[:=]\s*["']?((?=[^\s"']*[0-9])(?=[^\s"']*[A-Za-z])[A-Za-z0-9+/_.~=-]{12,})"""),
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban_length(text: str) -> int:
    """How much of a run of upper-case words is an account number, which leaves 1 when divided by 97; else 0.

    Its country and check digits count as its end.
    """
    while len(text) >= 15:
        plain = text.replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; its values are (kind, length)."""
    found = ahocorasick.Automaton()
    for mark, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "number") for d in "0123456789"), *CUES.items()]:
        found.add_word(mark, (kind, len(mark)))
    found.make_automaton()
    return found


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all personal data of a text, in code points, in order of start and kind.

    Spans of one kind do not overlap.  Numbers that look like an address or a card
    but fail its checks are left out whole; no part of them is tried again.
    """
    lowered = text.encode().lower().decode()  # A-Z alone, so positions stay
    return sorted(_expanded(text, automaton.iter(lowered)), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def _expanded(text: str, hits: Iterator) -> Iterator[tuple[int, str, int]]:
    past = dict.fromkeys(KINDS, 0)  # where the last span of each kind ended, rejected ones included
    digits_end = 0
    for last, (kind, length) in hits:
        at = last + 1 - length
        if kind == "number":
            if at < digits_end:
                continue
            after = NOT_DIGIT.search(text, at)
            digits_end = after.start() if after else len(text)
            if at >= past["ip"] and text.startswith(".", digits_end) and (m := IP.match(text, at)):
                past["ip"] = m.end()
                if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.groups()):
                    yield at, "ip", m.end()
            if at >= past["card"] and (m := CARD.match(text, at)):
                past["card"] = m.end()
                digits = NOT_DIGIT.sub("", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    yield at, "card", m.end()
        elif kind == "email":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                past["email"] = m.end()
                yield start, "email", m.end()
        elif kind == "phone":
            if (m := PHONE.match(text, at)) and 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                yield at, "phone", m.end()
        elif kind == "login":
            start = at
            while start > past["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := LOGIN.match(text, at)):
                past["login"] = m.end()
                yield start, "login", m.end()
        elif at >= past[kind] and not text[max(0, at - 1) : at].isalnum() and (m := ANNOUNCED[kind].match(text, last + 1)):
            size = iban_length(m[1]) if kind == "iban" else len(m[1])
            if size:
                past[kind] = m.start(1) + size
                yield m.start(1), kind, past[kind]


def redacted(text: str, found: list[tuple[int, str, int]]) -> str:
    """The text with ``<kind>`` in place of every span; spans that overlap become one, named by the first."""
    parts, done = [], 0
    for start, kind, end in found:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``, an array of ``(kind, start, end)`` in order of start and kind.

    Positions are code points, the end exclusive.  ``email``, ``ip``, ``card`` and
    ``phone`` are found wherever they stand; the other kinds only in an address with
    a user name or after a word that announces them.  Null and empty texts have none.
    All rows are kept, repeated ones too; an input column ``personal`` is replaced.
    """
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts):
        automaton = anchors()
        return [pa.array([[(k, s, e) for s, k, e in spans(t or "", automaton)] for t in texts.to_pylist()], listed)]

    return add_columns(docs, text, "personal array<struct<kind:string,start:int,end:int>>", find)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``redacted``, the text with ``<email>`` and the like for its personal data; null texts stay null."""

    def clean(texts):
        automaton = anchors()
        return [pa.array([t and redacted(t, spans(t, automaton)) for t in texts.to_pylist()], pa.string())]

    return add_columns(docs, text, "redacted string", clean)
