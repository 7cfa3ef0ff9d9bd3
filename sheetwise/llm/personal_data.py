"""Personal data found by anchors that local parsers expand and check.

An Aho-Corasick automaton stops at the few characters and words that every
identifier has: at-signs, plus signs, digits, schemes and cues such as
``password``.  A small parser for each kind then reads the exact bounds
around the anchor.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwise.llm.batches import add_columns, utf8_bytes

#: All kinds, in the order that spans are listed in.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")

_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_LOCAL = _LETTERS | frozenset("0123456789._%+-")
_SCHEME = _LETTERS | frozenset("0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Texts are held a byte a character, so only ASCII white space may count: others are parts of letters.
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@", re.ASCII)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ .:#-]|number|no)*([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"""["']?\s*[:=]\s*["']?([^\s"',;]{6,})""", re.ASCII)
_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")

#: Words that announce an account number or a secret.
ACCOUNT_CUES = ("iban", "account", "acct")
SECRET_CUES = ("password", "passwd", "api_key", "apikey", "secret", "token")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), ("://", "login"), ("akia", "key"), *((d, "digit") for d in "0123456789"),
                       *((w, "account") for w in ACCOUNT_CUES), *((w, "secret") for w in SECRET_CUES)]:
        anchors.add_word(word, (kind, len(word)))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the digits' check sum holds."""
    odd = [int(d) for d in digits[-1::-2]]
    even = [2 * int(d) for d in digits[-2::-2]]
    return (sum(odd) + sum(d - 9 * (d > 9) for d in even)) % 10 == 0


def find_spans(text: str, lowered: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(kind, start, end) of a text held as one character for each byte, in listing order.

    Within a kind, spans don't overlap and the leftmost wins; a candidate that
    fails its check is passed over whole.
    """
    spans: list[tuple[int, int, int]] = []
    done = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((KINDS.index(kind), start, end))

    for last, (anchor, size) in anchors.iter(lowered):
        at = last - size + 1
        if anchor == "digit":
            opens = at == 0 or not "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and opens and (m := _IP.match(text, at)):
                keep("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                keep("email", start, m.end())
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                keep("phone", at, m.end(), 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif anchor == "login":
            if at >= done["login"] and (m := _LOGIN.match(text, at)):
                start = at
                while start > done["login"] and text[start - 1] in _SCHEME:
                    start -= 1
                while start < at and text[start] not in _LETTERS:
                    start += 1
                if start < at:
                    keep("login", start, m.end())
        elif anchor == "account":
            after = last + 1
            while after < len(text) and text[after] in " :.#":
                after += 1
            if at >= done["account"]:
                if m := _IBAN.match(text, after):
                    keep("account", after, m.end())
                elif m := _ACCOUNT.match(text, last + 1):
                    keep("account", m.start(1), m.end(1))
        elif at >= done["secret"]:
            if anchor == "key" and (m := _KEY.match(text, at)):
                keep("secret", at, m.end())
            elif anchor == "secret" and (m := _VALUE.match(text, last + 1)):
                keep("secret", m.start(1), m.end(1))
    return sorted(spans)


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _finder(redact: bool):
    anchors = _automaton()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def compute(texts: pa.Array) -> list:
        data, ends = utf8_bytes(texts)
        raw = data.tobytes()
        found, clean = [], []
        for row, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
            part = raw[a:b]
            spans = find_spans(part.decode("latin-1"), part.translate(_LOWER).decode("latin-1"), anchors)
            if redact:
                clean.append(_masked(part, spans) if spans else texts[row].as_py())
            points = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)]) if spans else None
            found.append([{"kind": KINDS[k], "start": int(points[s]), "end": int(points[e])} for k, s, e in spans])
        return [pa.array(found, pa.list_(kind)), *([pa.array(clean, pa.string())] if redact else [])]
    return compute


def _masked(text: bytes, spans: list[tuple[int, int, int]]) -> str:
    """The text with each stretch of spans replaced by the kind of its first."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], b"[" + KINDS[kind].encode() + b"]"]
        at = max(at, end)
    return b"".join([*out, text[at:]]).decode()


FIELDS = "spans array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start and end (code points, end exclusive) of all personal data.

    Spans stand by kind as in ``KINDS``, then by start.  Null and empty texts have none.
    """
    return add_columns(docs, text, FIELDS, lambda: _finder(False), keep)


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` and ``redacted``: the text with ``[kind]`` in place of each span (null stays null)."""
    return add_columns(docs, text, FIELDS + ", redacted string", lambda: _finder(True))
