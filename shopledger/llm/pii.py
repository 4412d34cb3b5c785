"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds the places where personal
data can be: at-signs, plus signs, digits, URL schemes and words that announce an
identifier.  At each anchor a small parser finds the boundaries of the address or
number and validates it.  Per kind, matches are leftmost, do not overlap, and one
that fails its validation is dropped as a whole.

Kinds: ``email``; ``ip`` (four numbers up to 255); ``card`` (12 to 19 digits with a
valid Luhn check digit); ``phone`` (international, 9 to 15 digits); ``login``
(``scheme://user:password@``); ``secret`` (any value after ``password:`` or
``password =``, and after cues such as ``token =`` one of at least 16 characters with a
digit); ``account`` (after ``account`` or ``acct`` a number of 6 to 20 digits, after these
or ``iban`` an IBAN of its country's length with valid check digits); ``user`` (the name
after ``user:`` or ``login =``; after a colon, a bare word that running text follows is
taken for speech, as in ``User: Hello there``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account", "user")
# Words that announce an identifier, by the parser that reads it.
CUES = {"secret": ("token", "secret", "api_key", "apikey", "access_key"),
        "password": ("password", "passwd", "pwd", "passphrase"),
        "account": ("account", "acct"), "iban": ("iban",), "user": ("user", "login")}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"://[^\s/@:]+:[^\s/@]+@")
SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?(?=[A-Za-z_+/.~-]*[0-9])([A-Za-z0-9_+/.~-]{16,})""")
# In quotes, or up to white space, a tag or the next setting.
PASSWORD = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}(?:"([^"\n]{1,200})"|'([^'\n]{1,200})'|"""
                      r"""["']?((?:(?![,;&]\w+[=:]|</[A-Za-z]|<br\b)\S)+))""")
ACCOUNT = re.compile(r"""(?:[ _-]?(?:number|num|no|nr|id)\b\.?)?["']?\s{0,3}(?:[:=#]\s{0,3})?["']?""", re.IGNORECASE)
ACCOUNT_NUMBER = re.compile(r"[0-9]{6,}(?:-[0-9]+)*(?!\w)|[0-9]{1,5}(?:[ -][0-9]+)+(?!\w)")
USER = re.compile(r"""(?:[ ._-]?(?:name|id))?["']?\s{0,3}([=:])\s{0,3}(["']?)(\w[\w.@+-]*)""", re.IGNORECASE)
# What follows a value that stands alone: the end of the line, a separator or the next setting.
ALONE = re.compile(r"""\.?[^\S\n]{0,3}(?:\Z|[\n|/&;)\]}]|,?[^\S\n]{0,3}["']?\w{1,32}["']?[=:])""")
IBAN_LENGTHS = {country: int(length) for length, *countries in map(str.split, """
15 NO
16 BE
18 DK FI FK FO GL NL SD
19 MK SI
20 AT BA EE KZ LT LU MN XK
21 CH HR LI LV
22 BG BH CR DE GB GE IE ME RS VA
23 AE GI IL IQ OM SO TL
24 AD CZ ES MD PK RO SA SE SK TN VG
25 LY PT ST
26 IS TR
27 BI DJ FR GR IT MC MR SM
28 AL AZ BY CY DO GT HN HU LB NI PL SV
29 BR EG PS QA UA
30 JO KW MU YE
31 MT SC
32 LC
33 RU""".strip().splitlines()) for country in countries}


class Span(NamedTuple):
    start: int
    order: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        automaton.add_word(anchor, anchor)
    for parser, cues in CUES.items():
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize()):
                automaton.add_word(form, parser)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban_end(text: str, start: int) -> int | None:
    """Where the valid IBAN at ``start`` ends, if there is one."""
    length = IBAN_LENGTHS.get(text[start:start + 2].upper())
    m = length and re.compile(rf"(?:[A-Za-z0-9][ -]?){{{length - 1}}}[A-Za-z0-9](?!\w)").match(text, start)
    if not m:
        return None
    iban = re.sub("[ -]", "", m[0])
    return m.end() if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1 else None


def _account(text: str, at: int, numbers: bool) -> tuple[int, int] | None:
    """Start and end of the IBAN, or with ``numbers`` also the account number, that the cue before ``at`` announces."""
    cue = ACCOUNT.match(text, at)
    start = cue.end()
    if end := _iban_end(text, start):
        return start, end
    m = ACCOUNT_NUMBER.match(text, start) if numbers else None
    # Groups of digits right after the bare word may be a date or an amount.
    if m and 6 <= sum(c in "0123456789" for c in m[0]) <= 20 and (cue[0].strip() or m[0].isdigit()):
        return start, m.end()
    return None


def _user(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the user name that the cue before ``at`` announces."""
    if not (m := USER.match(text, at)):
        return None
    name = m[3].rstrip(".@+-")
    end = m.start(3) + len(name)
    if len(name) > 1 and (m[1] == "=" or m[2] or not name.isalpha() or ALONE.match(text, end)):
        return m.start(3), end
    return None


def find_personal_data(text: str) -> list[Span]:
    """All spans, by start, then kind as listed; code points, end exclusive."""
    spans = []
    # Where each kind may match next: after its last match, dropped ones included.
    email = ip = card = phone = login = secret = account = user = 0
    for last, anchor in _anchors().iter(text):
        if anchor == "@":
            start = last
            while start > email and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                email = m.end()
                spans.append(Span(start, 0, email))
        elif anchor == "+":
            if last >= phone and (m := PHONE.match(text, last)):
                phone = m.end()
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    spans.append(Span(last, 3, phone))
        elif anchor == "://":
            if last >= login and (m := USER_INFO.match(text, last - 2)):
                login = m.end()
                start = last - 2
                while start and text[start - 1].isalnum():
                    start -= 1
                spans.append(Span(start, 4, login))
        elif anchor == "secret":
            if last >= secret and (m := SECRET.match(text, last + 1)):
                secret = m.end()
                spans.append(Span(m.start(1), 5, secret))
        elif anchor == "password":
            if last >= secret and (m := PASSWORD.match(text, last + 1)):
                secret = m.end()
                # Punctuation after a value without quotes belongs to the sentence.
                value = m[m.lastindex] if m.lastindex < 3 else m[3].rstrip(".,;:)]}\"'")
                if value:
                    spans.append(Span(m.start(m.lastindex), 5, m.start(m.lastindex) + len(value)))
        elif anchor in ("account", "iban"):
            if last >= account and (found := _account(text, last + 1, anchor == "account")):
                account = found[1]
                spans.append(Span(found[0], 6, account))
        elif anchor == "user":
            if last >= user and (found := _user(text, last + 1)):
                user = found[1]
                spans.append(Span(found[0], 7, user))
        else:
            if last >= ip:
                m = DOTTED.match(text, last)
                ip, at, parts = m.end(), last, m[0].split(".")
                for i in range(0, len(parts) - 3, 4):
                    end = at + sum(map(len, parts[i:i + 4])) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                        spans.append(Span(at, 1, end))
                    at = end + 1
            if last >= card:
                m = SPACED_DIGITS.match(text, last)
                card = m.end() if m else last + 1
                if m and card - last >= 12:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        spans.append(Span(last, 2, card))
    return sorted(spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text).

    One row per row of ``docs``: doc_id and ``spans``, an array of (kind, start, end) in
    code points, by start, then kind.  NULL and empty texts hold none.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(KINDS[s.order], s.start, s.end) for s in find_personal_data(text.as_py() or "")]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, spans_type)], names=["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "spans array<struct<kind: string, start: bigint, end: bigint>>")
