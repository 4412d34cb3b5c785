"""Anchored parsers find what the plain patterns find."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.llm.pii import KINDS, find_personal_data, luhn, personal_data
from tests.llm.texts import odd_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made-up personal data: reserved domains, documentation addresses and test card numbers.
EXAMPLES = ("write to ann.lee+x@mail.example.com, or call +1 (555) 010-9999.", "card 4111 1111-1111 1111 from 192.0.2.7",
            "a@b@c.example", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "+49 30 1234567-", "4111111111111112")


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return sorted(found)


def base(text):
    return [tuple(s) for s in find_personal_data(text) if s.order < 4]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("0123456789012345. -+()@aZé%_")) | st.lists(st.sampled_from(EXAMPLES + ("4", "@", "+", " "))).map("".join))
def test_same_as_patterns(text):
    assert base(text) == expected(text)


def test_secrets_and_logins():
    # Made-up credentials.
    text = 'token = "84f85083df6ea7c09829" ftp://bob:hunter2@host.example/x password: short1 secret of success'
    assert [(KINDS[s.order], text[s.start:s.end]) for s in find_personal_data(text) if s.order > 3] == [
        ("secret", "84f85083df6ea7c09829"), ("login", "ftp://bob:hunter2@"), ("secret", "short1")]


# Made-up credentials and accounts; the IBANs are the published examples.
@pytest.mark.parametrize("text, expected", [
    ("password: hunter2.", ["secret:hunter2"]),
    ('{"password": "correct horse, battery"}', ["secret:correct horse, battery"]),
    ("PASSWORD=p&ss<w0rd!&user=bob", ["secret:p&ss<w0rd!", "user:bob"]),
    ("pwd=letmein,login=ann.lee", ["secret:letmein", "user:ann.lee"]),
    ("the password is needed, a secret: none", []),
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFF", ["account:DE89 3704 0044 0532 0130 00"]),
    ("account GB82WEST12345698765432, iban gb82 west 1234 5698 7654 33",
     ["account:GB82WEST12345698765432"]),
    ("Account number: 12-34-56 12345678, acct #1234567", ["account:12-34-56 12345678", "account:1234567"]),
    ("account no. 00123456 and account 7654321", ["account:00123456", "account:7654321"]),
    ("on account 2019-2020 of 12345 and the Taliban 123456", []),
    ("Username: jdoe\nuser_id = 'ann7' login: bob, password: x1", ["user:jdoe", "user:ann7", "user:bob", "secret:x1"]),
    ("User: Hello there, the user may login now", []),
])
def test_identifiers_after_cues(text, expected):
    assert [f"{KINDS[s.order]}:{text[s.start:s.end]}" for s in find_personal_data(text) if s.order > 3] == expected


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 200_000, "@" * 300_000, "+1 " * 100_000,
                 "token=" * 50_000, "password=" * 50_000, "user:a." * 50_000, "account " * 50_000, "user:" + "a" * 300_000,
                 "account " + "1 " * 100_000, "password:" + ",a" * 100_000):
        find_personal_data(text)


def test_over_a_table(documents, no_documents):
    rows = personal_data(documents).collect()
    assert len(rows) == len(odd_documents())
    assert personal_data(no_documents).count() == 0
