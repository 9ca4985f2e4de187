"""Find personal data in texts: patterns propose, checksums confirm, context adjusts the score.

A pattern alone gives a span its kind's starting score.  Card numbers must pass
the Luhn test and bank accounts the mod-97 test.  Words near a span that speak
for its kind raise the score, words that speak against it lower it; spans of the
kinds that patterns describe loosely are kept from ``MIN_SCORE`` on.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from storeledger.llm.spans import Span, find_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")

# An address is found by its domain and extended to the left, and an ip starts where
# its digits do, so that long runs of letters or digits are read once.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account by its country code.
IBAN_LENGTHS = {
    code: length
    for length, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
        27: "BI CF CG DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")

START = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "national_id": 0.4, "local_phone": 0.4}
MIN_SCORE = 0.6
CONTEXT_CHARS = 48
CONTEXT_STEP = 0.25
#: Words that speak for a kind, in the languages of the texts.
FOR = {
    "email": {"email", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "telefon", "telefono", "appeler"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "national_id": {"ssn", "social", "security", "taxpayer"},
    "local_phone": {"phone", "call", "tel", "mobile", "fax", "telefon", "telefono"},
}
#: Words that mark numbers of another sort.
AGAINST = {"version", "order", "invoice", "isbn", "part", "serial", "tracking", "example"}
WORD = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d // 10 + d % 10 for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _is_address(m: re.Match) -> bool:
    parts = [p.lstrip("0") for p in m[0].split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(m: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", m[0])
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(m: re.Match) -> bool:
    return 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15


def context_score(text: str, span: Span) -> float:
    """The kind's starting score, moved by the words around the span."""
    around = text[max(0, span.start - CONTEXT_CHARS) : span.start] + " " + text[span.end : span.end + CONTEXT_CHARS]
    words = {w.lower() for w in WORD.findall(around)}
    step = CONTEXT_STEP * (bool(words & FOR[span.kind]) - bool(words & AGAINST))
    return round(min(1.0, max(0.0, START[span.kind] + step)), 2)


def emails(text: str) -> Iterator[Span]:
    """Leftmost, longest addresses that do not overlap."""
    free = 0  # where the next address may start
    for m in MAIL_DOMAIN.finditer(text):
        start = free + len(text[free : m.start()].rstrip(MAILBOX))
        if start < m.start():
            yield Span("email", start, m.end())
            free = m.end()
        else:
            free = m.start() + 1


def accounts(text: str) -> Iterator[Span]:
    """Bank accounts, without upper-case words or numbers that follow them.

    An account ends between words, at the length that its country uses.
    """
    at = 0
    while m := IBAN.search(text, at):
        at, length = m.start() + 1, IBAN_LENGTHS.get(m[0][:2])
        for end in (len(m[0]), *(i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")):
            account = m[0][:end]
            if end - account.count(" ") == length and passes_mod97(account):
                at = m.start() + end
                yield Span("iban", m.start(), at)
                break


def _proposed(text: str) -> Iterator[Span]:
    yield from emails(text)
    if not re.search("[0-9]", text):
        return
    for kind, pattern, confirms in (
        ("ip", IP, _is_address),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        yield from (Span(kind, *m.span()) for m in pattern.finditer(text) if confirms(m))
    yield from accounts(text)
    for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
        yield from (Span(kind, *m.span()) for m in pattern.finditer(text))


def personal_data_in(text: str) -> list[Span]:
    """Personal data of one text; the loosely described kinds need ``MIN_SCORE`` and a place of their own."""
    spans: list[Span] = []
    taken = bytearray(len(text))
    for span in _proposed(text):
        scored = span._replace(score=context_score(text, span))
        if span.kind in BASE_KINDS or scored.score >= MIN_SCORE and not any(taken[span.start : span.end]):
            spans.append(scored)
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans of personal data in each whole ``text``.

    Kinds are those of ``KINDS``.  Null and empty texts have no spans.  Every row
    of ``docs`` gives one row, repeated rows too; columns besides ``doc_id`` and
    ``text`` are ignored.
    """

    def finder() -> Callable[[str], list[Span]]:
        return personal_data_in

    return find_spans(docs, finder)
