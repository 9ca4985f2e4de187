"""Find credentials in texts: known shapes, and random strings by how badly they tokenise.

A subword vocabulary compresses anything that resembles language or code.
Random strings fall apart into tokens of one or two characters, so a low number
of characters per token exposes them whatever their format.  Digests,
identifiers, links and file names, which look alike but are no secrets, are set
aside first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from storeledger.llm.spans import Span, find_spans
from storeledger.llm.tokens import BYTE_VOCABULARY, byte_encoder, vocabulary_path

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Strings without white space, and their parts between separators.
RUN = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
PART = re.compile(r"[A-Za-z0-9]{12,}")
#: Characters from which the token test tells random strings of letters alone, and joined ones, from names and words.
LETTERS, JOINED = 16, 20
#: Digests by their length, UUIDs, plain numbers and dates, and names of words joined by separators.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=.~-]+"
    r"|(?:[A-Za-z]+|[0-9]+)(?:[/_=.~+-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]+))*[/_=.~+-]*)"
)
UUID = re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])")
MAX_CHARS_PER_TOKEN = 2.0


def random_strings(text: str, encode: Callable[[str], list[int]], max_ratio: float) -> Iterator[Span]:
    """Strings of at most ``max_ratio`` characters per token that are no known digest or identifier.

    A string that does not stand out as a whole is judged by its parts, so that
    words joined to a secret do not hide it.  Random strings need 12 characters
    if they hold a digit, ``LETTERS`` if they are letters alone, and ``JOINED`` if separators join them.
    """
    for run in RUN.finditer(text):
        if len(run[0]) >= JOINED and not KNOWN.fullmatch(run[0]):
            ratio = len(run[0]) / len(encode(run[0]))
            if ratio <= max_ratio:
                yield Span("random", *run.span(), 1 / ratio)
                continue
        uuid_ends = {run.start() + m.end() for m in UUID.finditer(run[0])}
        for part in PART.finditer(text, *run.span()):
            letters = part[0].isalpha()
            if part.end() in uuid_ends or letters and len(part[0]) < LETTERS or not letters and KNOWN.fullmatch(part[0]):
                continue
            # Capitals tokenise badly even in words.
            ratio = max(len(s) / len(encode(s)) for s in ((part[0], part[0].lower()) if letters else (part[0],)))
            if ratio <= max_ratio:
                yield Span("random", *part.span(), 1 / ratio)


def secrets_in(text: str, encode: Callable[[str], list[int]], max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """All secrets of one text; a random string that overlaps a known shape is not listed again."""
    spans = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE]
    spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((s.start, s.end) for s in spans)
    at = 0
    for found in random_strings(text, encode, max_ratio):
        while at < len(known) and known[at][1] <= found.start:
            at += 1
        if at == len(known) or known[at][0] >= found.end:
            spans.append(found)
    return spans


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``doc_id`` and the spans of secrets in each whole ``text``.

    Kinds are ``assign`` (a credential name with its value), ``access`` (access
    key ids), ``hex`` (long hexadecimal runs) and ``random`` (token-inefficient
    strings).  Null and empty texts have no spans.  Every row of ``docs`` gives
    one row, repeated rows too; columns besides ``doc_id`` and ``text`` are ignored.
    """
    path = vocabulary or vocabulary_path(BYTE_VOCABULARY)

    def finder() -> Callable[[str], list[Span]]:
        encode = byte_encoder(path).encode_ordinary
        return lambda text: secrets_in(text, encode, max_ratio)

    return find_spans(docs, finder)
